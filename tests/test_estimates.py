"""Test that approximate aggregates match the exact values within their error bounds."""

import math

from tests.support import records, run_sql, sample_archive
from tickloom.plans.common_sql import CLOSES_CTE, PRICES_CTE, TICK_WINDOW_SPEC
from tickloom.plans.performance import approx_return_quantiles
from tickloom.plans.quality import approx_feed_latency, approx_market_coverage
from tickloom.schemas import FEED_TABLES

DATA_DIR = sample_archive("0.1")


def assert_ranks_are_close(row, sorted_values, percentiles, rank_tolerance):
    estimates = [row[f"p{percentile:02d}"] for percentile in percentiles]
    n = len(sorted_values)
    assert estimates == sorted(estimates)
    for percentile, estimate in zip(percentiles, estimates):
        min_rank = max(1, math.floor((percentile / 100 - rank_tolerance) * n))
        max_rank = min(n, math.ceil((percentile / 100 + rank_tolerance) * n) + 1)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_return_quantiles(spark):
    returns_sql = f"""
        with {PRICES_CTE} select stock_symbol, list(move order by move) as moves
        from (select *, closing_price / lag(closing_price) over ({TICK_WINDOW_SPEC}) - 1 as move from prices)
        where move is not null group by all"""
    exact = {
        row["stock_symbol"]: row["moves"]
        for row in records(run_sql(returns_sql, DATA_DIR))
    }
    for row in records(approx_return_quantiles(spark, DATA_DIR)):
        returns = exact.pop(row["stock_symbol"])
        assert row["return_count"] == len(returns)
        assert_ranks_are_close(row, returns, (1, 5, 50, 95, 99), 0.002)
    assert not exact


def test_feed_latency(spark):
    delays_sql = " union all ".join(
        f"""select '{name}' as feed, date_trunc('hour', received_at) as hour_start,
            list_sort(list((epoch_us(received_at) - epoch_us(ts)) / 1e6)) as delays
        from (select distinct * from {name} where ts is not null) group by all"""
        for name in (*FEED_TABLES.values(), "signal_posts")
    )
    exact = {
        (row["feed"], row["hour_start"]): row["delays"]
        for row in records(run_sql(delays_sql, DATA_DIR))
    }
    for row in records(approx_feed_latency(spark, DATA_DIR)):
        sorted_delays = exact.pop((row["feed"], row["hour_start"]))
        assert (row["row_count"], row["max_delay"]) == (
            len(sorted_delays),
            sorted_delays[-1],
        )
        assert_ranks_are_close(row, sorted_delays, (50, 95, 99), 0.005)
    assert not exact


def test_market_coverage(spark):
    period_starts = {
        "hour": "date_trunc('hour', ts)",
        "day": "date_trunc('day', ts)",
        "all": "date_trunc('day', min(ts))",
    }
    counts_sql = f"with {CLOSES_CTE} " + " union all ".join(
        f"""select '{grain}' as grain, {start} as period_start, count(*) as ticks,
            count(distinct stock_symbol) as symbol, count(distinct (stock_symbol, closing_price)) as level
        from closes group by all""" for grain, start in period_starts.items()
    )
    exact = {
        (row["grain"], row["period_start"]): row
        for row in records(run_sql(counts_sql, DATA_DIR))
    }
    for row in records(approx_market_coverage(spark, DATA_DIR)):
        expected = exact.pop((row["grain"], row["period_start"]))
        assert row["tick_count"] == expected["ticks"]
        for name in ("symbol", "level"):
            assert abs(row[f"{name}_estimate"] - expected[name]) <= max(
                2, 0.05 * expected[name]
            )
    assert not exact
