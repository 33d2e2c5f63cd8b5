"""Tests comparing reports on small datasets with hand-calculated results."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import at, make_event, signal, tick, values, write_archive
from tickloom.operators.frames import join_skewed_groups, join_lookup
from tickloom.plans.backtests import signal_round_trips
from tickloom.plans.history import signal_stats_backfill
from tickloom.plans.market import market_index
from tickloom.plans.performance import max_drawdown
from tickloom.plans.quality import clean_tick_archive

HOUR = 3600


def all_values(df):
    return values(df, *df.columns)


def test_max_drawdown_uses_earliest_peak_and_trough(spark, tmp_path):
    closes = {"BACK": [8, 4, 16, 16, 4, 4, 0, 15, 16], "DOWN": [8, 6], "UP": [1, 1, 2]}
    ticks = [
        tick(100 * ord(symbol[0]) + n, symbol, n, close)
        for symbol in closes
        for n, close in enumerate(closes[symbol])
    ]
    assert all_values(max_drawdown(spark, write_archive(tmp_path, ticks=ticks))) == [
        ("BACK", 0.75, at(2), at(4), at(8)),
        ("DOWN", 0.25, at(0), at(1), None),
        ("UP", 0, None, None, None),
    ]


def test_round_trips_open_on_buy_when_flat_and_close_on_sell(spark, tmp_path):
    actions = {
        5: "BUY",
        10: "SELL",
        15: "BUY",
        20: "BUY",
        25: "HOLD",
        30: "SELL",
        35: "SELL",
        9000: "BUY",
    }
    signals = [signal(time, "A", action, time) for time, action in actions.items()]
    ticks = [tick(1, "A", 10, 8.0), tick(2, "A", 20, 9.0), tick(3, "A", 30, 10.0)]
    round_trips = signal_round_trips(
        spark, write_archive(tmp_path, ticks=ticks, signal_posts=signals)
    )
    assert all_values(round_trips) == [
        ("A", 15, 8, 30, 10, 0.25),
        ("A", 9000, 10, None, None, None),
    ]


def test_hourly_stats_include_only_signals_received_before_report_time(spark, tmp_path):
    signals = [
        signal(1, "A", "BUY", 0),
        signal(2, "B", "SELL", 3 * HOUR, delay=-2.5 * HOUR),
        signal(3, "A", "SELL", HOUR),
        signal(4, "A", "BUY", HOUR - 1, delay=60),
        signal(5, "C", "HOLD", 3 * HOUR),
    ]
    assert all_values(
        signal_stats_backfill(spark, write_archive(tmp_path, signal_posts=signals))
    ) == [
        (at(HOUR), "A", 1, 1, 0, "r1"),
        (at(HOUR), "B", 1, 0, 1, "r2"),
        (at(2 * HOUR), "A", 1, 0, 1, "r3"),
        (at(2 * HOUR), "B", 1, 0, 1, "r2"),
        (at(4 * HOUR), "A", 0, 0, 0, None),
        (at(4 * HOUR), "B", 1, 0, 1, "r2"),
        (at(4 * HOUR), "C", 1, 0, 0, "r5"),
    ]


def test_market_index_weights_returns_by_market_cap_as_of_window_start(spark, tmp_path):
    closes = {"A": [1, 2, 2], "B": [4, 2, 4], "C": [1, 9, 9]}
    ticks = [
        tick(10 * ord(symbol) + n, symbol, 300 * n, close)
        for symbol in closes
        for n, close in enumerate(closes[symbol])
    ]
    market_caps = [
        make_event(1, "A", 0, market_cap=3),
        make_event(2, "B", 300, market_cap=1),
        make_event(3, "B", 301, market_cap=3),
    ]
    index = market_index(
        spark, write_archive(tmp_path, ticks=ticks, fundamentals=market_caps)
    )
    expected_log_return = pytest.approx(math.log(2) / 2)
    assert all_values(index) == [
        (at(300), 2, 1, 1, expected_log_return, pytest.approx(100 * math.sqrt(2))),
        (at(600), 2, 1, 0, expected_log_return, pytest.approx(200)),
    ]


def test_clean_ticks_are_written_unchanged_to_one_file_per_date_partition(
    spark, tmp_path
):
    bar = {"opening_price": 1.0, "high": 3.0, "low": 0.5, "volume": 7}
    times_and_closes = [(0, 2.0), (0, 2.0), (1, 9.0), (24 * HOUR, 2.5)]
    ticks = [
        tick(n, "A", time, close, **bar)
        for n, (time, close) in enumerate(times_and_closes)
    ]
    data_dir = write_archive(
        tmp_path / "archive", ticks=ticks, listed_symbols=[{"stock_symbol": "A"}]
    )
    classified_df = clean_tick_archive(spark, data_dir, str(tmp_path / "output"))
    assert all_values(classified_df) == [
        (0, "clean", None),
        (1, "resend", 0),
        (2, "range", None),
        (3, "clean", None),
    ]
    files = sorted(tmp_path.glob("output/ticks/*/*/*/*.parquet"))
    assert [file.parent.name for file in files] == [
        "event_date=2024-01-01",
        "event_date=2024-01-02",
    ]
    assert [spark.read.parquet(str(file)).toArrow().to_pylist() for file in files] == [
        ticks[:1],
        ticks[3:],
    ]


def test_skew_aware_joins_match_plain_join(spark, monkeypatch):
    monkeypatch.setattr("tickloom.operators.frames.BROADCAST_ROWS", 0)
    skewed_df = spark.range(600).select(
        F.col("id").alias("seq"), F.expr("if(id % 3 = 0, 0, id % 50)").alias("key")
    )
    key_counts = skewed_df.where("key <> 7").groupBy("key").count()
    expected = all_values(skewed_df.join(key_counts, "key", "left"))
    assert (
        all_values(join_skewed_groups(skewed_df, key_counts, ["key"], "count"))
        == expected
    )
    assert all_values(join_lookup(skewed_df, key_counts, "key", "left")) == expected
