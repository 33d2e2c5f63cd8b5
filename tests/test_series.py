"""Sliced operators match a sequential implementation regardless of slice boundaries."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_event, make_dataframe, tick, values
from tickloom.functions.times import FIVE_MINUTES
from tickloom.operators import slicing
from tickloom.operators.alerts import detect_price_moves, summarize_slices
from tickloom.operators.asof import asof_join
from tickloom.operators.indicators import compute_tick_emas, trailing_average
from tickloom.operators.series import RunningAggregate, Series
from tickloom.operators.slicing import Cuts

SLICE_SIZES = [1, 37, 100_000]


def generate_random_walks(volatility):
    rng, rows = random.Random(3), []
    for symbol, length in {"": 1, "A": 2, "HOT": 400, "Z": 60, "Ö": 9}.items():
        close = 100.0
        for index in range(length):
            close = round(close * math.exp(rng.gauss(0, volatility)), 2)
            rows.append(
                tick(
                    len(rows),
                    symbol,
                    index // 5,
                    close,
                    volume=rng.choice([None, None, None, 1, 9]),
                )
            )
    return rows


def group_by_symbol(rows):
    return (list(group) for _, group in groupby(rows, lambda row: row["stock_symbol"]))


@pytest.mark.parametrize("size", SLICE_SIZES)
def test_lags_and_running_aggregates_match_window_functions(spark, slice_size, size):
    slice_size(size)
    ticks = make_dataframe(spark, "ticks", reversed(generate_random_walks(0.01)))
    sliced = Series.of(
        ticks, ["stock_symbol"], ["ts", "seq"], lag={"before": "volume"}
    ).with_running(
        total=RunningAggregate("sum", "volume"),
        peak=RunningAggregate("max", "closing_price"),
        latest=RunningAggregate("last", "volume"),
        upcoming=RunningAggregate("last", "volume", reverse=True, inclusive=False),
    )
    window = Window.partitionBy("stock_symbol").orderBy("ts", "seq")
    expected = {
        "before": F.lag("volume").over(window),
        "total": F.coalesce(F.sum("volume").over(window), F.lit(0)),
        "peak": F.max("closing_price").over(window),
        "latest": F.last("volume", True).over(window),
        "upcoming": F.first("volume", True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
    }
    assert_same_rows(sliced.to_frame(), ticks.withColumns(expected))


def test_large_table_is_sliced_in_one_scan_and_uses_more_partitions(
    spark, slice_size, monkeypatch
):
    monkeypatch.setattr("tickloom.operators.slicing.MAX_SLICES", 16)
    slice_size(10)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    series = Series.of(
        spark.range(5000).mapInArrow(count_rows, "id long"),
        [],
        ["id"],
        lag={"before": "id"},
    )
    assert (rows_scanned.value, len(series.cuts)) == (5000, 15)
    assert series.to_frame().rdd.getNumPartitions() == 16


def test_skewed_symbol_and_timestamp_key_is_split_across_slices(spark, slice_size):
    slice_size(1000)
    is_hot_key = F.col("id") % 3 == 0
    df = spark.range(60_000).select(
        F.col("id").alias("seq"),
        F.when(is_hot_key, "HOT")
        .otherwise((F.col("id") % 50).cast("string"))
        .alias("stock_symbol"),
        F.timestamp_seconds(F.when(is_hot_key, 0).otherwise(F.col("id"))).alias("ts"),
    )
    series = Series.of(df, ["stock_symbol"], ["ts", "seq"])
    assert max(values(series.rows.groupBy(*series.groups).count(), "count")) < 2500


def test_slice_size_grows_to_respect_max_slices(spark, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_SLICES", 16)
    df = spark.range(100_000)
    sizes = values(
        Cuts.by_size(df, ["id"], 100).number(df).groupBy(slicing.SLICE_COLUMN).count(),
        "count",
    )
    assert len(sizes) == 16 and max(sizes) < 2 * 100_000 / 16


@pytest.mark.parametrize(
    ("size", "period"), [(1, 14), (37, 200), (37, 1), (100_000, 2)]
)
def test_recursive_ema_matches_recurrence(spark, slice_size, size, period):
    slice_size(size)
    rows, expected = generate_random_walks(0.01), []
    for series in group_by_symbol(rows):
        ema = series[0]["closing_price"]
        for row in series:
            ema += (row["closing_price"] - ema) * 2 / (period + 1)
            expected.append(ema)
    emas = compute_tick_emas(
        make_dataframe(spark, "ticks", rows), period, recursive=True
    )
    assert values(emas, "ema", order="seq") == pytest.approx(expected, rel=1e-12)


def test_ema_of_constant_price_is_exact(spark, slice_size):
    slice_size(37)
    ticks = make_dataframe(spark, "ticks", [tick(n, "PEG", n, 0.1) for n in range(300)])
    assert set(values(compute_tick_emas(ticks, recursive=True), "ema")) == {0.1}


@pytest.mark.parametrize(
    ("size", "step"), [(1, 0.02), (13, 0.004), (37, 0.015), (37, 0.08), (100_000, 0.02)]
)
def test_price_move_alerts_match_sequential_implementation(
    spark, slice_size, size, step
):
    slice_size(size)
    rows, expected = generate_random_walks(step), []
    rows += [tick(1000 + n, "RISING", n, 100 + n / 10) for n in range(300)]
    rows += [
        tick(2000 + n, "ON THE LIMIT", n, close)
        for n, close in enumerate([100, 105, 95, 105.01, 105.01])
    ]
    for series in group_by_symbol(rows):
        anchor = series[0]["closing_price"]
        for row in series:
            close = row["closing_price"]
            if close > anchor * 1.05 + 1e-8 or close < anchor * 0.95 - 1e-8:
                expected.append(
                    (row["seq"], anchor, "up" if close > anchor else "down")
                )
                anchor = close
    assert (
        values(
            detect_price_moves(make_dataframe(spark, "ticks", rows)),
            "seq",
            "anchor_price",
            "direction",
        )
        == expected
    )


def test_slice_summaries_prune_record_highs_leading_to_same_anchor(spark, slice_size):
    slice_size(10_000)
    # The price rises slowly, so every close is a new high, until a jump on every 100th tick resets all anchors.
    close_expr = "if(id % 100 = 99, 2d, 1 + id / 1e7) closing_price"
    ticks = spark.range(64_000).selectExpr("'A' stock_symbol", "id seq", close_expr)
    summaries = summarize_slices(Series.of(ticks, ["stock_symbol"], ["seq"]), 0.05)
    assert max(map(len, values(summaries, "records"))) == 3


@pytest.mark.parametrize("size", [1, 100_000])
def test_asof_join_has_inclusive_bounds_and_breaks_ties_by_latest_arrival(
    spark, slice_size, size
):
    slice_size(size)
    times = [99.999999, 100, 400, 400.000001, 500]
    ticks = make_dataframe(
        spark,
        "ticks",
        [
            *(tick(n, "A", time, 1.0) for n, time in enumerate(times)),
            tick(9, "B", 100, 1.0),
        ],
    )
    scores = [
        (70, 100, 0.1),
        (80, 100, 0.2),
        (80, 100, 0.2),
        (60, 499, 0.3),
        (50, 500, None),
    ]
    news = make_dataframe(
        spark,
        "news_scores",
        [
            make_event(seq, "A", time, sentiment_score=score)
            for seq, time, score in scores
        ],
    )
    news_columns = {"news_seq": "seq", "score": "sentiment_score"}
    joined = asof_join(
        ticks, news, ["stock_symbol"], news_columns, max_age=FIVE_MINUTES, copies=True
    )
    no_match = (None, None)
    assert values(joined, *news_columns, order="seq") == [
        no_match,
        (80, 0.2),
        (80, 0.2),
        no_match,
        (50, None),
        no_match,
    ]


def test_outlier_outside_window_does_not_affect_trailing_average(spark):
    ticks = make_dataframe(
        spark,
        "ticks",
        [tick(1, "A", 10, 1e300), tick(2, "A", 20, 0.25), tick(3, "A", 310, 0.75)],
    )
    assert values(
        trailing_average(ticks).where("seq = 3"), "tick_count", "trailing_average"
    ) == [(2, 0.5)]
