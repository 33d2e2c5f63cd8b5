"""Feed data quality: rejected requests, schema drift, invalid, duplicate and out-of-order ticks, and latency."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.execution import materialize
from tickloom.functions.json_values import json_type
from tickloom.functions.numbers import (
    approximate_percentiles,
    is_positive,
    positive_part,
)
from tickloom.functions.times import HOUR, seconds_between, window_start
from tickloom.operators.documents import with_members
from tickloom.operators.events import event_kind, with_listing
from tickloom.operators.feeds import filter_with_symbol_and_time
from tickloom.operators.frames import union_all
from tickloom.operators.series import RunningAggregate, Series
from tickloom.schemas import KIND_FIELDS, TICK

CLEAN = "clean"
# Deduplication key: ticks that match on all of these columns are duplicates.
TICK_CONTENT_COLUMNS = ("stock_symbol", "ts", *KIND_FIELDS[TICK])
# One salt per bit of the bigint bitmask that tracks which salts are in use.
NUM_SALTS = 64


def build_reject_report(checked_requests: DataFrame) -> DataFrame:
    """Compute the count and share of requests by validation outcome, per arrival hour and sender."""
    sender_hour_window = Window.partitionBy("hour_start", "sender")
    return (
        checked_requests.groupBy(
            window_start("received_at", HOUR).alias("hour_start"),
            F.coalesce("sender", F.lit("unknown")).alias("sender"),
            F.coalesce("failed_check", F.lit("accepted")).alias("outcome"),
        )
        .agg(F.count("*").alias("request_count"))
        .withColumn(
            "share",
            F.col("request_count") / F.sum("request_count").over(sender_hour_window),
        )
    )


def profile_schema_drift(requests: DataFrame) -> DataFrame:
    """Report the request count and first and last seen times per event kind, top-level key and JSON type."""
    type_tag = F.try_element_at("members", F.lit("data_type"))
    return (
        with_members(requests, "body", "members")
        .withColumn(
            "kind",
            F.coalesce(
                event_kind(type_tag.isNotNull(), type_tag.cast("string")),
                F.lit("unknown"),
            ),
        )
        .select(
            "kind",
            "received_at",
            F.explode_outer("members").alias("field_name", "value"),
        )
        .where(F.col("field_name").isNotNull())
        .groupBy("kind", "field_name", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("request_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def classify_ticks(ticks: DataFrame, listed_stocks: DataFrame) -> DataFrame:
    """Add each tick's ``verdict``: its first failed check, 'resend' (with ``original_seq``) or 'clean'."""
    price_cols = ("opening_price", "closing_price", "high", "low")
    open_close_cols = price_cols[:2]
    failed_check = (
        F.when(F.col("ts").isNull(), "time")
        .when(~F.col("listed"), "symbol")
        .when(
            ~F.coalesce(reduce(and_, map(is_positive, price_cols)), F.lit(False)),
            "price",
        )
        .when(
            (F.col("high") < F.greatest(*open_close_cols))
            | (F.col("low") > F.least(*open_close_cols)),
            "range",
        )
        .when(F.col("volume").isNull() | (F.col("volume") < 0), "volume")
    )
    # Aggregate and join back on a salted key to avoid skew when one tick has many duplicates.
    salt = F.pmod(F.hash("seq"), F.lit(NUM_SALTS))
    salt_bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), salt))
    duplicates = materialize(
        ticks.groupBy(*TICK_CONTENT_COLUMNS)
        .agg(
            F.min("seq").alias("first_seq"),
            F.count("*").alias("sends"),
            salt_bitmask.alias("salts"),
        )
        .where(F.col("sends") > 1)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1))))
        .where(F.getbit("salts", "salt") == 1)
    )
    return (
        with_listing(ticks, listed_stocks)
        .withColumn("salt", salt)
        .join(duplicates, [*TICK_CONTENT_COLUMNS, "salt"], "left")
        .withColumn(
            "verdict",
            failed_check.when(F.col("seq") > F.col("first_seq"), "resend").otherwise(
                CLEAN
            ),
        )
        .withColumn(
            "original_seq", F.when(F.col("verdict") == "resend", F.col("first_seq"))
        )
        .select(*ticks.columns, "verdict", "original_seq")
    )


def profile_out_of_order_ticks(
    ticks: DataFrame, lag_thresholds: Sequence[int] = (10, 120)
) -> DataFrame:
    """Count out-of-order ticks per symbol and measure their lag behind the latest event time seen so far."""
    lag = F.col("lag")
    return (
        Series.of(
            filter_with_symbol_and_time(ticks).where(
                F.col("ts") <= F.col("received_at")
            ),
            ["stock_symbol"],
            ["seq"],
        )
        .with_running(newest_ts=RunningAggregate("max", "ts"))
        .to_frame()
        .withColumn("lag", positive_part(seconds_between("ts", "newest_ts")))
        .groupBy("stock_symbol")
        .agg(
            F.count("*").alias("tick_count"),
            F.count_if(lag > 0).alias("out_of_order_count"),
            *(
                F.count_if(lag > seconds).alias(f"over_{seconds}s_count")
                for seconds in lag_thresholds
            ),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def estimate_feed_latency(
    feeds: Mapping[str, DataFrame], percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of event-to-arrival latency in seconds, per feed and arrival hour."""
    events = union_all(
        [
            feed.select(F.lit(name).alias("feed"), "received_at", "ts")
            for name, feed in feeds.items()
        ]
    )
    return (
        events.where(F.col("ts").isNotNull())
        .withColumn("delay", seconds_between("ts", "received_at"))
        .groupBy("feed", window_start("received_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.max("delay").alias("max_delay"),
            *approximate_percentiles("delay", percentiles),
        )
    )
