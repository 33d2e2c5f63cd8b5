"""Fan out signals to subscriber sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import micros, window_start
from tickloom.operators.frames import join_lookup


def fan_out_to_sessions(
    signals: DataFrame,
    sessions: DataFrame,
    bucket_size: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Return one row per signal and session where ``connected_at <= received_at < disconnected_at``.

    Each session is exploded into the time buckets that it overlaps within the signals' time range, which turns the
    interval join into an equi-join. Open sessions extend through the last signal.
    """

    def to_time_bucket(ts: str) -> Column:
        return F.unix_micros(window_start(ts, bucket_size))

    signals = signals.withColumn("slot", to_time_bucket("received_at"))
    min_bucket, max_bucket = signals.agg(F.min("slot"), F.max("slot")).first()
    bucket_bounds = {
        "first": F.greatest(to_time_bucket("connected_at"), F.lit(min_bucket or 0)),
        "last": F.least(to_time_bucket("disconnected_at"), F.lit(max_bucket or 0)),
    }
    session_buckets = (
        sessions.withColumns(bucket_bounds)
        .where(F.col("first") <= F.col("last"))
        .withColumn(
            "slot", F.explode(F.sequence("first", "last", F.lit(micros(bucket_size))))
        )
    )
    received_at = F.col("received_at")
    disconnected_at = F.col("disconnected_at")
    return (
        join_lookup(signals, session_buckets, "slot")
        .where(
            (F.col("connected_at") <= received_at)
            & (disconnected_at.isNull() | (received_at < disconnected_at))
        )
        .select("session_id", *signals.columns)
        .drop("slot")
    )
