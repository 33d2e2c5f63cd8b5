"""Streaming monitors for order bursts, stale symbols, news sentiment and post-news volume."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.execution import cached
from tickloom.functions.numbers import is_finite, is_positive
from tickloom.functions.rules import EXACT_RULES
from tickloom.functions.times import (
    ALLOWED_DELAY,
    FIVE_MINUTES,
    MINUTE,
    timestamp_literal,
    format_interval,
    shift,
    window_start,
)
from tickloom.operators.bars import bar_window_spec
from tickloom.operators.context import with_post_event_activity
from tickloom.operators.feeds import filter_with_symbol_and_time
from tickloom.operators.orders import side_quantity_aggregates
from tickloom.schemas import NEWS, TICK
from tickloom.sources.archive import read_table, read_tables
from tickloom.sources.folders import create_temp_folder
from tickloom.sources.tables import AppendTable
from tickloom.streaming.job import ClosedWindowJob, apply_watermark, without_copies
from tickloom.streaming.replay import replay
from tickloom.streaming.settling import EventTimeBufferedJob


class OrderBursts(ClosedWindowJob):
    """Sessionizes orders by symbol and appends each burst after more than ``gap`` passes with no new order."""

    schema = (
        "stock_symbol string, first_ts timestamp, last_ts timestamp, "
        "order_count bigint, buy_quantity bigint, sell_quantity bigint"
    )
    # Merge sessions before the shuffle to avoid sending all orders for a hot symbol to a single task.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        gap: timedelta = MINUTE,
        delay: timedelta = ALLOWED_DELAY,
    ):
        super().__init__(spark, output, delay)
        self.gap = gap

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            apply_watermark(stream_df, self.delay, F.col("stock_symbol").isNotNull())
            .transform(without_copies)
            .groupBy("stock_symbol", F.session_window("ts", format_interval(self.gap)))
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.count("*").alias("order_count"),
                *side_quantity_aggregates(),
            )
        )


class SlidingSentiment(ClosedWindowJob):
    """Appends the news count and magnitude-weighted sentiment per symbol as each sliding window closes."""

    schema = (
        "stock_symbol string, window_start timestamp, window_end timestamp, "
        "news_count bigint, strong_count bigint, weighted_score double"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        length: timedelta = 30 * MINUTE,
        step: timedelta = FIVE_MINUTES,
        delay: timedelta = ALLOWED_DELAY,
    ):
        super().__init__(spark, output, delay)
        self.length = length
        self.step = step

    def transform(self, stream_df: DataFrame) -> DataFrame:
        score = F.col("sentiment_score")
        weight = F.when(
            is_positive("sentiment_magnitude"), F.col("sentiment_magnitude")
        )
        return (
            apply_watermark(
                stream_df,
                self.delay,
                F.col("stock_symbol").isNotNull() & is_finite(score),
            )
            .transform(without_copies)
            .groupBy(
                "stock_symbol",
                F.window(
                    "ts", format_interval(self.length), format_interval(self.step)
                ),
            )
            .agg(
                F.count("*").alias("news_count"),
                F.count_if(F.abs(score) > EXACT_RULES.sentiment).alias("strong_count"),
                (F.sum(score * weight) / F.sum(weight)).alias("weighted_score"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )


class StaleAlerts(EventTimeBufferedJob):
    """Emits one alert per gap in a symbol's ticks, without waiting for ticks to resume.

    A symbol is stale once the watermark confirms it had no tick for longer than ``silence``, and a tick for
    any symbol has an event time past that deadline.
    """

    feeds = (TICK,)
    held_schema = "stock_symbol string, first_ts timestamp, last_ts timestamp"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        silence: timedelta = 10 * MINUTE,
        delay: timedelta = ALLOWED_DELAY,
    ):
        super().__init__(spark, output, delay)
        self.silence = silence
        schema = "stock_symbol string, last_tick_ts timestamp, alert_ts timestamp"
        self.alerts = AppendTable(spark, f"{output}/alerts", schema)

    def admit(self, batch_df: DataFrame) -> DataFrame:
        return filter_with_symbol_and_time(batch_df).withColumns(
            {"first_ts": F.col("ts"), "last_ts": F.col("ts")}
        )

    def release(
        self, df: DataFrame, previous_watermark: Column, watermark: Column, load_id: str
    ) -> None:
        # A window as long as the threshold cannot contain a longer gap, so only its first and last ticks matter.
        spans_df = df.groupBy(
            "stock_symbol", window_start("last_ts", self.silence).alias("window_start")
        ).agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
        deadline = shift("last_ts", self.silence)
        with cached(spans_df, fill=False):
            max_event_time = timestamp_literal(
                spans_df.agg(F.unix_micros(F.max("last_ts"))).first()[0] or 0
            )
            is_expired = deadline < F.least(watermark, max_event_time)
            alerts_df = (
                spans_df.withColumn(
                    "resumed", F.lead("first_ts").over(bar_window_spec())
                )
                .where(
                    is_expired
                    & (F.col("resumed").isNull() | (F.col("resumed") > deadline))
                )
                .select(
                    "stock_symbol",
                    F.col("last_ts").alias("last_tick_ts"),
                    deadline.alias("alert_ts"),
                )
            )
            self.alerts.append(alerts_df, load_id)
            self.held.replace(spans_df.where(~is_expired), load_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class NewsVolume(EventTimeBufferedJob):
    """Appends each news item with its symbol's tick count and volume over the following ``span``, once it elapses."""

    feeds = (NEWS, TICK)
    held_schema = (
        "feed string, seq bigint, stock_symbol string, ts timestamp, volume bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        span: timedelta = MINUTE,
        delay: timedelta = ALLOWED_DELAY,
        idle_after: timedelta | None = None,
    ):
        super().__init__(spark, output, delay, idle_after)
        self.span = span
        schema = "seq bigint, stock_symbol string, ts timestamp, tick_count bigint, volume bigint"
        self.items = AppendTable(spark, f"{output}/items", schema)

    def admit(self, batch_df: DataFrame) -> DataFrame:
        return filter_with_symbol_and_time(batch_df)

    def release(
        self, df: DataFrame, previous_watermark: Column, watermark: Column, load_id: str
    ) -> None:
        is_news = F.col("feed") == NEWS
        is_complete = F.col("ts") <= shift(watermark, -self.span)
        news_df = df.where(is_news & is_complete).distinct()
        self.items.append(
            with_post_event_activity(news_df, df.where(~is_news), self.span), load_id
        )
        self.held.replace(df.where(~is_complete), load_id)

    def result(self) -> DataFrame:
        return self.items.read()


def stream_order_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay orders and return the order bursts for each symbol."""
    return replay(
        OrderBursts(spark, output or create_temp_folder(spark)),
        read_table(spark, data_dir, "book_orders"),
    )


def stream_sliding_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay news and return each stock's sentiment over 30-minute windows that slide every five minutes."""
    job = SlidingSentiment(spark, output or create_temp_folder(spark))
    return replay(job, read_table(spark, data_dir, "news_scores"))


def stream_stale_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay ticks and return an alert for each gap of more than ten minutes in a symbol's ticks."""
    return replay(
        StaleAlerts(spark, output or create_temp_folder(spark)),
        read_table(spark, data_dir, "ticks"),
    )


def stream_news_volume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay news and ticks and return the tick count and volume in the minute after each news item."""
    job = NewsVolume(spark, output or create_temp_folder(spark))
    return replay(job, *read_tables(spark, data_dir, "news_scores", "ticks"))
