"""Streaming trading signals: exactly one per stock and window, emitted when the window closes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.execution import cached
from tickloom.functions.numbers import is_finite
from tickloom.functions.times import ALLOWED_DELAY, HOUR, shift, window_start
from tickloom.operators.events import (
    SIGNAL_INPUTS,
    validate_signal_inputs,
    parse_topic_signal_inputs,
)
from tickloom.operators.feeds import (
    PRICE_COLUMNS,
    filter_with_symbol_and_time,
    get_latest_rows,
)
from tickloom.operators.frames import union_all
from tickloom.operators.history import with_recent_stats
from tickloom.operators.indicators import KNOWN_EMA
from tickloom.operators.signals import DEFAULT_STRATEGY, Strategy
from tickloom.plans.history import SignalStateStore
from tickloom.schemas import NEWS, TICK, WINDOW_SIGNALS, column_names, build_schema_ddl
from tickloom.sources.archive import last_arrival, read_tables
from tickloom.sources.folders import create_temp_folder
from tickloom.sources.tables import (
    AppendTable,
    partition_by_date,
    date_partition_filter,
)
from tickloom.streaming.replay import replay
from tickloom.streaming.settling import EventTimeBufferedJob


class LiveSignals(EventTimeBufferedJob):
    """Generates signals from tick and news streams, matching the output of a batch run."""

    feeds = (TICK, NEWS)
    # Buffered rows with a closing price are ticks; those with a sentiment score are news.
    held_schema = f"seq bigint, ts timestamp, {build_schema_ddl('stock_symbol', 'closing_price', 'sentiment_score', KNOWN_EMA)}"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        strategy: Strategy = DEFAULT_STRATEGY,
        delay: timedelta = ALLOWED_DELAY,
        idle_after: timedelta | None = None,
    ):
        super().__init__(spark, output, delay, idle_after)
        self.strategy = strategy
        schema = f"{WINDOW_SIGNALS}, seq bigint, ts timestamp"
        self.signals = AppendTable(
            spark, f"{output}/signals", schema, partition_by_date("ts")
        )

    def admit(self, batch_df: DataFrame) -> DataFrame:
        return filter_with_symbol_and_time(batch_df).where(
            is_finite("closing_price") | is_finite("sentiment_score")
        )

    def release(
        self, df: DataFrame, previous_watermark: Column, watermark: Column, load_id: str
    ) -> None:
        strategy, ts = self.strategy, F.col("ts")
        was_closed, is_closed = (
            ts < window_start(cutoff, strategy.window)
            for cutoff in (previous_watermark, watermark)
        )
        closed_df = df.where(is_closed)
        self.signals.append(
            strategy.signals(strategy.indicators(closed_df), closed_df).where(
                ~was_closed
            ),
            load_id,
        )
        # Open windows need each symbol's previous closing price, regardless of age, and any unexpired news.
        is_tick = F.col("closing_price").isNotNull()
        signals_df = self.signals.read(load_id).withColumnsRenamed(
            {"stock": "stock_symbol", "ema": KNOWN_EMA}
        )
        last_ticks_df = get_latest_rows(
            union_all(
                [
                    df.where(is_tick & was_closed),
                    signals_df.select(*PRICE_COLUMNS, KNOWN_EMA),
                ]
            )
        )
        is_unexpired_news = ~is_tick & (
            ts >= shift(window_start(watermark, strategy.window), -strategy.news_age)
        )
        self.held.replace(
            df.where(~is_closed | is_unexpired_news).unionByName(last_ticks_df), load_id
        )

    def result(self) -> DataFrame:
        return self.signals.read().select(*column_names(WINDOW_SIGNALS))


class _EventSignals(LiveSignals):
    """Generates signals from a single stream of mixed JSON events, which ``transform`` parses and validates."""

    feeds = ("events",)

    def admit(self, batch_df: DataFrame) -> DataFrame:
        masked_columns = {
            name: F.when(F.col("kind") == kind, F.col(name))
            for kind, name in SIGNAL_INPUTS.items()
        }
        return super().admit(batch_df.withColumns(masked_columns))

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            super().store(batch_df, load_id)


class TopicSignals(_EventSignals):
    """Generates signals from the event topic. Ticks and news share a watermark, so windows close even without news."""

    def transform(self, messages_df: DataFrame) -> DataFrame:
        return super().transform(parse_topic_signal_inputs(messages_df))


class LivePipeline(_EventSignals):
    """Validates a stream of raw requests and computes signals, counters and statistics in a single query."""

    def __init__(
        self,
        listed_symbols_df: DataFrame,
        output: str,
        strategy: Strategy = DEFAULT_STRATEGY,
        delay: timedelta = ALLOWED_DELAY,
    ):
        super().__init__(listed_symbols_df.sparkSession, output, strategy, delay)
        self.listed = listed_symbols_df
        self.states = SignalStateStore(self.spark, output, order="ts")

    def transform(self, requests_df: DataFrame) -> DataFrame:
        return super().transform(validate_signal_inputs(requests_df, self.listed))

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        super().store(batch_df, load_id)
        self.states.apply(self.signals.read(load_id), load_id)

    def result(self, hours: int = 1) -> DataFrame:
        """Return each stock's lifetime counters and its statistics for the ``hours`` before the last arrival."""
        now = last_arrival(
            self.progress.read().withColumnRenamed("last_arrival", "received_at")
        )
        counters_df = self.states.table.read().select(
            "stock", "buy_count", "sell_count"
        )
        recent_signals_df = self.signals.read().where(
            date_partition_filter(shift(now, -hours * HOUR))
        )
        return with_recent_stats(counters_df, recent_signals_df, now, hours, order="ts")


def stream_signals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay ticks and news in arrival order and return the signal for each stock and window."""
    job = LiveSignals(spark, output or create_temp_folder(spark))
    return replay(job, *read_tables(spark, data_dir, "ticks", "news_scores"))


def stream_feed_to_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay raw requests through the end-to-end streaming pipeline and return each stock's counters and statistics."""
    requests_df, listed_symbols_df = read_tables(
        spark, data_dir, "feed_requests", "listed_symbols"
    )
    return replay(
        LivePipeline(listed_symbols_df, output or create_temp_folder(spark)),
        requests_df,
    )
