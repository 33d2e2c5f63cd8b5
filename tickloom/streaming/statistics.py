"""Streaming aggregation of signal counts and statistics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.execution import run_concurrently
from tickloom.functions.times import FIVE_MINUTES, HOUR, shift
from tickloom.operators.history import (
    STAT_COUNT_COLUMNS,
    combine_stats,
    sliding_stats,
    with_recent_stats,
)
from tickloom.operators.records import filter_invalid_signals, filter_valid_signals
from tickloom.plans.history import SignalStateStore
from tickloom.schemas import INVALID_SIGNALS, SIGNALS_SCHEMA
from tickloom.sources.archive import read_table
from tickloom.sources.folders import create_temp_folder
from tickloom.sources.tables import (
    AppendTable,
    WindowTable,
    partition_by_date,
    date_partition_filter,
)
from tickloom.streaming.job import StreamJob
from tickloom.streaming.replay import replay


class SignalAggregator(StreamJob):
    """Appends valid signals to a date-partitioned history table and maintains each stock's lifetime counters."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.history = AppendTable(
            spark, f"{output}/history", SIGNALS_SCHEMA, partition_by_date("ts")
        )
        self.quarantine = AppendTable(spark, f"{output}/quarantine", INVALID_SIGNALS)
        self.states = SignalStateStore(spark, output)

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        signals_df = filter_valid_signals(batch_df)
        run_concurrently(
            lambda: self.history.append(signals_df, load_id),
            lambda: self.quarantine.append(filter_invalid_signals(batch_df), load_id),
        )
        # Read back from the history table so the counters never include uncommitted signals.
        self.states.apply(self.history.read(load_id), load_id)

    def result(self) -> DataFrame:
        history_length = F.col("signal_count").alias("history_length")
        return self.states.table.read().select(
            "stock", "buy_count", "sell_count", history_length
        )

    def stats(self, now: Column | None = None, hours: int = 1) -> DataFrame:
        """Return each stock's statistics for the ``hours`` before ``now``, using date partition pruning."""
        now = F.current_timestamp() if now is None else now
        recent_signals_df = self.history.read().where(
            date_partition_filter(shift(now, -hours * HOUR))
        )
        return with_recent_stats(
            self.states.table.read().select("stock"), recent_signals_df, now, hours
        )


class SlidingSignalStats(StreamJob):
    """Incrementally updates signal statistics per stock and sliding window.

    Signals may arrive arbitrarily late, so Spark could never evict a window from its state store. The output table
    serves as the state instead: each batch reads and writes only the windows that its signals fall into.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        length: timedelta = HOUR,
        step: timedelta = FIVE_MINUTES,
    ):
        if length % step:
            raise ValueError("the window length must be a multiple of the step")
        super().__init__(spark, output)
        self.length = length
        self.step = step
        schema = (
            "stock string, window_start timestamp, total_signals bigint, buy_signals bigint, "
            "sell_signals bigint, latest_reason string, latest_seq bigint"
        )
        self.windows = WindowTable(
            spark, f"{output}/windows", schema, ["stock", "window_start"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_signals(stream_df)

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        updates_df = sliding_stats(batch_df, self.length, self.step)
        self.windows.accumulate(
            updates_df, load_id, lambda df: combine_stats(df, "stock", "window_start")
        )

    def result(self) -> DataFrame:
        window_end = shift("window_start", self.length).alias("window_end")
        return self.windows.read().select(
            "stock", "window_start", window_end, *STAT_COUNT_COLUMNS, "latest_reason"
        )


def stream_aggregate_signals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay posted signals through the aggregator and return each stock's counters."""
    job = SignalAggregator(spark, output or create_temp_folder(spark))
    return replay(job, read_table(spark, data_dir, "signal_posts"), order="seq")


def stream_sliding_signal_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay posted signals and return statistics over one-hour windows that slide every five minutes."""
    job = SlidingSignalStats(spark, output or create_temp_folder(spark))
    return replay(job, read_table(spark, data_dir, "signal_posts"), order="seq")
