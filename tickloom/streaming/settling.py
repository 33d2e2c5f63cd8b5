"""Event-time buffering for order-dependent processing of out-of-order streams.

Spark does not support ``lag`` on streams, and state keyed by symbol would route all of a hot symbol's ticks through
one task. These jobs instead buffer rows in a small table until the watermark passes them, meaning no earlier row
can still arrive on time. The rows then go through the same sliced operators as in batch mode.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.execution import cached, run_concurrently
from tickloom.functions.json_values import encode
from tickloom.functions.times import (
    ALLOWED_DELAY,
    timestamp_literal,
    micros,
    too_early,
    too_late,
)
from tickloom.operators.events import split_by_error
from tickloom.operators.frames import union_all
from tickloom.schemas import REJECTS_SCHEMA
from tickloom.sources.landing import is_heartbeat
from tickloom.sources.tables import AppendTable, MergeTable
from tickloom.streaming.job import StreamJob

# Quarantine reasons for dropped rows.
NO_EVENT_TIME = "Dropped: no event time"
TOO_LATE = "Dropped: too late"
TOO_EARLY = "Dropped: too early"
OUT_OF_ORDER = "Dropped: its time had already settled"

# 1900-01-01 in epoch microseconds, used as the clock of a feed that has not sent any rows yet.
_INITIAL_WATERMARK = -2_208_988_800_000_000


class EventTimeBufferedJob(StreamJob):
    """Buffers rows until the watermark passes their event time. Each feed should arrive in ``received_at`` order.

    ``progress`` has one row per feed with its ``clock`` (latest ``received_at``), its ``last_arrival`` (excluding
    heartbeats), and counts of rows dropped as ``too_late`` and ``too_early``. The watermark is the minimum clock
    minus ``delay``. If ``idle_after`` is set, a feed that has sent nothing or lags the fastest feed by more than
    that duration no longer stalls the watermark. Rows that fail the event-time checks are written to
    ``quarantine`` with the reason.
    """

    waits_for_time = True
    # Input stream names, in the order the streams are passed to ``start``.
    feeds: tuple[str, ...]
    held_schema: str

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        delay: timedelta = ALLOWED_DELAY,
        idle_after: timedelta | None = None,
    ):
        super().__init__(spark, output)
        self.delay = delay
        self.idle_after = idle_after
        self.held = MergeTable(spark, f"{output}/held", self.held_schema)
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", f"feed string, {REJECTS_SCHEMA}"
        )
        progress_schema = "feed string, clock timestamp, last_arrival timestamp, too_late bigint, too_early bigint"
        self.progress = MergeTable(spark, f"{output}/progress", progress_schema)

    @abstractmethod
    def admit(self, batch_df: DataFrame) -> DataFrame:
        """Filter a batch's on-time rows to those the job needs. Only the columns in ``held_schema`` are retained."""

    @abstractmethod
    def release(
        self, df: DataFrame, previous_watermark: Column, watermark: Column, load_id: str
    ) -> None:
        """Write the finalized results, then overwrite the ``held`` buffer with the rows that later batches need.

        ``df`` contains both buffered and newly accepted rows. Event times before ``previous_watermark`` were final
        before this batch, and those before ``watermark`` are final now.
        """

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Union the streams, tagged by feed. Validated streams must include ``error`` and the ``body`` to quarantine."""
        named_streams = zip(self.feeds, streams, strict=True)
        return union_all(
            [
                stream_df.withColumn("feed", F.lit(name))
                for name, stream_df in named_streams
            ]
        )

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        if self.progress.has(load_id):
            return
        previous_progress_df = self.progress.read()
        previous_watermark = self._settled(previous_progress_df)
        # An on-time row can only be behind the watermark if its feed broke arrival order or was treated as idle.
        is_behind_watermark = F.col("ts") < previous_watermark
        accepted_df, rejected_df = split_by_error(
            self._with_errors(batch_df.where(~is_heartbeat()), is_behind_watermark)
        )
        with cached(
            self._advance(previous_progress_df, batch_df, is_behind_watermark).coalesce(
                1
            ),
            fill=False,
        ) as progress_df:

            def process_buffer() -> None:
                if not self.held.has(load_id):
                    buffered_df = union_all(
                        [self.held.read(), self.admit(accepted_df)]
                    ).select(*self.held.columns)
                    self.release(
                        buffered_df,
                        previous_watermark,
                        self._settled(progress_df),
                        load_id,
                    )

            run_concurrently(
                process_buffer, lambda: self.quarantine.append(rejected_df, load_id)
            )
            self.progress.replace(progress_df, load_id)

    def _with_errors(self, df: DataFrame, is_behind_watermark: Column) -> DataFrame:
        event_time_error = (
            F.when(F.col("ts").isNull(), NO_EVENT_TIME)
            .when(too_late(self.delay), TOO_LATE)
            .when(too_early(self.delay), TOO_EARLY)
            .when(is_behind_watermark, OUT_OF_ORDER)
        )
        if "error" in df.columns:
            return df.withColumn("error", F.coalesce("error", event_time_error))
        return df.withColumns({"error": event_time_error, "body": encode(*df.columns)})

    def _advance(
        self,
        previous_progress_df: DataFrame,
        batch_df: DataFrame,
        is_behind_watermark: Column,
    ) -> DataFrame:
        is_data_row = ~is_heartbeat()
        updates_df = batch_df.select(
            "feed",
            F.col("received_at").alias("clock"),
            F.when(is_data_row, F.col("received_at")).alias("last_arrival"),
            F.when(is_data_row & (too_late(self.delay) | is_behind_watermark), 1)
            .otherwise(0)
            .alias("too_late"),
            F.when(too_early(self.delay), 1).otherwise(0).alias("too_early"),
        )
        time_aggs = [F.max(name).alias(name) for name in ("clock", "last_arrival")]
        count_aggs = [F.sum(name).alias(name) for name in ("too_late", "too_early")]
        return (
            previous_progress_df.unionByName(updates_df)
            .groupBy("feed")
            .agg(*time_aggs, *count_aggs)
        )

    def _settled(self, progress_df: DataFrame) -> Column:
        feed_clocks = [
            clock
            for (clock,) in progress_df.select(F.unix_micros("clock"))
            .dropna()
            .collect()
        ]
        candidate_clocks = [
            (
                min(feed_clocks)
                if len(feed_clocks) == len(self.feeds)
                else _INITIAL_WATERMARK
            )
        ]
        if feed_clocks and self.idle_after is not None:
            candidate_clocks.append(max(feed_clocks) - micros(self.idle_after))
        return timestamp_literal(max(candidate_clocks) - micros(self.delay))
