"""Base classes and helpers for streaming jobs: output folders, checkpointing and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import ALLOWED_DELAY, format_interval, on_time
from tickloom.session import overridden
from tickloom.sources.folders import find, make_folder
from tickloom.sources.landing import is_heartbeat
from tickloom.sources.tables import AppendTable, MergeTable


class StreamJob(ABC):
    """A streaming query that writes each micro-batch to its tables as one load.

    On restart, Spark retries the unfinished batch with the same batch ID, and tables that already committed that
    load skip it. The checkpoint and output folder are therefore coupled, and the job fails if only the checkpoint
    has been replaced.
    """

    output_mode = "append"
    # Whether the job buffers rows until later rows or heartbeats show that they are final.
    waits_for_time = False
    # Spark SQL config overrides for this query only.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Jobs with multiple inputs take one argument per stream."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, load_name: str) -> None:
        """Write one micro-batch of ``transform`` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self,
        *streams: DataFrame,
        checkpoint: str | None = None,
        state_partitions: int | None = None,
        **trigger: object,
    ) -> StreamingQuery:
        """Start or resume the job. ``trigger`` arguments are passed to ``DataStreamWriter.trigger``.

        ``state_partitions`` only applies to jobs that use Spark's state store, and only on the first run; after that
        it is fixed by the checkpoint. It defaults to the session's number of shuffle partitions.
        """
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch_df, batch_id: self._on_batch(
                    batch_df, self._load_name(batch_id)
                )
            )
            .trigger(**(trigger or {"processingTime": "1 second"}))
        )
        settings = dict(self.settings)
        if state_partitions and isinstance(self, StatefulJob):
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        # A query snapshots the session config when it starts.
        with overridden(self.spark, settings):
            return writer.start(
                checkpointLocation=checkpoint or f"{self.output}/checkpoint"
            )

    def catch_up(self, *streams: DataFrame, **options: object) -> None:
        """Process all available data, then stop. Accepts the same options as ``start``."""
        self.start(*streams, **options, availableNow=True).awaitTermination()

    def _load_name(self, batch_id: int) -> str:
        # A new checkpoint restarts batch IDs at 0, so new batches would be skipped as already committed.
        query_marker = f"_query-{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        existing_markers = find(self.spark, self.output, "_query-*")
        if not existing_markers:
            make_folder(self.spark, f"{self.output}/{query_marker}")
        elif not existing_markers[0].endswith(query_marker):
            raise RuntimeError(f"{self.output} was written under another checkpoint")
        return f"batch-{batch_id}"

    def _on_batch(self, batch_df: DataFrame, load_name: str) -> None:
        self.store(batch_df, load_name)


class StatefulJob(StreamJob):
    """A job that uses Spark's state store and writes to a single ``table``, appending by default."""

    table: AppendTable | MergeTable

    def store(self, batch_df: DataFrame, load_name: str) -> None:
        self.table.append(batch_df, load_name)

    def result(self) -> DataFrame:
        return self.table.read()

    def _on_batch(self, batch_df: DataFrame, load_name: str) -> None:
        if self.table.has(load_name):
            # The batch must still be evaluated to update the state store, even though its output is already committed.
            batch_df.count()
        else:
            self.store(batch_df, load_name)


class ClosedWindowJob(StatefulJob):
    """A watermarked aggregation whose windows are appended as they close."""

    waits_for_time = True
    schema: str

    def __init__(
        self, spark: SparkSession, output: str, delay: timedelta = ALLOWED_DELAY
    ):
        super().__init__(spark, output)
        self.delay = delay
        self.table = AppendTable(spark, f"{output}/windows", self.schema)


def apply_watermark(
    stream: DataFrame, delay: timedelta, condition: Column | None = None
) -> DataFrame:
    """Filter to on-time rows matching ``condition`` and set a watermark on ``ts`` that never drops them.

    Each row is thus accepted or dropped independently of micro-batch boundaries. A row timestamped ``delay`` in the
    future may be followed by one that is ``delay`` late, so the watermark delay is just over ``2 * delay``.
    Heartbeats advance the watermark and are then dropped.
    """
    predicate = (
        on_time(delay)
        if condition is None
        else on_time(delay) & (condition | is_heartbeat())
    )
    watermark_delay = format_interval(2 * delay + timedelta(seconds=1))
    # The last filter references ts only to prevent the optimizer from pushing it down below the watermark.
    return (
        stream.where(predicate)
        .withWatermark("ts", watermark_delay)
        .where(~is_heartbeat() | F.col("ts").isNull())
    )


def without_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows. On a watermarked stream, each distinct row is emitted once the watermark passes it.

    A streaming ``dropDuplicates`` would shuffle all duplicates of a row to one task. An aggregation combines them
    map-side first.
    """
    return rows.groupBy(*rows.columns).count().drop("count")
