"""Streaming event ingestion and deduplication."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import has_multiple_values
from tickloom.functions.times import ALLOWED_DELAY
from tickloom.operators.quality import TICK_CONTENT_COLUMNS
from tickloom.plans.ingestion import Ingestion
from tickloom.schemas import KIND_FIELDS, TICK, build_schema_ddl
from tickloom.sources.archive import read_table, read_tables
from tickloom.sources.folders import create_temp_folder
from tickloom.sources.tables import AppendTable, partition_by_date
from tickloom.sources.topics import FolderTopic, KafkaTopic
from tickloom.streaming.job import StatefulJob, StreamJob, apply_watermark
from tickloom.streaming.replay import replay


class EventPublisher(StreamJob):
    """Validates a stream of requests and publishes each accepted event to the topic."""

    def __init__(
        self,
        listed_symbols: DataFrame,
        output: str,
        topic: FolderTopic | KafkaTopic | None = None,
    ):
        super().__init__(listed_symbols.sparkSession, output)
        self.ingestion = Ingestion(listed_symbols, output, topic)

    def store(self, batch_df: DataFrame, load_name: str) -> None:
        self.ingestion.apply(batch_df, load_name)

    def result(self) -> DataFrame:
        return self.ingestion.topic.read().select(
            "seq", F.col("message_key").alias("stock_symbol"), "kind", "message"
        )


class TickDeduplicator(StatefulJob):
    """Appends each distinct on-time tick once, on arrival, and evicts its state when any duplicate would be late.

    Uses an aggregation because ``dropDuplicates`` would shuffle a burst of duplicates to a single task.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output: str, delay: timedelta = ALLOWED_DELAY
    ):
        super().__init__(spark, output)
        self.delay = delay
        schema = (
            f"stock_symbol string, ts timestamp, {build_schema_ddl(*KIND_FIELDS[TICK])}"
        )
        self.table = AppendTable(
            spark, f"{output}/ticks", schema, partition_by_date("ts")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            apply_watermark(stream, self.delay)
            # In a streaming query this is the micro-batch timestamp, which is checkpointed and stable across retries.
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(*TICK_CONTENT_COLUMNS)
            .agg(has_multiple_values("batch_time").alias("seen_before"))
            .where(~F.col("seen_before"))
        )

    def result(self) -> DataFrame:
        return self.table.read().select(*TICK_CONTENT_COLUMNS)


def stream_publish_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay posted events through streaming ingestion and return the published messages."""
    requests, listed_symbols = read_tables(
        spark, data_dir, "feed_requests", "listed_symbols"
    )
    return replay(
        EventPublisher(listed_symbols, output or create_temp_folder(spark)), requests
    )


def stream_dedupe_ticks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay ticks through the deduplication job and return the distinct ticks."""
    return replay(
        TickDeduplicator(spark, output or create_temp_folder(spark)),
        read_table(spark, data_dir, "ticks"),
    )
