"""Event ingestion: validation, publishing, decoding and loading the typed feed tables."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.execution import cached, run_concurrently
from tickloom.operators import events
from tickloom.schemas import (
    ARRIVAL_SCHEMA,
    EVENT_FIELDS,
    FEED_TABLES,
    MACRO,
    REJECTS_SCHEMA,
    TABLES,
)
from tickloom.sources.archive import read_distinct, read_feeds, read_table, read_tables
from tickloom.sources.folders import create_temp_folder
from tickloom.sources.landing import is_heartbeat
from tickloom.sources.loads import (
    WHOLE_ARCHIVE,
    split_into_daily_loads,
    split_into_loads,
    require_unchanged,
)
from tickloom.sources.tables import AppendTable, partition_by_date
from tickloom.sources.topics import FolderTopic, KafkaTopic


class Ingestion:
    """Publishes accepted events to a topic, keyed by symbol, and quarantines rejected events with their error.

    Request bodies are published unchanged, including any extra keys, and accepted events are written to an audit log.
    Heartbeats are forwarded to the topic because its consumers also need to track the progress of time.
    """

    def __init__(
        self,
        listed_symbols: DataFrame,
        output: str,
        topic: FolderTopic | KafkaTopic | None = None,
        symbol_exempt_kinds: Collection[str] = (),
    ):
        spark = listed_symbols.sparkSession
        self.listed = listed_symbols
        self.symbol_exempt_kinds = symbol_exempt_kinds
        self.topic = topic or FolderTopic(spark, f"{output}/topic")
        self.quarantine = AppendTable(spark, f"{output}/quarantine", REJECTS_SCHEMA)
        self.audit_log = AppendTable(
            spark,
            f"{output}/audit",
            f"{ARRIVAL_SCHEMA}, sender string, kind string, body string",
        )

    def apply(self, requests: DataFrame, load_id: str) -> None:
        """Ingest one load of requests."""
        validated = events.validate_events(
            requests, self.listed, symbol_exempt_kinds=self.symbol_exempt_kinds
        )
        with cached(validated.drop("ts", "failed_check")) as validated:
            accepted, rejected = events.split_by_error(validated.where(~is_heartbeat()))
            publishable = validated.where(F.col("error").isNull() | is_heartbeat())
            messages = publishable.withColumnsRenamed(
                {"stock_symbol": "message_key", "body": "message"}
            )
            run_concurrently(
                lambda: self.topic.publish(messages, load_id),
                lambda: self.audit_log.append(accepted, load_id),
                lambda: self.quarantine.append(rejected, load_id),
            )

    def answers(self) -> DataFrame:
        """Return the response status and message for every request ingested so far."""
        accepted = self.audit_log.read().select(
            "seq",
            F.lit(200).alias("status"),
            "kind",
            F.lit(events.ACCEPTED).alias("message"),
        )
        rejected = self.quarantine.read().select(
            "seq", F.lit(400).alias("status"), F.col("error").alias("message")
        )
        return events.union_all([accepted, rejected])


class FeedTables:
    """One typed table per event kind, partitioned by event date so that late events land in the correct partition.

    Macroeconomic readings are accepted without a symbol. Values of the wrong type are loaded as null.
    """

    def __init__(self, listed_symbols: DataFrame, output: str):
        spark = listed_symbols.sparkSession
        self.listed = listed_symbols
        self.quarantine = AppendTable(spark, f"{output}/quarantine", REJECTS_SCHEMA)
        self.tables = {
            kind: AppendTable(
                spark, f"{output}/{name}", TABLES[name], partition_by_date("ts")
            )
            for kind, name in FEED_TABLES.items()
        }

    def apply(self, requests: DataFrame, load_id: str) -> None:
        """Validate one load of requests and route each event to its feed table or to quarantine."""
        validated = events.validate_events(
            requests, self.listed, EVENT_FIELDS, symbol_exempt_kinds=[MACRO]
        )
        with cached(
            events.drop_accepted_bodies(events.reject_unusable(validated))
        ) as validated:
            accepted, rejected = events.split_by_error(validated)
            write_tasks = [
                partial(table.append, accepted.where(F.col("kind") == kind), load_id)
                for kind, table in self.tables.items()
            ]
            run_concurrently(
                *write_tasks, lambda: self.quarantine.append(rejected, load_id)
            )

    def summary(self) -> DataFrame:
        """Return the stored event count and the first and last event time per kind and date."""
        feeds = [
            table.read().withColumn("kind", F.lit(kind))
            for kind, table in self.tables.items()
        ]
        return (
            events.union_all(feeds)
            .groupBy("kind", "event_date")
            .agg(
                F.count("*").alias("event_count"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )


def ingest_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate all posted events, publish the accepted ones and return the response for each request."""
    requests, listed_symbols = read_tables(
        spark, data_dir, "feed_requests", "listed_symbols"
    )
    output = output or create_temp_folder(spark)
    ingestion = Ingestion(listed_symbols, output)
    for load_df, load_id in split_into_loads(requests, output):
        ingestion.apply(load_df, load_id)
    return ingestion.answers()


def load_feed_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the posted events day by day into the five typed tables and return a summary per kind and date."""
    requests, listed_symbols = read_tables(
        spark, data_dir, "feed_requests", "listed_symbols"
    )
    output = output or create_temp_folder(spark)
    tables = FeedTables(listed_symbols, output)
    for load_df, load_date in split_into_daily_loads(requests, output):
        tables.apply(load_df, load_date)
    return tables.summary()


def parse_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse topic messages into wide typed rows. Malformed messages are null except for ``seq`` and ``parsed``."""
    return events.parse_messages(read_table(spark, data_dir, "topic_messages")).drop(
        "is_tick"
    )


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the five typed feeds into one wide table, tagging each row with its ``kind``."""
    return events.merge_feeds(read_feeds(spark, data_dir))


def replay_feeds_to_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the typed feeds in the JSON wire format so that history can be replayed through the streaming jobs."""
    output = output or create_temp_folder(spark)
    require_unchanged(output, *read_feeds(spark, data_dir).values())
    topic = FolderTopic(spark, f"{output}/topic")
    feeds = [
        events.encode_feed(kind, read_distinct(spark, data_dir, name))
        for kind, name in FEED_TABLES.items()
    ]
    topic.publish(events.union_all(feeds), WHOLE_ARCHIVE)
    return topic.read().select("kind", "seq", "message_key", "message")
