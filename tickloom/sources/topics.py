"""Folder-backed and Kafka implementations of the event topic. Both expose messages as UTF-8 JSON in ``payload``.

The Kafka functions require the ``spark-sql-kafka`` package on the classpath.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.schemas import ARRIVAL_SCHEMA
from tickloom.sources.landing import LandingZone, is_heartbeat

MESSAGES = f"{ARRIVAL_SCHEMA}, kind string, message_key string, payload binary"


class FolderTopic:
    """A folder-backed topic that writes each load exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = LandingZone(spark, path, MESSAGES)

    def publish(self, messages: DataFrame, load_name: str) -> None:
        """Publish rows with columns ``seq``, ``received_at``, ``kind``, ``message_key`` and ``message`` (JSON)."""
        self._folder.put(
            messages.withColumn("payload", F.col("message").cast("binary")), load_name
        )

    def read(self) -> DataFrame:
        """Read all messages, adding the decoded ``payload`` as ``message``."""
        return (
            self._folder.read()
            .where(~is_heartbeat())
            .withColumn("message", F.col("payload").cast("string"))
        )

    def stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""
        return self._folder.stream()


class KafkaTopic:
    """A Kafka topic with at-least-once publishing: rerunning a load resends its messages."""

    def __init__(self, spark: SparkSession, brokers: str, name: str):
        self.spark = spark
        self.brokers = {"kafka.bootstrap.servers": brokers}
        self.name = name

    def publish(self, messages: DataFrame, load_name: str) -> None:
        """Publish messages with the load name in a header, so consumers can detect duplicates."""
        writer = to_kafka_records(messages, load_name).write.format("kafka")
        writer.options(**self.brokers, topic=self.name).save()

    def stream(self, starting_offsets: str = "latest") -> DataFrame:
        """Read the topic as a stream. ``starting_offsets`` only applies to a query without a checkpoint."""
        reader = self.spark.readStream.format("kafka")
        return from_kafka_records(
            reader.load(
                **self.brokers, subscribe=self.name, startingOffsets=starting_offsets
            )
        )


def to_kafka_records(messages: DataFrame, load_name: str) -> DataFrame:
    """Convert messages to the Kafka sink schema. The key routes each symbol to one partition, preserving its order."""
    header = F.struct(
        F.lit("load").alias("key"), F.lit(load_name).cast("binary").alias("value")
    )
    return messages.select(
        F.col("message_key").cast("binary").alias("key"),
        F.col("message").cast("binary").alias("value"),
        F.array(header).alias("headers"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to topic messages. ``seq`` is unique and follows offset order within a partition."""
    return records.select(
        (F.shiftleft("offset", 16) + F.col("partition")).alias("seq"),
        F.col("timestamp").alias("received_at"),
        F.col("value").alias("payload"),
    )
