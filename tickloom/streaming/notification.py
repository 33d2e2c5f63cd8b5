"""Streaming signal notifications: subscriber fan-out, latest-signal snapshots and change alerts."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.execution import cached, run_concurrently
from tickloom.operators.frames import union_all
from tickloom.operators.history import filter_action_changes, latest_signals
from tickloom.operators.records import (
    WIRE_SIGNAL_FIELDS,
    validate_wire_signals,
    filter_invalid_signals,
    parse_signal_time,
    filter_valid_signals,
)
from tickloom.operators.subscribers import fan_out_to_sessions
from tickloom.schemas import (
    BAD_WIRE_SIGNALS,
    INVALID_SIGNALS,
    SIGNALS_SCHEMA,
    WIRE_SIGNALS,
)
from tickloom.sources.archive import read_table, read_tables
from tickloom.sources.delivery import DeliverySink, Sender
from tickloom.sources.folders import create_temp_folder
from tickloom.sources.landing import LandingZone
from tickloom.sources.tables import AppendTable, MergeTable
from tickloom.streaming.job import StatefulJob, StreamJob
from tickloom.streaming.replay import replay

_LATEST_SIGNAL_SCHEMA = (
    "stock string, seq bigint, action string, reason string, ts timestamp"
)


class SignalIngestion(StreamJob):
    """Validates signals posted as JSON bodies, either from a stream or one batch at a time via ``store``.

    Valid signals are written to ``signals`` as typed rows; its ``read()`` or ``stream()`` can be passed directly
    to the notification and aggregator jobs. Invalid signals are quarantined with the fields that failed validation.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.signals = LandingZone(
            spark, f"{output}/signals", f"{WIRE_SIGNALS}, ts timestamp"
        )
        self.quarantine = AppendTable(spark, f"{output}/quarantine", BAD_WIRE_SIGNALS)

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        is_invalid = ~F.col("valid")
        with cached(
            validate_wire_signals(batch_df).withColumn(
                "body", F.when(is_invalid, F.col("body"))
            )
        ) as validated_df:
            run_concurrently(
                lambda: self.signals.put(
                    validated_df.where("valid").withColumn("ts", parse_signal_time()),
                    load_id,
                ),
                lambda: self.quarantine.append(validated_df.where(is_invalid), load_id),
            )

    def result(self) -> DataFrame:
        stored_df = union_all(
            [
                self.signals.read().withColumn("bad_fields", F.lit("")),
                self.quarantine.read(),
            ]
        )
        return stored_df.select(
            "seq",
            (F.col("bad_fields") == "").alias("valid"),
            "bad_fields",
            *WIRE_SIGNAL_FIELDS,
        )


class Notifier(StreamJob):
    """Sends each valid signal to the aggregator and to the subscribers connected at its arrival time.

    Signals the aggregator rejects are dead-lettered without failing the job. ``sessions_df`` is queried for every
    batch, so a database table reflects new connections immediately. For a file source, Spark only sees the files
    from its initial listing.
    """

    def __init__(
        self, sessions_df: DataFrame, output: str, aggregator: Sender | None = None
    ):
        super().__init__(sessions_df.sparkSession, output)
        self.sessions = sessions_df
        message_schema = "session_id bigint, seq bigint, stock string, action string, reason string, ts timestamp"
        self.outbox = AppendTable(
            self.spark, f"{output}/outbox", message_schema, file_format="json"
        )
        self.aggregator = DeliverySink(
            self.spark, f"{output}/aggregator", SIGNALS_SCHEMA, aggregator
        )
        self.quarantine = AppendTable(
            self.spark, f"{output}/quarantine", INVALID_SIGNALS
        )

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        signals_df = filter_valid_signals(batch_df)
        run_concurrently(
            lambda: self.outbox.append(
                fan_out_to_sessions(signals_df, self.sessions), load_id
            ),
            lambda: self.aggregator.send(signals_df, load_id),
            lambda: self.quarantine.append(filter_invalid_signals(batch_df), load_id),
        )

    def result(self) -> DataFrame:
        return self.outbox.read()


class SnapshotPublisher(StatefulJob):
    """Publishes the latest signal for every stock as one JSON snapshot, at most once per second.

    Only the ten most recent snapshots are retained.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = MergeTable(
            spark, f"{output}/snapshot", _LATEST_SIGNAL_SCHEMA, file_format="json"
        )
        self._next_due = 0.0

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return latest_signals(
            filter_valid_signals(stream_df).select(*self.table.columns)
        )

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        # The default trigger already enforces this rate limit, but catch-up runs batches back to back.
        time.sleep(max(0.0, self._next_due - time.monotonic()))
        self._next_due = time.monotonic() + 1.0
        self.table.replace(batch_df, load_id)


class ChangeAlerts(StreamJob):
    """Appends an alert for each signal that changes its stock's action. Signals must arrive in ``seq`` order."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        alert_schema = "seq bigint, stock string, previous_action string, action string, reason string, ts timestamp"
        self.alerts = AppendTable(spark, f"{output}/alerts", alert_schema)
        self.standing = MergeTable(spark, f"{output}/standing", _LATEST_SIGNAL_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_signals(stream_df).select(*self.standing.columns)

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        existing_df = self.standing.read().withColumn("is_new", F.lit(False))
        changes_df = filter_action_changes(
            existing_df.unionByName(batch_df.withColumn("is_new", F.lit(True)))
        )
        self.alerts.append(changes_df.where("is_new"), load_id)
        self.standing.accumulate(self.alerts.read(load_id), load_id, latest_signals)

    def result(self) -> DataFrame:
        return self.alerts.read()


def notify_subscribers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay posted signals through the notifier and return every message sent to a subscriber."""
    posts_df, sessions_df = read_tables(
        spark, data_dir, "signal_posts", "subscriber_sessions"
    )
    return replay(
        Notifier(sessions_df, output or create_temp_folder(spark)),
        posts_df,
        order="seq",
    )


def stream_signal_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay posted signals and return the final snapshot of each stock's latest signal."""
    job = SnapshotPublisher(spark, output or create_temp_folder(spark))
    return replay(job, read_table(spark, data_dir, "signal_posts"), order="seq")


def stream_signal_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay posted signals and return those that changed their stock's action."""
    job = ChangeAlerts(spark, output or create_temp_folder(spark))
    return replay(job, read_table(spark, data_dir, "signal_posts"), order="seq")
