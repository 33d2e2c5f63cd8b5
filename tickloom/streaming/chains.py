"""Multi-stage pipelines that deliver each generated signal once to its subscribers and the aggregator."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.execution import cached, run_concurrently
from tickloom.functions.rules import EXACT_RULES, SignalRules
from tickloom.functions.times import ALLOWED_DELAY, shift, to_epoch_seconds
from tickloom.operators.frames import join_lookup, union_all
from tickloom.operators.history import build_signal_history
from tickloom.operators.records import (
    WIRE_SIGNAL_FIELDS,
    validate_wire_signals,
    parse_signal_time,
    serialize_signal,
)
from tickloom.operators.signals import DEFAULT_STRATEGY, Strategy
from tickloom.operators.subscribers import fan_out_to_sessions
from tickloom.plans.history import SignalStateStore
from tickloom.plans.signals import SignalProcessor
from tickloom.schemas import BAD_WIRE_SIGNALS, WIRE_SIGNALS
from tickloom.sources.archive import read_tables
from tickloom.sources.delivery import DELIVERED, FAILED, DeliverySink, Sender
from tickloom.sources.folders import create_temp_folder
from tickloom.sources.tables import AppendTable, partition_by_date
from tickloom.streaming.ingestion import EventPublisher
from tickloom.streaming.job import StreamJob
from tickloom.streaming.replay import replay
from tickloom.streaming.signals import TopicSignals

AGGREGATOR = "aggregator"
REJECTED = "rejected"
_COUNTERS = ["buy_count", "sell_count"]


class SignalDispatcher:
    """Validates JSON-encoded signals and delivers them to subscribers and the aggregator.

    A message contains the signal's four fields, its ``recipient`` (a session ID or the aggregator), and the post's
    ``seq`` and ``received_at``. Its unique key is recipient, stock and ``seq``. Invalid bodies go to ``refused``, and
    messages the sender does not accept are dead-lettered in ``outbox``; neither fails the job.
    Signals delivered to the aggregator are appended to ``history`` with the stock's running counts, inclusive of that
    signal. Each stock's signals must arrive in ``seq`` order.
    """

    def __init__(self, sessions: DataFrame, output: str, sender: Sender | None = None):
        spark = sessions.sparkSession
        self.sessions = sessions
        self.refused = AppendTable(spark, f"{output}/refused", BAD_WIRE_SIGNALS)
        self.outbox = DeliverySink(
            spark, f"{output}/outbox", f"recipient string, {WIRE_SIGNALS}", sender
        )
        history_schema = (
            f"{WIRE_SIGNALS}, ts timestamp, buy_count bigint, sell_count bigint"
        )
        self.history = AppendTable(
            spark, f"{output}/history", history_schema, partition_by_date("received_at")
        )
        self.states = SignalStateStore(spark, output)

    def apply(self, posts: DataFrame, load_name: str) -> None:
        """Validate, deliver and count one load of posted signals."""
        if self.states.table.has(load_name):
            return
        with cached(validate_wire_signals(posts), fill=False) as validated_df:
            signals = validated_df.where("valid").drop("body")
            message_dfs = [
                fan_out_to_sessions(signals, self.sessions).withColumn(
                    "recipient", F.col("session_id").cast("string")
                ),
                signals.withColumn("recipient", F.lit(AGGREGATOR)),
            ]
            run_concurrently(
                lambda: self.outbox.send(union_all(message_dfs), load_name),
                lambda: self.refused.append(
                    validated_df.where(~F.col("valid")), load_name
                ),
            )
        if not self.history.has(load_name):
            delivered_df = self.outbox.delivered(load_name).where(
                F.col("recipient") == AGGREGATOR
            )
            self.history.append(self._counted(delivered_df), load_name)
        self.states.apply(self.history.read(load_name), load_name)

    def received(self) -> DataFrame:
        """Return all delivered messages. Running counts are only populated for aggregator messages."""
        subscriber_df = (
            self.outbox.delivered()
            .where(F.col("recipient") != AGGREGATOR)
            .withColumn("ts", parse_signal_time())
        )
        return union_all(
            [
                subscriber_df,
                self.history.read().withColumn("recipient", F.lit(AGGREGATOR)),
            ]
        )

    def _counted(self, signals: DataFrame) -> DataFrame:
        previous_counts = self.states.table.read().select(
            "stock", F.struct(*_COUNTERS).alias("before")
        )
        load_history = build_signal_history(
            signals.withColumn("ts", parse_signal_time()),
            keep=["received_at", "timestamp"],
        )
        cumulative_counts = {
            name: F.col(name) + F.coalesce(F.col("before")[name], F.lit(0))
            for name in _COUNTERS
        }
        return join_lookup(load_history, previous_counts, "stock", "left").withColumns(
            cumulative_counts
        )


class DecideAndNotify(StreamJob):
    """Evaluates the signal rules on each incoming indicator record and dispatches the resulting signal."""

    def __init__(
        self,
        sessions: DataFrame,
        output: str,
        sender: Sender | None = None,
        rules: SignalRules = EXACT_RULES,
    ):
        super().__init__(sessions.sparkSession, output)
        self.desk = SignalProcessor(self.spark, f"{output}/signals", rules)
        self.dispatch = SignalDispatcher(sessions, f"{output}/dispatch", sender)

    def store(self, batch_df: DataFrame, load_name: str) -> None:
        self.desk.apply(batch_df, load_name)
        delivered_df = self.desk.notifications.delivered(load_name)
        self.dispatch.apply(
            delivered_df.select("seq", "received_at", serialize_signal().alias("body")),
            load_name,
        )

    def result(self) -> DataFrame:
        """Return the outcome of each posted record: delivered, failed or rejected."""
        deliveries_by_seq = self.dispatch.received().groupBy("seq")
        counts = deliveries_by_seq.agg(
            F.count_if(F.col("recipient") != AGGREGATOR).alias("subscriber_count"),
            *(F.max(name).alias(name) for name in _COUNTERS),
        )
        outcome = (
            F.when(F.col("buy_count").isNull(), FAILED)
            .otherwise(DELIVERED)
            .alias("outcome")
        )
        decisions_df = self.desk.log.read().join(counts, "seq", "left")
        rejected_df = self.desk.quarantine.read().select(
            "seq", F.lit(REJECTED).alias("outcome")
        )
        return union_all(
            [
                decisions_df.select(
                    "seq", outcome, *WIRE_SIGNAL_FIELDS, *counts.columns[1:]
                ),
                rejected_df,
            ]
        )


class SignalsToSubscribers(TopicSignals):
    """Generates signals from the topic and dispatches them, using the window end plus ``delay`` as the send time."""

    def __init__(
        self,
        sessions: DataFrame,
        output: str,
        sender: Sender | None = None,
        strategy: Strategy = DEFAULT_STRATEGY,
        delay: timedelta = ALLOWED_DELAY,
    ):
        super().__init__(sessions.sparkSession, output, strategy, delay)
        self.dispatch = SignalDispatcher(sessions, f"{output}/dispatch", sender)

    def store(self, batch_df: DataFrame, load_name: str) -> None:
        super().store(batch_df, load_name)
        signals = self.signals.read(load_name).withColumn(
            "timestamp", to_epoch_seconds("ts")
        )
        # Each stock has one signal per window, so the window start serves as both its ID and its sort key.
        envelope = F.unix_micros("window_start").alias("seq"), shift(
            "window_end", self.delay
        ).alias("received_at")
        self.dispatch.apply(
            signals.select(*envelope, serialize_signal().alias("body")), load_name
        )

    def result(self) -> DataFrame:
        """Return one row per delivered signal and recipient."""
        window_start = F.timestamp_micros("seq").alias("window_start")
        return self.dispatch.received().select(
            "recipient", "stock", window_start, "action", "reason", "ts", *_COUNTERS
        )


class FeedToSubscribers(EventPublisher):
    """Runs the end-to-end pipeline as two streaming queries: requests to topic, and topic to subscribers.

    Each query has its own checkpoint and can be stopped at any point. Options are passed to ``SignalsToSubscribers``.
    """

    waits_for_time = True

    def __init__(
        self,
        listed_symbols: DataFrame,
        sessions: DataFrame,
        output: str,
        **options: object,
    ):
        super().__init__(listed_symbols, f"{output}/ingestion")
        self.downstream = SignalsToSubscribers(sessions, f"{output}/signals", **options)

    def start_both(
        self, requests: DataFrame, **trigger: object
    ) -> list[StreamingQuery]:
        """Start or resume both queries."""
        return [
            self.start(requests, **trigger),
            self.downstream.start(self.ingestion.topic.stream(), **trigger),
        ]

    def catch_up(self, requests: DataFrame, **options: object) -> None:
        super().catch_up(requests, **options)
        self.downstream.catch_up(self.ingestion.topic.stream())

    def quarantined(self) -> DataFrame:
        """Return all events rejected by ingestion or dropped by the signal job, with the reason in ``error``."""
        return union_all(
            [
                self.ingestion.quarantine.read(),
                self.downstream.quarantine.read().drop("feed"),
            ]
        )

    def result(self) -> DataFrame:
        return self.downstream.result()


def stream_decide_and_notify(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: SignalRules = EXACT_RULES,
) -> DataFrame:
    """Replay indicator records through rule evaluation, notification and aggregation, and return their outcomes."""
    posts, sessions = read_tables(
        spark, data_dir, "indicator_posts", "subscriber_sessions"
    )
    return replay(
        DecideAndNotify(sessions, output or create_temp_folder(spark), rules=rules),
        posts,
        order="seq",
    )


def stream_feed_to_subscribers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay requests as JSON Lines through all stages and return the deliveries to subscribers and the aggregator."""
    requests, *lookups = read_tables(
        spark, data_dir, "feed_requests", "listed_symbols", "subscriber_sessions"
    )
    return replay(
        FeedToSubscribers(*lookups, output or create_temp_folder(spark)),
        requests,
        file_format="json",
    )
