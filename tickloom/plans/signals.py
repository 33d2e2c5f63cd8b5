"""Generate, validate and forward trading signals."""

import json
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.execution import cached, run_concurrently
from tickloom.functions.rules import EXACT_RULES, SignalRules
from tickloom.operators import records, signals
from tickloom.operators.events import (
    validate_signal_inputs,
    drop_accepted_bodies,
    split_by_error,
)
from tickloom.operators.frames import union_all
from tickloom.operators.history import latest_signals
from tickloom.operators.signals import DEFAULT_STRATEGY, Strategy
from tickloom.schemas import (
    ARRIVAL_SCHEMA,
    EVENT_FIELDS,
    EVENTS,
    INDICATORS,
    NEWS,
    POSTS_SCHEMA,
    REJECTS_SCHEMA,
    SIGNALS_SCHEMA,
    TICK,
    WINDOW_SIGNALS,
    WIRE_SIGNALS,
    build_schema_ddl,
)
from tickloom.sources.archive import read_table, read_tables
from tickloom.sources.delivery import DeliverySink, Sender
from tickloom.sources.folders import create_temp_folder
from tickloom.sources.loads import WHOLE_ARCHIVE, split_into_loads, require_unchanged
from tickloom.sources.tables import AppendTable, MergeTable, partition_by_date

_INVALID_RECORDS_SCHEMA = (
    f"{POSTS_SCHEMA}, missing_fields string, mistyped_fields string"
)


def _validate_records(posts: DataFrame) -> DataFrame:
    """Validate indicator records, keeping the raw body only for invalid ones."""
    return records.validate_indicator_records(posts).withColumn(
        "body", F.when(~F.col("valid"), F.col("body"))
    )


class SignalProcessor:
    """Generates a signal, including HOLD, for each valid indicator record.

    Every signal is logged and forwarded for notification. The latest signal per stock, by arrival order, is stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: SignalRules = EXACT_RULES,
        sender: Sender | None = None,
    ):
        schema = (
            "seq bigint, stock string, action string, reason string, timestamp double"
        )
        self.rules = rules
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", _INVALID_RECORDS_SCHEMA
        )
        self.log = AppendTable(spark, f"{output}/log", schema, file_format="json")
        self.notifications = DeliverySink(
            spark, f"{output}/notifications", WIRE_SIGNALS, sender
        )
        self.latest = MergeTable(spark, f"{output}/latest", schema)

    def apply(self, posts: DataFrame, load_id: str) -> None:
        """Generate signals for one load of posted records and quarantine the invalid records."""
        decisions = _validate_records(posts).withColumns(
            {**self.rules.decision(), "stock": F.col("stock_symbol")}
        )
        required_columns = sorted(
            {"valid", *self.log.columns, *self.quarantine.columns}
        )
        with cached(decisions.select(*required_columns)) as decisions:
            valid_signals = decisions.where("valid")
            run_concurrently(
                lambda: self.quarantine.append(
                    decisions.where(~F.col("valid")), load_id
                ),
                lambda: self.log.append(valid_signals, load_id),
                lambda: self.notifications.send(valid_signals, load_id),
                lambda: self.latest.accumulate(valid_signals, load_id, latest_signals),
            )


class SignalBackfill:
    """Backfills signals from raw requests in one batch, materializing each stage as a table.

    Each stage reads the previous stage's table, so the JSON is parsed once and an interrupted run resumes at the
    first incomplete stage.
    """

    def __init__(
        self,
        listed_symbols: DataFrame,
        output: str,
        strategy: Strategy = DEFAULT_STRATEGY,
    ):
        spark = listed_symbols.sparkSession
        self.listed = listed_symbols
        self.output = output
        self.strategy = strategy
        self.quarantine = AppendTable(spark, f"{output}/quarantine", REJECTS_SCHEMA)
        self.events = AppendTable(spark, f"{output}/events", EVENTS)
        last_tick_schema = "seq bigint, ts timestamp, closing_price double"
        self.indicators = AppendTable(
            spark, f"{output}/indicators", f"{INDICATORS}, {last_tick_schema}"
        )
        self.signals = AppendTable(
            spark,
            f"{output}/signals",
            WINDOW_SIGNALS,
            partition_by_date("window_start"),
        )

    def run(self, requests: DataFrame) -> DataFrame:
        """Compute, store and return the signals for the full request history."""
        require_unchanged(self.output, requests)
        with cached(
            drop_accepted_bodies(
                validate_signal_inputs(requests, self.listed, EVENT_FIELDS)
            )
        ) as validated:
            accepted, rejected = split_by_error(validated)
            run_concurrently(
                lambda: self.events.append(accepted, WHOLE_ARCHIVE),
                lambda: self.quarantine.append(rejected, WHOLE_ARCHIVE),
            )
        ticks, news = (
            self.events.read().where(F.col("kind") == kind) for kind in (TICK, NEWS)
        )
        self.indicators.append(self.strategy.indicators(ticks), WHOLE_ARCHIVE)
        self.signals.append(
            self.strategy.signals(self.indicators.read(), news), WHOLE_ARCHIVE
        )
        return self.signals.read().select(*self.signals.columns)


def receiver_with_hourly_outage(message: str) -> None:
    """Simulate a receiver outage by failing signals received in the first five minutes of each hour."""
    if datetime.fromisoformat(json.loads(message)["received_at"]).minute < 5:
        raise ConnectionError("the receiver is down for its hourly maintenance")


def trading_signals(
    spark: SparkSession, data_dir: str, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """BUY, SELL or HOLD for each stock and window of the tick history, and why."""
    return signals.trading_signals(
        *read_tables(spark, data_dir, "ticks", "news_scores"), strategy
    )


def recursive_ema_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trading signals using the standard recursive EMA in the price-band rule."""
    return trading_signals(spark, data_dir, Strategy(recursive_ema=True))


def feed_to_signals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Run the end-to-end pipeline from raw feed requests to a stored signal table."""
    requests, listed_symbols = read_tables(
        spark, data_dir, "feed_requests", "listed_symbols"
    )
    return SignalBackfill(
        listed_symbols, output or create_temp_folder(spark), strategy
    ).run(requests)


def generate_signals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: SignalRules = EXACT_RULES,
) -> DataFrame:
    """Apply the rules to every valid posted indicator record and return the signal log."""
    output = output or create_temp_folder(spark)
    processor = SignalProcessor(spark, output, rules)
    for posts, load_id in split_into_loads(
        read_table(spark, data_dir, "indicator_posts"), output
    ):
        processor.apply(posts, load_id)
    return processor.log.read()


def check_indicator_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid indicator records to a typed table and quarantine the rest.

    Return each record's validation result with its missing and mistyped fields.
    """
    output = output or create_temp_folder(spark)
    valid_table = AppendTable(
        spark,
        f"{output}/records",
        f"{ARRIVAL_SCHEMA}, {build_schema_ddl(*records.RECORD_FIELDS)}",
    )
    quarantine = AppendTable(spark, f"{output}/quarantine", _INVALID_RECORDS_SCHEMA)
    for posts, load_id in split_into_loads(
        read_table(spark, data_dir, "indicator_posts"), output
    ):
        with cached(_validate_records(posts)) as validated:
            run_concurrently(
                partial(valid_table.append, validated.where("valid"), load_id),
                partial(quarantine.append, validated.where(~F.col("valid")), load_id),
            )
    stored_records = union_all([valid_table.read().select("seq"), quarantine.read()])
    is_valid = F.col("missing_fields").isNull().alias("valid")
    return stored_records.select(
        "seq", is_valid, "missing_fields", "mistyped_fields"
    ).fillna("")


def rejected_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posted signals rejected by notification and the aggregator, with their missing fields."""
    return records.filter_invalid_signals(read_table(spark, data_dir, "signal_posts"))


def forward_signals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sender: Sender = receiver_with_hourly_outage,
) -> DataFrame:
    """Attempt delivery of each valid signal once, dead-letter the failures and return each outcome."""
    output = output or create_temp_folder(spark)
    sink = DeliverySink(spark, f"{output}/forwarded", SIGNALS_SCHEMA, sender)
    for posts, load_id in split_into_loads(
        read_table(spark, data_dir, "signal_posts"), output
    ):
        sink.send(records.filter_valid_signals(posts), load_id)
    return sink.offered().select("seq", *records.SIGNAL_FIELDS, "outcome")


def build_indicator_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the input records for the signal rules: last tick, indicators, and latest order, news and valuation."""
    feeds = read_tables(
        spark, data_dir, "ticks", "book_orders", "news_scores", "fundamentals"
    )
    return signals.indicator_records(*feeds)


def ema_variant_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price-band rule's action per window under the one-step EMA and the standard recursive EMA."""
    return signals.compare_ema_variants(read_table(spark, data_dir, "ticks"))


def signal_rule_conflicts(
    spark: SparkSession, data_dir: str, rules: SignalRules = EXACT_RULES
) -> DataFrame:
    """Count conflicts between the sentiment, RSI and price-band rules, and report which action takes precedence."""
    return signals.count_rule_conflicts(
        read_table(spark, data_dir, "indicator_posts"), rules
    )
