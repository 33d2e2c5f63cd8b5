"""Plans for the market context feeds: news, macroeconomic indicators, orders and valuations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, utc_date, window_start
from tickloom.operators import context, orders, revisions
from tickloom.sources.archive import read_table, read_tables
from tickloom.sources.folders import create_temp_folder
from tickloom.sources.loads import split_into_daily_loads
from tickloom.sources.tables import MergeTable, WindowTable, partition_by_date


class ValuationHistory:
    """Type 2 slowly changing dimension (SCD) of stock valuations.

    A late reading can split a stored version or merge two, so readings are persisted alongside the versions. Each
    load scans only the readings for its own dates and each symbol's adjacent dates, and rewrites only the date
    partitions in which a version changes.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.readings = WindowTable(
            spark,
            f"{output}/readings",
            f"{revisions.READINGS_SCHEMA}, window_start timestamp",
        )
        self.calendar = MergeTable(
            spark, f"{output}/calendar", "stock_symbol string, dates array<date>"
        )
        self.versions = MergeTable(
            spark,
            f"{output}/versions",
            revisions.VERSIONS_SCHEMA,
            partition_by_date("valid_from"),
        )

    def apply(self, valuations: DataFrame, load_id: str) -> None:
        """Merge one load of valuations."""
        if self.versions.has(load_id):
            return
        readings = revisions.clean_valuation_readings(valuations)
        self.readings.append(
            readings.withColumn("window_start", window_start("ts", DAY)), load_id
        )
        if not self.readings.partitions(load_id):
            return
        new_readings = self.readings.read_load(load_id)
        symbol_dates = new_readings.select(
            "stock_symbol", utc_date("ts").alias("event_date")
        ).distinct()
        self.calendar.accumulate(
            symbol_dates.withColumn("dates", F.array("event_date")),
            load_id,
            lambda df: df.groupBy("stock_symbol").agg(
                revisions.merge_date_arrays(F.collect_list("dates")).alias("dates")
            ),
        )
        dates = revisions.collect_neighbouring_dates(
            symbol_dates.join(self.calendar.read(), "stock_symbol")
        )
        stored_readings = self.readings.read(dates).withColumn("is_new", F.lit(False))
        flagged_readings = revisions.detect_version_starts(
            stored_readings.unionByName(new_readings.withColumn("is_new", F.lit(True)))
        )
        changes = revisions.revise_versions(self.read(), flagged_readings, dates)
        self.versions.upsert(
            changes, load_id, ["stock_symbol", "valid_from"], F.col("withdrawn")
        )

    def read(self) -> DataFrame:
        """Return all valuation versions. Each stock's current version has a null ``valid_to``."""
        return self.versions.read()


def asof_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each tick to its symbol's latest news within the preceding five minutes."""
    return context.with_sentiment(*read_tables(spark, data_dir, "ticks", "news_scores"))


def asof_macro_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each tick to the latest macroeconomic reading within the preceding five minutes."""
    return context.with_macro_reading(
        *read_tables(spark, data_dir, "ticks", "macro_readings")
    )


def news_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5- and 30-minute forward returns after each news item."""
    return context.compute_news_price_reaction(
        *read_tables(spark, data_dir, "news_scores", "ticks")
    )


def fit_sentiment_impact(
    spark: SparkSession, data_dir: str, minutes: int = 15
) -> DataFrame:
    """Regress each stock's forward returns on news sentiment to show where the sentiment rule should take priority."""
    return context.estimate_sentiment_impact(
        *read_tables(spark, data_dir, "news_scores", "ticks"), minutes
    )


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the buy/sell order flow imbalance per symbol and 5-minute window."""
    return orders.compute_order_flow_imbalance(
        read_table(spark, data_dir, "book_orders")
    )


def order_price_levels(spark: SparkSession, data_dir: str, depth: int = 5) -> DataFrame:
    """Return the best bid and ask levels and their quantities per symbol and 5-minute window."""
    return orders.compute_order_price_levels(
        read_table(spark, data_dir, "book_orders"), depth
    )


def fundamentals_history_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the valuation history table incrementally from daily loads."""
    output = output or create_temp_folder(spark)
    history = ValuationHistory(spark, output)
    for valuations, load_date in split_into_daily_loads(
        read_table(spark, data_dir, "fundamentals"), output
    ):
        history.apply(valuations, load_date)
    return history.read()
