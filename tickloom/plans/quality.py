"""Data quality reports for the feeds, and tick archive cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.execution import materialized, run_concurrently
from tickloom.operators import outliers, quality, sketches
from tickloom.operators.events import validate_events
from tickloom.operators.frames import union_all
from tickloom.schemas import FEED_TABLES, TABLES
from tickloom.sources.archive import read_distinct, read_table, read_tables
from tickloom.sources.folders import create_temp_folder
from tickloom.sources.loads import WHOLE_ARCHIVE, split_into_loads, require_unchanged
from tickloom.sources.tables import AppendTable, partition_by_date


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed validation checks per sender and hour."""
    return quality.build_reject_report(
        validate_events(
            *read_tables(spark, data_dir, "feed_requests", "listed_symbols")
        )
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in posted requests to detect new fields and type mismatches."""
    return quality.profile_schema_drift(read_table(spark, data_dir, "feed_requests"))


def clean_tick_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid ticks partitioned by date, quarantine invalid and duplicate ones, and return each tick's verdict."""
    output = output or create_temp_folder(spark)
    clean_table = AppendTable(
        spark, f"{output}/ticks", TABLES["ticks"], partition_by_date("ts")
    )
    quarantine_table = AppendTable(
        spark,
        f"{output}/quarantine",
        f"{TABLES['ticks']}, verdict string, original_seq bigint",
    )
    ticks, listed_symbols = read_tables(spark, data_dir, "ticks", "listed_symbols")
    require_unchanged(output, ticks)
    is_clean = F.col("verdict") == quality.CLEAN
    with materialized(
        quality.classify_ticks(ticks, listed_symbols)
    ) as classified_ticks:
        run_concurrently(
            lambda: clean_table.append(
                classified_ticks.where(is_clean), WHOLE_ARCHIVE, gathered=True
            ),
            lambda: quarantine_table.append(
                classified_ticks.where(~is_clean), WHOLE_ARCHIVE
            ),
        )
    stored_ticks = union_all(
        [
            clean_table.read().withColumn("verdict", F.lit(quality.CLEAN)),
            quarantine_table.read(),
        ]
    )
    return stored_ticks.select("seq", "verdict", "original_seq")


def clip_bad_prints(
    spark: SparkSession, data_dir: str, deviations: float = 4.0
) -> DataFrame:
    """Return ticks whose closing price is an outlier for their symbol and hour and would trigger false signals."""
    return outliers.clip_bad_prints(read_table(spark, data_dir, "ticks"), deviations)


def out_of_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order each symbol's ticks arrive, to help choose a watermark delay."""
    return quality.profile_out_of_order_ticks(read_table(spark, data_dir, "ticks"))


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of event-to-arrival latency for the typed feeds and for signals."""
    table_names = [*FEED_TABLES.values(), "signal_posts"]
    return quality.estimate_feed_latency(
        {name: read_distinct(spark, data_dir, name) for name in table_names}
    )


def approx_market_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist hourly sketches and estimate distinct traded symbols and price levels from the sketches alone."""
    output = output or create_temp_folder(spark)
    summary_table = AppendTable(
        spark, f"{output}/summaries", sketches.COVERAGE_SUMMARY_SCHEMA
    )
    for ticks, load_id in split_into_loads(
        read_table(spark, data_dir, "ticks"), output
    ):
        summary_table.append(sketches.summarize_coverage(ticks), load_id)
    return sketches.build_coverage_report(summary_table.read())
