"""Tiered tick retention: keep recent ticks raw and downsample older ticks to 5-minute summaries."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import last_by_event_time
from tickloom.functions.times import utc_date, window_start
from tickloom.operators.bars import bar_key, traded_volume
from tickloom.operators.feeds import filter_usable_ticks
from tickloom.operators.frames import union_all
from tickloom.schemas import TABLES
from tickloom.sources.archive import read_table
from tickloom.sources.folders import read_json_file, create_temp_folder, write_json_file
from tickloom.sources.loads import (
    split_into_daily_loads,
    split_into_loads,
    filter_by_received_date,
)
from tickloom.sources.tables import MergeTable, Partitioning

SINGLE, SUMMARY = "tick", "summary"

# A summary is stored as its last tick with the total volume and these columns, which are null for a raw tick.
_SUMMARY_COLUMNS = (
    "tick_count bigint, first_ts timestamp, first_seq bigint, "
    "first_close double, min_close double, max_close double, close_sum double"
)


def _storage_tier() -> Column:
    return F.when(F.col("tick_count").isNull(), SINGLE).otherwise(SUMMARY)


def _to_summary_rows(df: DataFrame) -> DataFrame:
    """Populate the summary columns of each raw tick, treating it as a one-tick summary."""
    defaults = {"tick_count": F.lit(1), "first_ts": "ts", "first_seq": "seq"}
    defaults |= dict.fromkeys(
        ["first_close", "min_close", "max_close", "close_sum"], "closing_price"
    )
    return df.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def _summarize(df: DataFrame) -> DataFrame:
    """Aggregate raw ticks and existing summaries into one summary per symbol and window."""
    first_tick_order = F.struct("first_ts", "first_seq")
    return (
        _to_summary_rows(df)
        .groupBy(*bar_key())
        .agg(
            *(
                last_by_event_time(name).alias(name)
                for name in ("seq", "ts", "closing_price")
            ),
            *(
                F.min_by(name, first_tick_order).alias(name)
                for name in ("first_ts", "first_seq", "first_close")
            ),
            *(F.sum(name).alias(name) for name in ("tick_count", "close_sum")),
            F.min("min_close").alias("min_close"),
            F.max("max_close").alias("max_close"),
            traded_volume(),
        )
    )


class TickStore:
    """Retains raw ticks from ``keep_days`` before the latest loaded day onward, and summarizes older ticks.

    Both tiers are partitions of one table, so a date moves between tiers atomically. A load rewrites only the
    partitions for its ticks' event dates and for dates that have aged out of the retention period.
    """

    def __init__(self, spark: SparkSession, output: str, keep_days: int = 7):
        self.spark = spark
        self.output = output
        self.keep_days = keep_days
        partitioning = Partitioning(
            "tier_and_date", "string", F.concat_ws("_", _storage_tier(), utc_date("ts"))
        )
        schema = f"{TABLES['ticks']}, {_SUMMARY_COLUMNS}"
        self.table = MergeTable(
            spark, f"{output}/ticks", schema, partitioning, grace_loads=0
        )

    def apply(self, ticks: DataFrame, day: date) -> None:
        """Load the ticks received on a UTC day. If the day was already loaded, only new ticks are added."""
        for df, load_id in split_into_loads(
            filter_by_received_date(filter_usable_ticks(ticks), day),
            self.output,
            day.isoformat(),
        ):
            self._merge(df, load_id)

    def apply_all(self, ticks: DataFrame) -> None:
        """Load all ticks in daily batches by received date, oldest first."""
        for df, load_id in split_into_daily_loads(
            filter_usable_ticks(ticks), self.output
        ):
            self._merge(df, load_id)

    def read(self) -> DataFrame:
        """Return one row per raw tick or summary."""
        return _to_summary_rows(
            self.table.read().withColumn("tier", _storage_tier())
        ).select(
            "tier",
            "stock_symbol",
            F.when(F.col("tier") == SINGLE, F.col("ts"))
            .otherwise(window_start("ts"))
            .alias("start_ts"),
            F.col("seq").alias("last_seq"),
            "tick_count",
            "first_close",
            F.col("closing_price").alias("last_close"),
            "min_close",
            "max_close",
            (F.col("close_sum") / F.col("tick_count")).alias("mean_close"),
            F.greatest("volume", F.lit(0)).alias("volume"),
        )

    def _horizon(self, load_id: str) -> date:
        """Advance and return the retention cutoff, the earliest date for which raw ticks are kept.

        The cutoff never moves backward, even when an earlier day is reloaded.
        """
        path = f"{self.output}/_newest_day"
        day = load_id.partition(".")[0]
        latest_day = max(day, read_json_file(self.spark, path) or day)
        write_json_file(self.spark, path, latest_day)
        return date.fromisoformat(latest_day) - timedelta(days=self.keep_days)

    def _merge(self, ticks: DataFrame, load_id: str) -> None:
        if self.table.has(load_id):
            return
        cutoff_date = self._horizon(load_id)
        partitions = (
            partition.split("_") for partition in self.table.stored_partitions()
        )
        dates = {
            day
            for tier, day in partitions
            if tier == SINGLE and day < cutoff_date.isoformat()
        }
        dates |= {
            day
            for (day,) in ticks.select(utc_date("ts").cast("string"))
            .distinct()
            .collect()
        }
        affected_partitions = [
            f"{tier}_{day}" for day in dates for tier in (SINGLE, SUMMARY)
        ]
        df = union_all([self.table.read(affected_partitions), ticks])
        is_old = utc_date("ts") < F.lit(cutoff_date)
        self.table.replace(
            union_all([df.where(~is_old), _summarize(df.where(is_old))]),
            load_id,
            affected_partitions,
        )


def tick_retention(
    spark: SparkSession, data_dir: str, output: str | None = None, keep_days: int = 7
) -> DataFrame:
    """Load the tick history in daily batches, retaining recent raw ticks and 5-minute summaries of older ones."""
    store = TickStore(spark, output or create_temp_folder(spark), keep_days)
    store.apply_all(read_table(spark, data_dir, "tick_history"))
    return store.read()
