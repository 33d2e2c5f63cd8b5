"""Readers for the archive, a folder with one Parquet table (file or directory) per feed, named ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, timestamp_literal, window_start
from tickloom.schemas import FEED_TABLES, TABLES, TABLES_WITH_DUPLICATES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an archive table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named archive tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_distinct(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and drop exact duplicates. Resends (the same payload with a new ``seq``) are kept."""
    df = read_table(spark, data_dir, name)
    return df.distinct() if name in TABLES_WITH_DUPLICATES else df


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five typed feeds, keyed by event kind."""
    return {
        kind: read_table(spark, data_dir, name) for kind, name in FEED_TABLES.items()
    }


def last_arrival(df: DataFrame) -> Column:
    """Return the maximum ``received_at``, used as the archive's current time, as a literal for predicate pushdown."""
    return timestamp_literal(
        df.agg(F.unix_micros(F.max("received_at"))).first()[0] or 0
    )


def last_day_start(df: DataFrame) -> Column:
    """Return the start of the UTC day of the latest arrival. Models train on earlier data and score the rest."""
    return window_start(last_arrival(df), DAY)
