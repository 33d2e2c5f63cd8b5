"""The key-value cache, stored as a table with last-write-wins semantics."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.execution import cached, run_concurrently
from tickloom.operators import sketches
from tickloom.operators.events import drop_accepted_bodies, split_by_error
from tickloom.operators.records import validate_cache_writes, last_writes
from tickloom.schemas import REJECTS_SCHEMA
from tickloom.sources.archive import read_table
from tickloom.sources.folders import create_temp_folder
from tickloom.sources.loads import split_into_daily_loads
from tickloom.sources.tables import AppendTable, MergeTable, partition_by_hash


class CacheTable:
    """The cache table. Loads can be applied in any order, since ``seq`` determines the latest write.

    A load rewrites only the hash buckets that contain its keys. ``num_buckets`` must stay the same for the
    lifetime of the table.
    """

    def __init__(self, spark: SparkSession, output: str, num_buckets: int = 8):
        schema = "cache_key string, cache_value string, seq bigint"
        self.entries = MergeTable(
            spark,
            f"{output}/entries",
            schema,
            partition_by_hash("cache_key", num_buckets),
        )
        self.quarantine = AppendTable(spark, f"{output}/quarantine", REJECTS_SCHEMA)

    def apply(self, posts: DataFrame, load_id: str) -> None:
        """Upsert one load's valid cache writes and quarantine the invalid ones."""
        with cached(
            drop_accepted_bodies(validate_cache_writes(posts))
        ) as validation_results:
            valid_writes, invalid_writes = split_by_error(validation_results)
            run_concurrently(
                lambda: self.entries.accumulate(
                    last_writes(valid_writes), load_id, last_writes
                ),
                lambda: self.quarantine.append(invalid_writes, load_id),
            )


def cache_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the cache writes in daily loads and return the latest value for each key."""
    output = output or create_temp_folder(spark)
    cache = CacheTable(spark, output)
    for posts, day in split_into_daily_loads(
        read_table(spark, data_dir, "cache_writes"), output
    ):
        cache.apply(posts, day)
    return cache.entries.read()


def approx_hot_cache_keys(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Return the cache keys that account for at least ``share`` of all writes."""
    return sketches.find_hot_cache_keys(
        read_table(spark, data_dir, "cache_writes"), share
    )
