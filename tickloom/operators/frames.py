"""Union and join helpers for DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000
NUM_SALTS = 64
# Up to HOT_GROUPS of the largest groups in a join, each with over HOT_ROWS rows, are broadcast-joined, not shuffled.
HOT_GROUPS, HOT_ROWS = 10_000, 100


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Count a narrow table and hint a broadcast join if it is small, or a sort-merge join otherwise.

    Spark's own size estimate ignores rows added by generators and is unavailable for database tables.
    """
    return (
        F.broadcast(lookup)
        if lookup.count() <= BROADCAST_ROWS
        else lookup.hint("merge")
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join rows that have a ``seq`` column to a narrow lookup table, handling skew in the join key.

    The table is counted, and broadcast if it is small. Otherwise, each key is salted across ``NUM_SALTS`` tasks.
    """
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), join_key, how)
    salted = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    ).hint("merge")
    return (
        rows.withColumn("_salt", F.pmod(F.hash("seq"), F.lit(NUM_SALTS)))
        .join(salted, [join_key, "_salt"], how)
        .drop("_salt")
    )


def join_skewed_groups(
    rows: DataFrame,
    groups: DataFrame,
    join_keys: Sequence[str],
    size_column: str,
    how: str = "left",
) -> DataFrame:
    """Join rows to ``groups``, which has one row per group with its row count in ``size_column``.

    The largest groups are broadcast-joined to avoid a shuffle; no other group exceeds ``1 / HOT_GROUPS`` of the rows.
    ``how`` is 'left', 'inner' or 'left_anti'.
    """
    join_keys = list(join_keys)
    hot_groups = F.broadcast(
        groups.where(F.col(size_column) > HOT_ROWS)
        .orderBy(F.desc(size_column), *join_keys)
        .limit(HOT_GROUPS)
    )
    non_skewed = rows.join(hot_groups, join_keys, "left_anti").join(
        groups, join_keys, how
    )
    return (
        non_skewed
        if how == "left_anti"
        else non_skewed.unionByName(rows.join(hot_groups, join_keys))
    )
