"""Shared helpers for the near-duplicate operators: tiled self-joins within groups, and clustering of the matches.

Matching pairs (links) are never materialized. Each task emits a link count per member, plus one edge per member that
preserves the connected components.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tickloom.execution import materialize
from tickloom.llm.arrays import merge_labels, rebatch_by_group
from tickloom.operators.components import connected_components
from tickloom.operators.frames import join_skewed_groups

TILE_KEYS = ["group", "low", "high"]
_LINKS_SCHEMA = "id long, digest binary, root long, links long"

# Parallel arrays holding the left and right row indices of each pair.
Pairs = tuple[np.ndarray, np.ndarray]


def assign_parts(members: DataFrame, load: Column) -> DataFrame:
    """Hash-partition the members of each ``group`` by ``id`` into parts whose ``load`` sums to about 1.

    Members marked ``core`` are known to be linked to each other, so they go in the last parts and are only compared
    with non-core members. Adds each member's ``part`` and ``partners``, the number of parts (from 0) to compare it with.
    """
    is_core = F.col("core")
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("members"),
        F.ceil(F.sum(F.when(is_core, 0).otherwise(load))).alias("rim_parts"),
        F.ceil(F.sum(F.when(is_core, load).otherwise(0))).alias("core_parts"),
    )
    non_core_parts = F.col("rim_parts")
    core_parts = F.col("core_parts")
    id_hash = F.xxhash64("id")
    return join_skewed_groups(
        members, materialize(group_sizes), ["group"], "members"
    ).select(
        *members.columns,
        F.when(is_core, non_core_parts + F.pmod(id_hash, core_parts))
        .otherwise(F.pmod(id_hash, non_core_parts))
        .alias("part"),
        F.when(is_core, non_core_parts)
        .otherwise(non_core_parts + core_parts)
        .alias("partners"),
    )


def expand_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to one tile (``low``, ``high``) for every part it must be compared with.

    A tile holds one or two parts, which bounds the task size regardless of the group size. Two members are
    compared in the tile keyed by their two parts.
    """
    return (
        members.where(F.col("partners") > 0)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .drop("other", "partners")
    )


def empty_links(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the links schema."""
    return spark.range(0).select(
        F.inline(F.lit(None).cast(ArrayType(DataType.fromDDL(_LINKS_SCHEMA))))
    )


def compute_tile_links(
    tiles: DataFrame, find_pairs: Callable[[pa.RecordBatch], Iterable[Pairs]]
) -> DataFrame:
    """Materialize the link counts and roots of every tile. ``find_pairs`` yields a tile's matching pairs in chunks."""

    def summarize_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        copies = tile["copies"].to_numpy()
        parts = tile["part"].to_numpy()
        labels = np.arange(len(tile))
        link_counts = np.zeros(len(tile), np.int64)
        for left, right in find_pairs(tile):
            belongs_to_tile = (tile["low"][0] == tile["high"][0]) | (
                parts[left] != parts[right]
            )
            left = left[belongs_to_tile]
            right = right[belongs_to_tile]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            labels = merge_labels(labels, left, right)
        columns = {
            "id": tile["id"],
            "digest": tile["digest"],
            "root": tile["id"].take(labels),
            "links": link_counts,
        }
        return pa.record_batch(columns).filter(link_counts > 0)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, TILE_KEYS):
            yield pa.concat_batches(
                [summarize_tile(batch[start:end]) for start, end in pairwise(bounds)]
            )

    return materialize(
        tiles.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "id")
        .mapInArrow(summarize_partition, _LINKS_SCHEMA)
    )


def deduplicate_by_digest(df: DataFrame) -> DataFrame:
    """Keep the row with the smallest ``id`` per ``digest`` and count its ``copies``. Drop rows where either is null."""
    other_columns = [name for name in df.columns if name not in ("id", "digest")]
    return (
        df.dropna(subset=["id", "digest"])
        .groupBy("digest")
        .agg(
            F.min(F.struct("id", *other_columns)).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("digest", "copies", "first.*")
    )


def assign_duplicate_classes(
    df: DataFrame, deduplicated: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``class_id`` (the smallest id in the connected component) and a ``kept`` flag to each row.

    ``deduplicated`` is the result of ``deduplicate_by_digest`` on the rows, and ``links`` its materialized tile links.
    """
    roots = connected_components(links.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    exact_links = deduplicated.where(F.col("copies") > 1).select(
        "id", "digest", (F.col("copies") - 1).alias("links"), "copies"
    )
    classes = (
        links.unionByName(exact_links, allowMissingColumns=True)
        .groupBy("id", "digest")
        .agg(F.sum("links").alias("n_links"), F.max("copies").alias("copies"))
        .join(roots, "id", "left")
        .select(
            "digest", "n_links", "copies", F.coalesce("root", "id").alias("class_id")
        )
    )
    class_id = F.coalesce("class_id", "id")
    df = df.withColumn("digest", F.when(F.col("id").isNotNull(), F.col("digest")))
    joined = join_skewed_groups(
        df.where(F.col("digest").isNotNull()),
        materialize(classes),
        ["digest"],
        "copies",
    )
    return (
        joined.unionByName(df.where(F.col("digest").isNull()), allowMissingColumns=True)
        .withColumns({"class_id": class_id, "kept": class_id.eqNullSafe(F.col("id"))})
        .fillna({"n_links": 0})
        .drop("copies", "digest")
    )
