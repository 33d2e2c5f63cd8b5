"""Link documents with similar word shingle sets using a chosen-path similarity join.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set is embedded as a fixed
number of MinHash tokens. A run starts with all sets in one bucket and splits it recursively: each bucket samples
tokens, and sets that share a sampled token form a child bucket. Small buckets are brute-forced on sketches.
Runs are repeated until a pair at the threshold is found with the target probability; all runs share one shuffle.

Sketches are only used to build candidate groups. Within each group, every link is then verified against the actual
shingles.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.execution import materialize
from tickloom.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    to_matrix,
    merge_labels,
    splitmix64,
    parent_indices,
    concat_ranges,
    split_text_batches,
    rebatch_by_group,
)
from tickloom.llm.frames import (
    join_documents,
    use_small_arrow_batches,
    text_fingerprint,
    sanitized_text,
)
from tickloom.llm.linking import (
    TILE_KEYS,
    Pairs,
    assign_parts,
    deduplicate_by_digest,
    compute_tile_links,
    expand_to_tiles,
    assign_duplicate_classes,
)
from tickloom.llm.words import Words, hash_ngrams
from tickloom.operators.components import connected_components
from tickloom.operators.frames import broadcast_if_small, join_skewed_groups

TOKENS, SKETCH_BITS = 128, 256
# Tree levels per split round, and the maximum number of rounds. Buckets that remain oversized are tiled.
LEVELS, SPLITS = 3, 2

_SKETCH = [f"sketch_{word}" for word in range(SKETCH_BITS // 64)]
_SKETCH_SCHEMA = ", ".join(f"{name} long" for name in _SKETCH)
_MULTIPLIERS = (splitmix64(np.arange(1, SKETCH_BITS + 1)) >> 32).astype(np.uint32) | 1
_MATRIX_CELLS = 1 << 22


def _binomial_pmf(trials: int, p: float) -> np.ndarray:
    return np.array(
        [
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(trials + 1)
        ]
    )


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity threshold, target recall and task sizing for the Jaccard join.

    Text is lowercased and split on whitespace. ``recall`` is a lower bound on the probability of finding a link; it is
    only that low for a pair exactly at the threshold, in oversized buckets, with no third text similar to both.
    Buckets with more than ``bucket_size`` sets are split further. Each task verifies about ``part_texts`` texts against
    as many others, or fewer if they contain more than ``part_shingles`` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    bucket_size: int = 500
    part_texts: int = 400
    part_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the recall between 0 and 1"
            )

    def runs(self) -> int:
        """Return the number of runs needed for the target recall, reserving 1% of false negatives for the sketches."""
        shared_fraction, survival_prob = np.arange(TOKENS + 1) / TOKENS, 1.0
        num_children, extra_child_prob = divmod(1 / self.threshold, 1)
        for _ in range(LEVELS * SPLITS):
            miss_prob = 1 - shared_fraction * survival_prob
            survival_prob = 1 - miss_prob**num_children * (
                1 - extra_child_prob + extra_child_prob * miss_prob
            )
        pmf = _binomial_pmf(TOKENS, self.threshold)
        return next(
            num_runs
            for num_runs in count(1)
            if pmf @ (1 - survival_prob) ** num_runs <= 0.99 * (1 - self.recall)
        )

    def sketch_distance(self) -> int:
        """Return the maximum Hamming distance between the sketches of a candidate pair."""
        cdf = np.cumsum(_binomial_pmf(SKETCH_BITS, (1 - self.threshold) / 2))
        return int(np.searchsorted(cdf, 1 - 0.01 * (1 - self.recall)))

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit shingle hashes and the bounds of each text within them."""
        words = Words.of(pc.utf8_lower(texts))
        return hash_ngrams(words.hashes(), words.bounds, self.shingle_words)


def _compute_signatures(texts: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Compute each text's ``shingles`` count, their ``digest`` (null if there are none), MinHash ``tokens`` and sketch."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingles, bounds = config.shingles(batch["text"])
            non_empty, keys = (
                np.flatnonzero(np.diff(bounds)),
                (shingles >> 32).astype(np.uint32) | 1,
            )
            minhashes = np.zeros((len(batch), SKETCH_BITS), np.uint32)
            minhashes[non_empty] = np.transpose(
                [
                    np.minimum.reduceat(keys * multiplier, bounds[non_empty])
                    for multiplier in _MULTIPLIERS
                ]
            )
            minhashes = splitmix64(minhashes)
            sketches = np.packbits(minhashes >> 63 == 1, axis=1).view(np.int64)
            digests = [
                (
                    hashlib.sha256(shingles[start:end]).digest()[:16]
                    if end > start
                    else None
                )
                for start, end in pairwise(bounds)
            ]
            yield pa.record_batch(
                {
                    "id": batch["doc_id"],
                    "fingerprint": batch["fingerprint"],
                    "digest": pa.array(digests, pa.binary()),
                    "shingles": np.diff(bounds),
                    "tokens": to_binary_column(minhashes[:, :TOKENS].astype(np.uint16)),
                    **dict(zip(_SKETCH, sketches.T)),
                }
            )

    schema = f"id long, fingerprint long, digest binary, shingles long, tokens binary, {_SKETCH_SCHEMA}"
    return texts.select(
        "doc_id", text_fingerprint().alias("fingerprint"), sanitized_text()
    ).mapInArrow(compute_batch_signatures, schema)


def _split_buckets(members: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Split each set's ``buckets`` ``LEVELS`` levels deep, returning one row per set and resulting bucket.

    The bucket id determines which tokens are sampled, so each set can be routed independently. A bucket samples
    1 / threshold tokens on average, so a pair at the threshold is expected to share one child bucket.
    """

    def assign_child_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            tokens = to_matrix(batch["tokens"], np.uint16)
            row_indices = pc.list_parent_indices(batch["buckets"]).to_numpy()
            buckets = batch["buckets"].flatten().to_numpy().view(np.uint64)
            for _ in range(LEVELS):
                num_children = (
                    1 / config.threshold + splitmix64(~buckets) / 2.0**64
                ).astype(np.int64)
                samples = splitmix64(
                    np.repeat(splitmix64(buckets), num_children)
                    ^ concat_ranges(np.ones_like(num_children), num_children).view("u8")
                )
                row_indices = np.repeat(row_indices, num_children)
                buckets = splitmix64(
                    samples + tokens[row_indices, (samples % TOKENS).astype(np.int64)]
                )
            yield batch.select(["id", *_SKETCH]).take(row_indices).add_column(
                0, "bucket", pa.array(buckets.view(np.int64))
            )

    members = members.select("buckets", "id", "tokens", *_SKETCH)
    return members.mapInArrow(
        assign_child_buckets, f"bucket long, id long, {_SKETCH_SCHEMA}"
    )


def _compare_bucket_sketches(members: DataFrame, max_distance: int) -> DataFrame:
    """Return edges connecting members of each ``bucket`` whose sketches differ in at most ``max_distance`` bits."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, ["bucket"]):
            ids, sketches = batch["id"].to_numpy(), [
                batch[name].to_numpy().view(np.uint64) for name in _SKETCH
            ]
            labels = left = np.arange(len(batch))
            bucket_ends = bounds[1:][parent_indices(bounds)]
            for offset in range(1, np.diff(bounds).max()):
                left = left[left + offset < bucket_ends[left]]
                unconnected = left[labels[left] != labels[left + offset]]
                word_distances = [
                    np.bitwise_count(word[unconnected] ^ word[unconnected + offset])
                    for word in sketches
                ]
                matches = unconnected[
                    np.sum(word_distances, axis=0, dtype=np.int16) <= max_distance
                ]
                labels = merge_labels(labels, matches, matches + offset)
            yield pa.record_batch({"id": ids, "root": ids[labels]}).filter(
                ids != ids[labels]
            )

    return (
        members.repartition("bucket")
        .sortWithinPartitions("bucket", "id")
        .mapInArrow(build_edges, "id long, root long")
    )


def _find_candidate_edges(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return edges connecting sets that share a leaf bucket and have similar sketches."""
    max_distance = config.sketch_distance()
    pending_sets = sets.withColumn(
        "buckets", F.lit(list(range(config.runs()))).cast("array<long>")
    )
    leaf_members = None
    for _ in range(SPLITS):
        members = _split_buckets(pending_sets, config)
        oversized_buckets = materialize(
            members.groupBy("bucket").count().where(F.col("count") > config.bucket_size)
        )
        new_leaf_members = join_skewed_groups(
            members, oversized_buckets, ["bucket"], "count", "left_anti"
        )
        leaf_members = (
            new_leaf_members
            if leaf_members is None
            else leaf_members.union(new_leaf_members)
        )
        if oversized_buckets.isEmpty():
            return _compare_bucket_sketches(leaf_members, max_distance)
        members = materialize(
            join_skewed_groups(members, oversized_buckets, ["bucket"], "count", "inner")
        )
        pending_sets = (
            members.groupBy("id")
            .agg(F.collect_set("bucket").alias("buckets"))
            .join(sets, "id")
        )

    # Buckets that remain oversized are mostly near-duplicates. Connect members close to the pivot (smallest id) directly.
    pivots = members.groupBy("bucket").agg(
        F.min(F.struct("id", *_SKETCH)).alias("pivot"), F.count("*").alias("size")
    )
    pivot_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col("pivot")[name])) for name in _SKETCH
    )
    members = materialize(
        join_skewed_groups(members, pivots, ["bucket"], "size").withColumn(
            "core", pivot_distance <= max_distance
        )
    )
    parts = assign_parts(
        members.withColumnRenamed("bucket", "group"), F.lit(1 / config.bucket_size)
    )
    tiled = expand_to_tiles(parts).withColumn("bucket", F.xxhash64(*TILE_KEYS))
    edges = _compare_bucket_sketches(
        leaf_members.union(tiled.select(leaf_members.columns)), max_distance
    )
    return edges.union(members.where("core").select("id", "pivot.id"))


def _compute_shingles(
    batches: Iterable[pa.RecordBatch], config: JaccardJoinConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Compute shingle hashes and their bounds in chunks, since peak memory is many times the output size."""
    shingles, bounds = zip(
        *(config.shingles(batch["text"]) for batch in split_text_batches(batches))
    )
    return np.concatenate(shingles), lengths_to_bounds(
        np.concatenate(list(map(np.diff, bounds)))
    )


def _compute_jaccard_matrix(
    batches: Iterable[pa.RecordBatch], config: JaccardJoinConfig
) -> np.ndarray:
    """Compute pairwise Jaccard similarities using matrix products over shingles shared by at least two texts."""
    shingles, bounds = _compute_shingles(batches, config)
    num_sets = len(bounds) - 1
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    row_indices = parent_indices(bounds)[order]
    is_new = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    is_distinct = is_new | (np.diff(row_indices, prepend=-1) != 0)
    row_indices = row_indices[is_distinct]
    is_new = is_new[is_distinct]
    sizes = np.bincount(row_indices, minlength=num_sets)
    is_shared = ~(is_new & np.append(is_new[1:], True))
    row_indices = row_indices[is_shared]
    col_indices = np.cumsum(is_new[is_shared])
    intersections = np.zeros((num_sets, num_sets))
    block_width = max(1, _MATRIX_CELLS // num_sets)
    for start, end in pairwise(
        [
            *np.flatnonzero(np.diff(col_indices // block_width, prepend=-1)),
            len(col_indices),
        ]
    ):
        incidence = np.zeros(
            (num_sets, col_indices[end - 1] - col_indices[start] + 1), np.float32
        )
        incidence[
            row_indices[start:end], col_indices[start:end] - col_indices[start]
        ] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)


def _member_load(config: JaccardJoinConfig) -> Column:
    return F.least(
        F.lit(1.0),
        F.greatest(
            F.lit(1 / config.part_texts), F.col("shingles") / config.part_shingles
        ),
    )


def _find_core_members(parts: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return members whose Jaccard distance to their group's pivot is less than half the maximum link distance.

    By the triangle inequality they are all linked to each other, so they need no pairwise comparison.
    """

    def filter_near_pivot(table: pa.Table) -> pa.Table:
        table = table.sort_by([("is_pivot", "descending")])
        distances = 1 - _compute_jaccard_matrix(table.to_batches(), config)[0, 1:]
        return (
            table[1:]
            .filter(distances < (1 - config.threshold) / 2 - 1e-9)
            .select(["group", "id", "digest", "copies"])
        )

    pivots = (
        parts.where(F.col("id") == F.col("group"))
        .groupBy("group", "partners")
        .agg(F.min("text").alias("text"))
        .select(
            "group",
            "text",
            F.explode(F.sequence(F.lit(0), F.col("partners") - 1)).alias("part"),
        )
    )
    parts_with_pivots = parts.withColumn("is_pivot", F.lit(False)).unionByName(
        pivots.withColumn("is_pivot", F.lit(True)), True
    )
    return parts_with_pivots.groupBy("group", "part").applyInArrow(
        filter_near_pivot, "group long, id long, digest binary, copies long"
    )


def _verify_links(members: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Find all links within each ``group`` of materialized texts using exact Jaccard similarity."""

    def compare_tile(tile: pa.RecordBatch) -> Iterator[Pairs]:
        yield np.nonzero(
            np.triu(_compute_jaccard_matrix([tile], config) >= config.threshold, 1)
        )

    parts = assign_parts(members.withColumn("core", F.lit(False)), _member_load(config))
    multipart_members = parts.where(F.col("partners") > 1)
    if multipart_members.isEmpty():
        return compute_tile_links(expand_to_tiles(parts), compare_tile)
    core_members = materialize(_find_core_members(multipart_members, config))
    core_flags = broadcast_if_small(
        core_members.select("digest", F.lit(True).alias("core"))
    )
    parts = assign_parts(
        members.join(core_flags, "digest", "left").fillna({"core": False}),
        _member_load(config),
    )
    totals = core_members.groupBy("group").agg(F.sum("copies").alias("total"))
    core_links = join_skewed_groups(core_members, totals, ["group"], "total").select(
        "id",
        "digest",
        F.col("group").alias("root"),
        (F.col("total") - F.col("copies")).alias("links"),
    )
    return compute_tile_links(expand_to_tiles(parts), compare_tile).union(
        materialize(core_links)
    )


def _build_candidate_groups(
    texts: DataFrame, sets: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Materialize the text of each set that has a candidate match, with its connected component as ``group``."""
    components = connected_components(_find_candidate_edges(sets, config))
    groups = components.union(components.select("root", "root").distinct()).toDF(
        "id", "group"
    )
    candidates = sets.join(groups, "id").select(
        "group", "id", "fingerprint", "digest", "copies", "shingles"
    )
    members = join_documents(
        texts, materialize(candidates).withColumn("doc_id", F.col("id"))
    )
    return materialize(
        members.select(
            "group", "id", "digest", "copies", "shingles", sanitized_text()
        ).distinct()
    )


def find_near_duplicates(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links``, ``kept`` and ``fingerprint`` for every row.

    Two rows are linked if the Jaccard similarity of their full shingle sets is at least the threshold. ``n_links``
    counts directly linked rows, including exact duplicates. ``class_id`` is the smallest id in the connected component,
    and that row is kept. A text shorter than the shingle size is treated as a single shingle.

    Rows with null or blank text, or a null id, are kept and never linked. Rows that share an id are each matched on
    their own text, so repeated rows count as duplicates. Empty input produces empty output; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    with use_small_arrow_batches(documents.sparkSession):
        signatures = materialize(_compute_signatures(texts, config))
        sets = materialize(deduplicate_by_digest(signatures))
        links = _verify_links(_build_candidate_groups(texts, sets, config), config)
    classes = assign_duplicate_classes(
        signatures.select("id", "fingerprint", "digest"), sets, links
    )
    return classes.select(
        F.col("id").alias("doc_id"), "class_id", "n_links", "kept", "fingerprint"
    )


def drop_near_duplicates(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each near-duplicate class, preserving all columns."""
    duplicates = (
        find_near_duplicates(documents, config)
        .where(~F.col("kept"))
        .select("doc_id", "fingerprint")
    )
    return join_documents(documents, materialize(duplicates), "left_anti")
