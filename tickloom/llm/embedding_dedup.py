"""Link vectors with high cosine similarity using a sharded proximity graph.

1. Deduplicate identical vectors.
2. Assign each vector to the shards of its nearest centroids. Each centroid is a pair of sub-centroids, one for each
   half of the vector, so a small sample is enough to fit millions of them.
3. Build a robust-pruned graph per shard, then merge each vector's adjacency lists across its shards.
4. Search each shard's subgraph of the merged graph for each of its vectors. A vector also probes every shard that its
   edges point to or whose boundary is nearby, with no limit on their number, and is compared with all their members.
   Graph construction and search only need directions, so vectors are shuffled as int8-quantized codes.
5. Group the matches from all shards into connected components. Fetch their original vectors and verify every pair in
   a component in double precision, whether or not the two vectors shared a shard.
6. Audit recall by comparing a sample of vectors with all others by brute force. If recall is too low, overall or near
   the threshold, retry with a larger overlap, beam width and margin. Fall back to an all-pairs comparison if retries
   are exhausted, or if the sample has too few links near the threshold to estimate recall.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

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
    rebatch_by_group,
)
from tickloom.llm.frames import bounded_sample
from tickloom.llm.linking import (
    TILE_KEYS,
    Pairs,
    assign_parts,
    deduplicate_by_digest,
    compute_tile_links,
    empty_links,
    expand_to_tiles,
    assign_duplicate_classes,
)
from tickloom.llm.proximity_graph import (
    to_adjacency_rows,
    build_graph,
    proximity_scores,
    fit_kmeans,
    range_search,
)
from tickloom.operators.components import connected_components
from tickloom.operators.frames import broadcast_if_small, join_skewed_groups, union_all

MAX_ATTEMPTS = 4
# The search also traverses vectors whose cosine similarity is up to this much below the threshold.
_COSINE_SLACK = 0.05
# Links in this bottom fraction of the range [threshold, 1] are weak, and are the hardest to find.
_WEAK_LINK_MARGIN = 0.2
_BLOCK_ROWS = 256
# Approximate limits on the floats and rows per part when comparing unquantized vectors.
_PART_FLOATS, _PART_ROWS = 1 << 20, 4096

# Left row indices, right row indices and their cosine similarities.
_ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class GraphSearchConfig:
    """Similarity threshold, index parameters and recall audit settings.

    Each vector is assigned to ``overlap`` shards of about ``shard_size`` vectors; shards over twice that are split.
    It probes every shard whose boundary is within ``margin`` times the typical per-axis extent of the longest link.
    Centroids are fitted on at most ``sample_size`` vectors, but every vector is indexed and queried. The audit samples
    one in ``audit_every`` vectors, or more if needed to reach about ``audit_size``. Mean per-vector recall must be at
    least ``min_recall``, both for all links and for links near the threshold.
    """

    threshold: float = 0.9
    overlap: int = 4
    shard_size: int = 1200
    degree: int = 16
    beam: int = 24
    alpha: float = 1.2
    sample_size: int = 20_000
    audit_size: int = 2000
    min_recall: float = 0.95
    margin: float = 2.0
    audit_every: int = 20


def _normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )
    # Scale by a power of two to keep the squares from overflowing without losing precision.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _quantize(unit_vectors: np.ndarray) -> pa.Array:
    """Quantize unit vectors to int8. The resulting cosine error is far smaller than ``_COSINE_SLACK``."""
    return to_binary_column(
        np.rint(
            127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
        ).astype(np.int8)
    )


def _dequantize(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = to_matrix(codes, np.int8).astype(np.float32)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Return ``id``, ``embedding`` and a ``digest``, which is null for null, empty, zero or non-finite vectors."""

    def compute_digest(vector: np.ndarray | None) -> bytes | None:
        is_valid = vector is not None and np.isfinite(vector).all() and vector.any()
        return (
            hashlib.sha256(vector.astype(np.float64)).digest()[:16]
            if is_valid
            else None
        )

    def add_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = map(
                compute_digest, batch["embedding"].to_numpy(zero_copy_only=False)
            )
            yield batch.append_column("digest", pa.array(digests, pa.binary()))

    rows = embeddings.select(F.col("vec_id").cast("long").alias("id"), "embedding")
    return rows.mapInArrow(add_digests, f"{rows.schema.toDDL()}, digest binary")


def _node_id() -> Column:
    """Derive a node id from the digest, since input ids may repeat. Colliding vectors are verified in one group."""
    return F.xxhash64("digest")


def _find_nearest_shards(
    unit_vectors: np.ndarray, centroids: list[np.ndarray], config: GraphSearchConfig
) -> tuple[pa.Array, pa.Array]:
    """Return each vector's shards, nearest first, and all shards whose boundary with the nearest is within the margin."""
    score_gaps, squared_distances = [], []
    for subvectors, subcentroids in zip(
        np.array_split(unit_vectors, 2, axis=1), centroids
    ):
        scores = proximity_scores(subvectors, subcentroids)
        squared_norms = (subcentroids**2).sum(axis=1)
        nearest = scores.argmax(axis=1)
        score_gaps.append(scores.max(axis=1, keepdims=True) - scores)
        squared_distances.append(
            np.maximum(
                squared_norms[nearest, None]
                - 2 * proximity_scores(subcentroids[nearest], subcentroids),
                0,
            )
        )
    # The distance to a boundary is gap / sqrt(squared_distance), with squared_distance taken between the two centroids.
    squared_radius = (
        config.margin**2 * (2 - 2 * config.threshold) / unit_vectors.shape[1]
    )
    shards, probes = [], []
    for row in range(len(unit_vectors)):
        gap, squared_distance = (
            np.add.outer(first[row], second[row]).ravel()
            for first, second in (score_gaps, squared_distances)
        )
        top_k = np.argpartition(gap, min(config.overlap, len(gap)) - 1)[
            : config.overlap
        ]
        shards.append(top_k[np.argsort(gap[top_k], kind="stable")])
        probes.append(np.flatnonzero(gap**2 <= squared_radius * squared_distance))
    return pa.array(shards), pa.array(probes)


def _assign_shards(
    vectors: DataFrame, centroids: list[np.ndarray], config: GraphSearchConfig
) -> DataFrame:
    """Materialize each vector's node ``id``, quantized ``code``, assigned ``shards`` and ``probes`` within the margin."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                block = batch.slice(start, _BLOCK_ROWS)
                unit_vectors = _normalize_embeddings(block["embedding"])
                shards, probes = _find_nearest_shards(
                    unit_vectors, broadcast_centroids.value, config
                )
                yield pa.record_batch(
                    {
                        "id": block["id"],
                        "code": _quantize(unit_vectors),
                        "shards": shards,
                        "probes": probes,
                    }
                )

    nodes = vectors.select(_node_id().alias("id"), "embedding")
    return materialize(
        nodes.mapInArrow(
            assign_batches,
            "id long, code binary, shards array<long>, probes array<long>",
        )
    )


def _build_merged_graph(parts: DataFrame, config: GraphSearchConfig) -> DataFrame:
    """Materialize each vector's ``neighbours`` across all its shard graphs, and their primary shards (``homes``)."""

    def build_adjacency_lists(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        graph = build_graph(
            _dequantize(table["code"]), config.degree, config.beam, config.alpha
        )
        bounds = lengths_to_bounds((graph >= 0).sum(axis=1)).astype(np.int32)
        targets = graph[graph >= 0]
        neighbours, primary_shards = (
            pa.ListArray.from_arrays(bounds, table[name].to_numpy()[targets])
            for name in ("id", "home")
        )
        return pa.table(
            {"id": table["id"], "neighbours": neighbours, "homes": primary_shards}
        )

    def union_arrays(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(
            name
        )

    shards = parts.select("group", "part", "id", "home", "code").groupBy(
        "group", "part"
    )
    adjacency_lists = shards.applyInArrow(
        build_adjacency_lists, "id long, neighbours array<long>, homes array<long>"
    )
    return materialize(
        adjacency_lists.groupBy("id").agg(
            union_arrays("neighbours"), union_arrays("homes")
        )
    )


def _map_tiles(
    tiled: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def apply_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, TILE_KEYS):
            yield pa.concat_batches(
                [func(batch[start:end]) for start, end in pairwise(bounds)]
            )

    return (
        tiled.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "id")
        .mapInArrow(apply_to_tiles, schema)
    )


def _labels_to_edges(tile: pa.RecordBatch, labels: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"id": tile["id"], "root": tile["id"].take(labels)}).filter(
        labels != np.arange(len(tile))
    )


def _match_within_tiles(tiled: DataFrame, config: GraphSearchConfig) -> DataFrame:
    """Run a range search for every vector in each tile's graph and return edges connecting the matches."""

    def search_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        sources = pc.list_parent_indices(tile["neighbours"]).to_numpy()
        targets = (
            pc.index_in(tile["neighbours"].flatten(), tile["id"])
            .fill_null(-1)
            .to_numpy()
        )
        graph = to_adjacency_rows(
            sources[targets >= 0], targets[targets >= 0], len(tile)
        )
        labels = range_search(
            _dequantize(tile["code"]),
            graph,
            config.beam,
            config.threshold - _COSINE_SLACK,
        )
        # Merge vectors with identical codes directly, since pruning leaves few edges between them.
        labels = merge_labels(
            labels,
            np.arange(len(tile)),
            pc.index_in(tile["code"], tile["code"]).to_numpy(),
        )
        return _labels_to_edges(tile, labels)

    return _map_tiles(
        tiled.select(*TILE_KEYS, "id", "code", "neighbours"),
        search_tile,
        "id long, root long",
    )


def _match_across_shards(
    parts: DataFrame, queries: DataFrame, config: GraphSearchConfig
) -> DataFrame:
    """Compare the queries probing each shard with all its members, tile by tile, and return edges connecting matches."""

    def probe_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        vectors = _dequantize(tile["code"])
        labels = np.arange(len(tile))
        is_query = np.asarray(tile["is_visitor"])
        sides = np.flatnonzero(is_query), np.flatnonzero(~is_query)
        for left, right, _ in _find_similar_pairs(
            vectors, *sides, config.threshold - _COSINE_SLACK
        ):
            labels = merge_labels(labels, left, right)
        return _labels_to_edges(tile, labels)

    def explode_range(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    sizes = parts.groupBy("group").agg(
        F.max("partners").alias("lows"), F.count("*").alias("members")
    )
    sizes = sizes.join(queries.groupBy("group").count(), "group")
    sizes = materialize(sizes.withColumn("rows", F.col("members") + F.col("count")))
    num_member_parts = F.col("lows")
    num_query_parts = F.ceil(F.col("count") / _PART_ROWS)
    member_rows, query_rows = (
        join_skewed_groups(side, sizes, ["group"], "rows") for side in (parts, queries)
    )
    member_rows = member_rows.withColumn(
        "high", explode_range(num_query_parts)
    ).withColumns({"low": F.col("part"), "is_visitor": F.lit(False)})
    query_rows = query_rows.withColumn("low", explode_range(num_member_parts))
    query_rows = query_rows.withColumns(
        {"high": F.pmod("id", num_query_parts), "is_visitor": F.lit(True)}
    )
    tiled = union_all(
        [
            side.select(*TILE_KEYS, "id", "code", "is_visitor")
            for side in (member_rows, query_rows)
        ]
    )
    return _map_tiles(tiled, probe_tile, "id long, root long")


def _matched_groups(
    vectors: DataFrame, centroids: list[np.ndarray], config: GraphSearchConfig
) -> DataFrame:
    """Build and search the graph, then materialize the matched vectors with their connected component as ``group``."""
    assigned = _assign_shards(vectors, centroids, config)
    members = assigned.select(
        "id",
        "code",
        F.col("shards")[0].alias("home"),
        F.explode("shards").alias("group"),
    )
    parts = assign_parts(
        members.withColumn("core", F.lit(False)), F.lit(0.5 / config.shard_size)
    )
    graph = _build_merged_graph(parts, config)
    probe_shards = F.array_except(F.array_union("probes", "homes"), "shards").alias(
        "away"
    )
    routes = materialize(assigned.join(graph, "id").select("id", "code", probe_shards))
    intra_shard_edges = _match_within_tiles(
        expand_to_tiles(parts.join(graph, "id")), config
    )
    cross_shard_edges = _match_across_shards(
        parts, routes.select("id", "code", F.explode("away").alias("group")), config
    )
    components = connected_components(intra_shard_edges.unionByName(cross_shard_edges))
    groups = components.select(
        F.explode(F.array("node", "root")).alias("node"), F.col("root").alias("group")
    ).distinct()
    matched = vectors.withColumn("node", _node_id()).join(
        broadcast_if_small(materialize(groups)), "node"
    )
    return materialize(matched.drop("node"))


def _find_similar_pairs(
    vectors: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
    threshold: float,
) -> Iterator[_ScoredPairs]:
    """Yield blocks of left-right row pairs whose cosine similarity is at least ``threshold``."""
    targets = vectors[right_indices].T
    for start in range(0, len(left_indices) if len(right_indices) else 0, _BLOCK_ROWS):
        block = left_indices[start : start + _BLOCK_ROWS]
        similarities = (vectors[block] @ targets).ravel()
        matches = np.flatnonzero(similarities >= threshold)
        yield block[matches // len(right_indices)], right_indices[
            matches % len(right_indices)
        ], similarities[matches]


def _find_tile_links(tile: pa.RecordBatch, threshold: float) -> Iterator[_ScoredPairs]:
    """Yield the unique pairs assigned to this tile whose unquantized vectors meet the similarity threshold."""
    low, high = (
        np.flatnonzero(pc.equal(tile["part"], tile[side])) for side in ("low", "high")
    )
    for left, right, similarities in _find_similar_pairs(
        _normalize_embeddings(tile["embedding"]), low, high, threshold
    ):
        unique_mask = (tile["low"][0] != tile["high"][0]) | (left < right)
        yield left[unique_mask], right[unique_mask], similarities[unique_mask]


def _build_all_pairs_tiles(members: DataFrame, is_exempt: Column) -> DataFrame:
    """Build tiles covering every pair of vectors in a ``group``, except pairs where both are exempt."""
    load = F.greatest(F.size("embedding") / _PART_FLOATS, F.lit(1 / _PART_ROWS))
    return expand_to_tiles(assign_parts(members.withColumn("core", is_exempt), load))


def _verify_links(members: DataFrame, threshold: float) -> DataFrame:
    """Compare all pairs within each ``group`` and materialize the link results."""

    def compare_tile(tile: pa.RecordBatch) -> Iterator[Pairs]:
        return ((left, right) for left, right, _ in _find_tile_links(tile, threshold))

    return compute_tile_links(
        _build_all_pairs_tiles(members, F.lit(False)), compare_tile
    )


def _count_audited_links(
    members: DataFrame, is_audited: Column, threshold: float
) -> DataFrame:
    """Materialize ``links`` and ``weak_links`` counts for each audited vector that has links within its ``group``."""

    def count_tile_links(tile: pa.RecordBatch) -> pa.RecordBatch:
        copies, (links, weak_links) = tile["copies"].to_numpy(), np.zeros(
            (2, len(tile)), np.int64
        )
        for left, right, similarities in _find_tile_links(tile, threshold):
            is_weak = similarities <= threshold + _WEAK_LINK_MARGIN * (1 - threshold)
            for sources, targets in ((left, right), (right, left)):
                np.add.at(links, sources, copies[targets])
                np.add.at(weak_links, sources[is_weak], copies[targets[is_weak]])
        counts = pa.record_batch(
            {"digest": tile["digest"], "links": links, "weak_links": weak_links}
        )
        return counts.filter((links > 0) & ~np.asarray(tile["core"]))

    counts = _map_tiles(
        _build_all_pairs_tiles(members, ~is_audited),
        count_tile_links,
        "digest binary, links long, weak_links long",
    )
    return materialize(
        counts.groupBy("digest").agg(
            *(F.sum(name).alias(name) for name in ("links", "weak_links"))
        )
    )


def _estimate_recall(found_counts: DataFrame, ground_truth: DataFrame) -> float:
    """Return the mean per-vector recall of all links or of weak links, whichever is lower."""
    recalls = (
        F.avg(F.try_divide(F.coalesce(f"found.{name}", F.lit(0)), f"truth.{name}"))
        for name in ("links", "weak_links")
    )
    return round(
        min(
            ground_truth.alias("truth")
            .join(found_counts.alias("found"), "digest", "left")
            .agg(*recalls)
            .first()
        ),
        6,
    )


def _find_and_audit_links(
    vectors: DataFrame, count: int, config: GraphSearchConfig
) -> tuple[DataFrame, float]:
    """Return the links among ``count`` distinct vectors of the same dimension, and the audited recall."""
    all_vectors = vectors.withColumn("group", F.lit(0).cast("long"))
    audit_interval = max(1, min(config.audit_every, count // config.audit_size))
    is_audited = (
        F.pmod(F.xxhash64("digest", F.lit("audit")), F.lit(audit_interval)) == 0
    )
    ground_truth = _count_audited_links(all_vectors, is_audited, config.threshold)
    # Rule of three: n trials without a miss only bound the miss rate by 3 / n. Halve, as each link has two endpoints.
    if (
        ground_truth.where(F.col("weak_links") > 0).count()
        / 2
        * (1 - config.min_recall)
        >= 3
    ):
        sample = _normalize_embeddings(
            bounded_sample(vectors, "id", count, config.sample_size).toArrow()[
                "embedding"
            ]
        )
        num_subcentroids = math.ceil(
            math.sqrt(count * config.overlap / config.shard_size)
        )
        centroids = [
            fit_kmeans(subvectors, num_subcentroids)
            for subvectors in np.array_split(sample, 2, axis=1)
        ]
        for _ in range(MAX_ATTEMPTS):
            groups = _matched_groups(vectors, centroids, config)
            recall = _estimate_recall(
                _count_audited_links(groups, is_audited, config.threshold), ground_truth
            )
            if recall >= config.min_recall:
                return _verify_links(groups, config.threshold), recall
            config = replace(
                config,
                overlap=2 * config.overlap,
                beam=2 * config.beam,
                margin=config.margin + 1,
            )
    return _verify_links(all_vectors, config.threshold), 1.0


def find_similar_vectors(
    embeddings: DataFrame, config: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audit_recall`` for every ``embedding``.

    ``n_links`` counts the rows found with cosine similarity at or above the threshold; pairs below it are never linked.
    ``component_id`` is the smallest id in the connected component, and that row is kept. ``audit_recall`` is the same
    for all rows: the audited recall of all links or of those near the threshold, whichever is lower. If the audit
    cannot validate the graph search, all pairs are compared instead, so no link is missed and recall is 1.

    Vectors that are null, empty or zero, contain a null, NaN or infinity, or have a null id are kept and never linked.
    Vectors of different dimensions are never linked. Rows that share an id are each matched on their own vector, so
    repeated rows count as duplicates. Empty input produces empty output, and other columns are ignored.
    """
    rows = _with_digests(embeddings)
    vectors = materialize(deduplicate_by_digest(rows))
    dimension_counts = (
        vectors.groupBy(F.size("embedding")).count().where(F.col("count") > 1).collect()
    )
    results = [
        _find_and_audit_links(
            vectors.where(F.size("embedding") == dimension), count, config
        )
        for dimension, count in dimension_counts
    ]
    links = union_all(
        [empty_links(embeddings.sparkSession), *(links for links, _ in results)]
    )
    return assign_duplicate_classes(
        rows.drop("embedding").transform(materialize), vectors, links
    ).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        "kept",
        F.lit(min((recall for _, recall in results), default=1.0)).alias(
            "audit_recall"
        ),
    )
