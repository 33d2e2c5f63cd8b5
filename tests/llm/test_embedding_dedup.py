"""Tests for graph-based similarity search against a brute-force all-pairs comparison."""

import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import compute_expected_components, with_conflicting_columns
from tests.support import values
from tickloom.llm import embedding_dedup
from tickloom.llm.embedding_dedup import GraphSearchConfig, find_similar_vectors
from tickloom.llm.proximity_graph import (
    build_graph,
    greedy_search,
    find_medoids,
    robust_prune,
)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Rotate each unit vector in a random direction so it has the given cosine similarity to the original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def embeddings(spark, vectors, ids=None):
    columns = {"vec_id": pa.array(ids or range(len(vectors)), pa.int64())}
    table = pa.table(
        {**columns, "embedding": pa.array(list(vectors), pa.list_(pa.float64()))}
    )
    return spark.createDataFrame(table).repartition(2)


def brute_force_components(vectors):
    return compute_expected_components(
        range(len(vectors)),
        np.argwhere(np.triu(vectors @ vectors.T >= 0.9, 1)).tolist(),
    )


def test_pairs_dense_cluster_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(500, 32)))
    dense_cluster = rotate_vectors(np.tile(base[-1], (350, 1)), 0.95, rng)
    above_threshold = rotate_vectors(base[:80], 0.96, rng)
    below_threshold = rotate_vectors(base[80:120], 0.8999, rng)
    vectors = np.vstack(
        [
            base,
            above_threshold,
            below_threshold,
            dense_cluster,
            *[dense_cluster[:2]] * 110,
        ]
    )
    result = find_similar_vectors(
        embeddings(spark, vectors), GraphSearchConfig(shard_size=150)
    )
    assert values(
        result, "vec_id", "n_links", "component_id"
    ) == brute_force_components(vectors)
    assert set(values(result, "audit_recall")) == {1.0}


@pytest.mark.parametrize(
    "search",
    [GraphSearchConfig(), GraphSearchConfig(min_recall=0)],
    ids=["all pairs", "graph"],
)
def test_uses_full_precision_when_quantized_codes_are_ambiguous(spark, search):
    rng = np.random.default_rng(4)
    base = normalize_vectors(rng.normal(size=(101, 32)))
    above = rotate_vectors(base[:50], 0.9 + 1e-9, rng)
    below = rotate_vectors(base[50:100], 0.9 - 1e-9, rng)
    equal_codes = rotate_vectors(np.tile(base[-1], (200, 1)), 1 - 1e-12, rng)
    vectors = np.vstack([base, above, below, equal_codes])
    result = find_similar_vectors(embeddings(spark, vectors), search)
    assert values(
        result, "vec_id", "n_links", "component_id"
    ) == brute_force_components(vectors)


def test_audit_widens_search_when_recall_is_low(spark):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(300, 32)))
    vectors = np.vstack([base, rotate_vectors(base, 0.901, rng)])
    result = find_similar_vectors(
        embeddings(spark, vectors), GraphSearchConfig(overlap=1, shard_size=60)
    )
    degrees, recalls = zip(*values(result, "n_links", "audit_recall"))
    assert (
        np.mean(degrees) == pytest.approx(recalls[0], abs=1e-5) and recalls[0] >= 0.95
    )


def test_finds_cross_shard_pairs_without_audit_retries(spark):
    rng = np.random.default_rng(5)
    base = normalize_vectors(rng.normal(size=(1000, 64)))
    vectors = np.vstack([base, rotate_vectors(base, 0.901, rng)])
    result = find_similar_vectors(
        embeddings(spark, vectors), GraphSearchConfig(shard_size=30, min_recall=0)
    )
    assert sum(values(result, "n_links")) == len(vectors)


def test_finds_all_pairs_when_audit_sample_has_no_matches(spark):
    rng = np.random.default_rng(6)
    base = normalize_vectors(rng.normal(size=(600, 64)))
    vectors = np.vstack([base, rotate_vectors(base[:12], 0.901, rng)])
    with mock.patch.object(embedding_dedup, "_PART_ROWS", 200):
        result = find_similar_vectors(
            embeddings(spark, vectors),
            GraphSearchConfig(overlap=1, shard_size=20, audit_size=2),
        )
    assert values(
        result, "vec_id", "n_links", "component_id"
    ) == brute_force_components(vectors)


def test_easy_pairs_do_not_mask_low_recall_near_threshold(spark):
    rng = np.random.default_rng(7)
    easy, hard = np.split(normalize_vectors(rng.normal(size=(2070, 64))), [2000])
    vectors = np.vstack(
        [easy, rotate_vectors(easy, 0.99, rng), hard, rotate_vectors(hard, 0.91, rng)]
    )

    def match_only_easy_pairs(df, *_):
        return df.where("id < 4000").withColumn("group", F.col("id") % 2)

    with mock.patch.object(
        embedding_dedup, "_matched_groups", side_effect=match_only_easy_pairs
    ) as mock_search:
        result = find_similar_vectors(
            embeddings(spark, vectors), GraphSearchConfig(audit_every=1)
        )
    assert mock_search.call_count == embedding_dedup.MAX_ATTEMPTS
    assert sum(values(result, "n_links")) == len(vectors)


def test_greedy_search_finds_nearest_neighbours():
    points = normalize_vectors(np.random.default_rng(3).normal(size=(1000, 16))).astype(
        np.float32
    )
    graph = build_graph(points, degree=16, beam=24, alpha=1.2)
    queries = np.arange(0, 1000, 20)
    candidates = greedy_search(points, graph, find_medoids(points), queries, beam=24)
    nearest = np.argsort(-points[queries] @ points.T, axis=1)[:, :10]
    assert (
        np.mean(
            [np.isin(expected, beam) for expected, beam in zip(nearest, candidates)]
        )
        >= 0.9
    )


def test_robust_prune_drops_occluded_neighbour():
    angles = np.radians([0, 10, 12, -40])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    assert robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 0, -1, 1]]), 3, 1.2
    ).tolist() == [[1, 3, -1]]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, math.inf],
    ]
    valid_vectors = [
        [1.0, 0.0],
        [1.0, 0.0],
        [1e300, 1e299],
        [1e-320, 0.0],
        [-1.0, 0.0],
        [1.0, 0.0],
    ]
    valid_vectors += [[2.0], [3.0], [1.0, 0.0, 0.0]]
    ids = [*range(7), 10, 10, 11, 12, 13, None, 14, 15, 16]
    result = find_similar_vectors(
        with_conflicting_columns(
            embeddings(spark, invalid_vectors + valid_vectors, ids)
        )
    )
    assert values(result, "vec_id", "n_links", "component_id", "kept") == [
        *((n, 0, n, True) for n in (None, *range(7))),
        *((n, 3, 10, n == 10) for n in (10, 10, 11, 12)),
        (13, 0, 13, True),
        (14, 1, 14, True),
        (15, 1, 14, False),
        (16, 0, 16, True),
    ]
