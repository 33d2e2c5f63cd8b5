"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader (FTRL).

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Labelled texts are hash-partitioned into
shards. In each round, every shard starts from the shared state and applies per-document updates, and the deltas are
averaged. The L1 penalty leaves most weights at exactly zero, so scoring is a sparse dot product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.execution import materialize
from tickloom.llm.arrays import (
    parent_indices,
    segment_sums,
    segment_value_counts,
    split_text_batches,
)
from tickloom.llm.frames import bounded_sample, sanitized_text
from tickloom.llm.words import Words, hash_ngrams
from tickloom.operators.frames import broadcast_if_small

NGRAM_ORDERS = (1, 2)
BUCKET_BITS = 18
# A repeated n-gram also contributes to one of these buckets, chosen by the log of its relative frequency in the text.
# This lets the model generalise from repetition of one word to repetition of any other.
REPEAT_BUCKETS = 12
NUM_FEATURES = (1 << BUCKET_BITS) + REPEAT_BUCKETS + 1


@dataclass(frozen=True)
class Training:
    """FTRL settings. Training uses up to ``max_rows`` labelled documents, in shards of about ``shard_bytes`` of text.

    Each of the ``rounds`` runs ``passes`` epochs over every shard. ``alpha`` and ``beta`` set the per-coordinate
    learning rate to ``alpha / (beta + sqrt(sum of squared gradients))``; ``l1`` and ``l2`` are the regularisation
    strengths.
    """

    max_rows: int = 20_000
    shard_bytes: int = 6 << 20
    rounds: int = 2
    passes: int = 6
    alpha: float = 2.0
    beta: float = 0.3
    l1: float = 0.4
    l2: float = 0.01

    def weights(self, z: np.ndarray, squared_grads: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss over all updates so far."""
        denominator = (self.beta + np.sqrt(squared_grads)) / self.alpha + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / denominator


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors in CSR form: buckets, values and row bounds.

    An n-gram's value is the square root of its relative frequency. The last feature is the bias term.
    """
    words = Words.of(texts, split_symbols=True)
    hashes = words.hashes()
    ngrams = [hash_ngrams(hashes, words.bounds, order) for order in NGRAM_ORDERS]
    row_idx = np.concatenate([parent_indices(bounds) for _, bounds in ngrams])
    buckets = np.concatenate([hashes for hashes, _ in ngrams]) >> 64 - BUCKET_BITS
    buckets, counts, bounds = segment_value_counts(
        row_idx, buckets, BUCKET_BITS, len(texts)
    )
    row_idx = parent_indices(bounds)
    totals = segment_sums(counts, bounds)[row_idx]

    repeated = np.flatnonzero(counts > 1)
    repeat_rates = (counts[repeated] - 1) / totals[repeated]
    dense = np.zeros((len(texts), REPEAT_BUCKETS + 1))
    np.add.at(
        dense,
        (
            row_idx[repeated],
            np.minimum(-np.log2(repeat_rates), REPEAT_BUCKETS - 1).astype(int),
        ),
        repeat_rates,
    )
    dense[:, -1] = 1
    row_ends = np.repeat(bounds[1:], dense.shape[1])
    return (
        np.insert(
            buckets,
            row_ends,
            np.tile(np.arange(1 << BUCKET_BITS, NUM_FEATURES), len(texts)),
        ),
        np.insert(np.sqrt(counts / totals), row_ends, dense.ravel()),
        bounds + dense.shape[1] * np.arange(len(bounds)),
    )


def _train_shard(state: np.ndarray, shard: pa.Table, config: Training) -> np.ndarray:
    """Train on one shard and return the updated FTRL state: the ``z`` and squared-gradient accumulators."""
    examples = []
    for batch in split_text_batches(shard.sort_by("draw").to_batches()):
        buckets, values, bounds = _extract_features(batch["text"])
        labelled = zip(pairwise(bounds), batch["label"].to_pylist())
        examples += [
            (buckets[start:end], values[start:end], label)
            for (start, end), label in labelled
        ]
    z, squared_grads = state = state.copy()
    for buckets, values, label in examples * config.passes:
        old_squared_grads = squared_grads[buckets]
        weights = config.weights(z[buckets], old_squared_grads)
        gradient = ((1 + math.tanh(weights @ values / 2)) / 2 - label) * values
        squared_grads[buckets] = new_squared_grads = old_squared_grads + gradient**2
        z[buckets] += (
            gradient
            - (np.sqrt(new_squared_grads) - np.sqrt(old_squared_grads))
            / config.alpha
            * weights
        )
    return state


def _train_round(
    examples: DataFrame, state: np.ndarray, config: Training
) -> np.ndarray:
    """Run one round and return the sum of the shards' state deltas, each weighted by its document count."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def compute_shard_delta(shard: pa.Table) -> pa.Table:
        z, squared_grads = len(shard) * (
            _train_shard(broadcast_state.value, shard, config) - broadcast_state.value
        )
        return pa.table(
            {"bucket": np.arange(NUM_FEATURES), "z": z, "squares": squared_grads}
        ).filter(squared_grads > 0)

    deltas = examples.groupBy("shard").applyInArrow(
        compute_shard_delta, "bucket long, z double, squares double"
    )
    # Sum as decimals so the result is independent of task order and reruns are deterministic.
    totals = [
        F.sum(F.col(name).cast("decimal(28, 12)")).cast("double")
        for name in ("z", "squares")
    ]
    buckets, *columns = map(
        np.asarray, deltas.groupBy("bucket").agg(*totals).toArrow().columns
    )
    total_delta = np.zeros_like(state)
    total_delta[:, buckets] = columns
    return total_delta


def train_quality_model(
    documents: DataFrame, labels: DataFrame, config: Training = Training()
) -> np.ndarray:
    """Train weights that predict ``quality`` (0 or 1) from ``text``, joining ``labels`` to documents on ``doc_id``.

    Labels that are null, not 0 or 1, or have no matching document are ignored; multiple labels for one id are
    averaged. For duplicate document ids, the text that sorts first is used. With no examples, all weights are 0.
    """
    labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    labels = materialize(labels.join(documents.select("doc_id"), "doc_id", "left_semi"))
    sampled_labels = broadcast_if_small(
        materialize(bounded_sample(labels, "doc_id", labels.count(), config.max_rows))
    )
    texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = materialize(
        texts.groupBy("doc_id", "label").agg(F.min(sanitized_text()).alias("text"))
    )
    num_examples, total_bytes = examples.agg(
        F.count("*"), F.sum(F.octet_length("text") + 100)
    ).first()

    state = np.zeros((2, NUM_FEATURES))
    if num_examples:
        id_hash = F.xxhash64("doc_id")
        num_shards = math.ceil(total_bytes / config.shard_bytes)
        examples = examples.select(
            "text",
            "label",
            id_hash.alias("draw"),
            F.pmod(id_hash, F.lit(num_shards)).alias("shard"),
        )
        for _ in range(config.rounds):
            state = state + _train_round(examples, state, config) / num_examples
    return config.weights(*state)


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability that its full ``text`` has quality 1.

    Null or blank text is scored by the bias term only. Rows with null or duplicate ids are each scored, identical
    texts get identical scores, empty input yields empty output, and other columns are ignored.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(weights)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            buckets, values, bounds = _extract_features(batch["text"])
            margins = segment_sums(broadcast_weights.value[buckets] * values, bounds)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": (1 + np.tanh(margins / 2)) / 2}
            )

    return documents.select(F.col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        score_partition, "doc_id long, score double"
    )
