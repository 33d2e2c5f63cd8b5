"""Score documents by masked pseudo-likelihood under a window network trained on the corpus itself.

See Salazar et al., "Masked Language Model Scoring" (2020). A document's score is the sum of each token's
log-probability given its left and right context. Tokens are words and runs of punctuation.

The vocabulary covers every word in the corpus. The most frequent words get dedicated token ids. The others are hashed
into classes that share an id, both as target and as context, and a word's probability within its class comes from the
word count table: frequent words use a broadcast lookup, and the rest are joined in Spark. Only out-of-vocabulary (OOV)
words fall back to a byte-level unigram model.

Training covers every position of every distinct text and uses local Adagrad: in each round, shards start from the
shared parameters, and their results are averaged by tree aggregation. The shards are materialized once, in bundles, so
a round shuffles no text and only one state per bundle.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.execution import materialize, materialized
from tickloom.llm import window_network as network
from tickloom.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    flatten_bytes,
    concat_ranges,
    segment_sums,
    split_text_batches,
)
from tickloom.llm.frames import (
    use_small_arrow_batches,
    text_fingerprint,
    sanitized_text,
)
from tickloom.llm.words import Words
from tickloom.operators.frames import BROADCAST_ROWS, broadcast_if_small

# Number of words with a dedicated token id. The lower ids are the hash classes for all other words.
_FREQUENT_WORD_TOKENS = 3840
_WORD_CLASSES = network.VOCABULARY_SIZE - _FREQUENT_WORD_TOKENS
# Number of byte values, and also the end-of-word symbol in the byte-level model.
_BYTES = 256
# Spark sums log-probabilities as integer multiples of this step, so the result is independent of summation order.
_STEP = 2.0**-24
_COUNT_BATCH_BYTES = 16 << 20
_SCORE_BATCH_WINDOWS = 1 << 12
_FAN_IN = 16
# A state is larger than its shard's texts, so a task averages up to this many shards before writing one state.
_BUNDLE_SHARDS = 4
# Initial Adagrad accumulator value, so that a single occurrence of a rare token causes only a small weight update.
_DAMPING = 10.0
_STATE_SCHEMA = "bundle long, weight double, state binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each token of each distinct text is masked in exactly one of the ``rounds``.

    A shard holds about ``shard_windows`` masked tokens and cycles through them for at least ``min_steps`` steps.
    """

    rounds: int = 3
    shard_windows: int = 400_000
    batch_size: int = 1024
    min_steps: int = 60
    learning_rate: float = 0.1


def _hash_words(words: Words) -> np.ndarray:
    return words.hashes().view(np.int64)


@dataclass(frozen=True)
class Vocabulary:
    """Hash keys of the most frequent words, token counts, and log-probabilities of each byte and of end-of-word."""

    keys: np.ndarray
    counts: np.ndarray
    spelling: np.ndarray

    def tokens(self, keys: np.ndarray) -> np.ndarray:
        """Map word hash keys to token ids."""
        ranks = (
            pc.index_in(pa.array(keys), pa.array(self.keys)).fill_null(-1).to_numpy()
        )
        return np.where(ranks < 0, keys % _WORD_CLASSES, ranks + _WORD_CLASSES)

    def spelled(self, words: Words, indices: np.ndarray) -> np.ndarray:
        """Return the log-probabilities of the words at ``indices`` under the byte-level model."""
        lengths = words.lengths[indices]
        byte_log_probs = self.spelling.take(
            words.data[concat_ranges(words.starts[indices], lengths)]
        )
        return (
            segment_sums(byte_log_probs, lengths_to_bounds(lengths))
            + self.spelling[_BYTES]
        )


@dataclass(frozen=True)
class MaskedModel:
    """A vocabulary, the materialized word counts (``key``, ``count``) and the network parameters."""

    vocabulary: Vocabulary
    word_counts: DataFrame
    parameters: np.ndarray


def _build_vocabulary(texts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """Build the vocabulary and the word count table from all texts."""

    def count_words_and_bytes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _COUNT_BATCH_BYTES):
            keys, byte_counts = [], np.zeros(_BYTES, np.int64)
            for chunk in split_text_batches([batch]):
                words = Words.of(chunk["text"], split_symbols=True)
                keys.append(_hash_words(words))
                byte_counts += np.bincount(words.data, minlength=_BYTES)
            for is_word, (key, counts) in enumerate(
                [(range(_BYTES), byte_counts), np.unique_counts(np.concatenate(keys))]
            ):
                is_word = np.full(len(counts), bool(is_word))
                yield pa.record_batch(
                    {
                        "is_word": is_word,
                        "key": np.asarray(key, np.int64),
                        "count": counts,
                    }
                )

    partial_counts = texts.mapInArrow(
        count_words_and_bytes, "is_word boolean, key long, count long"
    )
    totals = materialize(
        partial_counts.groupBy("is_word", "key").agg(F.sum("count").alias("count"))
    )
    word_counts = totals.where("is_word").drop("is_word")
    top_words = (
        word_counts.orderBy(F.desc("count"), "key")
        .limit(_FREQUENT_WORD_TOKENS)
        .toArrow()
    )
    keys = np.asarray(top_words["key"])
    frequencies = np.asarray(top_words["count"])
    byte_counts = np.zeros(_BYTES)
    class_counts = np.zeros(_WORD_CLASSES)
    for is_word, bucket, total in (
        totals.groupBy("is_word", F.pmod("key", F.lit(_WORD_CLASSES)))
        .sum("count")
        .collect()
    ):
        (class_counts if is_word else byte_counts)[bucket] = total

    counts = np.concatenate(
        [
            class_counts
            - np.bincount(keys % _WORD_CLASSES, frequencies, _WORD_CLASSES),
            frequencies,
        ]
    )
    counts = np.pad(counts, (0, network.VOCABULARY_SIZE - len(counts)))
    byte_counts[[byte for byte in range(_BYTES) if bytes([byte]).isspace()]] = 0
    smoothed_counts = np.append(byte_counts, class_counts.sum()) + 1
    return (
        Vocabulary(keys, counts, np.log(smoothed_counts / smoothed_counts.sum())),
        word_counts,
    )


def _tokenize_distinct_texts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the ``fingerprint`` and ``tokens`` of each distinct text, dropping texts with no tokens."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = Words.of(batch["text"], split_symbols=True)
            tokens = to_binary_column(
                vocabulary.tokens(_hash_words(words)).astype(np.uint16), words.bounds
            )
            yield pa.record_batch(
                {"fingerprint": batch["fingerprint"], "tokens": tokens}
            )

    encoded = texts.withColumn("fingerprint", text_fingerprint()).mapInArrow(
        encode, "fingerprint long, tokens binary"
    )
    return encoded.where(F.length("tokens") > 0).distinct()


def _build_masked_windows(
    texts: pa.Table, round_index: int, num_rounds: int
) -> np.ndarray:
    """Build context windows for one round's masked tokens, assigned round-robin starting from each text's hash."""
    data, bounds = flatten_bytes(texts["tokens"])
    tokens, bounds = data.view(np.uint16), bounds // 2
    shifted_positions = concat_ranges(
        texts["fingerprint"].to_numpy() >> 32, np.diff(bounds)
    )
    return network.windows(
        tokens, bounds, np.flatnonzero(shifted_positions % num_rounds == round_index)
    )


def _bundle_shards(
    examples: DataFrame, config: TrainingConfig
) -> tuple[DataFrame, int]:
    """Return one row per ``bundle`` holding the ``texts`` of its shards, along with the number of bundles."""
    num_windows = (examples.agg(F.sum(F.length("tokens"))).first()[0] or 0) / 2
    num_shards = max(1, math.ceil(num_windows / config.rounds / config.shard_windows))
    num_bundles = math.ceil(
        num_shards / min(_BUNDLE_SHARDS, math.ceil(num_shards / _FAN_IN))
    )
    bundled = (
        examples.withColumn("shard", F.pmod("fingerprint", F.lit(num_shards)))
        .withColumn("bundle", (F.col("shard") % num_bundles).cast("int"))
        # Bundles are small but compute-heavy, so write each to its own file.
        .repartitionById(num_bundles, "bundle")
        .groupBy("bundle")
        .agg(F.collect_list(F.struct("shard", "fingerprint", "tokens")).alias("texts"))
    )
    return bundled, num_bundles


def _average_states(
    bundle: int, states: Iterable[tuple[float, np.ndarray]]
) -> pa.Table:
    """Return the weighted mean state as a row for the next aggregation level, or an empty table if there are no states."""
    total_weight = 0.0
    weighted_sum = np.zeros(2 * network.NUM_PARAMETERS)
    for weight, state in states:
        total_weight += weight
        weighted_sum += np.float64(weight) * state.ravel()
    mean = (weighted_sum / max(total_weight, 1)).astype("f4")
    row = pa.table(
        {
            "bundle": [bundle // _FAN_IN],
            "weight": [total_weight],
            "state": to_binary_column(mean[None]),
        }
    )
    return row if total_weight else row.slice(0, 0)


def _train_round(
    examples: DataFrame,
    number: int,
    num_bundles: int,
    state: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Train each ``shard`` from ``state`` (parameters and accumulated squared gradients) and average the results."""
    state_bc = examples.sparkSession.sparkContext.broadcast(state)

    def train_shards(texts: pa.Table) -> Iterator[tuple[float, np.ndarray]]:
        for shard in np.unique(texts["shard"]):
            shard_texts = texts.filter(pc.equal(texts["shard"], shard))
            windows = _build_masked_windows(
                shard_texts.sort_by("fingerprint"), number, config.rounds
            )
            if not len(windows):
                continue
            local_state = state_bc.value.copy()
            windows = windows.take(
                np.random.default_rng(0).permutation(len(windows)), axis=0
            )
            batches = np.array_split(
                windows, math.ceil(len(windows) / config.batch_size)
            )
            for step in range(max(len(batches), config.min_steps)):
                network.adagrad_step(
                    *local_state, batches[step % len(batches)], config.learning_rate
                )
            yield len(windows), local_state

    def train_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, texts in zip(batch["bundle"].to_pylist(), batch["texts"]):
                yield from _average_states(
                    bundle, train_shards(pa.Table.from_struct_array(texts.values))
                ).to_batches()

    def average_group(group: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            group, [("weight", "ascending"), ("state", "ascending")]
        ).to_pylist()
        states = (
            (
                group["weight"][i].as_py(),
                np.frombuffer(group["state"][i].as_buffer(), "f4"),
            )
            for i in order
        )
        return _average_states(group["bundle"][0].as_py(), states)

    states = examples.mapInArrow(train_bundles, _STATE_SCHEMA)
    while num_bundles > 1:
        states, num_bundles = states.groupBy("bundle").applyInArrow(
            average_group, _STATE_SCHEMA
        ), math.ceil(num_bundles / _FAN_IN)
    return next(
        (
            np.frombuffer(row.state, "f4").reshape(state.shape)
            for row in states.collect()
        ),
        state,
    )


def train_masked_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Train on the full ``text`` of all documents. A corpus with no tokens yields a uniform token distribution."""
    texts = documents.select(sanitized_text())
    vocabulary, word_counts = _build_vocabulary(texts)
    with use_small_arrow_batches(documents.sparkSession), ExitStack() as exit_stack:
        with materialized(_tokenize_distinct_texts(texts, vocabulary)) as tokenized:
            bundled, num_bundles = _bundle_shards(tokenized, config)
            examples = exit_stack.enter_context(materialized(bundled))
        parameters = network.initial_parameters(vocabulary.counts)
        state = np.stack([parameters, np.full_like(parameters, _DAMPING)])
        for round_index in range(config.rounds):
            state = _train_round(examples, round_index, num_bundles, state, config)
    return MaskedModel(vocabulary, word_counts, state[0])


def _split_by_frequency(
    word_counts: DataFrame, max_words: int
) -> tuple[pa.Table, DataFrame]:
    """Split words into frequent (sorted by key) and infrequent at the lowest count with at most ``max_words`` above it."""
    threshold = 0
    for count, num_words in sorted(
        word_counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        max_words -= num_words
        if max_words < 0:
            threshold = count
            break
    is_frequent = F.col("count") > threshold
    return word_counts.where(is_frequent).toArrow().sort_by("key"), word_counts.where(
        ~is_frequent
    )


def _lookup_counts(
    sorted_keys: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key in ``sorted_keys`` and return its count, or 0 if it is missing."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    indices = np.searchsorted(sorted_keys, unique_keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == unique_keys, counts[indices], 0)[inverse]


def _score_tokens(
    texts: DataFrame, model: MaskedModel, frequent_words: pa.Table
) -> DataFrame:
    """Materialize a partial ``log_prob`` per ``row``, plus ``key`` and ``spelled`` for words with unresolved counts.

    Within a class of ``n`` occurrences, a word has probability ``count / (n + 1)``, and the byte-level model spreads the
    remainder over OOV words. ``steps`` sums the fixed-point log-counts of ``frequent_words``; the others are added later.
    """
    vocabulary = model.vocabulary
    sc = texts.sparkSession.sparkContext
    parameters_bc = sc.broadcast(model.parameters)
    lookup_bc = sc.broadcast(
        (frequent_words["key"].to_numpy(), frequent_words["count"].to_numpy())
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = Words.of(batch["text"], split_symbols=True)
            keys = _hash_words(words)
            tokens = vocabulary.tokens(keys)
            windows = network.windows(tokens, words.bounds)
            scores = np.zeros(len(tokens))
            for start in range(0, len(tokens), _SCORE_BATCH_WINDOWS):
                chunk = slice(start, start + _SCORE_BATCH_WINDOWS)
                scores[chunk] = network.log_probabilities(
                    parameters_bc.value, windows[chunk]
                )
            rare_indices = np.flatnonzero(tokens < _WORD_CLASSES)
            scores[rare_indices] -= np.log1p(vocabulary.counts[tokens[rare_indices]])
            counts = _lookup_counts(*lookup_bc.value, keys[rare_indices])
            cumulative_steps = lengths_to_bounds(
                np.rint(np.log(counts.clip(1)) / _STEP).astype(np.int64)
            )
            unresolved = rare_indices[counts == 0]
            bounds = np.searchsorted(unresolved, words.bounds).astype(np.int32)
            columns = {
                "n_tokens": np.diff(words.bounds),
                "log_prob": segment_sums(scores, words.bounds),
                "steps": np.diff(
                    cumulative_steps[np.searchsorted(rare_indices, words.bounds)]
                ),
                "key": pa.ListArray.from_arrays(bounds, keys[unresolved]),
                "spelled": pa.ListArray.from_arrays(
                    bounds, vocabulary.spelled(words, unresolved).astype(np.float32)
                ),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = "doc_id long, n_tokens long, log_prob double, steps long, key array<long>, spelled array<float>"
    with use_small_arrow_batches(texts.sparkSession):
        return materialize(
            texts.mapInArrow(score_batches, schema).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )


def score_documents(
    documents: DataFrame, model: MaskedModel, max_broadcast_words: int = BROADCAST_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_prob`` (summed over the full ``text``) and ``mean_log_prob`` for each row.

    A null or blank text has no tokens, a sum of 0 and a null mean. Rows with null or duplicate ids are each scored,
    empty input gives empty output, and other columns are ignored. Counts for up to ``max_broadcast_words`` words are
    broadcast and the rest are joined, which affects shuffle size but not the scores.
    """
    frequent_words, infrequent_words = _split_by_frequency(
        model.word_counts, max_broadcast_words
    )
    scores = _score_tokens(
        documents.select(F.col("doc_id").cast("long"), sanitized_text()),
        model,
        frequent_words,
    )
    unresolved_words = scores.select("row", F.inline(F.arrays_zip("key", "spelled")))
    log_numerator = F.coalesce(F.log("count"), F.col("spelled"))
    joined_steps = (
        unresolved_words.join(broadcast_if_small(infrequent_words), "key", "left")
        .groupBy("row")
        .agg(F.sum(F.rint(log_numerator / _STEP).cast("long")).alias("joined_steps"))
    )
    log_prob = (
        F.col("log_prob")
        + (F.col("steps") + F.coalesce("joined_steps", F.lit(0))) * _STEP
    )
    totals = scores.join(joined_steps, "row", "left").select(
        "doc_id", "n_tokens", log_prob.alias("log_prob")
    )
    return totals.withColumn("mean_log_prob", F.try_divide("log_prob", "n_tokens"))
