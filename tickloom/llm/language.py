"""Language identification for documents that may mix languages.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014). Each
language is a distribution over hashed character n-grams, and a document draws its n-grams from a mixture of them.
Expectation-maximisation (EM) estimates the proportions of all languages. Languages are then selected greedily, in
descending order of proportion, as long as each improves the log-likelihood by more than a penalty.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.execution import materialize
from tickloom.llm.arrays import (
    SLICE_BYTES,
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    segment_sums,
    segment_value_counts,
    split_text_batches,
)
from tickloom.llm.frames import (
    join_documents,
    use_small_arrow_batches,
    text_fingerprint,
    sanitized_text,
)
from tickloom.llm.words import hash_ngrams

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 4)
BUCKET_BITS = 17
# Limits the size of the broadcast model, which takes half a megabyte per language.
MAX_LANGUAGES = 256
# Probability mass spread uniformly over each language's buckets to account for unseen n-grams.
_SMOOTHING = 0.002
_EM_STEPS, _EM_TOLERANCE = 50, 2e-3


@dataclass(frozen=True)
class LanguageModel:
    """The learned languages and their probability distributions over n-gram buckets."""

    languages: tuple[str, ...]
    probabilities: np.ndarray


def _extract_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's text index and hash bucket, after lowercasing and collapsing non-letter runs to a space."""
    strings = [f" {text} ".lower() for text in texts.to_pylist()]
    strings = [text if any(map(str.isalpha, text)) else "" for text in strings]
    bounds = lengths_to_bounds(list(map(len, strings)))
    codepoints = np.frombuffer("".join(strings).encode("utf-32-le"), "<i4")
    char_counts = np.bincount(codepoints)
    letters = [
        code
        for code in np.flatnonzero(char_counts)
        if unicodedata.category(chr(code))[0] in "LM"
    ]
    char_map = np.full(len(char_counts), ord(" "), np.uint32)
    char_map[letters] = letters
    codepoints = char_map.take(codepoints)
    keep_mask = np.append(codepoints != ord(" "), True)
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[bounds] = True
    keep_indices = np.flatnonzero(keep_mask[:-1])
    ngrams = [
        hash_ngrams(
            codepoints[keep_indices], np.searchsorted(keep_indices, bounds), order
        )
        for order in NGRAM_ORDERS
    ]
    buckets = np.concatenate([hashes for hashes, _ in ngrams]) >> 64 - BUCKET_BITS
    return np.concatenate(
        [parent_indices(bounds) for _, bounds in ngrams]
    ), buckets.view(np.int64)


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Estimate n-gram probabilities per ``lang`` from ``text``, ignoring rows with a null language or no letters."""
    labelled = documents.select(F.col("lang").cast("string"), sanitized_text()).where(
        F.col("lang").isNotNull()
    )
    languages = sorted(
        lang
        for (lang,) in labelled.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the documents name over {MAX_LANGUAGES} languages")
    lang_to_id = {lang: lang_id for lang_id, lang in enumerate(languages)}

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) << BUCKET_BITS, np.int64)
        for batch in split_text_batches(batches):
            lang_ids = np.array(
                [lang_to_id[lang] for lang in batch["lang"].to_pylist()]
            )
            row_indices, buckets = _extract_char_ngrams(batch["text"])
            np.add.at(counts, (lang_ids << BUCKET_BITS)[row_indices] | buckets, 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    with use_small_arrow_batches(documents.sparkSession):
        cell_counts = (
            labelled.mapInArrow(count_ngrams, "cell long, count long")
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )
    counts = np.zeros((len(languages), 1 << BUCKET_BITS), np.float32)
    counts.reshape(-1)[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    totals = counts.sum(axis=1)
    learned_ids = np.flatnonzero(totals)
    probabilities = (1 - _SMOOTHING) * counts[learned_ids] / totals[
        learned_ids, None
    ] + _SMOOTHING / (1 << BUCKET_BITS)
    return LanguageModel(
        tuple(languages[lang_id] for lang_id in learned_ids), probabilities
    )


@dataclass(frozen=True)
class _Evidence:
    """Probabilities (one row per language), counts and segment bounds of each text's distinct n-grams."""

    probabilities: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def only(self, text_indices: np.ndarray) -> "_Evidence":
        lengths = np.diff(self.bounds)[text_indices]
        ngram_indices = concat_ranges(self.bounds[text_indices], lengths)
        return _Evidence(
            self.probabilities.take(ngram_indices, axis=1),
            self.counts[ngram_indices],
            lengths_to_bounds(lengths),
        )

    def _joint(self, proportions: np.ndarray) -> np.ndarray:
        return (
            np.repeat(proportions.astype(np.float32), np.diff(self.bounds), axis=1)
            * self.probabilities
        )

    def log_likelihood(self, proportions: np.ndarray) -> np.ndarray:
        return segment_sums(
            self.counts
            * np.log(self._joint(proportions).sum(axis=0), dtype=np.float64),
            self.bounds,
        )

    def fit_shares(self, allowed_mask: np.ndarray) -> np.ndarray:
        """Fit the proportions of each text's allowed languages by EM. Each text converges independently of its batch."""
        proportions = allowed_mask / allowed_mask.sum(axis=0)
        active = np.arange(proportions.shape[1])
        evidence = self
        for _ in range(_EM_STEPS):
            joint = evidence._joint(proportions[:, active])
            joint *= evidence.counts / joint.sum(axis=0)
            updated = segment_sums(joint, evidence.bounds)
            updated /= updated.sum(axis=0)
            unconverged = np.flatnonzero(
                np.abs(updated - proportions[:, active]).max(axis=0) > _EM_TOLERANCE
            )
            proportions[:, active] = updated
            if not len(unconverged):
                break
            if len(unconverged) < len(active):
                active = active[unconverged]
                evidence = evidence.only(unconverged)
        return proportions


def _infer_mixtures(
    evidence: _Evidence, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the proportions of each text's selected languages and the confidence that no other language fits better."""
    monolingual_loglik = segment_sums(
        (np.log(evidence.probabilities) * evidence.counts).astype(np.float64),
        evidence.bounds,
    )
    ranking = np.argsort(
        -evidence.fit_shares(np.ones_like(monolingual_loglik)), axis=0, kind="stable"
    )
    rank = np.argsort(ranking, axis=0)
    proportions = (rank == 0).astype(np.float64)
    best_loglik = (monolingual_loglik * proportions).sum(axis=0)
    min_gain = penalty * np.log1p(segment_sums(evidence.counts, evidence.bounds))
    active = np.arange(len(best_loglik))
    for num_languages in range(2, len(monolingual_loglik) + 1):
        candidate_proportions = evidence.fit_shares(rank[:, active] < num_languages)
        candidate_loglik = evidence.log_likelihood(candidate_proportions)
        improved = np.flatnonzero(
            candidate_loglik - best_loglik[active] > min_gain[active]
        )
        if not len(improved):
            break
        active = active[improved]
        evidence = evidence.only(improved)
        proportions[:, active], best_loglik[active] = (
            candidate_proportions[:, improved],
            candidate_loglik[improved],
        )
    # Overlapping n-grams are not independent, so divide by the number of n-grams each letter appears in.
    odds = np.exp(
        (monolingual_loglik - monolingual_loglik.max(axis=0)) / sum(NGRAM_ORDERS)
    )
    return proportions, (odds * (proportions > 0)).sum(axis=0) / odds.sum(axis=0)


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> dict[str, pa.Array]:
    buckets, counts, bounds = segment_value_counts(
        *_extract_char_ngrams(texts), BUCKET_BITS, len(texts)
    )
    nonempty_indices = np.flatnonzero(np.diff(bounds))
    # Column 0 is "undetermined", so argmax selects it for an all-zero row.
    proportions = np.zeros((len(texts), len(model.languages) + 1))
    confidence = np.zeros(len(texts))
    if model.languages and len(nonempty_indices):
        evidence = _Evidence(
            model.probabilities.take(buckets, axis=1),
            counts.astype(np.float32),
            np.unique(bounds),
        )
        mixtures, confidence[nonempty_indices] = _infer_mixtures(evidence, penalty)
        proportions[nonempty_indices, 1:] = mixtures.T
    labels = pa.array([UNDETERMINED, *model.languages])
    is_selected = proportions > 0
    offsets = lengths_to_bounds(is_selected.sum(axis=1)).astype(np.int32)
    return {
        "lang_pred": labels.take(proportions.argmax(axis=1)),
        "score": pa.array(np.minimum(proportions.max(axis=1) * confidence, 1)),
        "languages": pa.MapArray.from_arrays(
            offsets,
            labels.take(np.nonzero(is_selected)[1]),
            pa.array(proportions[is_selected]),
        ),
    }


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 6.0
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``lang_pred``, ``score`` and ``languages`` for each row's full ``text``.

    ``languages`` maps the selected languages to their proportions, and ``lang_pred`` is the dominant language.
    ``score`` is its proportion, reduced when a text is too short to rule out other languages. Each additional language
    must improve the log-likelihood by ``penalty`` times the logarithm of the number of n-grams.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically. Rows with null or duplicate ids each get a prediction. Other columns are ignored.
    """
    languages = model.languages
    probabilities_bc = documents.sparkSession.sparkContext.broadcast(
        model.probabilities
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, SLICE_BYTES // max(1, len(languages))):
            predictions = _predict_languages(
                batch["text"], LanguageModel(languages, probabilities_bc.value), penalty
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": batch["fingerprint"],
                    **predictions,
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long"),
        text_fingerprint().alias("fingerprint"),
        sanitized_text(),
    )
    schema = "doc_id long, fingerprint long, lang_pred string, score double, languages map<string, double>"
    return texts.mapInArrow(predict_batches, schema)


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Drop rows whose dominant language is undetermined or scores below ``min_score``, preserving all columns."""
    is_rejected = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_score)
    with use_small_arrow_batches(documents.sparkSession):
        rejected = materialize(
            identify_languages(documents, model)
            .where(is_rejected)
            .select("doc_id", "fingerprint")
        )
    return join_documents(documents, rejected, "left_anti")
