"""Tests for the language identification, quality and masked language models on held-out documents."""

import math
import random
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import records, sample_archive, values
from tickloom.llm import masked_lm, quality, window_network
from tickloom.llm.jobs import document_languages, document_quality, read_corpus
from tickloom.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tickloom.llm.words import Words
from tickloom.sources import folders


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (n, generate_text(n, 300, language), language)
        for n in range(10)
        for language in SYLLABLES
    ]
    return train_language_model(documents(spark, [*rows, (99, "123", "digits")]))


def test_identifies_language_proportions_in_multilingual_text(spark, language_model):
    aa_text, bb_text, cc_text = (
        generate_text("new", 1000, language) for language in SYLLABLES
    )
    texts = [
        aa_text,
        aa_text[:3000] + " ein",
        f"{aa_text[:1000]} {bb_text[:3000]}",
        f"{aa_text[:900]} {bb_text[:900]} {cc_text[:1200].upper()}",
    ]
    actual = records(
        identify_languages(documents(spark, enumerate(texts)), language_model).orderBy(
            "doc_id"
        )
    )
    expected = [
        {"aa": 1},
        {"aa": 1},
        {"aa": 0.25, "bb": 0.75},
        {"aa": 0.3, "bb": 0.3, "cc": 0.4},
    ]
    assert [dict(row["languages"]) for row in actual] == [
        pytest.approx(shares, abs=0.02) for shares in expected
    ]
    assert [row["lang_pred"] for row in actual] == ["aa", "aa", "bb", "cc"]
    assert values(
        drop_unidentified(documents(spark, enumerate(texts)), language_model), "doc_id"
    ) == [0, 1, 2]


def test_language_id_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    actual = values(
        identify_languages(docs, train_language_model(docs)),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for *_, score in actual
    )
    assert [
        (doc_id, score) for doc_id, language, score in actual if language == "und"
    ] == [(n, 0) for n in (1, 2, 3, 4)]
    assert [language for doc_id, language, _ in actual if doc_id in (None, 5, 7)] == [
        "aa",
        "aa",
        "bb",
        "bb",
    ]
    untrained_model = train_language_model(docs.where("lang is null"))
    assert set(values(identify_languages(docs, untrained_model), "lang_pred")) == {
        "und"
    }


def test_language_id_accuracy_on_held_out_documents(spark):
    data_dir = sample_archive("0.01")
    held_out = (
        document_languages(spark, data_dir)
        .where("held_out")
        .join(read_corpus(spark, data_dir), "doc_id")
    )
    assert (
        np.mean(
            [
                predicted == label
                for predicted, label in values(held_out, "lang_pred", "lang")
            ]
        )
        > 0.98
    )


def test_quality_model_accuracy_on_held_out_documents(spark):
    data_dir = sample_archive("0.1")
    held_out = document_quality(spark, data_dir).where("held_out")
    labelled = held_out.join(read_corpus(spark, data_dir, "labels"), "doc_id")
    predicted, labels = np.transpose(values(labelled, "predicted", "quality"))
    assert predicted[labels == 1].mean() > 0.98 and predicted[labels == 0].mean() < 0.05


def test_quality_model_trains_across_shards_on_bounded_sample(spark):
    # Each synthetic low-quality document repeats a single word that is unique to it.
    docs = documents(
        spark,
        [(n, generate_text(n, 80) if n % 2 else f"junk{n} " * 80) for n in range(300)],
    )
    labels = docs.where("doc_id < 200").select(
        "doc_id", (F.col("doc_id") % 2).alias("quality")
    )
    weights = quality.train_quality_model(
        docs, labels, quality.Training(max_rows=120, shard_bytes=30_000)
    )
    scores = values(
        quality.score_quality(docs.where("doc_id >= 200"), weights), "doc_id", "score"
    )
    assert all(round(score) == doc_id % 2 for doc_id, score in scores)
    assert 0 < np.count_nonzero(weights) < 500


def test_quality_model_handles_edge_case_rows_and_labels(spark):
    docs = make_edge_case_documents(spark)
    label_values = (
        "(1, 0), (5, 1), (7, 1), (7, 0), (8, 1), (4, null), (null, 1), (6, 3), (77, 1)"
    )
    labels = spark.sql(f"values {label_values} as labels(doc_id, quality)")
    scores = values(
        quality.score_quality(docs, quality.train_quality_model(docs, labels)),
        "doc_id",
        "score",
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < score < 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] == dict(scores)[3] < dict(scores)[5]
    untrained_model = quality.train_quality_model(docs, labels.limit(0))
    assert set(values(quality.score_quality(docs, untrained_model), "score")) == {0.5}


@pytest.fixture(scope="module")
def network():
    return np.random.default_rng(0).normal(0, 0.3, window_network.NUM_PARAMETERS)


def test_token_probabilities_sum_to_one(network):
    context = [5, 9, window_network.PADDING_ID, 300]
    windows = np.array(
        [[*context, token] for token in range(window_network.VOCABULARY_SIZE)],
        np.uint16,
    )
    assert np.exp(
        window_network.log_probabilities(network, windows)
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    windows = window_network.windows(rng.integers(0, 200, 50), np.array([0, 1, 1, 50]))
    direction = 1e-6 * rng.normal(size=len(network))
    f_plus, f_minus = (
        window_network.log_probabilities(network + sign * direction, windows).sum()
        for sign in (1, -1)
    )
    assert window_network.gradient(network, windows) @ direction == pytest.approx(
        (f_minus - f_plus) / 2, rel=1e-4
    )


def test_context_window_excludes_target_and_pads_at_document_boundaries():
    pad = window_network.PADDING_ID
    expected = [[pad, pad, 2, pad, 1], [pad, 1, pad, pad, 2], [pad, pad, pad, pad, 3]]
    assert (
        window_network.windows(np.array([1, 2, 3]), np.array([0, 2, 3])).tolist()
        == expected
    )


def test_masked_model_uses_bidirectional_context(spark):
    def generate_word_pairs(seed):
        return " ".join(
            f"left{n} right{n}" for n in random.Random(seed).choices(range(20), k=100)
        )

    corpus = documents(spark, [(n, generate_word_pairs(n)) for n in range(200)])
    model = masked_lm.train_masked_model(
        corpus, masked_lm.TrainingConfig(rounds=2, shard_windows=160)
    )
    shuffled_text = " ".join(
        random.Random(0).sample(generate_word_pairs(-1).split(), 200)
    )
    held_out = documents(
        spark,
        enumerate([generate_word_pairs(1000), shuffled_text, generate_text(0, 200)]),
    )
    ordered, shuffled, unseen = values(
        masked_lm.score_documents(held_out, model), "mean_log_prob", order="doc_id"
    )
    # With unidirectional context, every other token would be a 1-in-20 guess.
    assert ordered > -math.log(20) / 4 and ordered > shuffled > unseen


def test_scores_rare_words_by_frequency_and_unseen_words_by_spelling(spark):
    common = " ".join(f"common{n}" for n in range(4000))
    # Pick three anagrams from the same word class, seen five times, once and never in training.
    anagrams = pa.array(
        ["x" + "".join(letters) for letters in permutations("abcdefgh")]
    )
    classes = Words.of(anagrams).hashes().view(np.int64) % masked_lm._WORD_CLASSES
    repeated, singleton, unseen = anagrams.filter(
        classes == np.bincount(classes).argmax()
    )[:3].to_pylist()
    model = masked_lm.train_masked_model(
        documents(spark, enumerate([common] * 6 + [repeated] * 5 + [singleton]))
    )
    scored = masked_lm.score_documents(
        documents(spark, enumerate([repeated, singleton, unseen])), model
    )
    scores = values(scored, "log_prob", order="doc_id")
    assert 0 > scores[0] > scores[1] > scores[2] + 10
    assert scores[0] - scores[1] == pytest.approx(math.log(5), abs=1e-4)
    assert model.word_counts.count() == 4002


def test_large_vocabulary_probabilities_sum_to_nearly_one(spark):
    words = [f"word{n}" for n in range(20_000)]
    corpus = documents(spark, enumerate([" ".join(words)] * 30))
    model = masked_lm.train_masked_model(corpus)
    total = np.exp(
        values(
            masked_lm.score_documents(documents(spark, enumerate(words)), model),
            "log_prob",
        )
    ).sum()
    assert 0.98 < total <= 1


@pytest.mark.parametrize("length", [1, 60])
def test_every_position_is_a_training_target(spark, length):
    text = " ".join(f"word{n}" for n in range(length))
    model = masked_lm.train_masked_model(documents(spark, [(0, text)]))
    words = Words.of(pa.array([text]))
    windows = window_network.windows(
        model.vocabulary.tokens(words.hashes().view(np.int64)), words.bounds
    )
    initial_params = window_network.initial_parameters(model.vocabulary.counts)
    before, after = (
        window_network.log_probabilities(params, windows)
        for params in (initial_params, model.parameters)
    )
    assert (after > before + 0.5).all()


def generate_rare_word_texts(num_texts, vocab_size):
    """Generate synthetic texts in which most words are too rare to get a dedicated token."""
    words = [f"word{n}" for n in range(vocab_size)]
    return [
        " ".join(random.Random(seed).choices(words, k=5000))
        for seed in range(num_texts)
    ]


def test_training_and_scoring_leave_no_tokens_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "_shared_root", lambda _: str(tmp_path))
    corpus = documents(spark, enumerate(generate_rare_word_texts(20, 20_000)))
    model = masked_lm.train_masked_model(corpus)
    training_files = set(tmp_path.rglob("*.parquet"))
    assert {tuple(pq.read_schema(file).names) for file in training_files} == {
        ("is_word", "key", "count")
    }
    assert values(masked_lm.score_documents(corpus, model), "n_tokens") == [5000] * 20
    assert (
        sum(
            file.stat().st_size
            for file in set(tmp_path.rglob("*.parquet")) - training_files
        )
        < 20_000
    )


def test_scores_match_for_broadcast_and_joined_word_counts(spark):
    model = masked_lm.train_masked_model(
        documents(spark, enumerate(generate_rare_word_texts(10, 20_000)))
    )
    partly_unseen = documents(
        spark, enumerate([*generate_rare_word_texts(3, 25_000), None])
    )
    join_scores, hybrid_scores, broadcast_scores = (
        values(
            masked_lm.score_documents(partly_unseen, model, broadcast_words),
            "doc_id",
            "n_tokens",
            "log_prob",
        )
        for broadcast_words in (0, 12_000, 20_000)
    )
    assert join_scores == hybrid_scores == broadcast_scores and len(join_scores) == 4


def test_shard_bundling_reduces_state_count_without_changing_parameters(
    spark, monkeypatch
):
    corpus = documents(spark, [(n, generate_text(n, 50)) for n in range(256)])
    config_64_shards = masked_lm.TrainingConfig(
        rounds=1, shard_windows=200, min_steps=1
    )
    model = masked_lm.train_masked_model(corpus, config_64_shards)
    bundles, num_bundles = masked_lm._bundle_shards(
        masked_lm._tokenize_distinct_texts(corpus, model.vocabulary), config_64_shards
    )
    assert bundles.count() == num_bundles == 16
    monkeypatch.setattr(masked_lm, "_BUNDLE_SHARDS", 1)
    unbundled_model = masked_lm.train_masked_model(corpus, config_64_shards)
    np.testing.assert_allclose(
        model.parameters, unbundled_model.parameters, rtol=1e-6, atol=1e-7
    )


def test_likelihood_is_deterministic_for_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    columns = "doc_id", "n_tokens", "log_prob", "mean_log_prob"
    scores, repartitioned_scores = (
        values(
            masked_lm.score_documents(
                docs, masked_lm.train_masked_model(training_docs)
            ),
            *columns,
        )
        for training_docs in (docs, docs.repartition(3))
    )
    assert scores == repartitioned_scores and len(scores) == len(EDGE_CASE_ROWS)
    assert scores[2:5] == [(n, 0, 0, None) for n in (1, 2, 3)] and scores[6][:2] == (
        5,
        120_000,
    )
    assert all(
        -math.inf < log_prob < 0 for _, num_tokens, log_prob, _ in scores if num_tokens
    )
