"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import pytest

from tests.llm.corpus import (
    documents,
    replace_random_words,
    compute_expected_components,
    make_edge_case_documents,
    generate_text,
)
from tests.support import values
from tickloom.llm.jaccard_join import JaccardJoinConfig, find_near_duplicates


def brute_force_components(texts):
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {tuple(doc[i : i + 5]) for i in range(max(1, len(doc) - 4))}
        for doc in tokenized
    ]
    pairs = combinations(range(len(texts)), 2)
    return compute_expected_components(
        range(len(texts)),
        [
            (a, b)
            for a, b in pairs
            if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
        ],
    )


@pytest.mark.parametrize(
    "join",
    [JaccardJoinConfig(), JaccardJoinConfig(bucket_size=12, part_texts=15)],
    ids=["whole", "tiled"],
)
def test_degrees_and_components_match_brute_force(spark, join):
    page = generate_text("page", 400)
    passage = generate_text("passage", 70)
    chain = [generate_text("chain", 100)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 1, step))
    texts = [
        *(replace_random_words(page, 1 + n % 9, n) for n in range(90)),
        *[replace_random_words(page, 2, "copied")] * 120,
        *(f"{generate_text(n, n)} {passage}" for n in range(40)),
        *chain,
        *(generate_text(("alone", n), 1 + n) for n in range(40)),
        page.upper().replace(" ", " \n"),
        "round and round " * 50,
        "round and round " * 3,
    ]
    result = find_near_duplicates(documents(spark, enumerate(texts)), join)
    assert values(result, "doc_id", "n_links", "class_id") == brute_force_components(
        texts
    )


def test_matches_pairs_at_threshold_but_not_below(spark):
    def make_pair(pair_id, shared_shingles):
        words = [f"w{pair_id}_{i}" for i in range(104)]
        return [" ".join(words), " ".join(words[: shared_shingles + 4])]

    texts = [
        text
        for pair_id in range(600)
        for text in make_pair(pair_id, 80 if pair_id < 500 else 79)
    ]
    degrees = values(
        find_near_duplicates(documents(spark, enumerate(texts))),
        "n_links",
        order="doc_id",
    )
    assert degrees == [1] * 1000 + [0] * 200


def test_higher_recall_requires_more_runs():
    assert (
        JaccardJoinConfig(recall=0.9).runs()
        < JaccardJoinConfig().runs()
        < JaccardJoinConfig(recall=0.99999).runs()
    )
    assert JaccardJoinConfig(threshold=1).runs() == 1
    with pytest.raises(ValueError, match="recall"):
        JaccardJoinConfig(recall=1)


def test_handles_edge_case_rows(spark):
    actual = values(
        find_near_duplicates(make_edge_case_documents(spark)),
        "doc_id",
        "class_id",
        "n_links",
        "kept",
    )
    assert actual == [
        (n, n, int(n == 7), True) for n in (None, -9, 1, 2, 3, 4, 5, 6, 7, 7, 8, 8)
    ]
