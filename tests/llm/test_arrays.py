"""Tests for the vectorised helpers against pure Python reference implementations."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import compute_expected_components
from tickloom.llm.arrays import merge_labels, rebatch_by_group
from tickloom.llm.bit_packing import pack_bits, unpack_bits
from tickloom.llm.quotient_filter import QuotientFilter
from tickloom.llm.words import Words, hash_ngrams

hypothesis_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(
    st.lists(st.text("ab é!.\n\0", max_size=40), min_size=1, max_size=5),
    st.integers(1, 5),
    st.booleans(),
)
def test_ngram_hashes_match_iff_ngrams_match(texts, n, split_symbols):
    words = Words.of(pa.array(texts), split_symbols)
    hashes, bounds = hash_ngrams(words.hashes(), words.bounds, n)
    tokenized = [
        re.findall(r"[abé]+|[!.\0]+" if split_symbols else r"[^ \n]+", text)
        for text in texts
    ]
    expected = [
        [tuple(doc[i : i + n]) for i in range(max(len(doc) - n + 1, bool(doc)))]
        for doc in tokenized
    ]
    assert np.diff(bounds).tolist() == list(map(len, expected))
    ngrams = sum(expected, [])
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@hypothesis_settings
@given(st.integers(1, 64), st.lists(st.integers(0, 2**64 - 1), max_size=200))
def test_bit_packing_matches_little_endian_integer(bit_width, numbers):
    numbers = [number % 2**bit_width for number in numbers]
    packed = pack_bits(np.array(numbers, np.uint64), bit_width)
    expected = sum(number << i * bit_width for i, number in enumerate(numbers))
    assert packed == expected.to_bytes((len(numbers) * bit_width + 7) // 8, "little")
    assert unpack_bits(packed, bit_width, len(numbers)).tolist() == numbers


def test_pack_bits_rejects_value_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


@hypothesis_settings
@given(
    st.sampled_from([3, 8, 60]),
    st.lists(st.lists(st.integers(0, 2**60 - 1), min_size=1), min_size=1),
)
def test_quotient_filter_merge_is_lossless(bit_width, parts):
    parts = [[number % 2**bit_width for number in part] for part in parts]
    filters = [
        QuotientFilter.of(
            *np.unique_counts(np.array(part, np.uint64)), bit_width
        ).to_bytes()
        for part in parts
    ]
    fingerprints, counts = QuotientFilter.merge(
        list(map(QuotientFilter.from_bytes, filters))
    ).items()
    assert list(zip(fingerprints.tolist(), counts)) == sorted(
        Counter(sum(parts, [])).items()
    )


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=2, max_size=40)
)
def test_merge_labels_assigns_min_index_in_component(edges):
    labels = np.arange(30)
    for edge_batch in np.array_split(np.array(edges), 2):
        labels = merge_labels(labels, *edge_batch.T)
    assert labels.tolist() == [
        component_id
        for *_, component_id in compute_expected_components(range(30), edges)
    ]


def test_rebatching_does_not_split_groups():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2, 3], [3], [4])
    ]
    rebatched = rebatch_by_group(batches, ["key"])
    actual = [
        batch["key"][start:end].to_pylist()
        for batch, bounds in rebatched
        for start, end in pairwise(bounds)
    ]
    assert actual == [[1, 1, 1], [2], [3, 3], [4]]
