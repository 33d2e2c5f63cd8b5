"""Test encoding, token files and packing against the reference tokenizer and with exact round trips."""

import random
from collections import Counter
from contextlib import closing
from itertools import accumulate, combinations, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    load_reference_tokenizer,
    generate_text,
    tokenizer_path,
)
from tests.support import records
from tickloom.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from tickloom.llm.token_files import TokenFile, read_token_files, write_token_files
from tickloom.llm.tokenizing import Encoder, broadcast_tokenizer


def encode_reference(texts, end_id, name="byte_bpe_50k.json"):
    encodings = load_reference_tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def get_token_ids(row):
    return np.frombuffer(row["ids"], "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_deduplicated_word_encoding_matches_reference(spark, name):
    rng = random.Random(0)
    fragments = [
        *"   \n\t\x1c\x85\xa0  ’　<'s1.é\0",
        "the",
        "ll",
        "<|endoftext|>",
        "\U0001f600",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    batches = Encoder(broadcast_tokenizer(spark, tokenizer_path(name)), 7).encode(
        [pa.record_batch({"text": texts})]
    )
    assert [
        ids[a:b].tolist() for _, ids, bounds in batches for a, b in pairwise(bounds)
    ] == encode_reference(texts, 7, name)


@pytest.mark.parametrize(("end_id", "bits"), [(0, 16), (70_000, 17)])
def test_token_files_round_trip_edge_case_rows_in_order(spark, tmp_path, end_id, bits):
    output_dir = tmp_path / "odd [name] 100%"
    write_token_files(
        make_edge_case_documents(spark), str(output_dir), end_id, file_tokens=10
    )
    rows = sorted(EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0], row[1]))
    expected = encode_reference([text for _, text, *_ in rows], end_id)
    stored = records(read_token_files(spark, str(output_dir)).orderBy("start"))
    assert [(row["doc_id"], get_token_ids(row)) for row in stored] == [
        (row[0], ids) for row, ids in zip(rows, expected)
    ]
    assert [row["start"] + row["n_tokens"] for row in stored] == list(
        accumulate(map(len, expected))
    )
    files = list(output_dir.glob("*.tok"))
    assert len(files) > 1
    assert (
        0
        < sum(file.stat().st_size for file in files)
        - sum(map(len, expected)) * bits / 8
        < 2000
    )


def test_token_file_supports_random_access_without_spark(spark, tmp_path):
    texts = [generate_text(n, 3000) for n in range(3)]
    write_token_files(
        documents(spark, [(1, text) for text in texts]), str(tmp_path), 70_000
    )
    expected = encode_reference(sorted(texts), 70_000)
    (path,), all_ids = tmp_path.glob("*.tok"), sum(expected, [])
    with closing(TokenFile(str(path))) as file:
        assert file.document(1).tolist() == expected[1]
        for start, end in [(0, 0), (4095, 4097), (4096, 8192), (5001, len(all_ids))]:
            assert file.tokens(start, end).tolist() == all_ids[start:end]
        with pytest.raises(IndexError):
            file.tokens(0, len(all_ids) + 1)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), 0)
    # Truncate the file to simulate an incomplete write.
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(str(path))


def pack_bins_sequentially(lengths, capacity, min_swap_length):
    """Return the bin count from a reference best-two-fit that packs one piece at a time."""
    remaining, bin_count = sorted(lengths, reverse=True), 0
    while remaining:
        current_bin = []
        for length in remaining.copy():
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        available = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if min(pair) >= min_swap_length and current_bin[-1] < sum(pair) <= available
        ]
        if len(current_bin) > 1 and pairs:
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                remaining.remove(length)
            remaining = sorted([*remaining, current_bin[-1]], reverse=True)
        bin_count += 1
    return bin_count


def test_swapping_smallest_piece_for_pair_reduces_bin_count():
    assert best_two_fit({4: 2, 3: 4}, 10) == [(Counter([4, 3, 3]), 2)]


@pytest.mark.parametrize("seed", range(10))
def test_histogram_packing_matches_sequential_packing(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1 + seed, 30) for _ in range(120)]
    plan = best_two_fit(Counter(lengths), 60)
    assert sorted(
        length
        for pattern, bin_count in plan
        for length in [*pattern.elements()] * bin_count
    ) == sorted(lengths)
    assert sum(bin_count for _, bin_count in plan) == min(
        pack_bins_sequentially(lengths, 60, min_swap_length)
        for min_swap_length in (1, 11)
    )


def test_packed_sequences_preserve_edge_case_documents(spark):
    extra_rows = [(100 + n, generate_text(n, n % 150)) for n in range(400)]
    corpus_df = make_edge_case_documents(spark).unionByName(
        documents(spark, extra_rows), allowMissingColumns=True
    )
    packed_df = pack_pieces(tokenize_into_pieces(corpus_df, 256, 2), 256)
    pieces = records(packed_df.orderBy("sequence_id", "offset"))
    sequences = {
        row["sequence_id"]: get_token_ids(row)
        for row in records(assemble_sequences(packed_df))
    }
    for sequence_id, sequence_pieces in groupby(pieces, itemgetter("sequence_id")):
        offsets, lengths = zip(*map(itemgetter("offset", "length"), sequence_pieces))
        assert [*offsets, len(sequences[sequence_id])] == [
            0,
            *accumulate(lengths),
        ] and sum(lengths) <= 256

    def split_document(doc_id, ids):
        bounds = [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        return [
            (doc_id, piece, a, ids[a:b])
            for piece, (a, b) in enumerate(pairwise(bounds))
        ]

    def extract_packed_piece(row):
        ids = sequences[row["sequence_id"]][row["offset"] :][: row["length"]]
        return row["doc_id"], row["piece"], row["start"], ids

    doc_ids, texts, *_ = zip(*EDGE_CASE_ROWS, *extra_rows)
    expected = [
        piece
        for document in zip(doc_ids, encode_reference(texts, 2))
        for piece in split_document(*document)
    ]
    assert sorted(map(extract_packed_piece, pieces), key=str) == sorted(
        expected, key=str
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.005 * sum(map(len, sequences.values())) / 256


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(spark.sql("select 1 doc_id, 0 piece, 9 length"), 8)
