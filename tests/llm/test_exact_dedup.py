"""Tests for exact deduplication against SQL and pure Python reference implementations."""

import hashlib
from unittest import mock

import duckdb
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import assert_same_rows, sample_archive, values
from tickloom.llm import exact_dedup, frames
from tickloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tickloom.llm.jobs import exact_copies
from tickloom.llm.jobs_sql import EXACT_COPIES


def assert_grouped_by_text(result, rows, select_id=max):
    def build_expected_row(doc_id, text, *_):
        group_ids = [
            other_id
            for other_id, other_text, *_ in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = select_id(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        return (
            doc_id,
            keep_id,
            len(group_ids),
            doc_id == keep_id,
            hashlib.sha256((text or "").encode()).hexdigest(),
        )

    actual = values(result, "doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert sorted(actual, key=str) == sorted(
        (build_expected_row(*row) for row in rows), key=str
    )


def test_sample_corpus_matches_sql_reference(spark):
    data_dir = sample_archive("0.01")
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        assert_same_rows(
            exact_copies(spark, data_dir), conn.sql(EXACT_COPIES).to_arrow_table()
        )


def test_counts_hot_key_across_many_small_filters(spark):
    rows = [(n, "hot" if n % 2 else f"text {n % 502}") for n in range(900)]
    result = find_exact_duplicates(
        documents(spark, rows, partitions=3), keep_largest=False, rows_per_filter=100
    )
    assert_grouped_by_text(result, rows, min)


def test_resolves_fingerprint_collisions_by_comparing_bytes(spark):
    def fingerprint_by_length():
        return F.length(F.coalesce("text", F.lit(""))).cast("long")

    rows = list(enumerate(["ab", "ab", "aB", "a ", " a", "abc", "é", "é"]))
    with mock.patch.object(exact_dedup, "text_fingerprint", fingerprint_by_length):
        with mock.patch.object(frames, "text_fingerprint", fingerprint_by_length):
            assert_grouped_by_text(find_exact_duplicates(documents(spark, rows)), rows)


def test_handles_edge_case_rows(spark):
    assert_grouped_by_text(
        find_exact_duplicates(make_edge_case_documents(spark)), EDGE_CASE_ROWS
    )
    deduplicated = drop_exact_duplicates(make_edge_case_documents(spark))
    assert deduplicated.columns == make_edge_case_documents(spark).columns
    assert values(deduplicated, "doc_id") == [None, -9, 2, 3, 4, 5, 6, 7, 8, 8]
