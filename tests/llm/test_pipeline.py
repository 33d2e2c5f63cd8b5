"""Tests for the corpus pipeline and for empty-input handling in the corpus jobs."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values
from tickloom.execution import materialize
from tickloom.llm import jobs
from tickloom.llm.chat import audit_formatting


def test_each_stage_handles_edge_cases_and_injected_duplicates(spark):
    clean = [
        (
            100 + n,
            generate_text(n, 150, "bb" if n % 2 else "aa"),
            "bb" if n % 2 else "aa",
            "t",
        )
        for n in range(30)
    ]
    duplicates = [
        (200, *clean[0][1:]),
        (201, replace_random_words(clean[1][1], 1, 0), *clean[1][2:]),
    ]
    docs = make_edge_case_documents(spark).where(
        "doc_id is null or doc_id not in (-9, 6)"
    )
    docs = docs.union(with_conflicting_columns(documents(spark, clean + duplicates)))
    columns, id_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.columns == columns or name == "packing"
        id_counts[name] = Counter(
            values(docs.where("piece = 0") if name == "packing" else docs, "doc_id")
        )
    assert id_counts["language_id"] == Counter(
        [None, 5, 7, 7, 8, 8, *range(100, 130), 200, 201]
    )
    assert id_counts["exact_dedup"] == id_counts["language_id"] - Counter([7, 100])
    assert id_counts["near_dedup"] == id_counts["exact_dedup"] - Counter([201])
    assert (
        id_counts["near_dedup"]
        != id_counts["source_mixing"]
        <= id_counts["near_dedup"] + id_counts["near_dedup"]
    )
    assert id_counts["packing"] == id_counts["source_mixing"]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    tables = {
        "documents": "1L doc_id, '' text, '' lang, '' source",
        "labels": "1L doc_id, 1 quality",
        "embeddings": "1L vec_id, array(1f) embedding",
    }
    for name, columns in tables.items():
        spark.sql(f"select {columns} limit 0").write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.similar_embeddings,
        jobs.document_quality,
        jobs.document_likelihoods,
        jobs.stored_token_ids,
    ],
)
def test_job_returns_no_rows_for_empty_input(spark, empty_folder, job):
    assert job(spark, empty_folder).toArrow().num_rows == 0


def test_audit_formatting_returns_no_rows_for_empty_input(spark):
    assert (
        audit_formatting(
            spark.sql("select 1L conv_id, 1L turn, '' role, '' text limit 0")
        )
        .toArrow()
        .num_rows
        == 0
    )
