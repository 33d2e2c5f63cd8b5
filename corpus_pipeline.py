"""Pipeline that turns raw documents into packed training sequences. Part of ``tickloom.llm``.

Each stage takes the Spark session, the previous stage's output, and the input data directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.execution import materialize
from tickloom.llm.exact_dedup import drop_exact_duplicates
from tickloom.llm.jaccard_join import drop_near_duplicates
from tickloom.llm.jobs import compute_packing_layout, plan_production_mix, read_corpus
from tickloom.llm.language import drop_unidentified, train_language_model
from tickloom.llm.mixing import apply_mix


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop documents with no majority language.

    Null texts and texts without letters are dropped too. If no document has a language label, all are dropped.
    """
    return drop_unidentified(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID per near-duplicate cluster. Null IDs and blank texts are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times to match the source weights. Upsampled copies share the same ID."""
    return apply_mix(docs, plan_production_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, including duplicate rows, a position in a training sequence."""
    return compute_packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
