"""Corpus jobs that run the operators with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and ``embeddings``
(vec_id, embedding), each stored as ``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.embedding_dedup import find_similar_vectors
from tickloom.llm.exact_dedup import find_exact_duplicates
from tickloom.llm.frames import in_fold
from tickloom.llm.jaccard_join import find_near_duplicates
from tickloom.llm.language import identify_languages, train_language_model
from tickloom.llm.masked_lm import score_documents, train_masked_model
from tickloom.llm.mixing import assign_round_robin_weights, plan_mix
from tickloom.llm.packing import tokenize_into_pieces, pack_pieces
from tickloom.llm.quality import score_quality, train_quality_model
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.sources.folders import create_temp_folder

SEQUENCE_TOKENS, PACKING_END_ID = 1024, 2
FILE_END_ID = 0
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_COPIES = 2


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def plan_production_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix 1.5 times the corpus size, with round-robin source weights 3, 1, 2 and at most two copies."""
    return plan_mix(
        documents,
        assign_round_robin_weights(documents, SOURCE_WEIGHTS),
        MIX_VOLUME,
        MAX_COPIES,
    )


def compute_packing_layout(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the 1,024-token sequences and the CRC-32 of its token ids."""
    pieces = tokenize_into_pieces(documents, SEQUENCE_TOKENS, PACKING_END_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences using best-two-fit bin packing."""
    return compute_packing_layout(read_corpus(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    documents = read_corpus(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(
        documents, train_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate texts and mark the document with the largest id in each group as kept."""
    return find_exact_duplicates(read_corpus(spark, data_dir)).drop("fingerprint")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the production mix."""
    return plan_production_mix(read_corpus(spark, data_dir)).drop("fingerprint")


def stored_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed token files, then read them back and checksum each document's token ids."""
    output_dir = output or create_temp_folder(spark)
    write_token_files(read_corpus(spark, data_dir), output_dir, FILE_END_ID)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(read_corpus(spark, data_dir)).drop("fingerprint")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with a cosine similarity of at least 0.9 and label their connected components."""
    return find_similar_vectors(read_corpus(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels from training."""
    documents = read_corpus(spark, data_dir)
    held_out = in_fold(5, 0)
    weights = train_quality_model(
        documents, read_corpus(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(documents, weights).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's pseudo-likelihood under a masked language model trained on the full corpus."""
    documents = read_corpus(spark, data_dir)
    return score_documents(documents, train_masked_model(documents))
