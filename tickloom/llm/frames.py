"""DataFrame helpers shared by the corpus operators."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.frames import broadcast_if_small
from tickloom.session import overridden

SMALL_BATCH_BYTES = 4 << 20


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches sent to Python to a few megabytes for jobs run inside this context manager.

    Executors hold several off-heap copies of each batch, and retain that memory for later tasks.
    """
    return overridden(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SMALL_BATCH_BYTES)}
    )


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def text_fingerprint() -> Column:
    """Return a 64-bit hash of ``text``, treating null as an empty string."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def join_documents(
    documents: DataFrame, metadata: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to a narrow, materialized ``metadata`` DataFrame on ``doc_id`` and ``fingerprint``.

    The text fingerprint distinguishes rows with null or duplicate ids. Texts are not shuffled if the metadata is small
    enough to broadcast. An inner join adds the other metadata columns, whose names must not clash with existing ones.
    """
    metadata = broadcast_if_small(metadata).alias("facts")
    documents = documents.alias("documents")
    join_condition = F.col("documents.doc_id").eqNullSafe(F.col("facts.doc_id")) & (
        text_fingerprint() == metadata["fingerprint"]
    )
    extra_columns = [
        metadata[name]
        for name in metadata.columns
        if how == "inner" and name not in ("doc_id", "fingerprint")
    ]
    return documents.join(metadata, join_condition, how).select(
        "documents.*", *extra_columns
    )


def bounded_sample(rows: DataFrame, key: str, count: int, size: int) -> DataFrame:
    """Deterministically sample up to ``size`` of the ``count`` input rows by hashing ``key``."""
    hash_bucket = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(max(count, 1)))
    return rows.where(hash_bucket < 2 * size).orderBy(hash_bucket, key).limit(size)
