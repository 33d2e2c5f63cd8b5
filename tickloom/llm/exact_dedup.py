"""Find exact duplicate texts, using counting quotient filters to restrict text comparison to likely duplicates.

Each partition counts its 64-bit fingerprints in one filter per shard (a range of fingerprints). The filters are then
merged by shard. A fingerprint with a count of one guarantees a unique text; the rest are compared byte by byte.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.execution import materialize
from tickloom.llm.frames import join_documents, text_fingerprint
from tickloom.llm.quotient_filter import QuotientFilter
from tickloom.operators.frames import join_skewed_groups

ROWS_PER_FILTER = 1 << 20


def _buffer_fingerprints(
    batches: Iterator[pa.RecordBatch], flush_threshold: int
) -> Iterator[np.ndarray]:
    """Yield a partition's fingerprints as arrays, flushing whenever at least ``flush_threshold`` are buffered."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy().view(np.uint64))
        if (count := count + len(batch)) >= flush_threshold:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def find_duplicate_fingerprints(
    rows: DataFrame, rows_per_filter: int = ROWS_PER_FILTER
) -> DataFrame:
    """Return each duplicated ``fingerprint`` in a materialized DataFrame, with its number of ``occurrences``."""
    shard_bits = max(4, (rows.count() // rows_per_filter).bit_length())
    filter_bits = 64 - shard_bits

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _buffer_fingerprints(batches, rows_per_filter):
            fingerprints, counts = np.unique(chunk, return_counts=True)
            shards, starts = np.unique(fingerprints >> filter_bits, return_index=True)
            fingerprints &= np.uint64((1 << filter_bits) - 1)
            filters = (
                QuotientFilter.of(
                    fingerprints[start:end], counts[start:end], filter_bits
                )
                for start, end in pairwise([*starts, None])
            )
            yield pa.record_batch(
                {
                    "shard": shards.astype(np.int64),
                    "filter": [qf.to_bytes() for qf in filters],
                }
            )

    def merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        for shard, shard_records in groupby(records, itemgetter("shard")):
            filters, unmerged_slots = [], 0
            for record in shard_records:
                filters.append(QuotientFilter.from_bytes(record["filter"]))
                if (
                    unmerged_slots := unmerged_slots + len(filters[-1].slots)
                ) > rows_per_filter:
                    filters = [QuotientFilter.merge(filters)]
                    unmerged_slots = 0
            fingerprints, counts = QuotientFilter.merge(filters).items()
            duplicates = (
                fingerprints[counts > 1] | np.uint64(shard << filter_bits)
            ).view(np.int64)
            yield pa.record_batch(
                {"fingerprint": duplicates, "occurrences": counts[counts > 1]}
            )

    filters = rows.select("fingerprint").mapInArrow(
        build_filters, "shard long, filter binary"
    )
    by_shard = filters.repartition(1 << shard_bits, "shard").sortWithinPartitions(
        "shard"
    )
    return by_shard.mapInArrow(merge_filters, "fingerprint long, occurrences long")


def _verify_candidates(candidates: DataFrame, keep_largest: bool) -> DataFrame:
    """Group candidates by exact text, salting the join with ``sqrt(occurrences)`` salts per group to reduce skew."""
    num_salts = F.floor(F.sqrt("occurrences"))
    candidates = candidates.withColumns(
        {"salts": num_salts, "salt": F.pmod(F.xxhash64("doc_id"), num_salts)}
    ).drop("fingerprint")
    groups = candidates.groupBy("text", "salts").agg(
        (F.max if keep_largest else F.min)("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    groups = groups.withColumns(
        {"text_sha256": F.sha2("text", 256), "fingerprint": text_fingerprint()}
    )
    groups = groups.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    return candidates.join(groups.hint("merge"), ["salt", "text"])


def find_exact_duplicates(
    documents: DataFrame,
    keep_largest: bool = True,
    rows_per_filter: int = ROWS_PER_FILTER,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``fingerprint`` for every row.

    Rows are grouped by identical ``text`` of any length, with null treated as empty. ``keep_id`` is the group's largest
    ``doc_id`` (smallest if ``keep_largest`` is false), and is null only if all its ids are. Repeated rows are each
    counted and get the same result. Empty input produces empty output, and other columns are ignored.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digests = materialize(
        texts.select(
            "doc_id",
            F.sha2("text", 256).alias("text_sha256"),
            text_fingerprint().alias("fingerprint"),
        )
    )
    duplicate_fingerprints = materialize(
        find_duplicate_fingerprints(digests, rows_per_filter)
    )
    with_counts = materialize(
        join_skewed_groups(
            digests, duplicate_fingerprints, ["fingerprint"], "occurrences"
        )
    )
    is_unique = F.col("occurrences").isNull()
    unique_rows = with_counts.where(is_unique).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    candidates = materialize(
        join_documents(
            texts, with_counts.where(~is_unique).drop("text_sha256").distinct()
        )
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    columns = ["doc_id", "keep_id", "group_size", is_kept, "text_sha256", "fingerprint"]
    return unique_rows.select(columns).union(
        _verify_candidates(candidates, keep_largest).select(columns)
    )


def drop_exact_duplicates(documents: DataFrame, keep_largest: bool = True) -> DataFrame:
    """Deduplicate by text, preserving all columns. Ties on ``doc_id`` keep the row whose JSON sorts first."""
    duplicates = find_exact_duplicates(documents, keep_largest).where(
        F.col("group_size") > 1
    )
    duplicates = materialize(
        duplicates.groupBy("doc_id", "fingerprint", "kept").count()
    )
    is_tie = F.col("kept") & (F.col("count") > 1)
    untied_rows = join_documents(
        documents, duplicates.where(~F.col("kept") | is_tie), "left_anti"
    )
    if duplicates.where(is_tie).isEmpty():
        return untied_rows
    tied_rows = join_documents(documents, duplicates.where(is_tie), "left_semi")
    tied_rows = tied_rows.select(
        F.coalesce("text", F.lit("")).alias("text"), F.struct("*").alias("row")
    )
    return untied_rows.union(
        tied_rows.groupBy("text")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
