"""Pack documents into fixed-capacity training sequences using best-two-fit bin packing.

See Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991). Pieces of equal length are
interchangeable, so the packing is planned on the length histogram, whose size depends only on the capacity.
Spark then ranks the pieces of each length and looks up their slots. The result matches a single sequential run over
the whole corpus: no capacity is wasted at partition boundaries.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.execution import materialize
from tickloom.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
)
from tickloom.llm.frames import sanitized_text
from tickloom.llm.tokenizing import Encoder, broadcast_tokenizer
from tickloom.operators.frames import broadcast_if_small

ROWS_PER_SALT = 1_000_000
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    documents: DataFrame, capacity: int, eos_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split anything longer than ``capacity`` into pieces of that size.

    The remainder goes in the first piece. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within
    the document), ``length`` and ``ids``. Null text is treated as empty and yields only the EOS token. Every row is a
    separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, bounds in Encoder(tokenizer, eos_id).encode(batches):
            doc_lengths = np.diff(bounds)
            num_pieces = -(-doc_lengths // capacity)
            row_idx = parent_indices(lengths_to_bounds(num_pieces))
            piece_idx = concat_ranges(np.zeros_like(num_pieces), num_pieces)
            piece_ends = (
                doc_lengths[row_idx] - (num_pieces[row_idx] - 1 - piece_idx) * capacity
            )
            piece_lengths = np.minimum(piece_ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_ends - piece_lengths,
                    "length": piece_lengths,
                    "ids": to_binary_column(
                        token_ids, lengths_to_bounds(piece_lengths)
                    ),
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), sanitized_text())
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _find_best_fit_pair(
    length_counts: np.ndarray, free_space: int, min_length: int
) -> list[int]:
    """Return the two available lengths of at least ``min_length`` with the largest sum that fits, or an empty list."""
    lengths = np.flatnonzero(length_counts[min_length:free_space]) + min_length
    indices = np.arange(len(lengths))
    pair_idx = np.minimum(
        np.searchsorted(lengths, free_space - lengths, "right") - 1,
        indices - (length_counts[lengths] == 1),
    )
    larger = lengths[pair_idx >= 0]
    smaller = lengths[pair_idx[pair_idx >= 0]]
    if not len(larger):
        return []
    best_idx = np.argmax(larger + smaller)
    return [int(larger[best_idx]), int(smaller[best_idx])]


def _fill_bin(
    length_counts: np.ndarray, capacity: int, min_swap_length: int
) -> tuple[Counter, int]:
    """Fill a bin greedily, longest piece first, then swap the smallest piece for two if they fit more tightly.

    Returns the bin's pattern (piece count per length) and the number of consecutive bins that repeat it.
    """
    length_counts, free_space, selected = length_counts.copy(), capacity, []
    while len(candidates := np.flatnonzero(length_counts[: free_space + 1])):
        selected.append(int(candidates[-1]))
        length_counts[selected[-1]] -= 1
        free_space -= selected[-1]
    if free_space and len(selected) > 1:
        pair = _find_best_fit_pair(
            length_counts, free_space + selected[-1], min_swap_length
        )
        if sum(pair) > selected[-1]:
            selected[-1:] = pair
            np.subtract.at(length_counts, pair, 1)
    pattern = Counter(selected)
    return pattern, 1 + int(
        min(length_counts[length] // count for length, count in pattern.items())
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Plan the packing for a length histogram, returning each bin pattern and the number of bins that use it.

    Swapping in very short pieces uses up the best fillers for later gaps, so the published rule only swaps in pieces
    over a sixth of the capacity. That is not always better, so plan with and without it and keep the plan with fewer
    bins.
    """

    def build_plan(min_swap_length: int) -> Counter:
        length_counts = np.zeros(capacity + 1, np.int64)
        pattern_counts = Counter()
        length_counts[list(histogram)] = list(histogram.values())
        while length_counts.any():
            pattern, num_bins = _fill_bin(length_counts, capacity, min_swap_length)
            length_counts[list(pattern)] -= num_bins * np.array(list(pattern.values()))
            pattern_counts[tuple(pattern.elements())] += num_bins
        return pattern_counts

    best_plan = min(build_plan(1), build_plan(capacity // 6 + 1), key=Counter.total)
    return [(Counter(lengths), num_bins) for lengths, num_bins in best_plan.items()]


def _build_slot_table(plan: list[tuple[Counter, int]]) -> pa.Table:
    """Build a lookup table with the range of piece ranks assigned to each bin pattern and length."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_bins in plan:
        offset = 0
        for length, count in pattern.items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + num_bins * count,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += num_bins * count
            offset += length * count
        sequence_id += num_bins
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )


def _rank_pieces(pieces: DataFrame, num_salts: int) -> DataFrame:
    """Assign a zero-based rank within each length, salting to avoid skew from common lengths."""
    pieces = pieces.withColumn(
        "salt", F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.lit(num_salts))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    salt_offsets = materialize(
        pieces.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("row")
    )
    numbered = pieces.withColumn("place", row_number).join(
        broadcast_if_small(salt_offsets), ["length", "salt"]
    )
    return numbered.select(
        "length", "row", (F.col("before") + F.col("place") - 1).alias("rank")
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add contiguous, zero-based ``sequence_id`` and ``offset`` columns to rows of ``doc_id``, ``piece``, ``length``.

    Existing columns with those two names are replaced and all others are preserved. Duplicate rows are each packed,
    ties are broken by row values, and empty input yields empty output. Raises ValueError if a length is outside 1 to
    ``capacity``.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    spark = pieces.sparkSession
    slots = broadcast_if_small(
        spark.createDataFrame(_build_slot_table(best_two_fit(histogram, capacity)))
    )
    max_count = max(histogram.values(), default=0)
    num_salts = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), max_count // ROWS_PER_SALT
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    return (
        _rank_pieces(
            materialized.select("length", F.struct("*").alias("row")), num_salts
        )
        .join(slots, "length")
        .where((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "row.*",
            F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            (
                F.col("first_offset")
                + relative_rank % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
