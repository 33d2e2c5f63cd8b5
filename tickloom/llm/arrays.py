"""Vectorized NumPy and Arrow helpers for processing record batches within a task.

Ragged arrays are stored as a flat array of values plus ``offsets``, where list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> 31
    return hashes


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_bounds(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the last axis. Empty lists sum to 0."""
    totals = np.zeros((*values.shape[:-1], len(offsets) - 1))
    non_empty = np.diff(offsets) > 0
    totals[..., non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=-1)
    return totals


def segment_value_counts(
    segment_ids: np.ndarray, values: np.ndarray, bit_width: int, num_segments: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's distinct values, their counts and the offsets. Values must fit in ``bit_width`` bits."""
    keys, counts = np.unique(
        segment_ids << bit_width | values.astype(np.int64), return_counts=True
    )
    return (
        keys & (1 << bit_width) - 1,
        counts,
        np.searchsorted(keys, np.arange(num_segments + 1) << bit_width),
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge connected components along the edges ``(left, right)``. Each label is its component's smallest index."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build a binary column with one value per list, or one per matrix row if ``offsets`` is omitted."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_matrix(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a binary column into a matrix with one row per value. The column must not be empty."""
    return flatten_bytes(column)[0].view(dtype).reshape(len(column), -1)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into ``(start, end)`` ranges, each totaling at most ``limit`` plus the size of its first item."""
    chunk_starts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1))
    return pairwise([*chunk_starts.tolist(), len(sizes)])


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about ``limit`` bytes of ``text`` each, to keep working arrays small."""
    for batch in batches:
        for start, end in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy() + 1, limit
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups along with their group offsets. Input must be sorted by the integer keys."""

    def find_group_starts(batch: pa.RecordBatch) -> np.ndarray:
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
        )
        return np.flatnonzero(np.concatenate([[True], key_changed]))

    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts = find_group_starts(batch)
        pending = [batch.slice(starts[-1])]
        if starts[-1]:
            yield batch.slice(0, starts[-1]), starts
    for batch in pending:
        yield batch, np.array([0, len(batch)])
