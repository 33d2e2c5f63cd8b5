"""Vectorized 64-bit hashing of words and n-grams over batches of text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import (
    lengths_to_bounds,
    flatten_bytes,
    splitmix64,
    parent_indices,
    concat_ranges,
)

_SPACE, _WORD, _SYMBOL = range(3)
_BYTE_KINDS = np.array(
    [
        (
            _SPACE
            if bytes([b]).isspace()
            else _WORD if b > 127 or bytes([b]).isalnum() else _SYMBOL
        )
        for b in range(256)
    ],
    np.uint8,
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Byte offsets and lengths of the words in UTF-8 ``data``. ``bounds`` delimits the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split_symbols: bool = False) -> "Words":
        """Split on ASCII whitespace. With ``split_symbols``, each run of ASCII punctuation is a separate word."""
        data, text_bounds = flatten_bytes(texts)
        kinds = (_BYTE_KINDS if split_symbols else np.minimum(_BYTE_KINDS, _WORD)).take(
            data
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = kinds[1:] != kinds[:-1]
        is_boundary[text_bounds] = True
        run_bounds = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(kinds[run_bounds[:-1]] != _SPACE)
        starts = run_bounds[word_runs]
        return cls(
            data,
            starts,
            run_bounds[word_runs + 1] - starts,
            np.searchsorted(starts, text_bounds),
        )

    def hashes(self) -> np.ndarray:
        """Return one hash per word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return splitmix64(
                chunks + remaining.astype(np.uint64) * _ROLLING_HASH_MULTIPLIER
            )

        hashes = hash_chunks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        np.add.at(
            hashes,
            indices,
            hash_chunks(
                self.starts[indices] + offsets, self.lengths[indices] - offsets
            ),
        )
        return hashes


def hash_ngrams(
    items: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's n-gram hashes and their bounds. A non-empty list shorter than ``n`` yields one hash."""
    lengths = np.diff(bounds)
    padded = np.zeros(len(items) + (n - 1) * len(bounds), np.uint64)
    padded[np.arange(len(items)) + (n - 1) * parent_indices(bounds)] = items
    hashes = np.full(len(padded) - n + 1, n, np.uint64)
    for offset in range(n):
        hashes *= _ROLLING_HASH_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    counts = np.maximum(lengths - n + 1, np.minimum(lengths, 1))
    return splitmix64(
        hashes[concat_ranges(bounds[:-1] + (n - 1) * np.arange(len(lengths)), counts)]
    ), lengths_to_bounds(counts)
