"""Tokenize text with a ``tokenizers`` file. DataFrames store token ids as binary (little-endian uint32)."""

import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from tickloom.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    flatten_bytes,
    concat_ranges,
    chunk_by_size,
    split_text_batches,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes of text encoded per batch. Larger batches benefit more from word deduplication.
_BATCH_BYTES = 32 << 20
_STEP_BYTES = 1 << 19
_CALL_BYTES = 1 << 12
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer so executors do not need its file. The default file is in ``$TOKENIZER_DIR``."""
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return spark.sparkContext.broadcast((tokenizer, _get_token_byte_lengths(tokenizer)))


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token id, or None unless words are encoded independently and losslessly."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    splits_words = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    is_plain_bpe = isinstance(model, models.BPE) and not (
        model.continuing_subword_prefix or model.end_of_word_suffix
    )
    can_span_words = any(
        token.lstrip or token.rstrip or " " in token.content
        for token in added_tokens.values()
    )
    covers_all_bytes = vocabulary.keys() >= set(pre_tokenizers.ByteLevel.alphabet())
    if (
        tokenizer.normalizer is not None
        or can_span_words
        or not (splits_words and is_plain_bpe and covers_all_bytes)
    ):
        return None
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    byte_lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return byte_lengths


class Encoder:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    A byte-level BPE never merges across the space before a word. For such tokenizers, each batch is split at those
    spaces and each distinct word is encoded once, which is several times faster.
    """

    def __init__(self, tokenizer_broadcast: Broadcast, end_id: int):
        self.tokenizer, self.widths = tokenizer_broadcast.value
        self.end_id = end_id
        added_lead_bytes = [
            token.content.encode()[0]
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.opens_word = np.arange(256) > ord(" ")
        self.opens_word[[*_UNICODE_SPACE_LEAD_BYTES, *added_lead_bytes]] = False

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield chunks of rows in order, with the token ids of their ``text`` and each row's bounds in the ids."""
        for batch in split_text_batches(batches, _BATCH_BYTES):
            chunks = list(split_text_batches([batch], _STEP_BYTES))
            texts = [chunk["text"] for chunk in chunks]
            encoded = (
                map(self._one_by_one, texts)
                if self.widths is None
                else self._by_words(texts)
            )
            for chunk, (ids, bounds) in zip(chunks, encoded, strict=True):
                yield chunk, np.insert(
                    ids, bounds[1:], self.end_id
                ), bounds + np.arange(len(bounds))
            # Spark reuses Python workers, so release the memory Arrow would otherwise retain for this batch's words.
            pa.default_memory_pool().release_unused()

    def _one_by_one(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self.tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.cast(pa.string()).to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), lengths_to_bounds(
            list(map(len, ids))
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split each text into a possibly empty prefix and space-prefixed words; return them with per-text bounds."""
        data, bounds = flatten_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = (data[:-1] == ord(" ")) & self.opens_word.take(data[1:])
        is_split[bounds - 1] = False
        split_offsets = np.flatnonzero(is_split)
        positions = np.searchsorted(split_offsets, bounds)
        return to_binary_column(
            data, np.insert(split_offsets, positions, bounds)
        ), positions + np.arange(len(positions))

    def _run_together(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many concatenated words per call, then recover word boundaries from the token byte lengths."""
        data, bounds = flatten_bytes(words)
        chunk_starts = [
            start for start, _ in chunk_by_size(np.diff(bounds), _CALL_BYTES)
        ]
        ids, _ = self._one_by_one(to_binary_column(data, bounds[[*chunk_starts, -1]]))
        return ids, np.searchsorted(lengths_to_bounds(self.widths[ids]), bounds)

    def _by_words(
        self, chunks: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words, text_bounds = zip(*map(self._cut, chunks))
        words = pa.chunked_array(words).dictionary_encode().chunks
        dictionary = words[-1].dictionary
        codes = [chunk.indices.to_numpy() for chunk in words]
        prefix_codes = np.unique(
            np.concatenate(
                [chunk[bounds[:-1]] for chunk, bounds in zip(codes, text_bounds)]
            )
        )
        word_codes = np.delete(np.arange(len(dictionary)), prefix_codes)
        encoded = [self._one_by_one(dictionary.take(prefix_codes))]
        for start, end in chunk_by_size(
            np.diff(flatten_bytes(dictionary)[1])[word_codes], _STEP_BYTES
        ):
            encoded.append(self._run_together(dictionary.take(word_codes[start:end])))
        ids = np.concatenate([part for part, _ in encoded])
        counts = np.concatenate([np.diff(bounds) for _, bounds in encoded])
        positions = np.argsort(np.concatenate([prefix_codes, word_codes]))
        starts = lengths_to_bounds(counts)[positions]
        counts = counts[positions]
        for chunk, bounds in zip(codes, text_bounds):
            lengths = counts[chunk]
            yield ids[concat_ranges(starts[chunk], lengths)], lengths_to_bounds(
                lengths
            )[bounds]
