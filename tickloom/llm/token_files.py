"""Store a corpus as binary files of token ids, bit-packed to the minimum width the vocabulary needs.

A folder holds ``*.tok`` files, whose names sort in document order, and a Parquet ``manifest`` that lists them.
The manifest is written last, so a folder without one is incomplete. File layout (little-endian):

    blocks          ``block_size`` bit-packed token ids each, spanning document boundaries
    block offsets   int64: the byte offset of each block, then the end of the last block
    token offsets   int64: the token offset of each document, then the total token count
    document ids    int64
    null flags      one byte per document: 1 if its id is null
    trailer         int64: bits per token, block size, block count, document count; then the magic bytes ``TOKBITS1``
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import to_binary_column, lengths_to_bounds, chunk_by_size
from tickloom.llm.bit_packing import pack_bits, packed_size, unpack_bits
from tickloom.llm.frames import sanitized_text
from tickloom.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, broadcast_tokenizer
from tickloom.sources.folders import find, escape_glob, make_folder, qualify_path

MAGIC = b"TOKBITS1"
# A multiple of 8, so that every block is byte-aligned.
BLOCK_SIZE = 4096

_TRAILER_FORMAT = "<4q8s"
_TRAILER_SIZE = struct.calcsize(_TRAILER_FORMAT)
_READ_BATCH_TOKENS = 1 << 18
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class TokenFile:
    """Random-access reader for one token file, usable with or without Spark. Reads only the requested blocks."""

    def __init__(self, path: str):
        file_system, path = _resolve_filesystem(path)
        self._file = file_system.open_input_file(path)
        trailer_offset = max(self._file.size() - _TRAILER_SIZE, 0)
        trailer = self._file.read_at(_TRAILER_SIZE, trailer_offset)
        if not trailer.endswith(MAGIC):
            self.close()
            raise ValueError(f"{path} is not a complete token file")
        self.bits, self.block_size, num_blocks, num_docs, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        num_entries = num_blocks + 2 * num_docs + 2
        index = self._file.read_at(
            8 * num_entries + num_docs, trailer_offset - 8 * num_entries - num_docs
        )
        self.block_offsets, self.token_offsets, doc_ids = np.split(
            np.frombuffer(index, "<i8", num_entries),
            [num_blocks + 1, num_blocks + num_docs + 2],
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=8 * num_entries)
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)`` in this file."""
        if not 0 <= start <= end <= self.token_offsets[-1]:
            raise IndexError(f"the file has no ids {start} to {end}")
        first_block, offset_in_block = divmod(int(start), self.block_size)
        byte_start, byte_end = self.block_offsets[
            [first_block, -(-end // self.block_size)]
        ]
        token_ids = unpack_bits(
            self._file.read_at(byte_end - byte_start, byte_start),
            self.bits,
            int(offset_in_block + end - start),
        )
        return token_ids[offset_in_block:].astype(TOKEN_ID_DTYPE)

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in ``doc_ids``."""
        return self.tokens(self.token_offsets[index], self.token_offsets[index + 1])

    def close(self) -> None:
        """Close the underlying file."""
        self._file.close()


def _write_file(
    sink: pa.NativeFile, encoded: Iterable[tuple], bit_width: int, file_tokens: int
) -> dict:
    """Write batches until the input is exhausted or ``file_tokens`` is reached, and return the manifest entry."""
    doc_ids, lengths, num_tokens, buffer = [], [], 0, np.empty(0, TOKEN_ID_DTYPE)
    for batch, token_ids, bounds in encoded:
        doc_ids += batch["doc_id"].to_pylist()
        lengths.append(np.diff(bounds))
        num_tokens += len(token_ids)
        buffer = np.concatenate([buffer, token_ids])
        full_blocks, buffer = np.split(buffer, [len(buffer) // BLOCK_SIZE * BLOCK_SIZE])
        sink.write(pack_bits(full_blocks, bit_width))
        if num_tokens >= file_tokens:
            break
    sink.write(pack_bits(buffer, bit_width))
    block_offsets = packed_size(
        np.append(np.arange(0, num_tokens, BLOCK_SIZE), num_tokens), bit_width
    )
    for section in (
        block_offsets,
        lengths_to_bounds(np.concatenate(lengths)),
        [doc_id or 0 for doc_id in doc_ids],
    ):
        sink.write(np.asarray(section, "<i8").tobytes())
    sink.write(bytes(doc_id is None for doc_id in doc_ids))
    sink.write(
        struct.pack(
            _TRAILER_FORMAT,
            bit_width,
            BLOCK_SIZE,
            len(block_offsets) - 1,
            len(doc_ids),
            MAGIC,
        )
    )
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_documents": len(doc_ids),
        "n_tokens": num_tokens,
    }


def write_token_files(
    documents: DataFrame,
    folder: str,
    eos_id: int,
    tokenizer_path: str | None = None,
    file_tokens: int = 1 << 26,
) -> None:
    """Tokenize each ``text``, append ``eos_id`` and write the token ids to a new folder in ascending ``doc_id`` order.

    The folder must be on a file system that the executors can access through pyarrow. Each file is written to a
    temporary path and renamed once complete, and a retried task writes identical bytes, so executor loss is safe.

    Null text is treated as empty and yields only the EOS token. A document is never split across files. Null ids
    sort first; rows with duplicate ids are all written, ordered by text. Empty input yields an empty manifest.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    if find(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    output_uri = qualify_path(spark, folder)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    bit_width = max(1, eos_id, *tokenizer.value[0].get_vocab().values()).bit_length()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(output_uri)
        encoded = Encoder(tokenizer, eos_id).encode(batches)
        for file_idx, first_batch in enumerate(encoded):
            file_name = f"{TaskContext.get().partitionId():07}-{file_idx:05}.tok"
            temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as sink:
                entry = _write_file(
                    sink, chain([first_batch], encoded), bit_width, file_tokens
                )
            file_system.move(temp_path, f"{root}/{file_name}")
            yield pa.record_batch(
                {
                    "file": [file_name],
                    **{key: pa.array([n], pa.int64()) for key, n in entry.items()},
                }
            )

    texts = documents.select(F.col("doc_id").cast("long"), sanitized_text())
    manifest = (
        texts.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    manifest.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    input_uri = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with closing(TokenFile(f"{input_uri}/{entry['file']}")) as file:
                for start, end in chunk_by_size(
                    np.diff(file.token_offsets), _READ_BATCH_TOKENS
                ):
                    bounds = file.token_offsets[start : end + 1]
                    yield pa.record_batch(
                        {
                            "doc_id": file.doc_ids[start:end],
                            "start": entry["start"] + bounds[:-1],
                            "n_tokens": np.diff(bounds),
                            "ids": to_binary_column(
                                file.tokens(bounds[0], bounds[-1]), bounds - bounds[0]
                            ),
                        }
                    )

    manifest = spark.read.parquet(f"{escape_glob(folder)}/manifest").select(
        "file", "start"
    )
    num_partitions = max(
        1, min(manifest.count(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    return manifest.repartitionByRange(num_partitions, "file").mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )
