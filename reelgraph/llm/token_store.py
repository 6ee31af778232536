"""On-disk storage for token ids, entropy-coded in independently decodable blocks.

A store is a directory containing:

- `frequencies`: the shared `(id, frequency)` table used to encode all blocks;
- `blocks`: binary block files, with documents in ascending id order;
- `index`: each file's `first_doc_id`, `last_doc_id`, `n_docs`, `n_tokens` and global token offset, `start`.

Block layout (little-endian): `HEADER`, document ids and token counts (64 bits each), rANS states (64 bits per
lane), the encoded stream (32-bit words), a CRC-32 of all preceding fields, and a line feed.
"""

import math
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from reelgraph.llm import rans
from reelgraph.llm.batches import (
    Batches,
    binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    split_batches_by_bytes,
    sum_over_tasks,
)
from reelgraph.llm.rans import CorruptDataError, FrequencyTable
from reelgraph.llm.raw_files import read_files, write_frames
from reelgraph.llm.tokenizer import ID_TYPE, encode_documents
from reelgraph.operators.ranking import with_running_total
from reelgraph.operators.skew import balanced_join
from reelgraph.storage import materialize, scratch_folder

MAGIC = b"RAN1"
# Magic bytes, frequency table checksum, and the counts of documents, lanes and stream words.
HEADER = "<4sIIIQ"
TRAILER = "<Ic"
FIELD_TYPES = [np.dtype(name) for name in ("<i8", "<i8", "<i8", "<u4")]
BLOCK_TOKENS = 1 << 20
BLOCKS_PER_FILE = 8
FILE_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"


class Block(NamedTuple):
    """A group of complete documents and their entropy-coded token ids."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    states: np.ndarray
    words: np.ndarray

    def to_bytes(self, table: FrequencyTable) -> bytes:
        """Serialize the block to its on-disk format."""
        header = struct.pack(
            HEADER,
            MAGIC,
            table.checksum,
            len(self.doc_ids),
            len(self.states),
            len(self.words),
        )
        body = b"".join(
            [
                header,
                *(
                    field.astype(dtype).tobytes()
                    for field, dtype in zip(self, FIELD_TYPES)
                ),
            ]
        )
        return body + struct.pack(TRAILER, zlib.crc32(body), b"\n")


def read_blocks(
    content: bytes | memoryview, table: FrequencyTable, file: str
) -> Iterator[Block]:
    """Yield the blocks of one file, validating each block's CRC and frequency table checksum."""
    start = 0
    while start < len(content):
        error = CorruptDataError(
            f"The block at byte {start} of {file} is damaged or has another frequency table."
        )
        fields, end = [], start + struct.calcsize(HEADER)
        if end > len(content):
            raise error
        magic, table_checksum, n_docs, n_lanes, n_words = struct.unpack_from(
            HEADER, content, start
        )
        for dtype, count in zip(FIELD_TYPES, (n_docs, n_docs, n_lanes, n_words)):
            fields.append(content[end : (end := end + count * dtype.itemsize)])
        trailer = struct.pack(TRAILER, zlib.crc32(content[start:end]), b"\n")
        if (magic, table_checksum, bytes(content[end : end + len(trailer)])) != (
            MAGIC,
            table.checksum,
            trailer,
        ):
            raise error
        yield Block(*map(np.frombuffer, fields, FIELD_TYPES))
        start = end + len(trailer)


def write_token_store(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    path: str,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Write each text's token ids, followed by `eos_id`, to the new directory `path`.

    Null texts are treated as empty. Rows with a null `doc_id` cannot be ordered and are dropped. Duplicate rows
    are kept, and rows that share an id are stored consecutively in a deterministic order. Documents longer than
    `block_tokens` are not split across blocks. Other columns are ignored, and empty input produces an empty
    store. The index is written last, so a partially written store cannot be read.
    """
    spark = docs.sparkSession
    vocab_size = (
        max(eos_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1
    )
    id_dtype = np.min_scalar_type(vocab_size - 1)

    def accumulate_counts(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in split_batches_by_bytes([batch], "ids"):
            acc += np.bincount(
                _unpack_token_ids(chunk, id_dtype)[0], minlength=vocab_size
            )

    def to_frames(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(
            batches, "ids", block_tokens * id_dtype.itemsize
        ):
            ids, bounds = _unpack_token_ids(batch, id_dtype)
            block = Block(
                batch["doc_id"].to_numpy(), np.diff(bounds), *rans.encode(ids, table)
            )
            yield pa.record_batch({"frame": [block.to_bytes(table)]})

    with scratch_folder(spark) as scratch:
        tokenized = encode_documents(
            docs.filter(col("doc_id").isNotNull()), tokenizer_path, eos_id, id_dtype
        )
        # Token ids have few repeated sequences, so only a codec with entropy coding compresses them.
        tokenized.write.parquet(f"{scratch}/ids", compression="zstd")
        tokenized = spark.read.schema(tokenized.schema).parquet(f"{scratch}/ids")
        counts = sum_over_tasks(tokenized, accumulate_counts, vocab_size, np.int64)
        table = FrequencyTable.from_counts(counts)
        n_blocks = math.ceil(max(counts.sum(), 1) / block_tokens)
        _write_frequencies(spark, table, path)
        n_partitions = max(
            math.ceil(n_blocks / BLOCKS_PER_FILE),
            min(n_blocks, spark.sparkContext.defaultParallelism),
        )
        # The source partition id acts as a salt, so heavily duplicated rows can span several range partitions.
        tokenized, keys = tokenized.withColumn("origin", spark_partition_id()), [
            "doc_id",
            xxhash64("ids"),
            "origin",
        ]
        sorted_docs = tokenized.repartitionByRange(
            n_partitions, *keys
        ).sortWithinPartitions(*keys)
        write_frames(
            sorted_docs.mapInArrow(to_frames, "frame binary"),
            f"{path}/blocks",
            b"\n",
            BLOCKS_PER_FILE,
        )
    _write_index(spark, table, path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return `(doc_id, start, n_tokens, ids)` for every stored document, where `start` is its global token offset.

    The read fails if a file is corrupt, truncated or missing.
    """
    table = _read_frequencies(spark, path)
    index = spark.read.parquet(f"{path}/index").select("file", "start", "n_tokens")
    files = read_files(spark, f"{path}/blocks")
    if missing := index.join(files, "file", "left_anti").first():
        raise CorruptDataError(f"{missing.file} is missing from {path}.")

    def decode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for row, blocks in _blocks_by_file(batches, table):
            start = row["start"]
            for block in blocks:
                bounds = lengths_to_offsets(block.lengths)
                ids = rans.decode(block.states, block.words, bounds[-1], table)
                columns = {
                    "doc_id": block.doc_ids.copy(),
                    "start": start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                }
                yield pa.record_batch(
                    columns | {"ids": binary_array(ids, bounds * ID_TYPE.itemsize)}
                )
                start += bounds[-1]
            if start != row["start"] + row["n_tokens"]:
                raise CorruptDataError(
                    f"{row['file']} does not hold the tokens that the index lists."
                )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return balanced_join(files, index, "file", hot=[]).mapInArrow(decode, schema)


def _unpack_token_ids(
    batch: pa.RecordBatch, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    raw, offsets = flatten_to_bytes(batch["ids"])
    return np.frombuffer(raw, dtype), offsets // dtype.itemsize


def _blocks_by_file(
    batches: Batches, table: FrequencyTable
) -> Iterator[tuple[dict, Iterator[Block]]]:
    for batch in batches:
        for row, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            yield row, read_blocks(memoryview(content.as_buffer()), table, row["file"])


def _write_frequencies(spark: SparkSession, table: FrequencyTable, path: str) -> None:
    ids = np.flatnonzero(table.frequencies)
    df = spark.createDataFrame(
        pa.table({"id": ids, "frequency": table.frequencies[ids]})
    )
    df.coalesce(1).write.parquet(f"{path}/frequencies")


def _read_frequencies(spark: SparkSession, path: str) -> FrequencyTable:
    rows = spark.read.parquet(f"{path}/frequencies").toArrow()
    return FrequencyTable(
        np.bincount(rows["id"].to_numpy(), rows["frequency"].to_numpy())
    )


def _write_index(spark: SparkSession, table: FrequencyTable, path: str) -> None:
    """Build and write the index by reading back the block files, which also validates every block once."""

    def summarize_files(batches: Batches) -> Iterator[pa.RecordBatch]:
        for row, blocks in _blocks_by_file(batches, table):
            doc_ids, lengths = np.concatenate(
                [(block.doc_ids, block.lengths) for block in blocks], axis=1
            )
            id_range = {"first_doc_id": doc_ids[0], "last_doc_id": doc_ids[-1]}
            yield pa.RecordBatch.from_pylist(
                [row | id_range | {"n_docs": len(doc_ids), "n_tokens": lengths.sum()}]
            )

    file_stats = read_files(spark, f"{path}/blocks").mapInArrow(
        summarize_files, FILE_SCHEMA
    )
    with scratch_folder(spark) as scratch:
        file_stats = materialize(file_stats, scratch)
        index = with_running_total(
            file_stats, "end", col("n_tokens"), ["first_doc_id", "last_doc_id", "file"]
        )
        index.withColumn("start", col("end") - col("n_tokens")).drop(
            "end"
        ).write.parquet(f"{path}/index")
