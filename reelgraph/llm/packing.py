"""Pack documents into training sequences of equal length and similar compute cost.

With attention masked at document boundaries, a piece of `n` tokens costs `n + n * n / parity_length`: a linear
term for the dense layers and a quadratic term for attention. Full sequences can thus differ widely in cost, and
the most expensive one bottlenecks the training step. Documents are assigned greedily, longest first, to the
lowest-cost sequence with enough capacity. A document that fits in no sequence is split, which minimises padding.

Documents are hash-partitioned into pools of a few megabytes, and each pool is tokenised and packed by one task.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reelgraph.functions.hashing import bucket
from reelgraph.llm.batches import (
    Batches,
    binary_array,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from reelgraph.llm.tables import select_ids_and_texts, total_text_bytes
from reelgraph.llm.tokenizer import ID_TYPE, CachingEncoder, broadcast_encoder
from reelgraph.operators.skew import hot_keys

POOL_BYTES = 4 << 20
# Ids with more rows than this are salted. The salt includes the input partition, as duplicate rows share a hash.
MAX_ROWS_PER_ID = 1_000
PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class Placement(NamedTuple):
    """Assignment of a document's token range `[start, start + length)` to `sequence` at `offset`."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


@dataclass(frozen=True)
class CostModel:
    """Sequence cost model. Attention and dense layers cost the same at `parity_length`, about 6x the hidden size."""

    capacity: int = 4096
    parity_length: float = 6 * 2048

    def __post_init__(self):
        if self.capacity < 1 or self.parity_length <= 0:
            raise ValueError("The capacity and the parity length must be positive.")

    def cost(self, length):
        """Return the cost of a piece, in units of one token's dense-layer cost. `length` may be a Column."""
        return length + length * length / self.parity_length


def pack_balanced_sequences(
    lengths: Sequence[int], model: CostModel
) -> list[Placement]:
    """Pack documents of the given lengths into the minimum number of sequences, breaking ties by input order."""
    capacity = model.capacity
    pending = [
        (-length, document, 0) for document, length in enumerate(lengths) if length
    ]
    heapq.heapify(pending)
    # Lengths never increase, so a sequence stays in `by_fill` until the current document is short enough to fit.
    by_cost = [
        (0.0, sequence, 0) for sequence in range(math.ceil(sum(lengths) / capacity))
    ]
    by_fill: list[tuple[int, float, int]] = []
    placements = []
    while pending:
        neg_length, document, start = heapq.heappop(pending)
        remaining = -neg_length
        while by_fill and by_fill[0][0] + min(remaining, capacity) <= capacity:
            fill, cost, sequence = heapq.heappop(by_fill)
            heapq.heappush(by_cost, (cost, sequence, fill))
        if by_cost:
            cost, sequence, fill = heapq.heappop(by_cost)
        else:
            fill, cost, sequence = heapq.heappop(by_fill)
        length = min(remaining, capacity - fill)
        placements.append(Placement(document, start, length, sequence, fill))
        if fill + length < capacity:
            heapq.heappush(
                by_fill, (fill + length, cost + model.cost(length), sequence)
            )
        if length < remaining:
            heapq.heappush(pending, (length - remaining, document, start + length))
    return placements


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    model: CostModel = CostModel(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenise and pack documents, returning one `PIECES_SCHEMA` row per piece.

    `ids` holds the piece's tokens as little-endian 32-bit integers. `end_id` is appended to every document, so
    null or empty text yields only that token. Each token belongs to exactly one piece, long texts span multiple
    sequences, and each pool needs less than one sequence of padding. Sequence ids are unique but may have gaps.
    Duplicate rows and rows with a null id are packed normally, extra columns are ignored, and empty input
    returns no rows.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    docs = select_ids_and_texts(docs)
    n_pools = max(1, math.ceil((total_text_bytes(docs) + docs.count()) / pool_bytes))
    needs_salt = col("doc_id").isNull() | col("doc_id").isin(
        hot_keys(docs, "doc_id", MAX_ROWS_PER_ID)
    )
    pool = bucket(
        n_pools, "doc_id", when(needs_salt, xxhash64("text", spark_partition_id()))
    )

    def pack_pool(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for chunk in _split_pool(batches, 2 * pool_bytes):
            pieces = _pack_chunk(chunk, get_encoder(), end_id, model)
            local_sequence_ids = pieces["sequence_id"] + n_sequences
            n_sequences = local_sequence_ids.max() + 1
            yield pa.record_batch(
                pieces | {"sequence_id": local_sequence_ids * n_pools + key[0].as_py()}
            )

    return (
        docs.withColumn("pool", pool)
        .groupBy("pool")
        .applyInArrow(pack_pool, PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, model: CostModel = CostModel()
) -> DataFrame:
    """Aggregate pieces into one `(sequence_id, doc_ids, lengths, cost, ids)` row per sequence.

    `ids` is padded to the sequence capacity unless the token count is a power of two.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"),
        F.sum("length").alias("n_tokens"),
        F.sum(model.cost(col("length"))).alias("cost"),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        model.capacity
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(
        ids,
        (padded_length * ID_TYPE.itemsize).cast("int"),
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    columns = {
        "doc_ids": col("parts.doc_id"),
        "lengths": col("parts.length"),
        "ids": padded,
    }
    return sequences.withColumns(columns).select(
        "sequence_id", "doc_ids", "lengths", "cost", "ids"
    )


def _split_pool(batches: Batches, limit: int) -> Iterator[pa.Table]:
    """Yield a pool as one or more tables, flushing whenever the buffered text reaches `limit` bytes."""
    buffer, n_bytes = [], 0
    for batch in split_batches_by_bytes(batches):
        buffer.append(batch)
        n_bytes += batch["text"].nbytes
        if n_bytes >= limit:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_chunk(
    docs: pa.Table, encoder: CachingEncoder, end_id: int, model: CostModel
) -> dict:
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    encoded = [
        encoder.encode(batch["text"], end_id)
        for batch in split_batches_by_bytes(docs.to_batches())
    ]
    ids = np.concatenate([batch_ids for batch_ids, _ in encoded])
    lengths = np.concatenate([np.diff(offsets) for _, offsets in encoded])
    # Once sorted by document, the pieces are consecutive slices of `ids`.
    placements = Placement(
        *np.array(sorted(pack_balanced_sequences(lengths.tolist(), model)), np.int64).T
    )
    return {
        "doc_id": docs["doc_id"].combine_chunks().take(placements.document),
        "start": placements.start,
        "length": placements.length,
        "doc_tokens": lengths[placements.document],
        "sequence_id": placements.sequence,
        "offset": placements.offset,
        "ids": binary_array(
            ids, lengths_to_offsets(placements.length) * ID_TYPE.itemsize
        ),
    }
