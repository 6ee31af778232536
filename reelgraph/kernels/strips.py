"""Count shared items by strip, where each strip compares one partition of members against all members.

A strip receives the member list of every item that any of its local members has. Each task packs all its lists
for a strip into one row, as sorted, delta-encoded and compressed member ids, omitting the item ids. The row also
records which entries are local to the strip.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelgraph.kernels.arrays import range_indices
from reelgraph.kernels.overlaps import (
    TileSide,
    PairSummariser,
    count_overlaps,
    count_pairs_in_ranges,
)

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
WORD = 8
HEADER = f"<{1 + WORD}I"


class StripPartitioner(NamedTuple):
    """Partition members into `n` strips, with `n` additional strips for high-degree (`busy`) members.

    High-degree members sort last in every list. Their pairs with regular members are therefore counted in the
    regular members' strips, and their own strips receive only the high-degree suffix of each list.
    """

    n: int
    busy: list[int]
    both_ways: bool

    def of(
        self, members: np.ndarray, partition_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each member's strip. `partition_ids` must be less than `n`; by default, members are hashed by id."""
        if partition_ids is None:
            partition_ids = _hash_partition(members, self.n)
        return partition_ids + self.n * np.isin(members, self.busy)


def pack_cells(
    batches: Iterable[pa.RecordBatch], n_tasks: int, max_cells: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition cells by item, flushing one `(task, member, item, ...)` row per task about every `max_cells` cells."""

    def flush(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = _integer_columns(buffer)
        task = _hash_partition(cells["item"], n_tasks)
        order = np.lexsort((cells["member"], task))
        for rows in np.split(order, np.flatnonzero(np.diff(task[order])) + 1):
            payload = {name: values[rows] for name, values in cells.items()}
            payload["member"] = np.diff(payload["member"], prepend=0)
            partition_key = {"task": task[rows[:1]].astype(np.int32)}
            yield pa.record_batch(
                partition_key
                | {
                    name: [_compress_integers(values)]
                    for name, values in payload.items()
                }
            )

    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= max_cells:
            yield from flush(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield from flush(buffer)


def unpack_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode the rows produced by `pack_cells` back into cells."""
    for batch in batches:
        for row in batch.to_pylist():
            cells = {
                name: _decompress_integers(packed)
                for name, packed in row.items()
                if name != "task"
            }
            yield pa.record_batch(cells | {"member": np.cumsum(cells["member"])})


def pack_lists(
    batches: Iterable[pa.RecordBatch], partitioner: StripPartitioner
) -> Iterator[pa.RecordBatch]:
    """Pack cells into one `(tile, lengths, own, member, ...)` row for each strip that needs them.

    The input must contain all cells of each item. An optional `home` column assigns each member's partition
    and must be consistent across that member's cells.
    """
    if not (nonempty_batches := [batch for batch in batches if batch.num_rows]):
        return
    cells = _integer_columns(nonempty_batches)
    item = cells.pop("item")
    strip = partitioner.of(cells["member"], cells.pop("home", None))
    order = np.lexsort((cells["member"], strip >= partitioner.n, item))
    item, strip, cells = (
        item[order],
        strip[order],
        {name: values[order] for name, values in cells.items()},
    )
    ids = cells["member"]
    ends = np.searchsorted(item, item, "right")
    cells["member"] = np.diff(ids, prepend=0)

    # A pair emitted only once is counted by its earlier member, so the list can start at the first local member.
    by_strip = np.argsort(strip, kind="stable")
    first_local = by_strip[
        np.r_[True, (np.diff(strip[by_strip]) != 0) | (np.diff(ends[by_strip]) != 0)]
    ]
    segment_key = 2 * ends + (strip >= partitioner.n)
    starts = (
        np.searchsorted(segment_key, segment_key)[first_local]
        if partitioner.both_ways
        else first_local
    )
    has_pairs = ends[first_local] - starts > 1
    tile = strip[first_local][has_pairs]
    lengths = (ends[first_local] - starts)[has_pairs]
    starts = starts[has_pairs]

    for lo, hi in pairwise(np.flatnonzero(np.diff(tile, prepend=-1, append=-1))):
        rows = range_indices(starts[lo:hi], lengths[lo:hi])
        local_deltas = np.diff(
            np.flatnonzero(strip[rows] == tile[lo]), prepend=0, append=len(rows)
        )
        payload = {"lengths": lengths[lo:hi], "own": local_deltas} | {
            name: values[rows] for name, values in cells.items()
        }
        payload["member"][np.cumsum(lengths[lo:hi]) - lengths[lo:hi]] = ids[
            starts[lo:hi]
        ]
        yield pa.record_batch(
            {"tile": tile[lo : lo + 1]}
            | {name: [_compress_integers(values)] for name, values in payload.items()}
        )


def make_strip_mapper(
    summarise: PairSummariser, partitioner: StripPartitioner
) -> Callable:
    """Return a mapper over the rows that `pack_lists` produced for one strip. See `make_tile_mapper`."""

    def map_strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        tile, (cells, lengths), local_idx = (
            table["tile"][0].as_py(),
            _unpack_lists(table),
            _local_member_indices(table),
        )
        local_idx = local_idx[np.argsort(cells.member[local_idx])]
        ends = np.cumsum(lengths)[cells.item[local_idx]]
        starts = (
            ends - lengths[cells.item[local_idx]]
            if partitioner.both_ways
            else local_idx + 1
        )
        pair_iters = [
            count_pairs_in_ranges(
                cells,
                cells,
                cells.member[local_idx],
                cells.member,
                starts,
                ends - starts,
            )
        ]
        if partitioner.both_ways and partitioner.busy and tile < partitioner.n:
            high_degree_idx = np.flatnonzero(
                np.isin(cells.members["member"], partitioner.busy)[cells.member]
            )
            sides = (
                TileSide(cells.members, cells.member[idx], cells.item[idx])
                for idx in (high_degree_idx, local_idx)
            )
            pair_iters.append(count_overlaps(*sides))
        for pair_iter in pair_iters:
            for pairs in pair_iter:
                yield from summarise(pairs)

    return map_strip


def _hash_partition(ids: np.ndarray, n_partitions: int) -> np.ndarray:
    mixed = ids.view(np.uint64) * GOLDEN_RATIO
    return ((mixed ^ mixed >> 32) * GOLDEN_RATIO >> 32).view(np.int64) % n_partitions


def _integer_columns(batches: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
    table = pa.Table.from_batches(batches)
    return {
        name: table[name].to_numpy().astype(np.int64) for name in table.column_names
    }


def _local_member_indices(table: pa.Table) -> np.ndarray:
    """Decode the delta-encoded indices of the strip's local members. Each row's last delta advances to its end."""
    deltas = [_decompress_integers(packed) for packed in table["own"].to_pylist()]
    return np.delete(
        np.cumsum(np.concatenate(deltas)), np.cumsum(list(map(len, deltas))) - 1
    )


def _unpack_lists(table: pa.Table) -> tuple[TileSide, np.ndarray]:
    """Decode packed member lists, returning the concatenated cells and the length of each list."""
    names = [
        field.name
        for field in table.schema
        if not pa.types.is_integer(field.type) and field.name != "own"
    ]
    cells = {
        name: np.concatenate(
            [_decompress_integers(packed) for packed in table[name].to_pylist()]
        )
        for name in names
    }
    lengths = cells.pop("lengths")
    prefix_sums = np.cumsum(cells["member"])
    starts = np.cumsum(lengths) - lengths
    cells["member"] = prefix_sums - np.repeat(
        prefix_sums[starts] - cells["member"][starts], lengths
    )

    encoded = pa.array(cells["member"]).dictionary_encode()
    rank, representative_idx = np.empty((2, len(encoded.dictionary)), np.int64)
    rank[np.argsort(encoded.dictionary.to_numpy())] = np.arange(len(rank))
    member = rank[encoded.indices.to_numpy()]
    representative_idx[member] = np.arange(len(member))
    members = {name: values[representative_idx] for name, values in cells.items()}
    return (
        TileSide(members, member, np.repeat(np.arange(len(lengths)), lengths)),
        lengths,
    )


def _compress_integers(values: np.ndarray) -> bytes:
    """Split integers into byte planes and compress each with zstd. The header stores the count and compressed sizes."""
    planes = values.view(np.uint8).reshape(-1, WORD).T
    set_bits = np.bitwise_or.reduce(values, keepdims=True).view(np.uint8)
    parts = [
        pa.compress(plane.copy(), "zstd", asbytes=True) if bits else b""
        for plane, bits in zip(planes, set_bits)
    ]
    return struct.pack(HEADER, len(values), *map(len, parts)) + b"".join(parts)


def _decompress_integers(packed: bytes) -> np.ndarray:
    n_values, *sizes = struct.unpack_from(HEADER, packed)
    values = np.zeros((n_values, WORD), np.uint8)
    for plane_idx, (start, end) in enumerate(
        pairwise(accumulate(sizes, initial=struct.calcsize(HEADER)))
    ):
        if start < end:
            values[:, plane_idx] = np.frombuffer(
                pa.decompress(packed[start:end], n_values, "zstd"), np.uint8
            )
    return values.view(np.int64).ravel()
