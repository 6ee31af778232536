"""Count the items shared by each pair of members within a tile.

A tile consists of `(side, item, member, ...)` rows, where `member` and any member attributes are
parallel lists. Pairs are counted by sorting, one slice of members at a time, to limit memory usage.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelgraph.kernels.arrays import range_indices

LEFT, RIGHT, BOTH = 0, 1, 2
PAIRS_PER_SLICE = 100_000
LOW_BITS = 2**32 - 1

Pairs = dict[str, np.ndarray]
PairSummariser = Callable[[Pairs], Iterator[pa.RecordBatch]]


class TileSide(NamedTuple):
    """One side of a tile: columns of the distinct `members` sorted by id, and each cell's member and item indices."""

    members: dict[str, np.ndarray]
    member: np.ndarray
    item: np.ndarray

    def columns(self, prefix: str, rows: np.ndarray) -> Pairs:
        return {
            prefix if name == "member" else f"{prefix}_{name}": col[rows]
            for name, col in self.members.items()
        }


def make_tile_mapper(summarise: PairSummariser, both_ways: bool) -> Callable:
    """Return a mapper that passes a tile's pairs to `summarise`, once each or in both directions.

    All pairs with the same `src` are passed in a single call.
    """

    def map_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).combine_chunks()
        tile = tile.append_column(
            "number", tile["item"].chunk(0).dictionary_encode().indices
        )
        if tile["side"][0].as_py() == BOTH:
            block = _build_tile_side(tile)
            pair_iters = [count_overlaps(block, block, later_only=not both_ways)]
        else:
            left, right = (
                _build_tile_side(tile.filter(pc.equal(tile["side"], side)))
                for side in (LEFT, RIGHT)
            )
            pair_iters = [count_overlaps(left, right)] + (
                [count_overlaps(right, left)] if both_ways else []
            )
        for pair_iter in pair_iters:
            for pairs in pair_iter:
                yield from summarise(pairs)

    return map_tile


def edge_census(pairs: Pairs, above: float) -> Iterator[pa.RecordBatch]:
    """Yield one row per edge with weight > `above`, then a weight histogram of the rest with null endpoints."""
    weight, hit_weight = _pair_weights(pairs)
    rows = np.flatnonzero(weight > above)
    endpoints = pairs["src"][rows], pairs["dst"][rows]
    names = ["src", "dst", "weight", "hit_weight", "n_edges"]
    columns = [
        np.minimum(*endpoints),
        np.maximum(*endpoints),
        weight[rows],
        hit_weight[rows],
        np.ones_like(rows),
    ]
    yield pa.record_batch(columns, names)

    base = hit_weight.max(initial=0) + 1
    counts = np.bincount((weight * base + hit_weight)[weight <= above])
    nonempty_bins = np.flatnonzero(counts)
    null_ids = pa.nulls(len(nonempty_bins), pa.int64())
    yield pa.record_batch(
        [null_ids, null_ids, *np.divmod(nonempty_bins, base), counts[nonempty_bins]],
        names,
    )


def heaviest_per_member(pairs: Pairs, k: int, above: int) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` edges by weight for each `src`, among edges with weight > `above`.

    Pairs are sorted by id, so ties are broken by the smaller `dst`.
    """
    weight, _ = _pair_weights(pairs)
    rows = np.flatnonzero((weight > above) & (pairs["src"] != pairs["dst"]))
    src = pairs["src"][rows]
    group_start = np.searchsorted(src, src)
    ranked = rows[np.argsort((group_start << 32) - weight[rows], kind="stable")]
    top_k = ranked[np.arange(len(rows)) - group_start < k]
    yield pa.record_batch(
        {
            "src": pairs["src"][top_k],
            "dst": pairs["dst"][top_k],
            "weight": weight[top_k],
        }
    )


def filter_jaccard_candidates(
    pairs: Pairs, min_jaccard: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs, smaller set first, that could reach `min_jaccard` once frequent items are counted.

    `shared` counts items up to the lower of the two `last_tier` values. That side has `rest` uncounted items,
    which gives an upper bound on the overlap.
    """
    src_size = pairs["src_size"]
    dst_size = pairs["dst_size"]
    in_order = (src_size < dst_size) | (
        (src_size == dst_size) & (pairs["src"] < pairs["dst"])
    )
    n_uncounted = np.where(
        pairs["src_last_tier"] <= pairs["dst_last_tier"],
        pairs["src_rest"],
        pairs["dst_rest"],
    )
    bound = np.minimum(pairs["shared"] + n_uncounted, src_size)
    mask = in_order & (
        bound * min_jaccard.denominator
        >= (src_size + dst_size - bound) * min_jaccard.numerator
    )
    yield pa.record_batch(
        {name: pairs[name][mask] for name in ("src", "dst", "src_size", "dst_size")}
    )


def _pair_weights(pairs: Pairs) -> tuple[np.ndarray, np.ndarray]:
    hit_weight = np.zeros_like(pairs["shared"])
    if "src_mask" in pairs:
        hit_weight += np.bitwise_count(pairs["src_mask"] & pairs["dst_mask"])
    return pairs["shared"] + hit_weight, hit_weight


def _build_tile_side(table: pa.Table) -> TileSide:
    list_cols = [field.name for field in table.schema if pa.types.is_list(field.type)]
    cells = {name: pc.list_flatten(table[name]).to_numpy() for name in list_cols}
    _, first_idx, member = np.unique(
        cells["member"], return_index=True, return_inverse=True
    )
    item = np.repeat(
        table["number"].to_numpy(), pc.list_value_length(table["member"]).to_numpy()
    )
    return TileSide(
        {name: values[first_idx] for name, values in cells.items()},
        member,
        item.astype(np.int64),
    )


def count_overlaps(
    left: TileSide, right: TileSide, later_only: bool = False
) -> Iterator[Pairs]:
    """Join left and right cells on item and count the shared items for each member pair.

    Two indices are packed into one 64-bit key so that a single sort orders by both.
    """
    by_item = np.sort(right.item << 32 | right.member)
    by_member = np.sort(left.member << 32 | left.item)
    dst = by_item & LOW_BITS
    src = by_member >> 32
    item = by_member & LOW_BITS
    item_offsets = np.r_[
        0, np.cumsum(np.bincount(right.item, minlength=item.max(initial=0) + 1))
    ]
    starts = (
        np.searchsorted(by_item, item << 32 | src, "right")
        if later_only
        else item_offsets[item]
    )
    yield from count_pairs_in_ranges(
        left, right, src, dst, starts, item_offsets[item + 1] - starts
    )


def count_pairs_in_ranges(
    left: TileSide,
    right: TileSide,
    src: np.ndarray,
    dst: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> Iterator[Pairs]:
    """Pair each left member in `src` with a range of right members in `dst`, and count each distinct pair.

    `src` must be sorted in ascending order.
    """
    split_points = np.searchsorted(
        np.cumsum(lengths), np.arange(0, lengths.sum(), PAIRS_PER_SLICE), "right"
    )
    for lo, hi in pairwise(
        [*np.unique(np.searchsorted(src, src[split_points])), len(src)]
    ):
        keys = (
            np.repeat(src[lo:hi] << 32, lengths[lo:hi])
            | dst[range_indices(starts[lo:hi], lengths[lo:hi])]
        )
        keys.sort()
        run_bounds = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        keys = keys[run_bounds[:-1]]
        yield {
            "shared": np.diff(run_bounds),
            **left.columns("src", keys >> 32),
            **right.columns("dst", keys & LOW_BITS),
        }
