"""Strips count every pair exactly, and send only a few bytes for it."""

import random
from collections import Counter
from functools import partial
from math import comb

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from reelgraph.kernels.overlaps import heaviest_per_member
from reelgraph.kernels.strips import StripPartitioner, make_strip_mapper, pack_lists
from tests import brute_force


def build_packed_rows(cells, strips):
    """The rows of two tasks that share the items between them."""
    rows = [
        {"member": member, "item": item, "mask": member % 7} for member, item in cells
    ]
    tasks = [
        pa.RecordBatch.from_pylist([row for row in rows if row["item"] % 2 == task])
        for task in range(2)
    ]
    return pa.Table.from_batches(
        [row for task in tasks for row in pack_lists([task], strips)]
    )


def collect_tile_counts(cells, strips, summary):
    rows = build_packed_rows(cells, strips)
    run = make_strip_mapper(summary, strips)
    tiles = (
        rows.filter(pc.equal(rows["tile"], tile)).to_batches()
        for tile in rows["tile"].unique()
    )
    return [row for tile in tiles for batch in run(tile) for row in batch.to_pylist()]


def generate_random_cells(members, n_items, per_item):
    draw = random.Random(11)
    return [
        (member, item)
        for item in range(n_items)
        for member in draw.sample(members, draw.randint(1, per_item))
    ]


@pytest.mark.parametrize("both_ways", [False, True])
@pytest.mark.parametrize("busy", [[], [-(2**63), 0, 3, 5]])
@pytest.mark.parametrize("n_strips", [1, 3, 100])
def test_every_pair_is_counted_in_exactly_one_strip(n_strips, busy, both_ways):
    cells = generate_random_cells([-(2**63), 2**63 - 1, 2**32, *range(-5, 20)], 60, 9)
    found = collect_tile_counts(
        cells,
        StripPartitioner(n_strips, busy, both_ways),
        lambda pairs: [pa.record_batch(pairs)],
    )
    assert all(
        (row["src_mask"], row["dst_mask"]) == (row["src"] % 7, row["dst"] % 7)
        for row in found
    )
    arcs = [
        (row["src"], row["dst"], row["shared"])
        for row in found
        if row["src"] != row["dst"] or not both_ways
    ]
    if not both_ways:
        arcs += [(dst, src, n) for src, dst, n in arcs]
    weights = brute_force.co_rating_weights(cells)
    assert sorted(arcs) == sorted(
        (*ends, n) for pair, n in weights.items() for ends in (pair, pair[::-1])
    )


@pytest.mark.parametrize("n_strips", [10, 100])
def test_a_pair_costs_under_three_bytes(n_strips):
    cells = generate_random_cells(range(7 << 40, (7 << 40) + 700_000, 7), 600, 60)
    n_pairs = sum(comb(n, 2) for n in Counter(item for _, item in cells).values())
    assert (
        build_packed_rows(cells, StripPartitioner(n_strips, [], False))
        .drop_columns("mask")
        .nbytes
        < 3 * n_pairs
    )


def test_a_member_gets_one_top_list_however_many_strips_there_are():
    best = partial(heaviest_per_member, k=2, above=0)
    found = collect_tile_counts(
        generate_random_cells(range(50), 100, 20), StripPartitioner(25, [], True), best
    )
    assert sorted(row["src"] for row in found) == sorted([*range(50)] * 2)
