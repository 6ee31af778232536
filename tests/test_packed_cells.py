"""Packed cells are routed to their item's task without data loss, using a few bytes per cell."""

import random
from itertools import product

import pyarrow as pa
import pytest

from reelgraph.kernels.strips import pack_cells, unpack_cells


def to_record_batches(cells):
    rows = [
        {"member": member, "item": item, "home": member % 7} for member, item in cells
    ]
    return pa.Table.from_pylist(rows).to_batches(max_chunksize=100)


@pytest.mark.parametrize(("n_tasks", "max_cells"), [(1, 10_000), (5, 250), (300, 1)])
def test_pack_cells_round_trips_and_partitions_by_item(n_tasks, max_cells):
    cells = list(product([2**63 - 1, -(2**63), 2**32, *range(-5, 20)], repeat=2))
    packed = list(pack_cells(to_record_batches(cells), n_tasks, max_cells))
    actual = [
        (row["task"][0].as_py(), *cell.values())
        for row in packed
        for cell in next(unpack_cells([row])).to_pylist()
    ]
    assert sorted(cell[1:] for cell in actual) == sorted(
        (member, item, member % 7) for member, item in cells
    )
    assert len({(task, item) for task, _, item, _ in actual}) == len(
        {item for _, item in cells}
    )
    assert {cell[0] for cell in actual} <= set(range(n_tasks))
    assert max(batch.num_rows for batch in unpack_cells(packed)) < max_cells + 100


def test_pack_cells_yields_nothing_for_empty_batch():
    assert not list(pack_cells([to_record_batches([(1, 2)])[0].slice(0, 0)], 3, 10))


def test_packed_size_is_under_five_bytes_per_cell():
    rng = random.Random(2)
    ids = range(7 << 40, (7 << 40) + 700_000, 7)
    cells = [
        (member, item)
        for member in rng.sample(ids, 1_000)
        for item in rng.sample(ids, 30)
    ]
    assert sum(
        row.nbytes for row in pack_cells(to_record_batches(cells), 8, 100_000)
    ) < 5 * len(cells)
