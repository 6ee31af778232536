"""HyperLogLog sketches of each vertex's reachable set, stored per block as a matrix with one register row per vertex.

Block rows are directed edges. Every vertex has a self-loop whose value is its hash; all other edges have value zero.
"""

import numpy as np
import pyarrow as pa

from reelgraph.kernels.arrays import batch_by_length, iter_row_batches
from reelgraph.kernels.blocks import Batches, Block, read_blocks, receive

HASH_BITS = 64


def own_sketches(batches: Batches, precision: int) -> Batches:
    """Yield the initial block states, in which each vertex's sketch contains only that vertex."""
    for block in read_blocks(batches):
        hashes = np.bitwise_or.reduceat(
            block.values[0], np.cumsum(block.counts) - block.counts
        ).view(np.uint64)
        (high_bits, register), sketches = np.divmod(hashes, 2**precision), np.zeros(
            (len(hashes), 2**precision), np.uint8
        )
        sketches[np.arange(len(hashes)), register] = np.bitwise_count(
            high_bits ^ (high_bits - 1)
        )
        yield block.state(sketches)


def merge_sketches(batches: Batches) -> Batches:
    """Merge neighbour sketches to advance each block's state by one hop.

    Adds `n_others`, the estimated number of other vertices reached, summed over the block's vertices, and
    `filling`, the sum of all register values.
    """
    for block, _, messages in receive(batches):
        sketches, n_read = None, 0
        for incoming in messages:
            if sketches is None:
                sketches = np.zeros((len(block.counts), incoming.shape[1]), np.uint8)
            _merge_sketches(sketches, block, incoming, n_read)
            n_read += len(incoming)
        n_reached = sum(
            int(estimate_cardinalities(sketches[rows]).round().sum())
            for rows in iter_row_batches(*sketches.shape)
        )
        state = block.state(sketches).append_column(
            "n_others", pa.array([n_reached - len(sketches)])
        )
        yield state.append_column("filling", pa.array([int(sketches.sum())]))


def estimate_cardinalities(sketches: np.ndarray) -> np.ndarray:
    """Estimate each sketch's cardinality, for both small and large sets.

    See Ertl, "New cardinality estimation algorithms", 2017.
    """
    n_registers = sketches.shape[1]
    powers = 2.0 ** np.arange(1, HASH_BITS + 1)
    zero_fraction = (sketches == 0).sum(axis=1, dtype=np.int32) / n_registers
    zero_term = zero_fraction + (zero_fraction[:, None] ** powers) @ powers / 2
    nonzero_term = np.r_[0, 1 / powers].astype(np.float32).take(sketches).mean(axis=1)
    return n_registers / (2 * np.log(2) * (zero_term + nonzero_term))


def _merge_sketches(
    sketches: np.ndarray, block: Block, incoming: np.ndarray, offset: int
) -> None:
    rows = np.flatnonzero(
        (block.other >= offset) & (block.other < offset + len(incoming))
    )
    ends = np.searchsorted(rows, np.cumsum(block.counts))
    incoming_idx = block.other[rows] - offset
    counts = np.diff(ends, prepend=0)
    for ids, max_count in batch_by_length(counts, incoming.shape[1]):
        for positions in iter_row_batches(max_count, incoming.shape[1]):
            # Pad shorter lists by repeating the vertex's first incoming sketch; merging is idempotent.
            padded_idx = incoming_idx[
                ends[ids, None] - np.minimum(positions + 1, counts[ids, None])
            ]
            sketches[ids] = np.maximum(
                sketches[ids], incoming.take(padded_idx, axis=0).max(axis=1)
            )
