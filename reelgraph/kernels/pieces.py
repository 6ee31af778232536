"""Array-backed subgraphs of bounded size, with connected components and breadth-first search (BFS)."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelgraph.kernels.arrays import expand_ranges

ARCS_PER_SEARCH = 1_000_000


class BfsLevel(NamedTuple):
    """One BFS level: the (source, vertex) states at a given distance, and their incoming traversal steps.

    Step `i` traverses `edge[i]` from state `parent[i]` in the previous level to state `child[i]` in this level.
    """

    source: np.ndarray
    vertex: np.ndarray
    n_paths: np.ndarray
    parent: np.ndarray
    child: np.ndarray
    edge: np.ndarray


class Piece:
    """A subgraph with vertices indexed in id order. `root` maps each vertex to the smallest one in its component."""

    def __init__(self, ids: pa.Array, src: np.ndarray, dst: np.ndarray):
        self.ids, self.src, self.dst = ids, src, dst
        root = np.arange(len(ids))
        while len(src):
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
            unmerged = root[src] != root[dst]
            src = root[src[unmerged]]
            dst = root[dst[unmerged]]
        self.root = root

    @classmethod
    def of(cls, edges: pa.Table) -> "Piece":
        """Build a subgraph from a table of `src` and `dst`, mapping vertex ids to contiguous indices."""
        ids = (
            pa.chunked_array(
                edges["src"].chunks + edges["dst"].chunks, edges["src"].type
            )
            .unique()
            .sort()
        )
        return cls(
            ids,
            *(
                pc.index_in(edges[name], ids).to_numpy().astype(np.intp)
                for name in ("src", "dst")
            ),
        )

    def search(self, sources: np.ndarray) -> Iterator[list[BfsLevel]]:
        """Run BFS from all `sources`, in batches to limit memory usage, and yield the levels for each batch."""
        n = len(self.ids)
        arc_src = np.concatenate([self.src, self.dst])
        order = np.argsort(arc_src, kind="stable")
        arc_dst = np.concatenate([self.dst, self.src])[order]
        edge = np.tile(np.arange(len(self.src)), 2)[order]
        degree = np.bincount(arc_src, minlength=n)
        arc_offsets = np.cumsum(degree) - degree

        # Each source only needs one slot per vertex in its own component, so many components can share a batch.
        sizes = np.bincount(self.root, minlength=n)
        local_idx = (
            np.argsort(np.argsort(self.root, kind="stable"))
            - (np.cumsum(sizes) - sizes)[self.root]
        )
        dst_local_idx = local_idx[arc_dst]
        batch_ids = (
            np.cumsum(np.bincount(self.root[arc_src], minlength=n)[self.root[sources]])
            // ARCS_PER_SEARCH
        )

        for batch in np.split(sources, np.flatnonzero(np.diff(batch_ids)) + 1):
            n_slots = sizes[self.root[batch]]
            offset = np.cumsum(n_slots) - n_slots
            unvisited = np.ones(n_slots.sum(), bool)
            slot_map = np.empty(n_slots.sum(), np.intp)
            unvisited[offset + local_idx[batch]] = False
            levels = [
                BfsLevel(
                    batch, batch, np.ones(len(batch)), batch[:0], batch[:0], batch[:0]
                )
            ]
            while True:
                frontier = levels[-1]
                parent, arc = expand_ranges(
                    arc_offsets[frontier.vertex], degree[frontier.vertex]
                )
                slot = offset[parent] + dst_local_idx[arc]
                forward_steps = np.flatnonzero(unvisited[slot])
                if not len(forward_steps):
                    break
                parent = parent[forward_steps]
                arc = arc[forward_steps]
                slot = slot[forward_steps]
                # Deduplicate by slot (last write wins) to assign indices to the new states without sorting.
                slot_map[slot] = np.arange(len(slot))
                unique_idx = np.flatnonzero(slot_map[slot] == np.arange(len(slot)))
                slot_map[slot[unique_idx]], unvisited[slot[unique_idx]] = (
                    np.arange(len(unique_idx)),
                    False,
                )
                child = slot_map[slot]
                offset = offset[parent[unique_idx]]
                n_paths = np.bincount(child, frontier.n_paths[parent])
                levels.append(
                    BfsLevel(
                        frontier.source[parent[unique_idx]],
                        arc_dst[arc[unique_idx]],
                        n_paths,
                        parent,
                        child,
                        edge[arc],
                    )
                )
            yield levels


def stars(
    batches: Iterable[pa.RecordBatch], max_edges: float = np.inf
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of about `max_edges` edges into star graphs linking each vertex (`dst`) to its root (`src`)."""

    def contract(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        subgraph = Piece.of(pa.Table.from_batches(buffer))
        return pa.record_batch(
            {"src": subgraph.ids.take(subgraph.root), "dst": subgraph.ids}
        )

    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= max_edges:
            yield contract(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield contract(buffer)
