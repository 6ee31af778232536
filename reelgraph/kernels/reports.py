"""Shortest-path, edge betweenness and Girvan-Newman kernels that run BFS on a task's subgraph."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelgraph.kernels.arrays import expand_ranges
from reelgraph.kernels.pieces import BfsLevel, Piece

Batches = Iterator[pa.RecordBatch]
Report = Callable[[Piece, np.ndarray], Batches]

ROWS_PER_BATCH = 50_000


def make_subgraph_mapper(report_fn: Report) -> Callable[[Batches], Batches]:
    """Return a mapper that applies `report_fn` to a subgraph. Input rows are edges, or BFS sources if `dst` is null."""

    def map_subgraph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        subgraph = Piece.of(table.filter(table["dst"].is_valid()))
        sources = (
            pc.index_in(table["src"].filter(table["dst"].is_null()), subgraph.ids)
            .to_numpy()
            .astype(np.intp)
        )
        yield from report_fn(subgraph, np.sort(sources))

    return map_subgraph


def path_counts(piece: Piece, sources: np.ndarray) -> Batches:
    """Yield the distance and number of shortest paths from each source to every other reachable vertex."""
    for levels in piece.search(sources):
        for distance, level in enumerate(levels[1:], 1):
            hops = np.full(len(level.vertex), distance, np.int32)
            yield pa.record_batch(
                {
                    **_pair_columns(piece, level, slice(None)),
                    "distance": hops,
                    "n_paths": level.n_paths,
                }
            )


def reach(piece: Piece, sources: np.ndarray) -> Batches:
    """Yield each source's reachable vertex count, degree, eccentricity and total shortest-path distance."""
    for levels in piece.search(sources):
        batch = levels[0].source
        counts = np.stack(
            [
                np.bincount(batch.searchsorted(level.source), minlength=len(batch))
                for level in levels[1:]
            ]
        )
        columns = {
            "id": piece.ids.take(batch),
            "n_reached": counts.sum(axis=0),
            "degree": counts[0],
        }
        columns["farthest"] = (counts > 0).sum(axis=0, dtype=np.int32)
        yield pa.record_batch(
            {**columns, "total_distance": np.arange(1, len(levels)) @ counts}
        )


def edge_flows(piece: Piece, sources: np.ndarray) -> Batches:
    """Yield each edge's betweenness contribution, summed over the shortest paths from `sources`."""
    yield pa.record_batch(
        {
            **_edge_columns(piece, slice(None)),
            "flow": _compute_edge_flows(piece, sources),
        }
    )


def path_lists(piece: Piece, sources: np.ndarray) -> Batches:
    """Yield all shortest paths. Paths are indexed and reconstructed in bounded batches, regardless of ties."""
    for levels in piece.search(sources):
        levels = [_sort_steps_by_child(level) for level in levels]
        state_offsets = [np.cumsum(level.n_paths) - level.n_paths for level in levels]
        step_offsets = [
            None,
            *(
                np.r_[0, np.cumsum(prev.n_paths[curr.parent])]
                for prev, curr in pairwise(levels)
            ),
        ]
        for distance, level in enumerate(levels[1:], 1):
            for path_idx in _iter_batch_indices(int(level.n_paths.sum())):
                target = np.searchsorted(state_offsets[distance], path_idx, "right") - 1
                vertices = [level.vertex[target]]
                for hop in range(distance, 0, -1):
                    step = np.searchsorted(step_offsets[hop], path_idx, "right") - 1
                    state = levels[hop].parent[step]
                    path_idx = (
                        path_idx
                        - step_offsets[hop][step]
                        + state_offsets[hop - 1][state]
                    )
                    vertices.append(levels[hop - 1].vertex[state])
                offsets = np.arange(len(target) + 1, dtype=np.int32) * len(vertices)
                paths = pa.ListArray.from_arrays(
                    offsets, piece.ids.take(np.column_stack(vertices[::-1]).ravel())
                )
                yield pa.record_batch(
                    {**_pair_columns(piece, level, target), "path": paths}
                )


def pair_credits(piece: Piece, sources: np.ndarray) -> Batches:
    """Yield the fraction of each source-target pair's shortest paths that pass through each edge."""
    for levels in piece.search(sources):
        levels = [_sort_steps_by_child(level) for level in levels]
        first_step = [
            np.searchsorted(level.child, np.arange(len(level.vertex) + 1))
            for level in levels
        ]
        for distance, level in enumerate(levels[1:], 1):
            for target in _iter_batch_indices(len(level.vertex)):
                state, fraction = target, np.ones(len(target))
                for hop in range(distance, 0, -1):
                    prev, curr = levels[hop - 1], levels[hop]
                    row, step = expand_ranges(
                        first_step[hop][state],
                        first_step[hop][state + 1] - first_step[hop][state],
                    )
                    credit = (
                        fraction[row]
                        * prev.n_paths[curr.parent[step]]
                        / curr.n_paths[state[row]]
                    )
                    columns = {
                        **_pair_columns(piece, level, target[row]),
                        **_edge_columns(piece, curr.edge[step]),
                        "credit": credit,
                    }
                    yield pa.record_batch(columns)
                    keys, inverse = np.unique(
                        target[row] * len(prev.vertex) + curr.parent[step],
                        return_inverse=True,
                    )
                    (target, state), fraction = np.divmod(
                        keys, len(prev.vertex)
                    ), np.bincount(inverse, credit)


def advance_girvan_newman(
    state: pa.Table,
    slack: float,
    source_slice: slice = slice(0, None),
    max_work: float = np.inf,
) -> pa.Table:
    """Advance Girvan-Newman on all components at once and return the new state. `state` must hold whole components.

    An edge's `score` is null once it is removed and 0 while it awaits recomputation. Only communities that lost an
    edge are rescored. The `in_best` edges connect the communities of the highest-modularity partition so far.
    Modularity is compared as the integer `4 m^2 Q`, so ties are exact. A component stops early once the upper bound
    from its intra-community edges no longer exceeds its best modularity.

    If rescoring would cost more than `max_work` (sources times edges), only the sources in `source_slice` are
    searched and the call returns partial scores. Sum the scores across all slices before resuming.
    """
    state = state.sort_by([("src", "ascending"), ("dst", "ascending")])
    graph = Piece.of(state)
    score = state["score"].to_numpy().copy()
    in_best = np.array(state["in_best"])
    n = len(graph.ids)
    src = graph.src
    dst = graph.dst
    component = graph.root
    n_edges = np.bincount(component[src], minlength=n)
    degree = np.bincount(np.r_[src, dst])

    def evaluate_partition(
        edge_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        labels = Piece(graph.ids, src[edge_mask], dst[edge_mask]).root
        bound = (
            4
            * n_edges
            * np.bincount(component[src[labels[src] == labels[dst]]], minlength=n)
        )
        return (
            labels,
            bound,
            bound
            - np.bincount(
                component, degree * np.bincount(labels, degree)[labels], minlength=n
            ),
        )

    labels, best_modularity = (
        evaluate_partition(score >= 0)[0],
        evaluate_partition(in_best)[2],
    )
    while (score >= 0).any():
        stale = score == 0
        stale_graph = Piece(graph.ids, src[stale], dst[stale])
        sources = np.union1d(src[stale], dst[stale])
        if len(sources) * len(stale_graph.src) > max_work:
            score *= source_slice.start == 0
            score[stale] = _compute_edge_flows(stale_graph, sources[source_slice])
            break
        score[stale], max_score = _compute_edge_flows(stale_graph, sources), np.zeros(n)
        np.fmax.at(max_score, component[src], score)
        to_remove = score >= max_score[component[src]] * (1 - slack)
        score[np.isin(labels[src], labels[src[to_remove]])] *= 0
        score[to_remove] = np.nan
        labels, bound, modularity = evaluate_partition(score >= 0)
        in_best = np.where(
            (modularity > best_modularity)[component[src]], score >= 0, in_best
        )
        best_modularity = np.maximum(modularity, best_modularity)
        score[(bound <= best_modularity)[component[src]]] = np.nan
    updated_columns = {
        "score": pa.array(score, mask=np.isnan(score)),
        "in_best": in_best,
    }
    return pa.table(dict(zip(state.column_names, state.columns)) | updated_columns)


def best_divisions(state: pa.Table, slack: float) -> pa.Table:
    """Run Girvan-Newman to completion and return each vertex's `component` and `community` in the best partition."""
    state = advance_girvan_newman(state, slack)
    graph = Piece.of(state)
    in_best = np.array(state["in_best"])
    best = Piece(graph.ids, graph.src[in_best], graph.dst[in_best])
    return pa.table(
        {
            "id": graph.ids,
            "component": graph.ids.take(graph.root),
            "community": graph.ids.take(best.root),
        }
    )


def _compute_edge_flows(piece: Piece, sources: np.ndarray) -> np.ndarray:
    flows = np.zeros(len(piece.src))
    for levels in piece.search(sources):
        dependency = 0.0
        for curr, prev in pairwise(reversed(levels)):
            flow = (
                prev.n_paths[curr.parent]
                * ((1 + dependency) / curr.n_paths)[curr.child]
            )
            np.add.at(flows, curr.edge, flow)
            dependency = np.bincount(curr.parent, flow, minlength=len(prev.vertex))
    return flows


def _sort_steps_by_child(level: BfsLevel) -> BfsLevel:
    order = np.argsort(level.child, kind="stable")
    return level._replace(
        parent=level.parent[order], child=level.child[order], edge=level.edge[order]
    )


def _iter_batch_indices(n: int) -> Iterator[np.ndarray]:
    return (
        np.arange(start, min(start + ROWS_PER_BATCH, n))
        for start in range(0, n, ROWS_PER_BATCH)
    )


def _pair_columns(
    piece: Piece, level: BfsLevel, states: np.ndarray | slice
) -> dict[str, pa.Array]:
    return {
        "source": piece.ids.take(level.source[states]),
        "target": piece.ids.take(level.vertex[states]),
    }


def _edge_columns(piece: Piece, edges: np.ndarray | slice) -> dict[str, pa.Array]:
    return {
        "src": piece.ids.take(piece.src[edges]),
        "dst": piece.ids.take(piece.dst[edges]),
    }
