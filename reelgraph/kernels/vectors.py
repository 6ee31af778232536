"""Dense linear algebra kernels for bounded blocks of factor vectors."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

LEAF_SIZE = 512
LENGTH_WEIGHT = 4
QUERY_BATCH_SIZE = 4_096
MAX_PENDING = 100_000
SCORE_DECIMALS = 12
SCORE_TOLERANCE = 1e-9
MAX_SWEEPS = 100_000
SWEEP_TOLERANCE = 1e-13

# Parallel arrays of query rows and candidate columns; matches also have scores.
ExcludedPairs = tuple[np.ndarray, np.ndarray]
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def best_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top `k` candidates by dot product for each query `(id, factors, banned)`, excluding banned ids.

    Factors must be non-negative. Candidates are partitioned into k-d tree leaves, and each query prunes the leaves
    that cannot improve its top `k`. Scores are rounded so that equal vectors tie; ties go to the smaller id.
    """
    results = [
        pa.schema(
            {"query": pa.int64(), "match": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ]
    if not queries.num_rows or not candidates.num_rows:
        return results[0]
    candidates = candidates.sort_by("id")
    ids = candidates["id"].to_numpy()
    vectors = _to_matrix(candidates["factors"])
    # Low-norm vectors rarely reach the top k, so weight the norm heavily when building the leaves.
    leaves = _build_kd_leaves(
        np.c_[vectors, LENGTH_WEIGHT * np.linalg.norm(vectors, axis=1)],
        np.arange(len(ids)),
    )
    for batch in queries.combine_chunks().to_batches(QUERY_BATCH_SIZE):
        excluded = pc.list_parent_indices(batch["banned"]).to_numpy(), np.searchsorted(
            ids, batch["banned"].flatten()
        )
        row, column, score = _search_top_k(
            _to_matrix(batch["factors"]), vectors, leaves, excluded, k
        )
        results.append(
            pa.table(
                {"query": batch["id"].take(row), "match": ids[column], "score": score}
            )
        )
    return pa.concat_tables(results)


def solve_non_negative(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Minimise `x'Ax / 2 - b'x` over `x >= 0` for each `(id, A, b)` row, by coordinate descent."""
    for batch in batches:
        target = _to_matrix(batch["b"])
        n, rank = target.shape
        gram = _to_matrix(batch["A"]).reshape(n, rank, rank)
        x = np.zeros((n, rank))
        for _ in range(MAX_SWEEPS):
            prev_x = x.copy()
            for i in range(rank):
                residual = target[:, i] - np.einsum("nj,nj->n", gram[:, i], x)
                x[:, i] = np.maximum(0, x[:, i] + residual / gram[:, i, i])
            if (
                np.abs(x - prev_x).max(axis=1) <= SWEEP_TOLERANCE * x.max(axis=1)
            ).all():
                break
        else:
            raise RuntimeError(
                "The factors did not converge; raise the regularisation."
            )
        factors = pa.ListArray.from_arrays(
            np.arange(n + 1, dtype=np.int32) * rank, x.ravel()
        )
        yield pa.record_batch({"id": batch["id"], "factors": factors})


def score_pairs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Add a `prediction` to each `pair`: the dot product of the vectors for its two `keys`, or null if one is missing.

    Rows must be grouped by tile: first the vectors as `(side, id, factors)`, then the pairs, whose `side` is null.
    """
    cached_tile, side_lookups = None, []
    for (tile, is_pair_run), runs in groupby(
        _split_batches_by_tile(batches), key=lambda run: run[0]
    ):
        if not is_pair_run:
            vector_batch = pa.concat_batches([rows for _, rows in runs])
            cached_tile = tile
            vectors = _to_matrix(vector_batch["factors"])
            side_indices = (
                np.flatnonzero(vector_batch["side"].to_numpy() == side)
                for side in range(2)
            )
            side_lookups = [
                (pd.Index(vector_batch["id"].to_numpy()[rows]), np.r_[rows, -1])
                for rows in side_indices
            ]
            continue
        for _, rows in runs:
            pairs = pa.RecordBatch.from_struct_array(rows["pair"])
            scores = pa.nulls(len(pairs), pa.float64())
            if tile == cached_tile:
                left, right = (
                    _lookup_indices(pairs[key], *lookup)
                    for key, lookup in zip(keys, side_lookups)
                )
                scores = pa.array(
                    np.einsum("ij,ij->i", vectors[left], vectors[right]),
                    mask=(left < 0) | (right < 0),
                )
            yield pairs.append_column("prediction", scores)


def _split_batches_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split batches at tile boundaries and between each tile's vectors and pairs."""
    for batch in batches:
        run_keys = 2 * batch["tile"].to_numpy() + np.asarray(batch["side"].is_null())
        for start, end in pairwise(
            np.flatnonzero(np.diff(run_keys, prepend=-1, append=-1))
        ):
            yield divmod(int(run_keys[start]), 2), batch.slice(start, end - start)


def _lookup_indices(
    ids: pa.Array, known_ids: pd.Index, row_indices: np.ndarray
) -> np.ndarray:
    """Return the row index of each id, or -1. `row_indices` is parallel to `known_ids`, plus a trailing -1 sentinel."""
    return np.where(
        ids.is_valid(),
        row_indices[known_ids.get_indexer(ids.fill_null(0).to_numpy())],
        -1,
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _build_kd_leaves(vectors: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Recursively split rows into leaves at the median of the highest-variance dimension, larger values first."""
    if len(rows) <= LEAF_SIZE:
        return [rows]
    sorted_rows = rows[np.argsort(-vectors[rows, vectors[rows].var(axis=0).argmax()])]
    return [
        leaf
        for half in np.array_split(sorted_rows, 2)
        for leaf in _build_kd_leaves(vectors, half)
    ]


def _top_k_lower_bounds(
    queries: np.ndarray,
    vectors: np.ndarray,
    leaves: list,
    excluded: ExcludedPairs,
    k: int,
) -> np.ndarray:
    """Return a lower bound on each query's k-th best allowed score, from the leaf whose centroid scores highest."""
    best_leaf = (
        queries @ np.stack([vectors[leaf].mean(axis=0) for leaf in leaves]).T
    ).argmax(axis=1)
    leaf_ids = np.repeat(np.arange(len(leaves)), list(map(len, leaves)))[
        np.argsort(np.concatenate(leaves))
    ]
    excluded_row, excluded_column = excluded
    depth = k + np.bincount(
        excluded_row[leaf_ids[excluded_column] == best_leaf[excluded_row]],
        minlength=len(queries),
    )
    lower_bounds = np.full(len(queries), -np.inf)
    for leaf_id, leaf in enumerate(leaves):
        rows = np.flatnonzero((best_leaf == leaf_id) & (depth <= len(leaf)))
        lower_bounds[rows] = np.sort(queries[rows] @ vectors[leaf].T)[
            np.arange(len(rows)), -depth[rows]
        ]
    return lower_bounds - SCORE_TOLERANCE * (1 + np.abs(lower_bounds))


def _search_top_k(
    queries: np.ndarray,
    vectors: np.ndarray,
    leaves: list,
    excluded: ExcludedPairs,
    k: int,
) -> Matches:
    norms = np.linalg.norm(queries, axis=1)
    directions = queries / np.where(norms > 0, norms, 1)[:, None]
    lower_bounds = _top_k_lower_bounds(queries, vectors, leaves, excluded, k)
    kth_column = np.full(len(queries), len(vectors))
    pending, n_pending = [], 0
    for leaf in leaves:
        block = vectors[leaf]
        thresholds = lower_bounds - SCORE_TOLERANCE * (1 + np.abs(lower_bounds))
        low = block.min(axis=0)
        high = block.max(axis=0)
        max_norm = max(np.linalg.norm(block, axis=1).max(), SCORE_TOLERANCE)
        # Prune by upper bounds on the score: the bounding box's upper corner, then its distance from the query direction.
        rows = np.flatnonzero(
            np.minimum(queries @ high, norms * max_norm) >= thresholds
        )
        deltas = directions.take(rows, axis=0)
        deltas -= np.minimum(np.maximum(deltas, low / max_norm), high / max_norm)
        rows = rows[
            norms[rows] * max_norm * (1 - np.einsum("ij,ij->i", deltas, deltas) / 2)
            >= thresholds[rows]
        ]

        scores = queries[rows] @ block.T
        hit_row, hit_column = np.divmod(
            np.flatnonzero(scores >= thresholds[rows, None]), len(leaf)
        )
        row = rows[hit_row]
        column = leaf[hit_column]
        score = scores[hit_row, hit_column].round(SCORE_DECIMALS)
        qualifies = (score > lower_bounds[row]) | (
            (score == lower_bounds[row]) & (column < kth_column[row])
        )
        pending.append((row[qualifies], column[qualifies], score[qualifies]))
        n_pending += qualifies.sum()
        if n_pending > MAX_PENDING:
            row, column, score = top_k = _select_top_k(pending, excluded, k)
            pending, n_pending = [top_k], 0
            is_kth = np.arange(len(row)) - np.searchsorted(row, row) == k - 1
            lower_bounds[row[is_kth]], kth_column[row[is_kth]] = (
                score[is_kth],
                column[is_kth],
            )
    return _select_top_k(pending, excluded, k)


def _select_top_k(pending: list[Matches], excluded: ExcludedPairs, k: int) -> Matches:
    row, column, score = map(np.concatenate, zip(*pending))
    order = np.lexsort((column, -score, row))
    order = order[
        ~np.isin(
            (row << 32 | column)[order],
            excluded[0] << 32 | excluded[1],
            assume_unique=True,
        )
    ]
    order = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < k]
    return row[order], column[order], score[order]
