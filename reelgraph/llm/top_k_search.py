"""Exact top-k search by inner product with block-max pruning (Mallia, Suel and Tonellotto 2024).

Vector components are term weights. Each shard is sorted by id and split into small blocks, each with a forward
index and per-term minimum and maximum weights. These give an upper bound on the block's scores for a query.
Blocks are scored in descending order of upper bound until a bound falls below the current k-th best score.

Queries are grouped into batches. Each (batch, shard) pair is searched in one task and yields at most k rows per query.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    forall,
    lit,
    pmod,
    size,
    transform,
    when,
)

from reelgraph.functions.hashing import bucket, explode_buckets
from reelgraph.kernels.arrays import expand_ranges
from reelgraph.operators.ranking import top_per_group
from reelgraph.session import MAX_TASKS
from reelgraph.storage import materialize_with

BLOCK_ROWS = 8
# Assign ranges of consecutive ids to the same shard to keep score bounds tight for a corpus ordered by topic.
RANGE_IDS = 64
SHARD_WEIGHTS = 1 << 22
MIN_SHARD_ROWS = 1_024
# The number of blocks scored per iteration grows by this factor, so each query needs only a few NumPy calls.
WAVE_GROWTH = 4
HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


class BlockIndex:
    """Block-max index for one shard. Scores are accumulated in `dtype`, which must represent them exactly."""

    def __init__(
        self,
        ids: np.ndarray,
        weights: np.ndarray,
        dtype: type = np.int64,
        block_rows: int = BLOCK_ROWS,
    ):
        # Pad the last block by repeating its last row, which preserves its minimum and maximum weights.
        positions = np.arange(math.ceil(len(ids) / block_rows) * block_rows).reshape(
            -1, block_rows
        )
        row_indices = np.argsort(ids).take(positions, mode="clip")
        self.ids = ids[row_indices]
        self.real = positions < len(ids)
        self.forward = weights.astype(dtype)[row_indices]
        self.extremes = np.hstack([self.forward.max(axis=1), self.forward.min(axis=1)])
        self.n_blocks_scored = 0

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` rows, excluding `query_id` and breaking ties by ascending id."""
        query = query.astype(self.forward.dtype)
        upper_bounds = self.extremes @ np.append(
            np.maximum(query, 0), np.minimum(query, 0)
        )
        pending_blocks = np.argsort(-upper_bounds)
        chunk_size = k
        ids, scores = self.ids[:0, 0], upper_bounds[:0]
        while len(pending_blocks):
            blocks = pending_blocks[:chunk_size]
            pending_blocks = pending_blocks[chunk_size:]
            candidate_ids = self.ids[blocks].ravel()
            candidate_scores = (
                self.forward[blocks].reshape(len(candidate_ids), len(query)) @ query
            )
            eligible = self.real[blocks].ravel() & (candidate_ids != query_id)
            if len(ids) == k:
                eligible &= candidate_scores >= scores[-1]
            ids = np.append(ids, candidate_ids[eligible])
            scores = np.append(scores, candidate_scores[eligible])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
            chunk_size *= WAVE_GROWTH
            self.n_blocks_scored += len(blocks)
        return ids, scores.astype(np.int64)


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Return `floor(scale * x)` per component, or null if any is null or non-finite, or if scores could overflow."""
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(squared_norm < 2.0**62, transform(scaled, lambda x: floor(x)))


def top_k_search(
    queries: DataFrame, vectors: DataFrame, k: int, shard_weights: int = SHARD_WEIGHTS
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for each query's top `k` inner products, breaking ties by ascending id.

    Both inputs need a `vec_id` and integer `weights`. A query never matches its own id. Rows with a null id, vector
    or weight are dropped, duplicate rows are removed, and shorter vectors are zero-padded. Different queries with
    the same id share one ranking. Extra columns are ignored, and empty inputs produce no rows.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    (queries, query_stats), (vectors, vector_stats) = (
        _materialize_valid_vectors(df) for df in (queries, vectors)
    )
    n_terms = max(query_stats["n_terms"] or 1, vector_stats["n_terms"] or 1)
    parallelism = min(
        vectors.sparkSession.sparkContext.defaultParallelism,
        vector_stats["n_rows"] // MIN_SHARD_ROWS,
    )
    n_shards = max(
        1, parallelism, math.ceil(vector_stats["n_rows"] * n_terms / shard_weights)
    )
    n_batches = max(1, math.ceil(query_stats["n_rows"] * n_terms / shard_weights))

    def search_shard(batch: pa.Table, shard: pa.Table) -> pa.Table:
        hits = [np.zeros((3, 0), np.int64)]
        if len(batch) and len(shard):
            query_matrix = _to_dense_matrix(batch, n_terms)
            shard_matrix = _to_dense_matrix(shard, n_terms)
            index = BlockIndex(
                shard["vec_id"].to_numpy(),
                shard_matrix,
                _choose_exact_dtype(query_matrix, shard_matrix),
            )
            for query_id, query in zip(batch["vec_id"].to_numpy(), query_matrix):
                ids, scores = index.search(query_id, query, k)
                hits.append([np.full(len(ids), query_id), ids, scores])
        return pa.table(
            list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"]
        )

    shard_id = bucket(n_shards, col("vec_id") - pmod("vec_id", lit(RANGE_IDS)))
    queries = queries.withColumns(
        {"batch": bucket(n_batches, "vec_id"), "shard": explode_buckets(n_shards)}
    )
    vectors = vectors.withColumns(
        {"batch": explode_buckets(n_batches), "shard": shard_id}
    )
    n_partitions = min(4 * n_shards * n_batches, MAX_TASKS)
    grouped = [
        df.repartition(n_partitions, "batch", "shard").groupBy("batch", "shard")
        for df in (queries, vectors)
    ]
    hits = grouped[0].cogroup(grouped[1]).applyInArrow(search_shard, HITS_SCHEMA)
    return top_per_group(
        hits, "query_id", [desc("score"), "vec_id"], k
    ).withColumnRenamed("position", "rank")


def _materialize_valid_vectors(df: DataFrame) -> tuple[DataFrame, dict]:
    df = df.select(col("vec_id").cast("bigint"), col("weights").cast("array<bigint>"))
    is_valid = col("vec_id").isNotNull() & forall(
        "weights", lambda weight: weight.isNotNull()
    )
    return materialize_with(
        df.filter(is_valid).distinct(), n_terms=F.max(size("weights"))
    )


def _to_dense_matrix(table: pa.Table, n_terms: int) -> np.ndarray:
    lengths = pc.list_value_length(table["weights"]).to_numpy()
    matrix = np.zeros((len(table), n_terms), np.int64)
    matrix[expand_ranges(np.zeros_like(lengths), lengths)] = pc.list_flatten(
        table["weights"]
    ).to_numpy()
    return matrix


def _choose_exact_dtype(*matrices: np.ndarray) -> type:
    """Choose the fastest dtype that keeps every partial inner product exact, using the Cauchy-Schwarz bound."""
    score_bound = math.prod(
        max(np.linalg.norm(matrix, axis=1).max(), 1) for matrix in matrices
    )
    return (
        np.float32
        if score_bound < 2**23
        else np.float64 if score_bound < 2**52 else np.int64
    )
