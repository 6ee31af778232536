"""Tests comparing block-max top-k search with brute-force scoring."""

import math

import numpy as np
import pytest

from reelgraph.llm import jobs, jobs_sql
from reelgraph.llm.top_k_search import BlockIndex, quantize, top_k_search
from reelgraph.operators.tables import create_literal_df
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import query_corpus, with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, weights array<bigint>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scores = {
            vec_id: sum(a * b for a, b in zip(query, weights))
            for vec_id, weights in vectors
            if vec_id != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


@pytest.mark.parametrize("seed", range(30))
def test_pruning_handles_ties_and_negative_scores(seed):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(10 * seed + 1)
    weights = rng.integers(-2, 3, (10 * seed + 1, seed % 4 + 1))
    index = BlockIndex(ids, weights, block_rows=3)
    rows = list(zip(ids.tolist(), weights.tolist()))
    for query in rows[:10]:
        expected = [row[2:] for row in brute_force_top_k([query], rows, 4)]
        assert list(zip(*index.search(query[0], np.array(query[1]), 4))) == expected


def test_prunes_most_blocks_when_corpus_is_sorted_by_topic():
    rng = np.random.default_rng(0)
    weights = np.repeat(rng.integers(-60, 60, (100, 32)), 80, axis=0) + rng.integers(
        -5, 5, (8_000, 32)
    )
    index = BlockIndex(np.arange(8_000), weights)
    ids, _ = index.search(0, weights[0], 5)
    assert (
        ids.tolist()
        == (1 + np.argsort(-weights[1:] @ weights[0], kind="stable")[:5]).tolist()
    )
    assert index.n_blocks_scored <= 0.05 * len(index.forward)


@pytest.mark.parametrize("largest", [2, 10**5, 10**9])
def test_scores_are_exact_across_shards_batches_and_magnitudes(spark, largest):
    rows = list(
        zip(
            range(-3_000, 3_000, 20),
            np.random.default_rng(1).integers(-largest, largest, (300, 4)).tolist(),
        )
    )
    rows += [(vec_id, rows[0][1]) for vec_id in range(5_000, 5_150)]
    result_df = top_k_search(
        *(
            create_literal_df(spark, input_rows, VECTOR_SCHEMA)
            for input_rows in (rows[::3], rows)
        ),
        k=5,
        shard_weights=400,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::3], rows, 5))


def test_search_handles_edge_case_vectors_and_clashing_columns(spark):
    valid_rows = [
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, [-0.25, 0.25, 9.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [1e30]),
        (None, [1.0]),
    ]
    embeddings_df = create_literal_df(
        spark, valid_rows + invalid_rows, "vec_id bigint, embedding array<float>"
    )
    vectors_df = with_clashing_columns(
        embeddings_df.withColumn("weights", quantize("embedding"))
    )
    result_df = top_k_search(vectors_df.filter("vec_id IN (0, 4, 6)"), vectors_df, k=5)
    assert_same_rows(
        result_df, [(0, 1, 1, 128 * 256), (0, 2, 2, 0), (0, 3, 3, -128 * 64 - 64)]
    )


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = create_literal_df(spark, [], VECTOR_SCHEMA)
    single_row_df = create_literal_df(spark, [(1, [1])], VECTOR_SCHEMA)
    assert [
        collect_rows(top_k_search(*inputs, k=3))
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [[]] * 3


def test_nearest_embeddings_job_matches_sql(spark, medium_dir):
    result_df = jobs.nearest_embeddings(spark, medium_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df, query_corpus(medium_dir, jobs_sql.NEAREST_EMBEDDINGS))
