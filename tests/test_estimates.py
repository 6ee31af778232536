"""Tests that estimates match the exact values within their stated error bounds."""

import random
from collections import Counter
from math import comb

import pytest

from reelgraph.operators import corating
from reelgraph.operators.network import estimate_weight_stats, weight_stats
from reelgraph.plans import graph_sql, network, network_sql
from reelgraph.sources.tables import read_table
from tests import brute_force
from tests.helpers import assert_matches_sql, collect_rows, fetch_sql_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_edge_threshold(spark, data_dir):
    [(n_edges, mean, stddev, _)] = fetch_sql_rows(data_dir, network_sql.WEIGHT_STATS)
    estimate = network.approx_edge_threshold(spark, data_dir).first()
    assert estimate["total_weight"] == round(n_edges * mean)
    assert estimate[1:4] == pytest.approx((n_edges, mean, stddev), rel=0.1)
    assert estimate["threshold"] == round(
        estimate["mean_weight"] + 4 * estimate["stddev_weight"]
    )


@pytest.mark.parametrize("n_twin_movies", [0, 5_000])
def test_small_pair_sample_accounts_for_outlier_edge(spark, medium_dir, n_twin_movies):
    outlier_pair_df = spark.range(2 * n_twin_movies).selectExpr(
        "-1 - id % 2 AS user_id", "-(id DIV 2) AS movie_id"
    )
    cells = corating.materialize_cells(
        read_table(spark, medium_dir, "ratings")
        .select(outlier_pair_df.columns)
        .union(outlier_pair_df)
    )
    exact = tuple(weight_stats(corating.weight_histogram(cells)).first())
    estimate = estimate_weight_stats(cells, sample_pairs=100_000).first()
    assert estimate[1:] == pytest.approx(exact, rel=0.1)
    assert estimate[1:] != exact


@pytest.mark.parametrize("partners_per_movie", [0, 1])
def test_more_active_users_do_not_mask_outlier_edge(
    spark, medium_dir, partners_per_movie
):
    outlier_pair_df = spark.range(4_000).selectExpr(
        "-1 - id % 2 AS user_id", "-(id DIV 2) AS movie_id"
    )
    active_users_df = spark.range(120 * 2_100).selectExpr(
        "-10 - id % 120", "-10000 - id"
    )
    coraters_df = spark.range(120 * 2_100 * partners_per_movie).selectExpr(
        "-1000 - id", "-10000 - id"
    )
    ratings_df = read_table(spark, medium_dir, "ratings").select(
        outlier_pair_df.columns
    )
    cells = corating.materialize_cells(
        ratings_df.union(outlier_pair_df).union(active_users_df).union(coraters_df)
    )
    exact = tuple(weight_stats(corating.weight_histogram(cells)).first())
    estimate = estimate_weight_stats(cells).first()
    assert estimate[1:] == pytest.approx(exact, rel=0.1)
    assert estimate[1:] != exact


def test_undersized_sample_grows_automatically(spark, medium_dir):
    cells = corating.materialize_cells(read_table(spark, medium_dir, "ratings"))
    exact = tuple(weight_stats(corating.weight_histogram(cells)).first())
    assert estimate_weight_stats(cells, sample_pairs=20).first()[1:] == pytest.approx(
        exact, rel=0.1
    )


def test_distance_distribution(spark, data_dir):
    edges = [row[:2] for row in fetch_sql_rows(data_dir, network_sql.STRONG_EDGES)]
    distance_counts = Counter(
        brute_force.distances(list(brute_force.neighbors(edges)), edges).values()
    )
    hops, n_pairs = zip(
        *sorted(collect_rows(network.approx_distance_distribution(spark, data_dir)))
    )
    assert hops == tuple(range(1, 11))
    assert n_pairs == pytest.approx(
        [sum(distance_counts[d] for d in range(1, h + 1)) / 2 for h in hops], rel=0.1
    )
    assert list(n_pairs) == sorted(n_pairs)


def test_betweenness_is_exact_for_small_components(spark, data_dir):
    exact_sql = f"{network_sql.NETWORK_CTE}, {graph_sql.betweenness('strong')} SELECT * FROM strong_scores"
    assert_matches_sql(
        network.approx_edge_betweenness(spark, data_dir), data_dir, exact_sql
    )
