"""Tests for graph operators on graphs whose expected results can be computed by hand."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col

from reelgraph.operators import centrality, components, paths
from reelgraph.operators import graph as graphs
from reelgraph.plans import network, network_sql
from reelgraph.plans.social_sql import CANONICAL_EDGES
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_graph,
    collect_rows,
    fetch_sql_rows,
    session_with_task_rows,
)

# Edge betweenness for a triangle and a square with one diagonal, joined by the bridge from b to d.
BRIDGED_EDGE_BETWEENNESS = {
    "ab": 5,
    "ac": 1,
    "bc": 5,
    "bd": 12,
    "de": 4.5,
    "df": 4,
    "dg": 4.5,
    "ef": 1.5,
    "fg": 1.5,
}


@pytest.fixture(
    params=[None, pytest.param(4, marks=pytest.mark.slow)], ids=["in_tasks", "by_joins"]
)
def session(request, spark):
    return session_with_task_rows(spark, request.param)


def create_bridged_graph(session):
    return make_graph(session, list(BRIDGED_EDGE_BETWEENNESS), kind="string")


def concat_values_by_id(df):
    return "".join(value for _, value in sorted(collect_rows(df)))


def test_path_counts_may_exceed_64_bits(spark):
    diamond_edges = [
        (3 * i + a, 3 * i + b)
        for i in range(70)
        for a, b in ((0, 1), (0, 2), (1, 3), (2, 3))
    ]
    counts_df = paths.shortest_path_counts(make_graph(spark, diamond_edges))
    assert collect_rows(counts_df.filter("source = 0 AND target = 210")) == [
        (0, 210, 140, 2.0**70)
    ]


def test_long_chain_contracts_in_few_iterations(spark, monkeypatch):
    ids = random.Random(5).sample(range(10**6), 2_000)
    iterations = []
    original_choose_leaders = components._choose_leaders
    monkeypatch.setattr(
        components,
        "_choose_leaders",
        lambda links, seed: iterations.append(seed)
        or original_choose_leaders(links, seed),
    )
    graph = make_graph(
        session_with_task_rows(spark, 100),
        [*sorted(pairwise(ids)), (-1, -2)],
        isolated=[-5],
    )
    expected = [(id_, min(ids)) for id_ in ids] + [(-1, -2), (-2, -2), (-5, -5)]
    assert_same_rows(components.connected_components(graph), expected)
    assert 0 < len(iterations) <= 8


def test_largest_component_breaks_ties_by_smallest_id(spark):
    graph = make_graph(
        spark, [*combinations([2, 3, 4], 2), *combinations([1, 8, 9], 2)], isolated=[0]
    )
    members_df = components.connected_components(graph)
    assert collect_rows(components.largest_component(members_df)) == [(1, 3)]
    assert_same_rows(
        components.component_members(members_df, 2), [(2, 2), (3, 2), (4, 2)]
    )
    assert_same_rows(
        components.ranked_components(members_df), [(1, 3, 1), (2, 3, 2), (0, 1, 3)]
    )


def test_low_weight_edges_are_filtered_after_selecting_largest_component(spark):
    edges_df = spark.createDataFrame(
        [(1, 2, 5), (2, 3, 1), (3, 4, 1), (7, 8, 9), (8, 9, 9)], ["a", "b", "n"]
    )
    graph = graphs.Graph(spark.range(10), graphs.as_edges(edges_df, "a", "b", "n"))
    subgraph = components.largest_component_subgraph(graph)
    assert_same_rows(subgraph.edges, [(1, 2, 5)])
    assert_same_rows(subgraph.vertices, [(1,), (2,)])


def test_filters_preserve_attributes(spark):
    vertices_df = spark.createDataFrame(
        [("a", 30), ("b", 12), ("c", 40), ("d", None)], "id string, age int"
    )
    edges_df = spark.createDataFrame(
        [("a", "b", "x"), ("a", "c", "y"), ("c", "d", "x")], ["src", "dst", "kind"]
    )
    graph = graphs.Graph(vertices_df, edges_df)
    adult_subgraph = graphs.filter_vertices(graph, col("age") >= 18)
    assert_same_rows(adult_subgraph.vertices, [("a", 30), ("c", 40)])
    assert_same_rows(adult_subgraph.edges, [("a", "c", "y")])
    y_subgraph = graphs.filter_edges(graph, col("kind") == "y")
    assert y_subgraph.vertices.count() == 4
    assert_same_rows(
        graphs.drop_isolated_vertices(y_subgraph).vertices, [("a", 30), ("c", 40)]
    )
    topology = graphs.drop_attributes(graph)
    assert (topology.vertices.columns, topology.edges.columns) == (
        ["id"],
        ["src", "dst"],
    )


def test_users_are_sorted_by_component_descending(spark, odd_dir):
    rows = collect_rows(network.user_components(spark, odd_dir))
    assert rows == sorted(rows, key=lambda row: (-row[1], row[0]))
    assert len(rows) > len({component for _, component in rows}) > 1


def test_triangle_counts_on_bridged_graph(session):
    expected = {
        "a": (2, 1, 1.0),
        "b": (3, 1, 1 / 3),
        "c": (2, 1, 1.0),
        "d": (4, 2, 1 / 3),
        "f": (3, 2, 2 / 3),
    }
    expected |= dict.fromkeys("eg", (2, 1, 1.0))
    assert_same_rows(
        centrality.count_triangles(create_bridged_graph(session)),
        [(id_, *row) for id_, row in expected.items()],
    )


def test_pagerank_on_star_graph_with_isolated_vertex(spark):
    star = make_graph(
        session_with_task_rows(spark, 2), [(0, 1), (0, 2), (0, 3)], isolated=[4]
    )
    ranks_df = centrality.pagerank(
        graphs.Graph(star.vertices, star.edges.withColumn("weight", col("dst")))
    )
    hub_rank = (1 + 3 * 0.85) / (1 - 0.85**2)
    raw_ranks = [
        hub_rank,
        *(1 + 0.85 * hub_rank * weight / 6 for weight in (1, 2, 3)),
        1,
    ]
    assert [rank for _, rank in sorted(collect_rows(ranks_df))] == pytest.approx(
        [x / sum(raw_ranks) for x in raw_ranks], rel=1e-3
    )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir", "empty_dir"])
def test_user_pagerank_matches_exact_solution(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    users = [user for user, _ in fetch_sql_rows(data_dir, network_sql.USER_COMPONENTS)]
    exact = brute_force.pagerank(
        users, fetch_sql_rows(data_dir, network_sql.STRONG_EDGES)
    )
    assert dict(network.user_pagerank(spark, data_dir).collect()) == pytest.approx(
        exact, rel=1e-3
    )


@pytest.mark.slow
def test_user_communities_are_connected_and_meet_greedy_modularity_baseline(
    spark, medium_dir, empty_dir
):
    rows = network.optimize_user_communities(spark, medium_dir).collect()
    edges = [row[:2] for row in fetch_sql_rows(medium_dir, network_sql.STRONG_EDGES)]
    community_by_user = dict(r[:2] for r in rows)
    intra_community_edges = [
        (a, b) for a, b in edges if community_by_user[a] == community_by_user[b]
    ]
    assert community_by_user == brute_force.components(
        list(community_by_user), intra_community_edges
    )
    assert all(
        row["community_size"]
        == list(community_by_user.values()).count(row["community"])
        for row in rows
    )
    [modularity] = {row["modularity"] for row in rows}
    assert modularity == pytest.approx(
        float(brute_force.modularity(edges, community_by_user))
    )
    assert modularity >= brute_force.greedy_modularity(edges) - 0.02
    assert collect_rows(network.optimize_user_communities(spark, empty_dir)) == []
