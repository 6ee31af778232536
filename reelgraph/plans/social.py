"""Jobs that build, validate and edit the social graph of people and friendships."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, bool_or, col, count, size

from reelgraph.operators import graph as graphs
from reelgraph.operators.graph import Graph
from reelgraph.sources.datasets import write_graph
from reelgraph.sources.outputs import Outputs
from reelgraph.sources.tables import read_table

ADULT_AGE = 18


def load_friend_graph(spark: SparkSession, data_dir: str, *attributes: Column) -> Graph:
    """Load all people and one undirected edge per linked pair, aggregating `attributes` over each pair's rows."""
    people = read_table(spark, data_dir, "people")
    friendships = read_table(spark, data_dir, "friendships")
    return graphs.build_graph(people, friendships, *attributes)


def build_friend_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save people and their valid edges as a directed graph, and return the edges joined to both endpoints."""
    graph = graphs.build_directed_graph(
        read_table(spark, data_dir, "people"),
        read_table(spark, data_dir, "friendships"),
    )
    saved_graph = write_graph(
        graph, Outputs(spark, "build_friend_graph", output_dir).path("graph")
    )
    return graphs.join_endpoints(saved_graph.edges, saved_graph.vertices)


def friend_graph_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count friendships by status: null endpoint, unknown endpoint, self-loop, one-way or reciprocal."""
    return graphs.audit_links(
        read_table(spark, data_dir, "people"),
        read_table(spark, data_dir, "friendships"),
    )


def canonical_friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated undirected edges, smaller id first, with their source row counts."""
    return load_friend_graph(spark, data_dir, count("*").alias("n_rows")).edges


def filter_edges_by_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's degree before and after filtering to edges with at least one 'friend' row."""
    graph = load_friend_graph(
        spark, data_dir, bool_or(col("relationship") == "friend").alias("is_friend")
    )
    graph = graphs.materialize_edges(graph)
    friend_degrees = graphs.degrees(graphs.filter_edges(graph, col("is_friend"))).toDF(
        "id", "friend_degree"
    )
    return graphs.degrees(graph).join(friend_degrees, "id")


def induced_subgraph_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges between adults, with the ages of both endpoints."""
    people = read_table(spark, data_dir, "people")
    friendships = read_table(spark, data_dir, "friendships")
    full_graph = Graph(people.select("id", "age"), graphs.canonical_edges(friendships))
    return graphs.filter_vertices(
        full_graph, col("age") >= ADULT_AGE, with_ends=True
    ).edges


def drop_isolated_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people who have at least one edge, with their attributes."""
    return graphs.drop_isolated_vertices(load_friend_graph(spark, data_dir)).vertices


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's neighbours as a sorted, comma-separated string, along with the degree."""
    adjacency = graphs.adjacency_lists(load_friend_graph(spark, data_dir))
    return _format_neighbors(
        adjacency.withColumn("degree", size("neighbors").cast("bigint"))
    )


def remove_listed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges that are not listed in `edge_removals`."""
    return graphs.remove_edges(
        load_friend_graph(spark, data_dir), read_table(spark, data_dir, "edge_removals")
    ).edges


def prune_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's neighbours after applying `edge_removals`, along with the number removed."""
    adjacency = graphs.adjacency_lists(load_friend_graph(spark, data_dir))
    return _format_neighbors(
        graphs.prune_adjacency(adjacency, read_table(spark, data_dir, "edge_removals"))
    )


def _format_neighbors(adjacency: DataFrame) -> DataFrame:
    return adjacency.withColumn("neighbors", array_join("neighbors", ","))
