"""Jobs that compute connected components, shortest paths and betweenness on the social graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from reelgraph.operators import betweenness, paths
from reelgraph.operators.components import connected_components, with_group_size
from reelgraph.plans.social import load_friend_graph
from reelgraph.storage import materialize


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's connected component and its size."""
    return with_group_size(connected_components(load_friend_graph(spark, data_dir)))


def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance for every pair of connected people."""
    return paths.bfs_distances(load_friend_graph(spark, data_dir))


def shortest_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and number of shortest paths for every pair of connected people."""
    return paths.shortest_path_counts(load_friend_graph(spark, data_dir))


def all_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all shortest paths for every pair of connected people, as comma-separated ids."""
    return paths.all_shortest_paths(load_friend_graph(spark, data_dir)).withColumn(
        "path", array_join("path", ",")
    )


def pair_edge_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute betweenness contributions: the fraction of each pair's shortest paths that use each edge."""
    return paths.pair_edge_credit(load_friend_graph(spark, data_dir))


def component_path_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each component's size, edge count, diameter and mean path length."""
    return paths.component_path_summary(load_friend_graph(spark, data_dir))


def edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact betweenness centrality of every edge."""
    return betweenness.edge_betweenness(load_friend_graph(spark, data_dir))


def edges_to_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges removed by one cut: those within 2.5 standard deviations of the maximum betweenness."""
    return betweenness.edges_to_cut(materialize(edge_betweenness(spark, data_dir)))
