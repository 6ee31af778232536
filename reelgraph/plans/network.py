"""Jobs on the co-rating network of all users.

An edge is strong if its weight exceeds the mean plus `k` standard deviations.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from reelgraph.operators import (
    centrality,
    components,
    corating,
    network,
    paths,
    similarity,
)
from reelgraph.operators.betweenness import estimate_betweenness
from reelgraph.operators.communities import compare_divisions, label_propagation
from reelgraph.operators.graph import Graph, degrees, edge_endpoints
from reelgraph.operators.louvain import louvain
from reelgraph.operators.network import DEFAULT_THRESHOLD_STDDEVS
from reelgraph.sources.outputs import Outputs
from reelgraph.sources.tables import read_table
from reelgraph.storage import materialize


def corating_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges between users, weighted by the number of movies both rated."""
    return corating.co_rating_edges(_load_cells(spark, data_dir))


def heaviest_corating_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five user pairs with the most co-rated movies."""
    return corating.top_edges_by_weight(_load_cells(spark, data_dir))


def edge_weight_threshold(
    spark: SparkSession, data_dir: str, k: float = DEFAULT_THRESHOLD_STDDEVS
) -> DataFrame:
    """Return the edge count, the mean and standard deviation of the weights, and the strong-edge threshold."""
    weight_stats = network.weight_stats(
        corating.weight_histogram(_load_cells(spark, data_dir))
    )
    return weight_stats.select("*", network.threshold_at(k))


def approx_edge_threshold(
    spark: SparkSession, data_dir: str, k: float = DEFAULT_THRESHOLD_STDDEVS
) -> DataFrame:
    """Estimate the network's size and threshold from a sample of pairs, avoiding the cost of computing all pairs."""
    return network.estimate_weight_stats(_load_cells(spark, data_dir)).select(
        "*", network.threshold_at(k)
    )


def edge_weight_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge count for each weight and the number of edges a threshold at that weight would keep."""
    return network.weight_distribution(
        corating.weight_histogram(_load_cells(spark, data_dir))
    )


def strong_corating_edges(
    spark: SparkSession, data_dir: str, k: float = DEFAULT_THRESHOLD_STDDEVS
) -> DataFrame:
    """Return the edges whose weight exceeds the mean plus `k` standard deviations (four by default)."""
    return _load_strong_graph(spark, data_dir, k).edges


def threshold_sweep(
    spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (0, 1, 2, 4)
) -> DataFrame:
    """Return connectivity statistics for each threshold in `ks`, given in standard deviations above the mean."""
    return network.threshold_sweep(_load_cells(spark, data_dir), ks)


def user_network_degrees(
    spark: SparkSession, data_dir: str, k: float = DEFAULT_THRESHOLD_STDDEVS
) -> DataFrame:
    """Return each user's degree and total edge weight in the strong network."""
    return _rename_id_to_user_id(
        degrees(_load_strong_graph(spark, data_dir, k), strength=F.sum("weight"))
    )


def user_components(
    spark: SparkSession, data_dir: str, k: float = DEFAULT_THRESHOLD_STDDEVS
) -> DataFrame:
    """Return each user's connected component in the strong network, sorted by component id descending."""
    return _rename_id_to_user_id(_compute_components(spark, data_dir, k)).orderBy(
        desc("component"), "user_id"
    )


def user_component_sizes(
    spark: SparkSession, data_dir: str, k: float = DEFAULT_THRESHOLD_STDDEVS
) -> DataFrame:
    """Rank the connected components of the strong network by size."""
    return components.ranked_components(_compute_components(spark, data_dir, k))


def largest_component_members(
    spark: SparkSession, data_dir: str, k: float = DEFAULT_THRESHOLD_STDDEVS
) -> DataFrame:
    """Return the users in the largest connected component of the strong network."""
    return _rename_id_to_user_id(
        components.in_largest_component(_compute_components(spark, data_dir, k))
    )


def user_label_communities(
    spark: SparkSession, data_dir: str, k: float = DEFAULT_THRESHOLD_STDDEVS
) -> DataFrame:
    """Return each user's community and its size, using label propagation over strong edges."""
    labels = label_propagation(_load_strong_graph(spark, data_dir, k))
    return _rename_id_to_user_id(
        components.with_group_size(labels, "label", "community_size")
    )


def optimize_user_communities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: float = DEFAULT_THRESHOLD_STDDEVS,
) -> DataFrame:
    """Cluster all users into connected, high-modularity communities with Louvain and write the membership table."""
    membership, modularity = louvain(_load_strong_graph(spark, data_dir, k))
    membership = _rename_id_to_user_id(
        components.with_group_size(membership, "community", "community_size")
    )
    outputs = Outputs(spark, "optimize_user_communities", output_dir)
    return outputs.write(
        "membership",
        membership.withColumn("modularity", lit(modularity).cast("double")),
    )


def user_community_modularity(
    spark: SparkSession, data_dir: str, k: float = DEFAULT_THRESHOLD_STDDEVS
) -> DataFrame:
    """Compare components, the betweenness cut and label propagation on the strong network by their modularity."""
    return compare_divisions(_load_strong_graph(spark, data_dir, k))


def user_pagerank(
    spark: SparkSession, data_dir: str, k: float = DEFAULT_THRESHOLD_STDDEVS
) -> DataFrame:
    """Compute each user's weighted PageRank in the strong network."""
    return _rename_id_to_user_id(
        centrality.pagerank(_load_strong_graph(spark, data_dir, k))
    )


def user_triangles(
    spark: SparkSession, data_dir: str, k: float = DEFAULT_THRESHOLD_STDDEVS
) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient in the strong network."""
    return _rename_id_to_user_id(
        centrality.count_triangles(_load_strong_graph(spark, data_dir, k))
    )


def community_top_movies(
    spark: SparkSession, data_dir: str, k: float = DEFAULT_THRESHOLD_STDDEVS
) -> DataFrame:
    """Return the three movies rated by the most members of each community with at least two users."""
    cells = _load_cells(spark, data_dir)
    labels = components.with_group_size(
        label_propagation(network.build_strong_network(cells, k).graph), "label"
    )
    members = materialize(labels.filter(col("size") > 1))
    return similarity.favorite_items(cells, members).withColumnRenamed(
        "item", "movie_id"
    )


def hops_from_top_user(
    spark: SparkSession, data_dir: str, k: float = DEFAULT_THRESHOLD_STDDEVS
) -> DataFrame:
    """Return distances and shortest-path counts from the highest-degree user in the strong network."""
    edges = _load_strong_graph(spark, data_dir, k).edges
    highest_degree_user = (
        edge_endpoints(edges)
        .groupBy("id")
        .count()
        .orderBy(desc("count"), "id")
        .limit(1)
    )
    shortest_paths = paths.bfs_from_sources(edges, highest_degree_user)
    return shortest_paths.select(
        col("target").alias("user_id"), "source", "distance", "n_paths"
    )


def approx_edge_betweenness(
    spark: SparkSession, data_dir: str, k: float = DEFAULT_THRESHOLD_STDDEVS
) -> DataFrame:
    """Estimate the betweenness of every strong edge from a sample of sources."""
    return estimate_betweenness(_load_strong_graph(spark, data_dir, k))


def approx_distance_distribution(
    spark: SparkSession, data_dir: str, k: float = DEFAULT_THRESHOLD_STDDEVS
) -> DataFrame:
    """Estimate the number of user pairs within one to ten hops of each other in the strong network."""
    return paths.estimate_pairs_within(_load_strong_graph(spark, data_dir, k).edges)


def user_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten edges by weight, so low-activity users keep neighbours a threshold would drop."""
    return corating.nearest_members(_load_cells(spark, data_dir)).toDF(
        "user_id", "position", "neighbor_id", "weight"
    )


def movie_corating_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently co-rated movies for each movie, requiring at least two common raters."""
    cells = corating.materialize_cells(
        read_table(spark, data_dir, "ratings"), member="movie_id", item="user_id"
    )
    return corating.nearest_members(cells, above=1).toDF(
        "movie_id", "position", "other_movie_id", "weight"
    )


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs whose movie sets have a Jaccard similarity of at least 0.5, without generating all pairs."""
    return similarity.similar_members(_load_cells(spark, data_dir))


def neighbor_rating_predictions(
    spark: SparkSession, data_dir: str, k: float = DEFAULT_THRESHOLD_STDDEVS
) -> DataFrame:
    """Predict a rating for each request from the ratings of the user's neighbours in the strong network."""
    requests = read_table(spark, data_dir, "score_requests")
    ratings = read_table(spark, data_dir, "ratings")
    predictions = similarity.predict_from_neighbors(
        requests, _load_strong_graph(spark, data_dir, k).edges, ratings
    )
    return predictions.select("request_id", "n_neighbors", "prediction")


def _load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return corating.materialize_cells(read_table(spark, data_dir, "ratings"))


def _load_strong_graph(spark: SparkSession, data_dir: str, k: float) -> Graph:
    return network.build_strong_network(_load_cells(spark, data_dir), k).graph


def _compute_components(spark: SparkSession, data_dir: str, k: float) -> DataFrame:
    return components.connected_components(_load_strong_graph(spark, data_dir, k))


def _rename_id_to_user_id(vertices: DataFrame) -> DataFrame:
    return vertices.withColumnRenamed("id", "user_id")
