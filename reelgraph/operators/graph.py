"""Graphs represented as vertex and edge DataFrames, with relational operations on them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from reelgraph.operators.skew import balanced_join, hot_keys
from reelgraph.storage import materialize_with_count

EDGE_COLUMNS = ["src", "dst"]


@dataclass(frozen=True)
class Graph:
    """Vertices with a unique `id` and edges from `src` to `dst`; other columns are attributes.

    Ids are integers or strings. Unless documented otherwise, edges are undirected and stored once
    with `src < dst`, as returned by `build_graph`.
    """

    vertices: DataFrame
    edges: DataFrame


def as_edges(
    df: DataFrame, src_col: str, dst_col: str, weight_col: str | None = None
) -> DataFrame:
    """Rename the given columns to `src`, `dst` and optionally `weight`."""
    return df.withColumnsRenamed(
        {src_col: "src", dst_col: "dst"}
        | ({weight_col: "weight"} if weight_col else {})
    )


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops and edges with a null endpoint."""
    return edges.filter(col("src") != col("dst"))


def normalize_edge_direction(edges: DataFrame) -> DataFrame:
    """Orient each edge so that `src` is the smaller endpoint."""
    return edges.withColumns(
        {"src": least(*EDGE_COLUMNS), "dst": greatest(*EDGE_COLUMNS)}
    )


def canonical_edges(edges: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Deduplicate edges regardless of direction, dropping self-loops and computing attributes with `agg_exprs`."""
    oriented = normalize_edge_direction(drop_self_loops(edges))
    return (
        oriented.groupBy(EDGE_COLUMNS).agg(*agg_exprs)
        if agg_exprs
        else oriented.select(EDGE_COLUMNS).distinct()
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, using a single scan of `edges`."""
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    attribute_cols = [name for name in edges.columns if name not in EDGE_COLUMNS]
    return edges.select(
        inline(array(struct(*EDGE_COLUMNS), reversed_edge)), *attribute_cols
    )


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return one `id` row per endpoint of each edge."""
    return edges.select(explode(array(*EDGE_COLUMNS)).alias("id"))


def hubs(edges: DataFrame, max_degree: float | None = None) -> list:
    """Return the ids of vertices with more than `max_degree` edges (by default, too many for one task)."""
    return hot_keys(edge_endpoints(edges), "id", max_degree)


def join_endpoints(
    edges: DataFrame,
    vertices: DataFrame,
    how: str = "inner",
    hot: Sequence | None = None,
) -> DataFrame:
    """Join both endpoints of each edge to `vertices`, adding their attributes as `src_<name>` and `dst_<name>`."""
    hot = hubs(edges) if hot is None else hot
    joined = edges
    for endpoint in EDGE_COLUMNS:
        prefixed = vertices.toDF(
            *(
                endpoint if name == "id" else f"{endpoint}_{name}"
                for name in vertices.columns
            )
        )
        joined = balanced_join(joined, prefixed, endpoint, how, hot)
    return joined.select(
        *edges.columns, *(name for name in joined.columns if name not in edges.columns)
    )


def induced_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in `vertices`."""
    return join_endpoints(edges, vertices.select("id"), "left_semi")


def build_graph(vertices: DataFrame, raw_edges: DataFrame, *agg_exprs: Column) -> Graph:
    """Build an undirected graph, removing self-loops, duplicates and edges with null or unknown endpoints."""
    return Graph(
        vertices, induced_edges(canonical_edges(raw_edges, *agg_exprs), vertices)
    )


def build_directed_graph(vertices: DataFrame, raw_edges: DataFrame) -> Graph:
    """Build a graph from the distinct valid edges, preserving their direction and attributes."""
    return Graph(
        vertices, induced_edges(drop_self_loops(raw_edges).distinct(), vertices)
    )


def audit_links(vertices: DataFrame, raw_edges: DataFrame) -> DataFrame:
    """Count the rows and distinct ordered pairs in `raw_edges`, grouped by the first matching `status`."""
    pairs = raw_edges.groupBy(EDGE_COLUMNS).agg(count("*").alias("n_rows"))
    swapped = pairs.select(
        col("dst").alias("src"),
        col("src").alias("dst"),
        col("n_rows").alias("n_mirrors"),
    )
    known_ids = vertices.select("id", lit(True).alias("known"))
    joined = join_endpoints(
        pairs.join(swapped, EDGE_COLUMNS, "left"), known_ids, "left", hubs(pairs)
    )
    status = (
        when(col("src").isNull() | col("dst").isNull(), "null_end")
        .when(col("src_known").isNull() | col("dst_known").isNull(), "unknown_end")
        .when(col("src") == col("dst"), "self_link")
        .when(col("n_mirrors").isNull(), "one_way")
        .otherwise("mirrored")
    )
    return joined.groupBy(status.alias("status")).agg(
        F.sum("n_rows").alias("n_rows"), count("*").alias("n_pairs")
    )


def materialize_edges(graph: Graph) -> Graph:
    """Materialize the graph's edges for reuse across algorithms."""
    return Graph(graph.vertices, materialize_with_count(graph.edges)[0])


def drop_attributes(graph: Graph) -> Graph:
    """Drop all vertex and edge attribute columns."""
    return Graph(graph.vertices.select("id"), graph.edges.select(EDGE_COLUMNS))


def filter_edges(graph: Graph, condition: Column) -> Graph:
    """Keep the matching edges and all vertices."""
    return Graph(graph.vertices, graph.edges.filter(condition))


def filter_vertices(graph: Graph, condition: Column, with_ends: bool = False) -> Graph:
    """Return the subgraph induced by the matching vertices.

    If `with_ends` is set, add the endpoint attributes to each edge, as in `join_endpoints`.
    """
    vertices = graph.vertices.filter(condition)
    return Graph(
        vertices,
        (
            join_endpoints(graph.edges, vertices)
            if with_ends
            else induced_edges(graph.edges, vertices)
        ),
    )


def drop_isolated_vertices(graph: Graph) -> Graph:
    """Remove vertices that have no edges."""
    return Graph(
        graph.vertices.join(edge_endpoints(graph.edges).distinct(), "id", "left_semi"),
        graph.edges,
    )


def remove_edges(graph: Graph, removals: DataFrame) -> Graph:
    """Remove the edges in `removals`, regardless of direction, and keep all vertices."""
    return Graph(
        graph.vertices,
        graph.edges.join(canonical_edges(removals), EDGE_COLUMNS, "left_anti"),
    )


def degrees(graph: Graph, **agg_exprs: Column) -> DataFrame:
    """Compute each vertex's `degree` and any extra integer aggregates over its edges; all are 0 if it is isolated."""
    agg_exprs = {"degree": count("*"), **agg_exprs}
    by_vertex = symmetrize_edges(graph.edges).groupBy(col("src").alias("id"))
    vertex_stats = by_vertex.agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return (
        graph.vertices.select("id")
        .join(vertex_stats, "id", "left")
        .fillna(0, list(agg_exprs))
    )


def adjacency_lists(graph: Graph) -> DataFrame:
    """Return `(id, neighbors)`, where `neighbors` is sorted and is empty for isolated vertices.

    Intended for export: a hub's row grows with its degree, so the algorithms here join on edges instead.
    """
    adjacency = graph.vertices.select("id").join(
        _neighbor_lists(graph.edges), "id", "left"
    )
    return adjacency.withColumn("neighbors", coalesce("neighbors", array()))


def prune_adjacency(adjacency: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove the given edges from both endpoints' adjacency lists; `n_removed` counts the removals per vertex."""
    to_remove = _neighbor_lists(
        induced_edges(canonical_edges(removals), adjacency)
    ).withColumnRenamed("neighbors", "gone")
    pruned = array_except("neighbors", coalesce("gone", array()))
    n_removed = (size("neighbors") - size(pruned)).cast("bigint")
    return adjacency.join(to_remove, "id", "left").select(
        "id", pruned.alias("neighbors"), n_removed.alias("n_removed")
    )


def _neighbor_lists(edges: DataFrame) -> DataFrame:
    neighbors = sort_array(collect_list("dst")).alias("neighbors")
    return (
        symmetrize_edges(edges.select(EDGE_COLUMNS))
        .groupBy(col("src").alias("id"))
        .agg(neighbors)
    )
