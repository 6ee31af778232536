"""Vertex centrality and clustering metrics: PageRank and triangle counts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_and,
    coalesce,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
)

from reelgraph.functions.numeric import count_unordered_pairs
from reelgraph.operators.graph import (
    EDGE_COLUMNS,
    Graph,
    degrees,
    hubs,
    join_endpoints,
    symmetrize_edges,
    materialize_edges,
)
from reelgraph.operators.skew import balanced_join, repeated_join
from reelgraph.storage import iterate, materialize

DAMPING = 0.85


def pagerank(
    graph: Graph, damping: float = DAMPING, tolerance: float = 5e-4
) -> DataFrame:
    """Compute `(id, pagerank)` using the edge `weight` column, with each rank within the relative `tolerance`.

    The random walk follows an edge with probability `damping`; otherwise, or from an isolated vertex, it teleports
    to a random vertex. Ranks are proportional to the solution of `x = 1 + damping * inflow(x)`, so if every residual
    is within the tolerance, every relative error is too. The transition matrix of an undirected graph has real
    eigenvalues, which allows over-relaxation by a fixed factor and cuts the iteration count to a third
    (Golub and Varga 1961).
    """
    graph = materialize_edges(
        Graph(materialize(graph.vertices.select("id")), graph.edges)
    )
    arcs = symmetrize_edges(
        graph.edges.select(*EDGE_COLUMNS, "weight")
    ).withColumnRenamed("src", "id")
    hub_ids = hubs(graph.edges)
    relaxation = 2 / (1 + math.sqrt(1 - damping**2))
    initial_x = lit(1 / (1 - damping))
    initial = arcs.groupBy("id").agg(
        F.sum("weight").alias("strength"),
        initial_x.alias("x"),
        initial_x.alias("checked"),
    )

    def update_ranks(state: DataFrame, _: int) -> DataFrame:
        messages = join_arcs(
            state.select("id", (F.col("x") / F.col("strength")).alias("rate"))
        )
        inflow = messages.groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("rate") * F.col("weight")).alias("inflow")
        )
        target = 1 + damping * F.col("inflow")
        return state.join(inflow, "id").select(
            "id",
            "strength",
            (relaxation * target + (1 - relaxation) * F.col("checked")).alias("x"),
            F.col("x").alias("checked"),
            (F.abs(target - F.col("x")) <= tolerance).alias("is_close"),
        )

    with repeated_join(arcs, "id", hub_ids) as join_arcs:
        converged = iterate(
            materialize(initial), update_ranks, until=bool_and("is_close")
        )
    total_mass = graph.vertices.count() + converged.count() * damping / (1 - damping)
    rank = coalesce("checked", lit(1.0)) / max(total_mass, 1)
    return graph.vertices.join(converged, "id", "left").select(
        "id", rank.alias("pagerank")
    )


def count_triangles(graph: Graph) -> DataFrame:
    """Return `(id, degree, n_triangles, clustering)`. The clustering coefficient is 0 for degrees below 2.

    Each edge is oriented towards its higher-degree endpoint. This bounds the out-degree by `sqrt(2 m)`, even for
    hubs, and each triangle is found exactly once by intersecting the adjacency lists of one edge's endpoints (Suri
    and Vassilvitskii 2011). The lists are also sorted by degree, so each edge only carries the part of its source's
    list that follows its destination.
    """
    graph = materialize_edges(Graph(graph.vertices, graph.edges.select(EDGE_COLUMNS)))
    vertices = materialize(degrees(graph))
    hub_ids = hubs(graph.edges)
    endpoints = [
        struct(F.col(f"{col}_degree").alias("degree"), F.col(col).alias("id"))
        for col in EDGE_COLUMNS
    ]
    by_source = join_endpoints(graph.edges, vertices, hot=hub_ids).groupBy(
        least(*endpoints)["id"].alias("id")
    )
    adjacency = materialize(
        by_source.agg(
            sort_array(collect_list(greatest(*endpoints)))["id"].alias("onward")
        )
    )

    arcs = adjacency.select(
        F.col("id").alias("src"), "onward", posexplode("onward").alias("place", "dst")
    )
    later_neighbors = F.slice("onward", F.col("place") + 2, size("onward")).alias(
        "later"
    )
    wedges = arcs.filter(F.col("place") + 1 < size("onward")).select(
        *EDGE_COLUMNS, later_neighbors
    )
    joined = balanced_join(wedges, adjacency.toDF("dst", "onward"), "dst", hot=hub_ids)
    triangles = joined.select(
        *EDGE_COLUMNS, explode(array_intersect("later", "onward"))
    )
    triangle_vertices = triangles.select(explode(array(*triangles.columns)).alias("id"))
    counts = triangle_vertices.groupBy("id").agg(count("*").alias("n_triangles"))
    clustering = coalesce(
        try_divide("n_triangles", count_unordered_pairs(F.col("degree"))), lit(0.0)
    )
    return (
        vertices.join(counts, "id", "left")
        .fillna(0, "n_triangles")
        .withColumn("clustering", clustering)
    )
