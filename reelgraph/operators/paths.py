"""Unweighted shortest paths, measured in hops. If `sources` is omitted, every vertex is a source."""

from collections.abc import Iterator
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    shiftright,
    size,
    try_divide,
    when,
    xxhash64,
)

from reelgraph.functions.numeric import total
from reelgraph.kernels import reports
from reelgraph.kernels.sketches import merge_sketches, own_sketches
from reelgraph.operators.blocks import MAIL, Blocks, mail_of
from reelgraph.operators.components import Components, find_components
from reelgraph.operators.graph import (
    EDGE_COLUMNS,
    Graph,
    edge_endpoints,
    symmetrize_edges,
)
from reelgraph.operators.skew import balanced_join, hot_keys
from reelgraph.operators.tables import create_literal_df, union_all
from reelgraph.operators.traversal import JoinBfsResult, bfs_by_joins, traverse
from reelgraph.session import STREAMED_ROWS_MULTIPLIER, task_count, task_rows
from reelgraph.storage import (
    materialize,
    materialize_with_count,
    materialize_with,
    scratch_scope,
)

ARCS_PER_SKETCH_TASK = 2_000
# Number of sketch registers that count as one row toward the per-task row limit.
REGISTERS_PER_IN_MEMORY_ROW = 32


def shortest_path_counts(graph: Graph, sources: DataFrame | None = None) -> DataFrame:
    """Return `(source, target, distance, n_paths)` for connected pairs, including self-pairs."""
    self_pairs = _self_pairs(graph, sources).withColumns(
        {"distance": lit(0), "n_paths": lit(1.0)}
    )
    return _path_counts(find_components(graph.edges), sources).unionByName(self_pairs)


def bfs_distances(graph: Graph, sources: DataFrame | None = None) -> DataFrame:
    """Return `(source, target, distance)` for connected pairs, including self-pairs."""
    return shortest_path_counts(graph, sources).drop("n_paths")


def bfs_from_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute `shortest_path_counts` for a few sources by running BFS without first finding connected components."""
    levels = bfs_by_joins(edges, sources).levels
    return union_all(
        [_with_distance(level, distance) for distance, level in enumerate(levels)]
    )


def all_shortest_paths(graph: Graph, sources: DataFrame | None = None) -> DataFrame:
    """Return `(source, target, path, distance)` for every shortest path, including ties; `path` is an array of ids."""
    schema = "source {id}, target {id}, path array<{id}>"
    paths = traverse(
        find_components(graph.edges),
        sources,
        schema,
        reports.path_lists,
        _paths_by_joins,
    )
    self_paths = _self_pairs(graph, sources).withColumn("path", array("source"))
    return paths.unionByName(self_paths).withColumn("distance", size("path") - 1)


def pair_edge_credit(graph: Graph, sources: DataFrame | None = None) -> DataFrame:
    """Return `(source, target, src, dst, credit)`: the fraction of each pair's shortest paths that use each edge."""
    schema = "source {id}, target {id}, src {id}, dst {id}, credit double"
    return traverse(
        find_components(graph.edges),
        sources,
        schema,
        reports.pair_credits,
        _credits_by_joins,
    )


def component_path_summary(graph: Graph) -> DataFrame:
    """Return `(component, size, n_edges, diameter, mean_distance)`; `mean_distance` is null for isolated vertices."""
    components = find_components(graph.edges)
    schema = (
        "id {id}, n_reached bigint, degree bigint, farthest int, total_distance bigint"
    )
    reachability = traverse(
        components, None, schema, reports.reach, _reachability_by_joins
    )
    vertices = components.of(graph.vertices.select("id")).join(
        reachability, "id", "left"
    )
    return vertices.groupBy("component").agg(
        count("*").alias("size"),
        shiftright(total("degree"), 1).alias("n_edges"),
        coalesce(F.max("farthest"), lit(0)).alias("diameter"),
        try_divide(F.sum("total_distance"), F.sum("n_reached")).alias("mean_distance"),
    )


def estimate_pairs_within(
    edges: DataFrame, max_hops: int = 10, precision: int = 11
) -> DataFrame:
    """Return `(hops, n_pairs)`: the approximate number of unordered vertex pairs at most `hops` apart.

    Each vertex keeps a HyperLogLog sketch of its reachable vertices and merges its neighbours' sketches
    once per hop (Boldi, Rosa and Vigna, "HyperANF", 2011). State scales with the number of vertices rather
    than pairs. The default of 2^11 registers has a standard error of 2.3%.

    A join shuffles a full sketch per edge, so large graphs are partitioned into blocks that exchange each sketch
    once, in compressed batches. They only fall back to the join if a vertex's degree exceeds the per-task row limit.
    """
    spark = edges.sparkSession
    estimates = []
    prev_checksum = None
    self_loops = (
        edge_endpoints(edges)
        .distinct()
        .select(col("id").alias("src"), col("id").alias("dst"))
    )
    with scratch_scope(spark):
        arcs = symmetrize_edges(edges.select(EDGE_COLUMNS)).unionByName(self_loops)
        arcs, metrics = materialize_with(
            arcs, n_vertices=count_if(col("src") == col("dst"))
        )
        n_arcs = metrics["n_rows"]
        hot = hot_keys(arcs, "src")
        rows_per_sketch = 2**precision / REGISTERS_PER_IN_MEMORY_ROW
        if hot or n_arcs * rows_per_sketch <= STREAMED_ROWS_MULTIPLIER * task_rows(
            spark
        ):
            hop_results = _sketch_by_joins(arcs, n_arcs, hot, precision)
        else:
            n_blocks = task_count(
                spark, max(n_arcs, metrics["n_vertices"] * rows_per_sketch)
            )
            hop_results = _sketch_in_blocks(arcs, n_blocks, precision)
        for n_ordered_pairs, checksum in islice(hop_results, max_hops):
            estimates.append(n_ordered_pairs // 2)
            if checksum == prev_checksum:
                break
            prev_checksum = checksum
    rows = ((hops, max(estimates[:hops])) for hops in range(1, max_hops + 1))
    return create_literal_df(spark, rows, "hops int, n_pairs bigint")


def _sketch_by_joins(
    arcs: DataFrame, n_arcs: int, hot: list, precision: int
) -> Iterator[tuple[int, int | None]]:
    """For each hop, yield the estimated count of reachable ordered pairs (excluding self-pairs) and a sketch checksum."""
    arcs = arcs.repartition(
        task_count(arcs.sparkSession, n_arcs, ARCS_PER_SKETCH_TASK),
        *(EDGE_COLUMNS if hot else ["dst"]),
    )
    sketches = arcs.groupBy("dst").agg(
        hll_sketch_agg("src", precision).alias("reached")
    )
    n_ordered_pairs = total(hll_sketch_estimate("reached") - 1)
    checksum = bit_xor(xxhash64("dst", "reached"))
    while True:
        sketches, metrics = materialize_with(
            sketches, n=n_ordered_pairs, state=checksum
        )
        yield metrics["n"], metrics["state"]
        messages = balanced_join(
            arcs, sketches.withColumnRenamed("dst", "src"), "src", hot=hot
        )
        sketches = messages.groupBy("dst").agg(
            hll_union_agg("reached").alias("reached")
        )


def _sketch_in_blocks(
    arcs: DataFrame, n_blocks: int, precision: int
) -> Iterator[tuple[int, int | None]]:
    """Yield per-hop results like `_sketch_by_joins`, using message passing between blocks."""
    vertex_hash = when(col("src") == col("dst"), xxhash64("src")).otherwise(0)
    blocks = Blocks.of(arcs.dropna().withColumn("hash", vertex_hash), n_blocks)
    sketches = blocks.index.mapInArrow(partial(own_sketches, precision=precision), MAIL)
    while True:
        merged = blocks.receive(
            mail_of(sketches),
            merge_sketches,
            f"{MAIL}, n_others bigint, filling bigint",
        )
        sketches, metrics = materialize_with(
            merged, n=total("n_others"), state=F.sum("filling")
        )
        yield metrics["n"], metrics["state"]


def _self_pairs(graph: Graph, sources: DataFrame | None) -> DataFrame:
    vertices = (
        graph.vertices
        if sources is None
        else graph.vertices.join(sources.select("id"), "id", "left_semi")
    )
    return vertices.select(col("id").alias("source"), col("id").alias("target"))


def _with_distance(level: DataFrame, distance: int) -> DataFrame:
    return level.select("source", "target", lit(distance).alias("distance"), "n_paths")


def _path_counts(components: Components, sources: DataFrame | None) -> DataFrame:
    schema = "source {id}, target {id}, distance int, n_paths double"
    return traverse(
        components, sources, schema, reports.path_counts, _path_counts_by_joins
    )


def _path_counts_by_joins(search: JoinBfsResult) -> list[DataFrame]:
    return [
        _with_distance(level, distance)
        for distance, level in enumerate(search.levels[1:], 1)
    ]


def _reachability_by_joins(search: JoinBfsResult) -> list[DataFrame]:
    pairs = union_all(
        [
            _with_distance(level, distance)
            for distance, level in enumerate(search.levels)
        ]
    )
    aggregations = {
        "n_reached": count_if(col("distance") > 0),
        "degree": count_if(col("distance") == 1),
        "farthest": F.max("distance"),
        "total_distance": F.sum("distance"),
    }
    return [
        pairs.groupBy(col("source").alias("id")).agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
    ]


def _paths_by_joins(search: JoinBfsResult) -> list[DataFrame]:
    paths = [search.levels[0].select("source", "target", array("source").alias("path"))]
    for distance in range(1, len(search.levels)):
        joined = (
            paths[-1]
            .withColumnRenamed("target", "parent")
            .join(search.steps(distance), ["source", "parent"])
        )
        extended_paths = joined.select(
            "source", "target", array_append("path", col("target")).alias("path")
        )
        paths.append(materialize(extended_paths, search.scratch))
    return paths[1:]


def _credits_by_joins(search: JoinBfsResult) -> list[DataFrame]:
    """Propagate edge credits from parents to targets, weighted by the fraction of shortest paths through each parent."""
    keys = ["source", "target", *EDGE_COLUMNS]
    credits = []
    for distance in range(1, len(search.levels)):
        steps = materialize(search.steps(distance), search.scratch)
        endpoints = least("parent", "target"), greatest("parent", "target")
        level_credits = steps.select("source", "target", *endpoints, "share").toDF(
            *keys, "credit"
        )
        if credits:
            parent_credits = (
                credits[-1]
                .withColumnRenamed("target", "parent")
                .join(steps, ["source", "parent"])
            )
            credit = F.sum(col("credit") * col("share")).alias("credit")
            level_credits = level_credits.unionByName(
                parent_credits.groupBy(keys).agg(credit)
            )
        credits.append(materialize(level_credits, search.scratch))
    return credits
