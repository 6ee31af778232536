"""Distributed multi-source breadth-first search (BFS).

Paths never cross connected components, so the work is partitioned by component and then by source:

- Components whose edges fit within the per-task row limit are searched in memory. Small ones share a
  task; one with many sources is replicated to several tasks, each handling a subset of the sources.
- Larger components are searched with iterative joins, one level at a time, and never loaded into a single task.

Both strategies are exact and return the same rows.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    when,
)

from reelgraph.functions.hashing import bucket
from reelgraph.kernels.reports import Report, make_subgraph_mapper
from reelgraph.operators.components import Components
from reelgraph.operators.graph import EDGE_COLUMNS, hubs, symmetrize_edges
from reelgraph.operators.skew import balanced_join
from reelgraph.operators.tables import union_all
from reelgraph.session import (
    MAX_TASKS,
    STREAMED_ROWS_MULTIPLIER,
    run_concurrently,
    task_count,
    task_rows,
)
from reelgraph.storage import (
    materialize,
    materialize_with_count,
    materialize_with,
    scratch_folder,
)

SOURCES_PER_COPY = 256
SOURCES_PER_BATCH = 4_096
MAX_CONCURRENT_BATCHES = 4
EDGES_PER_COPIER = 50_000


@dataclass(frozen=True)
class JoinBfsResult:
    """Result of a join-based BFS. `levels[d]` holds the `(source, target, n_paths)` rows at distance `d`."""

    arcs: DataFrame
    hubs: list
    levels: list[DataFrame]
    scratch: str

    def expand(self, frontier: DataFrame) -> DataFrame:
        """Expand the frontier by one hop, returning `(source, parent, target, parent_paths)`."""
        parents = frontier.select("source", "target", "n_paths").toDF(
            "source", "parent", "parent_paths"
        )
        return balanced_join(self.arcs, parents, "parent", hot=self.hubs)

    def steps(self, distance: int) -> DataFrame:
        """Return the final edges of shortest paths of length `distance`, with the `share` of paths using each edge."""
        final_edges = self.expand(self.levels[distance - 1]).join(
            self.levels[distance], ["source", "target"]
        )
        return final_edges.select(
            "source",
            "parent",
            "target",
            (col("parent_paths") / col("n_paths")).alias("share"),
        )


def bfs_by_joins(
    edges: DataFrame, sources: DataFrame, scratch_dir: str | None = None
) -> JoinBfsResult:
    """Run BFS from all `sources` at once, materializing one level per hop until no new vertices are reached."""
    initial_frontier = sources.select(
        col("id").alias("source"), col("id").alias("target"), lit(1.0).alias("n_paths")
    )
    initial_frontier, n_sources = materialize_with_count(initial_frontier, scratch_dir)
    # All sources may reach a vertex in the same level, so lower the hub degree threshold as the source count grows.
    max_degree = task_rows(edges.sparkSession) * min(
        1, STREAMED_ROWS_MULTIPLIER / max(n_sources, 1)
    )
    arcs = symmetrize_edges(edges.select(EDGE_COLUMNS)).toDF("parent", "target")
    bfs = JoinBfsResult(arcs, hubs(edges, max_degree), [initial_frontier], scratch_dir)
    while True:
        expanded = bfs.expand(bfs.levels[-1])
        reached = expanded.groupBy("source", "target").agg(
            F.sum("parent_paths").alias("n_paths")
        )
        # In an undirected graph, any previously visited neighbour must be in the last two levels.
        visited = union_all(bfs.levels[-2:])
        frontier, frontier_size = materialize_with_count(
            reached.join(visited, ["source", "target"], "left_anti"), scratch_dir
        )
        if not frontier_size:
            return bfs
        bfs.levels.append(frontier)


def traverse(
    components: Components,
    sources: DataFrame | None,
    schema: str,
    in_memory_report: Report,
    join_report: Callable[[JoinBfsResult], list[DataFrame]],
) -> DataFrame:
    """Run BFS from `sources`, or from every non-isolated vertex if None, and return rows matching `schema`.

    `{id}` in the schema is a placeholder for the vertex id type. `in_memory_report` and `join_report` produce
    the output rows for the in-memory and join-based strategies respectively.
    """
    spark = components.edges.sparkSession
    edges = components.label(components.edges.select(EDGE_COLUMNS))
    source_vertices = components.members
    if sources is not None:
        source_vertices = materialize(
            source_vertices.join(sources.select("id"), "id", "left_semi")
        )
        edges = balanced_join(
            edges,
            source_vertices.select("component").distinct(),
            "component",
            "left_semi",
        )

    join_results = []
    large_component_ids = large_components(components, task_rows(spark))
    if large_component_ids is not None:
        (large_edges, edges), (large_sources, source_vertices) = split_by_components(
            edges, large_component_ids
        ), split_by_components(source_vertices, large_component_ids)
        join_results = _traverse_by_joins(
            materialize(large_edges), large_sources, join_report
        )
    schema = schema.format(id=edges.schema["src"].dataType.simpleString())
    return union_all(
        [
            _traverse_in_memory(
                edges, components.n_edges, source_vertices, in_memory_report, schema
            ),
            *join_results,
        ]
    )


def large_components(components: Components, max_edges: int) -> DataFrame | None:
    """Return the components with more than `max_edges` edges, or None if there are none."""
    if components.n_edges <= max_edges:
        return None
    edge_counts = (
        components.label(components.edges.select("src")).groupBy("component").count()
    )
    large_component_ids, n_large = materialize_with_count(
        edge_counts.filter(col("count") > max_edges).select("component")
    )
    return large_component_ids if n_large else None


def split_by_components(
    df: DataFrame, component_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows whose `component` is in `component_ids` and the remaining rows."""
    return balanced_join(df, component_ids, "component", "left_semi"), balanced_join(
        df, component_ids, "component", "left_anti"
    )


def replicate_edges_for_tasks(
    edges: DataFrame, n_edges: int, sources: DataFrame
) -> tuple[DataFrame, int]:
    """Return `(task, copy, src, dst)` rows for in-memory BFS and the task count. Source rows have a null `dst`.

    A component's cost is its edge count times its source count. Components exceeding one task's share of the total
    are replicated in proportion to their cost. There are therefore never more replicated components than tasks,
    so their replica counts can be broadcast.
    """
    spark = edges.sparkSession
    edges_and_sources = edges.unionByName(
        sources.withColumnRenamed("id", "src"), allowMissingColumns=True
    )
    n_sources = count_if(col("dst").isNull())
    cost = (count("dst").cast("double") * n_sources).alias("work")
    component_costs, totals = materialize_with(
        edges_and_sources.groupBy("component").agg(cost, n_sources.alias("n")),
        work=F.sum("work"),
    )
    total_cost = totals["work"] or 1
    n_tasks = min(
        task_count(spark, max(n_edges, total_cost / SOURCES_PER_COPY)), MAX_TASKS
    )
    n_replicas = ceil(
        least(col("work") / total_cost * n_tasks, col("n") / SOURCES_PER_COPY)
    ).cast("int")
    replica_counts = component_costs.select(
        "component", n_replicas.alias("n_copies")
    ).filter(col("n_copies") > 1)

    if n_edges > EDGES_PER_COPIER:
        # Repartition first: replicating a large component is itself too expensive for a single task.
        edges_and_sources = edges_and_sources.repartition(n_tasks, *EDGE_COLUMNS)
    all_replicas = sequence(lit(0), col("n_copies") - 1)
    assigned_replica = array(bucket(col("n_copies"), "src"))
    replicated = edges_and_sources.join(
        broadcast(replica_counts), "component", "left"
    ).fillna(1, "n_copies")
    replicated = replicated.withColumn(
        "copy",
        explode(when(col("dst").isNull(), assigned_replica).otherwise(all_replicas)),
    )
    task = (bucket(n_tasks, "component") + col("copy")) % n_tasks
    return replicated.select(task.alias("task"), "copy", *EDGE_COLUMNS), n_tasks


def _traverse_in_memory(
    edges: DataFrame, n_edges: int, sources: DataFrame, report: Report, schema: str
) -> DataFrame:
    replicated, n_tasks = replicate_edges_for_tasks(edges, n_edges, sources)
    return (
        replicated.repartitionById(n_tasks, "task")
        .groupBy("task", "copy")
        .applyInArrow(make_subgraph_mapper(report), schema)
    )


def _traverse_by_joins(
    edges: DataFrame,
    sources: DataFrame,
    report: Callable[[JoinBfsResult], list[DataFrame]],
) -> list[DataFrame]:
    """Process sources in batches so that materialized levels grow linearly, not quadratically, with graph size."""
    spark, (sources, n_sources) = edges.sparkSession, materialize_with_count(sources)
    n_batches = math.ceil(n_sources / SOURCES_PER_BATCH)

    def run_batch(batch_id: int) -> DataFrame | None:
        with scratch_folder(spark) as scratch_dir:
            batch_results = report(
                bfs_by_joins(
                    edges,
                    sources.filter(bucket(n_batches, "id") == batch_id),
                    scratch_dir,
                )
            )
            return materialize(union_all(batch_results)) if batch_results else None

    results = run_concurrently(
        spark,
        [partial(run_batch, batch_id) for batch_id in range(n_batches)],
        MAX_CONCURRENT_BATCHES,
    )
    return [df for df in results if df is not None]
