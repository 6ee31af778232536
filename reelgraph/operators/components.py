"""Connected components by graph contraction.

Each task first contracts the edges in its own partition, like a map-side combiner. While the edge count
exceeds the per-task row limit, each vertex merges into the neighbour with the lowest hash, which removes a
constant fraction of the vertices per iteration regardless of path length (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). The remaining edges are then contracted in a single task.
"""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    struct,
    xxhash64,
)

from reelgraph.kernels.pieces import stars
from reelgraph.operators.graph import (
    EDGE_COLUMNS,
    Graph,
    canonical_edges,
    drop_isolated_vertices,
    join_endpoints,
    symmetrize_edges,
)
from reelgraph.operators.ranking import with_running_total
from reelgraph.operators.skew import balanced_join, hot_keys
from reelgraph.session import task_rows
from reelgraph.storage import materialize, materialize_with_count, scratch_folder


@dataclass(frozen=True)
class Components:
    """Materialized `edges` and their vertex assignments, `members (id, component)`. A component's id is its minimum vertex id."""

    edges: DataFrame
    n_edges: int
    members: DataFrame

    def of(self, vertices: DataFrame) -> DataFrame:
        """Add a `component` column to `vertices`; an isolated vertex forms its own component."""
        return _with_component(vertices, self.members)

    def label(self, edges: DataFrame) -> DataFrame:
        """Add a `component` column to a DataFrame with at most one row per edge in `self.edges`."""
        return balanced_join(
            edges,
            self.members.withColumnRenamed("id", "src"),
            "src",
            hot=self._hot_ends,
        )

    @cached_property
    def _hot_ends(self) -> list:
        return hot_keys(self.edges, "src")


def find_components(edges: DataFrame) -> Components:
    """Materialize `edges` and compute their connected components."""
    edges, n_edges = materialize_with_count(edges)
    if n_edges <= task_rows(edges.sparkSession):
        return Components(
            edges,
            n_edges,
            materialize(_contract_remaining_edges(_contract_within_partitions(edges))),
        )
    return Components(edges, n_edges, find_members(edges))


def find_members(edges: DataFrame) -> DataFrame:
    """Return materialized `(id, component)` rows for the vertices in `edges`. The input is read once and not copied."""
    with scratch_folder(edges.sparkSession) as scratch_dir:
        return materialize(
            _contract_iteratively(_contract_within_partitions(edges), scratch_dir)
        )


def merge_components(members: DataFrame | None, edges: DataFrame) -> DataFrame:
    """Incrementally update `members (id, component)` with new `edges`, without reading the graph's existing edges."""
    return find_members(
        edges
        if members is None
        else edges.select(EDGE_COLUMNS).union(members.select("component", "id"))
    )


def connected_components(graph: Graph) -> DataFrame:
    """Return `(id, component)` for every vertex."""
    return _with_component(graph.vertices.select("id"), find_members(graph.edges))


def group_sizes(
    members: DataFrame, group_col: str = "component", size_col: str = "size"
) -> DataFrame:
    """Count the vertices in each component or community."""
    return members.groupBy(group_col).agg(count("*").alias(size_col))


def with_group_size(
    members: DataFrame, group_col: str = "component", size_col: str = "size"
) -> DataFrame:
    """Add each vertex's component or community size, using a skew-aware join so a huge group is split across tasks."""
    members = materialize(members)
    return balanced_join(
        members, group_sizes(members, group_col, size_col), group_col
    ).select(*members.columns, size_col)


def ranked_components(members: DataFrame) -> DataFrame:
    """Return `(component, size, position)` ranked by descending size, breaking ties by lowest component id."""
    return with_running_total(
        group_sizes(members), "position", lit(1), [desc("size"), "component"]
    )


def component_members(members: DataFrame, component: int | str) -> DataFrame:
    """Filter `members` to the given component."""
    return members.filter(col("component") == component)


def largest_component(members: DataFrame) -> DataFrame:
    """Return at most one row: the `component` with the most vertices and its `size`, breaking ties by lowest id."""
    return group_sizes(members).orderBy(desc("size"), "component").limit(1)


def in_largest_component(members: DataFrame) -> DataFrame:
    """Return the members of the largest component, with its `size`."""
    component_id, size = largest_component(members).first() or (None, None)
    return component_members(members, component_id).withColumn(
        "size", lit(size).cast("bigint")
    )


def largest_component_subgraph(graph: Graph, min_weight: int = 2) -> Graph:
    """Extract the largest component, then drop edges with weight below `min_weight` and any vertices left isolated."""
    components = find_components(graph.edges)
    member_ids = materialize(
        in_largest_component(components.members).select(col("id").alias("src"))
    )
    edges = balanced_join(
        components.edges.filter(col("weight") >= min_weight),
        member_ids,
        "src",
        "left_semi",
    )
    return drop_isolated_vertices(Graph(graph.vertices, edges))


def _with_component(vertices: DataFrame, members: DataFrame) -> DataFrame:
    return vertices.join(members, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    links = edges.select(EDGE_COLUMNS)
    return links.mapInArrow(
        partial(stars, max_edges=task_rows(edges.sparkSession)), links.schema
    )


def _contract_remaining_edges(links: DataFrame) -> DataFrame:
    contracted = links.repartition(1).mapInArrow(stars, links.schema)
    return contracted.select(col("dst").alias("id"), col("src").alias("component"))


def _contract_iteratively(links: DataFrame, scratch_dir: str) -> DataFrame:
    leader_mappings = []
    links, n_links = materialize_with_count(links, scratch_dir)
    while n_links > task_rows(links.sparkSession):
        leader_mappings.append(
            materialize(_choose_leaders(links, seed=len(leader_mappings)), scratch_dir)
        )
        leader_links = (
            join_endpoints(links, leader_mappings[-1])
            .select("src_leader", "dst_leader")
            .toDF(*EDGE_COLUMNS)
        )
        links, n_links = materialize_with_count(
            _contract_within_partitions(canonical_edges(leader_links)), scratch_dir
        )

    members = _contract_remaining_edges(links)
    if not leader_mappings:
        return members
    for leaders in reversed(leader_mappings):
        joined = balanced_join(
            leaders,
            materialize(members, scratch_dir).toDF("leader", "component"),
            "leader",
            "left",
        )
        members = joined.select(
            "id", coalesce("component", "leader").alias("component")
        )
    members = materialize(members, scratch_dir)
    min_vertex_ids = members.groupBy("component").agg(F.min("id").alias("name"))
    return balanced_join(members, min_vertex_ids, "component").select(
        "id", col("name").alias("component")
    )


def _choose_leaders(links: DataFrame, seed: int) -> DataFrame:
    candidates = (
        struct(
            xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("leader")
        )
        for endpoint in EDGE_COLUMNS
    )
    min_hash_candidates = (
        symmetrize_edges(links)
        .groupBy(col("src").alias("id"))
        .agg(F.min(least(*candidates)).alias("bid"))
    )
    return min_hash_candidates.select("id", "bid.leader")
