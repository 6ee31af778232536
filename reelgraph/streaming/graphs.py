"""Graph tables updated incrementally from a stream of ratings or links."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelgraph.operators.components import find_components
from reelgraph.operators.corating import (
    WEIGHTED_EDGES_SCHEMA,
    distinct_cells,
    incident_edges,
    with_shared_item_count,
)
from reelgraph.operators.graph import (
    EDGE_COLUMNS,
    canonical_edges,
    edge_endpoints,
    join_endpoints,
)
from reelgraph.operators.network import build_strong_network
from reelgraph.operators.skew import balanced_join
from reelgraph.operators.tables import create_literal_df
from reelgraph.session import run_concurrently
from reelgraph.sources.keyed_table import KeyedTable
from reelgraph.storage import materialize, write_table
from reelgraph.streaming.runner import consume

CELLS_SCHEMA = "member bigint, item bigint"
THRESHOLD_SCHEMA = "threshold bigint"


def track_components(vertices: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """Maintain the connected components of `vertices` as `(id, component)` rows while links arrive.

    Earlier links are never reprocessed: each micro-batch is reduced to edges between the current components,
    and only the members of merged components are rewritten. Memberships are stored both by id and by component,
    so either lookup reads only the relevant buckets.
    """
    spark = links.sparkSession
    singletons = vertices.select("id", col("id").alias("component"))
    by_id = KeyedTable(spark, f"{folder}/by_id", singletons.schema.toDDL(), ["id"])
    # A component merged into another leaves stale rows here, but its id is never looked up again.
    by_component = KeyedTable(
        spark, f"{folder}/by_component", singletons.schema.toDDL(), ["component", "id"]
    )
    _upsert_all(
        [table for table in (by_id, by_component) if table.next_version() == 0],
        singletons,
        0,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        edges = materialize(canonical_edges(batch_df))
        ids = edge_endpoints(edges).distinct()
        endpoints = materialize(
            by_id.near(ids, before=version).join(ids, "id", "left_semi")
        )
        component_edges = (
            join_endpoints(edges, endpoints)
            .select("src_component", "dst_component")
            .toDF(*EDGE_COLUMNS)
        )
        merged = find_components(canonical_edges(component_edges)).members.filter(
            col("id") != col("component")
        )
        members = by_component.near(merged.select("id"), before=version)
        relabeled = balanced_join(
            members, merged.toDF("component", "new_name"), "component"
        ).select("id", "new_name")
        _upsert_all(
            [by_id, by_component],
            materialize(relabeled.toDF("id", "component")),
            version,
        )

    consume(links, folder, process_batch)
    return by_id.read()


def track_strong_edges(history: DataFrame, feed: DataFrame, folder: str) -> DataFrame:
    """Maintain the edges above the historical threshold; `stored_weight` is the weight from `history` alone.

    Only the rated cells and the strong edges are stored, never the far more numerous weak edges. Weights only
    increase, so each micro-batch recomputes just the edges of users with a newly rated movie. Cells are stored
    both by user and by movie, so a batch reads only the buckets of those users and their movies.
    """
    spark = feed.sparkSession
    history_dir = f"{folder}/history"
    edges = KeyedTable(spark, f"{folder}/edges", WEIGHTED_EDGES_SCHEMA, EDGE_COLUMNS)
    by_member = KeyedTable(
        spark, f"{folder}/cells_by_member", CELLS_SCHEMA, ["member", "item"]
    )
    by_item = KeyedTable(
        spark, f"{folder}/cells_by_item", CELLS_SCHEMA, ["item", "member"]
    )

    if edges.next_version() == 0:
        cells = write_table(distinct_cells(history), f"{history_dir}/cells")
        network = build_strong_network(cells)
        write_table(
            create_literal_df(spark, [(network.threshold,)], THRESHOLD_SCHEMA),
            f"{history_dir}/threshold",
        )
        _upsert_all([by_member, by_item], cells, 0)
        edges.upsert(write_table(network.graph.edges, f"{history_dir}/edges"), 0)
    threshold = (
        spark.read.schema(THRESHOLD_SCHEMA)
        .parquet(f"{history_dir}/threshold")
        .first()["threshold"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        batch_cells = materialize(distinct_cells(batch_df))
        stored_cells = by_member.near(batch_cells.select("member"), before=version)
        new_cells = materialize(
            batch_cells.join(stored_cells, ["member", "item"], "left_anti")
        )
        affected_members = materialize(new_cells.select("member").distinct())
        member_cells = balanced_join(
            stored_cells, affected_members, "member", "left_semi"
        ).unionByName(new_cells)
        item_cells = by_item.near(
            member_cells.select("item"), before=version
        ).unionByName(new_cells)
        edges.upsert(
            incident_edges(item_cells, affected_members, above=threshold), version
        )
        _upsert_all([by_member, by_item], new_cells, version)

    if threshold is not None:
        consume(feed, folder, process_batch)

    history_edges = (
        spark.read.schema(WEIGHTED_EDGES_SCHEMA)
        .parquet(f"{history_dir}/edges")
        .withColumnRenamed("weight", "stored_weight")
    )
    current_edges = materialize(edges.read().join(history_edges, EDGE_COLUMNS, "left"))
    is_new = col("stored_weight").isNull()
    history_cells = spark.read.schema(CELLS_SCHEMA).parquet(f"{history_dir}/cells")
    new_edges = with_shared_item_count(
        current_edges.filter(is_new).drop("stored_weight"),
        history_cells,
        "stored_weight",
    )
    return current_edges.filter(~is_new).unionByName(new_edges)


def _upsert_all(tables: Sequence[KeyedTable], df: DataFrame, version: int) -> None:
    run_concurrently(
        df.sparkSession, [partial(table.upsert, df, version) for table in tables]
    )
