"""Tests that connected components of a dense graph are computed without materializing its edges."""

import pytest

from reelgraph import storage
from reelgraph.operators import components
from reelgraph.operators.graph import Graph
from tests.helpers import assert_same_rows


@pytest.fixture
def cliques(spark):
    """Return the 870 edges between IDs below 60 that are both even or both odd."""
    pairs_df = spark.range(3_600, numPartitions=2).selectExpr(
        "id DIV 60 AS src", "id % 60 AS dst"
    )
    return pairs_df.filter("src < dst AND src % 2 = dst % 2")


@pytest.fixture
def n_stored(monkeypatch):
    """Record the row count of each DataFrame materialized during the test."""
    row_counts = []
    original_materialize = storage.materialize_with

    def materialize_spy(*args, **metrics):
        df, observed_metrics = original_materialize(*args, **metrics)
        row_counts.append(observed_metrics["n_rows"])
        return df, observed_metrics

    monkeypatch.setattr(storage, "materialize_with", materialize_spy)
    return row_counts


def test_connected_components_materializes_at_most_one_row_per_vertex_per_task(
    spark, cliques, n_stored
):
    result_df = components.connected_components(Graph(spark.range(61), cliques))
    assert_same_rows(result_df, [*((id_, id_ % 2) for id_ in range(60)), (60, 60)])
    assert max(n_stored) <= 2 * 60


def test_merge_components_does_not_materialize_new_edges(spark, cliques, n_stored):
    members_df = components.merge_components(
        None, spark.createDataFrame([(58, 70)], "src bigint, dst bigint")
    )
    assert_same_rows(
        components.merge_components(members_df, cliques),
        [(id_, id_ % 2) for id_ in (*range(60), 70)],
    )
    assert max(n_stored) <= 2 * 60 + 2
