"""Tests for skew handling and the physical plan properties needed to scale on a cluster."""

import subprocess
import sys
from functools import partial

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, spark_partition_id, when

from reelgraph.kernels import overlaps, pieces, reports, vectors
from reelgraph.operators import ranking, skew, traversal
from reelgraph.operators.sampling import sample_users
from reelgraph.plans import network, social_paths
from reelgraph.sources.tables import read_table
from reelgraph.storage import known_row_bound, materialize, write_table
from tests.helpers import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    fetch_sql_rows,
    session_with_task_rows,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_spreads_duplicate_hot_key_rows_across_partitions(spark, how):
    session = session_with_task_rows(spark, 100)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    join_key = when(col("id") % 3 == 0, 8).when(col("id") % 3 == 1, col("id"))
    left_df = session.range(6_000, numPartitions=24).select(join_key.alias("key"))
    right_df = session.range(0, 6_000, 2).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )

    assert set(skew.hot_keys(left_df, "key")) == {8, None}
    joined_df = skew.balanced_join(left_df, right_df, "key", how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key", how)))
    assert (
        max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
        < 1_200
    )


def test_balanced_join_broadcasts_only_small_tables(spark):
    session = session_with_task_rows(spark, 1_000)
    left_df, small_df, large_df = (
        materialize(session.range(n, numPartitions=1)) for n in (50_000, 10, 50_000)
    )
    assert "BroadcastHashJoin" in physical_plan(
        skew.balanced_join(left_df, small_df, "id")
    )
    assert "Broadcast" not in physical_plan(skew.balanced_join(left_df, large_df, "id"))


def test_hot_key_is_detected_in_highly_compressed_data(spark, tmp_path):
    spark.range(30_000_000).selectExpr(
        "IF(id < 10000000, -1, id DIV 1000) AS key"
    ).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("rows/*.parquet")) < 1_000_000
    )
    assert not skew.fits_in_one_task(df)
    assert skew.hot_keys(df, "key") == [-1]


def test_row_bound_is_returned_only_when_guaranteed(spark, tmp_path):
    df = write_table(spark.range(50), f"{tmp_path}/a b%20c")
    exploded_df = (
        df.filter("id < 5").selectExpr("explode(array(id, -id)) AS id").distinct()
    )
    assert list(map(known_row_bound, [df, materialize(df), exploded_df])) == [
        50,
        50,
        100,
    ]
    unbounded_dfs = [
        df.union(df),
        df.join(exploded_df, "id"),
        df.selectExpr("explode(sequence(0, id))"),
    ]
    assert list(map(known_row_bound, unbounded_dfs)) == [None] * 3


def test_large_component_is_replicated_in_parallel_according_to_workload(
    spark, monkeypatch
):
    session = session_with_task_rows(spark, 2_000)
    monkeypatch.setattr(traversal, "EDGES_PER_COPIER", 100)
    members_df = session.range(3_000).selectExpr(
        "id", "IF(id < 2000, 0, id - id % 2) AS component"
    )
    edges_df = members_df.filter("id <> component").selectExpr(
        "id - 1 AS src", "id AS dst", "component"
    )
    replicated_df, n_tasks = traversal.replicate_edges_for_tasks(
        edges_df, 2_499, members_df
    )
    rows = collect_rows(
        replicated_df.filter("dst IS NOT NULL").select(
            "src", "task", spark_partition_id()
        )
    )
    large_component = [row for row in rows if row[0] < 2_000]
    assert (n_tasks, len(large_component), len(rows) - len(large_component)) == (
        8,
        8 * 1_999,
        500,
    )
    assert (
        len({task for _, task, _ in large_component})
        == len({partition for *_, partition in large_component})
        == 8
    )


def test_running_total_continues_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    totals_df = ranking.with_running_total(
        session.range(1, 501), "total", col("id"), ["id"]
    )
    assert_same_rows(totals_df, [(n, n * (n + 1) // 2) for n in range(1, 501)])
    assert "SinglePartition" not in physical_plan(totals_df)


def test_sample_users_keeps_n_smallest_hashes(spark, small_dir):
    expected_sql = "SELECT DISTINCT user_id FROM ratings WHERE user_id IS NOT NULL ORDER BY md5('42:' || user_id) LIMIT 9"
    users_df = sample_users(read_table(spark, small_dir, "ratings").repartition(7), n=9)
    assert_same_rows(users_df, fetch_sql_rows(small_dir, expected_sql))


def test_pairs_are_counted_without_being_shuffled(spark, small_dir):
    downstream, upstream = physical_plan(
        network.corating_edges(spark, small_dir)
    ).split("FlatMapGroupsInArrow")
    assert (upstream.count("Exchange"), downstream.count("Exchange")) == (2, 0)


def test_top_k_limit_is_applied_before_shuffle(spark, medium_dir):
    plan = physical_plan(network.user_nearest_neighbors(spark, medium_dir))
    assert "row_number(), 10, Partial" in plan.split("Exchange", 1)[1]


def test_paths_are_enumerated_without_being_shuffled(spark, small_dir):
    downstream, _ = physical_plan(
        social_paths.pair_edge_credit(spark, small_dir)
    ).split("FlatMapGroupsInArrow")
    assert "Exchange" not in downstream


def test_kernels_unpickle_without_importing_package(tmp_path):
    kernels = [
        partial(pieces.stars, max_edges=5),
        reports.make_subgraph_mapper(reports.edge_flows),
        reports.best_divisions,
        overlaps.make_tile_mapper(
            partial(overlaps.edge_census, above=1), both_ways=False
        ),
        vectors.best_matches,
        vectors.solve_non_negative,
    ]
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'reelgraph' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(kernels),
        cwd=tmp_path,
        check=True,
    )


@pytest.mark.parametrize(
    "key",
    ["struct(k, k = 0 AS flag)", "struct(nullif(k, 0) AS id, k)", "binary(string(k))"],
)
def test_balanced_join_spreads_hot_key_of_any_type_across_partitions(spark, key):
    session = session_with_task_rows(spark, 20)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = (
        session.range(300)
        .selectExpr("id", "if(id % 3 = 0, 0, id) AS k")
        .selectExpr("id", f"{key} AS key")
    )
    joined_df = skew.balanced_join(df, df.groupBy("key").count(), "key")
    actual = collect_rows(joined_df.select("id", "count", spark_partition_id()))
    assert sorted(row[:2] for row in actual) == [
        (n, 1 if n % 3 else 100) for n in range(300)
    ]
    assert len({partition for _, n_rows, partition in actual if n_rows == 100}) > 1


def test_salted_join_preserves_columns_of_any_name_and_type(spark):
    df = spark.range(30).selectExpr(
        "id % 2 AS key", "map('n', id) AS tags", "id AS `a.b`", "'mine' AS _salt"
    )
    joined_df = skew.salted_join(
        df, spark.range(2).toDF("key"), "key", "inner", hot=[0]
    )
    assert joined_df.columns == df.columns
    assert_same_rows(joined_df, collect_rows(df))
