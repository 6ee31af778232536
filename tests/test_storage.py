"""Tests for table storage: locations, upserts, cleanup and resuming runs."""

from dataclasses import replace
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reelgraph import storage
from reelgraph.sources.keyed_table import KeyedTable
from reelgraph.sources.outputs import Outputs
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    list_scratch_tables,
)


def test_intermediate_tables_are_written_under_shared_root(spark):
    materialized_df, n_rows = storage.materialize_with_count(spark.range(5))
    root = urlparse(storage.shared_root(spark)).path
    assert n_rows == 5
    assert all(
        urlparse(uri).path.startswith(root) for uri in materialized_df.inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert storage.shared_root(configured_session) == "hdfs:///shared"


def test_scratch_folder_is_deleted_on_exit(spark):
    retained_df = storage.materialize(spark.range(2))
    with storage.scratch_folder(spark) as scratch_dir:
        storage.materialize(spark.range(3), scratch_dir)
        assert storage.exists(spark, scratch_dir)
    assert not storage.exists(spark, scratch_dir)
    assert retained_df.count() == 2


def test_keyed_table_keeps_latest_row_across_retries_and_snapshots(spark, tmp_path):
    schema = "key bigint, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_changes=2)
    assert (table.next_version(), collect_rows(table.read())) == (0, [])
    expected = {}
    for version, updates in enumerate(
        [{1: "a", None: "b"}, {None: "c"}, {2: "d", None: None}, {1: "e"}, {3: "f"}]
    ):
        for _ in range(2):
            table.upsert(spark.createDataFrame(updates.items(), schema), version)
        assert_same_rows(table.read(before=version), expected.items())
        expected |= updates
        assert_same_rows(table.read(), expected.items())
    assert (
        sorted(path.parent.name for path in tmp_path.glob("versions/*/snapshot=1"))[-1]
        == "version=3"
    )


def test_keyed_table_compacts_hot_buckets_and_deletes_only_its_own_obsolete_files(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), "key bigint, value bigint", ["key"], max_changes=3
        )

    open_table().upsert(spark.range(100).selectExpr("id AS key", "0 AS value"), 0)
    initial_files = set(tmp_path.glob("versions/version=0/*/*/*.parquet"))
    reopened_table = open_table()
    for version in range(1, 10):
        reopened_table.upsert(
            spark.sql(f"SELECT 7 AS key, {version} AS value"), version
        )
    assert_same_rows(
        reopened_table.read(), [(key, 9 * (key == 7)) for key in range(100)]
    )
    files = set(tmp_path.glob("versions/*/*/*/*.parquet"))
    assert initial_files < files
    assert sorted(file.parts[-4] for file in files - initial_files) == [
        "version=8",
        "version=9",
    ]
    assert len(reopened_table.near(spark.sql("SELECT 7")).inputFiles()) == 2


def test_iterate_retains_only_latest_state(spark):
    def step(state_df, _):
        table_counts.append(len(list_scratch_tables(spark) - tables_before))
        return storage.materialize(state_df).selectExpr("id + 1 AS id")

    tables_before = list_scratch_tables(spark)
    table_counts = []
    assert collect_rows(
        storage.iterate(spark.range(1), step, until=F.max("id") == 6)
    ) == [(6,)]
    assert (table_counts, len(list_scratch_tables(spark) - tables_before)) == (
        [0, 1, 1, 1, 1, 1],
        1,
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key bigint, value bigint", ["key"])
    table.upsert(spark.range(3).selectExpr("id AS key", "id AS value"), 0)
    failing_df = spark.range(9).selectExpr(
        "id AS key", "IF(id < 8, id + 1, raise_error('planned stop')) AS value"
    )
    with pytest.raises(Exception, match="planned stop"):
        table.upsert(failing_df, 1)
    assert table.next_version() == 1
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 2)])


def test_stage_is_rebuilt_when_input_changes(spark, tmp_path):
    input_path = tmp_path / "input.txt"

    def run_stage(n_rows):
        outputs = Outputs(spark, "job", f"{tmp_path}/out", inputs=[str(input_path)])
        return outputs.stage("numbers", lambda: spark.range(n_rows)).count()

    input_path.write_text("first")
    assert (run_stage(3), run_stage(4)) == (3, 3)
    input_path.write_text("the second")
    assert run_stage(5) == 5
