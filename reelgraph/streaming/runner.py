"""Helpers for running streaming queries and replaying stored files as a stream."""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from reelgraph.operators.tables import union_all
from reelgraph.session import task_rows
from reelgraph.sources.keyed_table import KeyedTable
from reelgraph.sources.outputs import Outputs
from reelgraph.sources.tables import SCHEMAS, read_table, table_path
from reelgraph.storage import (
    list_committed_tables,
    is_directory,
    materialize,
    scratch_scope,
    path_fingerprint,
    write_table,
)

REPLAY_BATCHES = 3
# By default, the file source ignores a new file that is over a week older than the latest file.
MAX_FILE_AGE = "36500d"

# Duplicate and late events can arrive with unbounded delay, so state never expires and must be stored on disk.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


def consume(
    stream: DataFrame,
    folder: str,
    handle: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call `handle` with each available micro-batch and its batch id, checkpointing under `folder`.

    Any scratch tables that `handle` materializes are deleted when the batch completes.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handle(batch_df, batch_id)

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with _temporary_default_settings(
        spark,
        {
            **STATE_STORE_SETTINGS,
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        },
    ):
        query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    query.awaitTermination()


def upsert_batches(
    stream: DataFrame,
    table: KeyedTable,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert each micro-batch into `table` and return its contents. Version 0 is reserved for the initial load.

    `merge_fn` takes a batch and the rows stored in its keys' buckets before that batch, and returns the rows to upsert.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if merge_fn:
            batch_df = materialize(batch_df)
            batch_df = merge_fn(
                batch_df, table.near(batch_df.select(table.keys[0]), before=version)
            )
        table.upsert(batch_df, version)

    consume(stream, table.path, upsert_batch, "update")
    return table.read()


def batched_reader(
    source_df: DataFrame, n_batches: int = REPLAY_BATCHES
) -> DataStreamReader:
    """Return a stream reader sized to read the input files of `source_df` in about `n_batches` micro-batches."""
    files_per_batch = max(1, math.ceil(len(source_df.inputFiles()) / n_batches))
    return source_df.sparkSession.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )


def stream_table(
    data_dir: str, name: str, outputs: Outputs, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Read an input table as a stream of about `n_batches` micro-batches.

    A directory is read in place, so later runs pick up newly added files. A single-file table is copied to a
    staging directory, to which later runs append new rows. Rows that were already processed must not change.
    """
    spark = outputs.spark
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        _check_no_rewritten_files(path, outputs)
    else:
        stage_new_rows(data_dir, name, outputs, n_batches)
        path = outputs.path("inbox/*")
    source_df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return batched_reader(source_df, n_batches).schema(SCHEMAS[name]).parquet(path)


def stage_new_rows(
    data_dir: str, name: str, outputs: Outputs, n_files: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Stage the input rows that no previous run has staged, and return all staged increments."""
    spark = outputs.spark
    path = table_path(data_dir, name)
    staging_dir = outputs.path("inbox")

    def read_increments() -> list[DataFrame]:
        indices = range(len(list_committed_tables(spark, staging_dir)))
        return [
            spark.read.schema(SCHEMAS[name]).parquet(f"{staging_dir}/{index}")
            for index in indices
        ]

    def write_increment(_: str) -> None:
        df = read_table(spark, data_dir, name)
        staged_dfs = read_increments()
        if staged_dfs:
            if not union_all(staged_dfs).exceptAll(df).isEmpty():
                raise ValueError(
                    f"{path} has lost rows that the stream already read, so it cannot be resumed."
                )
            df = materialize(df.exceptAll(union_all(staged_dfs)))
        n_partitions = max(n_files, math.ceil(df.count() / task_rows(spark)))
        write_table(df.repartition(n_partitions), f"{staging_dir}/{len(staged_dfs)}")

    outputs.given(path_fingerprint(spark, path)).once("delivered", write_increment)
    return read_increments()


def _check_no_rewritten_files(path: str, outputs: Outputs) -> None:
    """Raise if a previously seen file was rewritten. The file source tracks files by name only and would skip it."""
    spark = outputs.spark
    listings_dir = outputs.path("listings")
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length", "modificationTime")
    )
    previous_listings = [
        f"{listings_dir}/{name}" for name in list_committed_tables(spark, listings_dir)
    ]
    seen_files = spark.read.schema(files.schema).parquet(*previous_listings)
    new_or_modified_files = files.exceptAll(seen_files)
    if previous_listings and (
        rewritten := new_or_modified_files.join(seen_files, "path").first()
    ):
        raise ValueError(
            f"{rewritten.path} changed after the stream read it, so the stream cannot be resumed."
        )
    write_table(new_or_modified_files, f"{listings_dir}/{len(previous_listings)}")


@contextmanager
def _temporary_default_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session, so a query can copy them at startup."""
    with _SETTINGS_LOCK:
        missing_settings = {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        }
        for key, value in missing_settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in missing_settings:
                spark.conf.unset(key)
