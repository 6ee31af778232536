"""Intermediate tables in the cluster's shared storage.

Lineage is truncated by writing Parquet under `spark.checkpoint.dir`. A written table survives
executor loss, and reading it back gives the planner accurate size statistics.
"""

import gc
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from itertools import count
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

CHECKPOINT_KEY = "spark.checkpoint.dir"
MAX_FOOTERS = 16

_ROW_BOUNDED_PLAN_NODES = {
    "Project",
    "Filter",
    "Aggregate",
    "Window",
    "WindowGroupLimit",
    "Sort",
    "GlobalLimit",
    "LocalLimit",
}
_ROW_COUNTS: dict[str, int] = {}
_DATAFRAME_ROW_COUNTS: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_KEY} to a folder that every executor can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelgraph-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared storage whose name includes the application id."""
    return f"{shared_root(spark)}/reelgraph/{purpose}/{spark.sparkContext.applicationId}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a Parquet table, overwriting by default, and return a DataFrame that reads from it."""
    rows.write.mode(mode).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise `rows` to Parquet so they are computed once and their lineage is truncated.

    The data is deleted with `folder` (from `scratch_folder`) if given, otherwise with the enclosing
    `scratch_scope`, or on application exit if there is neither.
    """
    return materialize_with(rows, folder)[0]


def materialize_with(
    rows: DataFrame, folder: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialise `rows`, collecting `n_rows` and the aggregates in `metrics` during the same write."""
    spark = rows.sparkSession
    folder = folder or _SCRATCH_SCOPE.get()
    observation = Observation()
    path = (
        f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark, "scratch")
    )
    metrics = {"n_rows": F.count(lit(1))} | metrics
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    # Disabling dictionary encoding speeds up the write and keeps on-disk size a good estimate of in-memory size.
    observed_df.write.option("parquet.enable.dictionary", False).parquet(path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if folder is None:
        fs.deleteOnExit(hadoop_path)
    metric_values = observation.get
    _ROW_COUNTS[fs.makeQualified(hadoop_path).toString()] = metric_values["n_rows"]
    return spark.read.schema(rows.schema).parquet(path), metric_values


def materialize_with_count(
    rows: DataFrame, folder: str | None = None
) -> tuple[DataFrame, int]:
    """Materialise and count `rows` in one write. A result of an earlier call without `folder` is not rewritten."""
    if rows in _DATAFRAME_ROW_COUNTS:
        return rows, _DATAFRAME_ROW_COUNTS[rows]
    materialized_df, metrics = materialize_with(rows, folder)
    if folder is None:
        _DATAFRAME_ROW_COUNTS[materialized_df] = metrics["n_rows"]
    return materialized_df, metrics["n_rows"]


def known_row_bound(rows: DataFrame) -> int | None:
    """Return a row count upper bound for a simple query on one Parquet table, or None if it needs a Spark job."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    multiplier = 1
    while (node_name := plan.nodeName()) != "LogicalRelation":
        if (
            node_name == "Generate"
            and (input_expr := plan.generator().children().head()).nodeName()
            == "CreateArray"
        ):
            multiplier *= input_expr.children().size()
        elif node_name not in _ROW_BOUNDED_PLAN_NODES:
            return None
        plan = plan.child()
    if plan.relation().toString() != "parquet":
        return None
    n_rows = _ROW_COUNTS.get(plan.relation().location().rootPaths().mkString(","))
    if n_rows is None and len(files := rows.inputFiles()) <= MAX_FOOTERS:
        n_rows = sum(_read_parquet_row_count(rows.sparkSession, file) for file in files)
    return n_rows and multiplier * n_rows


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory path for iteration state, and delete the directory on exit."""
    path = new_scratch_path(spark, "scratch")
    try:
        yield path
    finally:
        delete_owned_dir(spark, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Yield a `scratch_folder` and make it the default location for tables materialised in this context."""
    with scratch_folder(spark) as scratch_dir:
        token = _SCRATCH_SCOPE.set(scratch_dir)
        try:
            yield scratch_dir
        finally:
            _SCRATCH_SCOPE.reset(token)


def iterate(
    state: DataFrame,
    step_fn: Callable[[DataFrame, int], DataFrame],
    until: Column,
    max_steps: int | None = None,
) -> DataFrame:
    """Apply `step_fn(state, iteration)` until the aggregate `until` is true, `state` is empty or `max_steps` is hit.

    Each state is materialised, and an iteration's intermediate data is deleted once the next state is written.
    """
    spark = state.sparkSession
    with scratch_folder(spark) as state_dir:
        for iteration in count() if max_steps is None else range(max_steps):
            with scratch_scope(spark):
                state, metrics = materialize_with(
                    step_fn(state, iteration), f"{state_dir}/{iteration}", done=until
                )
            if iteration:
                delete_owned_dir(spark, f"{state_dir}/{iteration - 1}")
            if metrics["done"] or not metrics["n_rows"]:
                break
        return materialize(state)


def delete_owned_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller wrote earlier in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
    prefix = f"{fs.makeQualified(hadoop_path).toString()}/"
    for table_path in [
        table_path for table_path in list(_ROW_COUNTS) if table_path.startswith(prefix)
    ]:
        del _ROW_COUNTS[table_path]


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark cleans up unreferenced shuffles and cached blocks.

    Spark only detects them after a driver GC, which may not run for 30 minutes on an idle driver.
    """
    gc.collect()
    spark._jvm.System.gc()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_committed_tables(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the tables directly under `path` that have a `_SUCCESS` marker."""
    fs, pattern = _get_fs_and_path(spark, f"{path}/*/_SUCCESS")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    ]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return [
        path.toString()
        for path in spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses) or []
    ]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by `write_text_file`, or return None if it does not exist."""
    if not exists(spark, path):
        return None
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file or directory at `path` is overwritten or appended to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{path}:{modified_at}:{summary.getFileCount()}:{summary.getLength()}"


def _read_parquet_row_count(spark: SparkSession, uri: str) -> int:
    parquet, (_, hadoop_path) = spark._jvm.org.apache.parquet.hadoop, _get_fs_and_path(
        spark, unquote(uri)
    )
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRecordCount()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
