"""Spark session settings and the per-task row limit that all operators use to size their work."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

TASK_ROWS_KEY = "spark.reelgraph.taskRows"
DEFAULT_TASK_ROWS = 2_000_000
# Multiplier on the per-task row limit for rows that are streamed rather than held in memory.
STREAMED_ROWS_MULTIPLIER = 16
# If a stage has more tiles than this, each task processes several tiles sequentially.
MAX_TASKS = 100_000

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Iterative jobs repeat the same few plans; these settings let later iterations hit the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept externally created sessions."""
    builder = SparkSession.builder.appName("reelgraph").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_rows(spark: SparkSession) -> int:
    """Return the per-task in-memory row limit. Keys above it are split, and graphs above it use joins."""
    return int(spark.conf.get(TASK_ROWS_KEY, str(DEFAULT_TASK_ROWS)))


def task_count(spark: SparkSession, n_rows: float, least_rows: int = 1) -> int:
    """Return the number of tasks to use for `n_rows` rows.

    Uses one task per core as long as each gets at least `least_rows` rows. No task exceeds `task_rows`.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, int(n_rows // least_rows))
    return max(1, parallelism, math.ceil(n_rows / task_rows(spark)))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently so that short stages do not leave cores idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
