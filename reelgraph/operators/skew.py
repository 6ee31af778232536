"""Join strategies for skewed keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from reelgraph.functions.hashing import bucket
from reelgraph.session import task_count, task_rows
from reelgraph.storage import known_row_bound

MAX_HOT_KEYS = 1_000
SALTS_PER_CORE = 2
BYTES_PER_ROW = 4


def fits_in_one_task(rows: DataFrame, max_rows: float | None = None) -> bool:
    """Return whether `rows` has a small estimated byte size and at most `max_rows` rows (default: the per-task limit).

    The planner's size estimate can only rule out a fit, since highly compressed files may hold any number of rows.
    """
    limit = task_rows(rows.sparkSession)
    if (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        > limit * BYTES_PER_ROW
    ):
        return False
    limit = max_rows or limit
    upper_bound = known_row_bound(rows)
    return (upper_bound is not None and upper_bound <= limit) or rows.count() <= limit


def hot_keys(rows: DataFrame, key: str, max_rows: float | None = None) -> list:
    """Return the keys with more than `max_rows` rows (default: the per-task limit), most frequent first.

    At most `MAX_HOT_KEYS` are returned; any remaining key accounts for less than 0.1% of the rows.
    """
    if fits_in_one_task(rows, max_rows):
        return []
    hot_key_counts = (
        rows.groupBy(key)
        .count()
        .filter(col("count") > (max_rows or task_rows(rows.sparkSession)))
    )
    return [
        row[key]
        for row in hot_key_counts.orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .collect()
    ]


def balanced_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    hot: Sequence | None = None,
) -> DataFrame:
    """Join `rows`, which may be skewed on `key`, to `table`. Supports inner, left, semi and anti joins.

    Broadcast `table` if it is verified to be small; otherwise salt the hot keys. Pass `hot` to skip hot key detection.
    """
    if fits_in_one_task(table):
        return rows.join(broadcast(table), key, how)
    return salted_join(
        rows, table, key, how, hot_keys(rows, key) if hot is None else hot
    )


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, how: str, hot: Sequence
) -> DataFrame:
    """Join by salting the `hot` keys in `rows` and replicating only those keys' rows of `table` for each salt."""
    if not hot:
        return rows.join(table, key, how)
    n_salts = SALTS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    is_hot = (
        col(key).isin([_literal(value) for value in hot if value is not None])
        | col(key).isNull()
    )
    # Hashing the partition id spreads duplicate rows and, unlike a random salt, is deterministic across retries.
    salt = when(
        is_hot, bucket(n_salts, spark_partition_id(), *_hashable_columns(rows))
    ).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    salt_col = "_salt"
    existing_columns = {column.lower() for column in rows.columns + table.columns}
    while salt_col in existing_columns:
        salt_col += "_"
    return (
        rows.withColumn(salt_col, salt)
        .join(table.withColumn(salt_col, exploded_salts), [key, salt_col], how)
        .drop(salt_col)
    )


@contextmanager
def repeated_join(
    rows: DataFrame, key: str, hot: Sequence
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that performs an inner `balanced_join` of `rows` to a table that is unique on `key`.

    If `rows` is large, it is repartitioned once and cached, so each join shuffles only the other table. Rows with
    a `hot` key must be distinct to be spread across partitions.
    """
    if fits_in_one_task(rows):
        yield lambda table: balanced_join(rows, table, key, hot=hot)
        return
    spark = rows.sparkSession
    join_keys = [key, "_part"]
    n_tasks = task_count(spark, rows.count())
    is_hot = col(key).isin([_literal(value) for value in hot])
    n_salts = when(is_hot, SALTS_PER_CORE * n_tasks).otherwise(1)
    partitioned = (
        rows.withColumn("_part", bucket(n_salts, *_hashable_columns(rows)))
        .repartition(n_tasks, *join_keys)
        .persist()
    )

    def join(table: DataFrame) -> DataFrame:
        replicated = table.withColumn("_part", explode(sequence(lit(0), n_salts - 1)))
        return partitioned.join(
            replicated.repartition(n_tasks, *join_keys).hint("shuffle_hash"), join_keys
        ).drop("_part")

    try:
        # The planner only knows the cached data's partitioning once the cache is materialized.
        partitioned.count()
        yield join
    finally:
        partitioned.unpersist()


def intersect_entries(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    keys: tuple[str, str],
    entry_col: str,
) -> DataFrame:
    """For each key pair, intersect the first key's entries in `left` with the second key's entries in `right`.

    Each pair expands its shorter entry list and probes the longer one, so its cost is bounded by the
    shorter list. Other columns from all three tables are preserved.
    """
    left_key, right_key = keys
    hot = {key: hot_keys(pairs, key) for key in keys}
    for table, key in ((left, left_key), (right, right_key)):
        entry_counts = table.groupBy(key).agg(count("*").alias(f"_n_{key}"))
        pairs = balanced_join(pairs, entry_counts, key, hot=hot[key])
    left_is_shorter = col(f"_n_{left_key}") <= col(f"_n_{right_key}")

    left_candidates = balanced_join(
        pairs.filter(left_is_shorter), left, left_key, hot=hot[left_key]
    )
    right_candidates = balanced_join(
        pairs.filter(~left_is_shorter), right, right_key, hot=hot[right_key]
    )
    matches = left_candidates.join(right, [right_key, entry_col]).unionByName(
        right_candidates.join(left, [left_key, entry_col])
    )
    return matches.drop(*(f"_n_{key}" for key in keys))


def _literal(value: object) -> Column:
    """Convert a collected key to a literal column. Spark has no struct literal, so structs are built field by field."""
    if isinstance(value, Row):
        return struct(
            *(_literal(field).alias(name) for name, field in value.asDict().items())
        )
    return lit(value)


def _hashable_columns(rows: DataFrame) -> list[Column]:
    """Return all columns, with names escaped, except those containing maps or variants, which Spark cannot hash."""
    names = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return [col(f"`{name.replace('`', '``')}`") for name in names]
