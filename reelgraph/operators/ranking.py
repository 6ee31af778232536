"""Top-k rankings and running totals that avoid sorting an entire table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from reelgraph.storage import materialize

Order = Sequence[Column | str]


def top_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows with their `position`. Only each partition's local top `k` rows are merged."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(position.alias("position"), "*")


def top_per_group(df: DataFrame, group_key: str, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows of each group with their `position`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only `k` rows per task.
    """
    position = row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    other_columns = [name for name in df.columns if name != group_key]
    return df.select(group_key, position.alias("position"), *other_columns).filter(
        col("position") <= k
    )


def with_running_total(
    df: DataFrame, output_col: str, value: Column, order_by: Order
) -> DataFrame:
    """Add the cumulative sum of an integer `value`, ordered by `order_by` and including the current row.

    Rows are range-partitioned. Each partition's local running sum is offset by the total of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = dict(partitioned.groupBy("_range").agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    offset = lit(list(offsets)).cast("array<bigint>")[col("_range")]
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.withColumn(output_col, offset + F.sum(value).over(window)).drop(
        "_range"
    )
