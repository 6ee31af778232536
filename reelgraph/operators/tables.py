"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name, using a balanced tree to keep the query plan shallow."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:]))


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, adding each one's mapping key as a leading `label_col` column."""
    return union_all(
        [df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()]
    )


def stage_counts(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return `(stage, n_rows)` for each named DataFrame."""
    return union_with_label(
        "stage",
        {stage: df.agg(count("*").alias("n_rows")) for stage, df in dfs.items()},
    )
