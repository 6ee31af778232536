"""Iterative algorithms shuffle a large graph's edges once rather than on every iteration."""

import pytest
from pyspark.sql.functions import spark_partition_id

from reelgraph.operators import skew
from reelgraph.storage import materialize
from tests.helpers import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    session_with_task_rows,
)


@pytest.mark.parametrize("hot", [[], [8]])
def test_repeated_join_does_not_reshuffle_cached_side(spark, hot):
    session = session_with_task_rows(spark, 1_000)
    left_df = materialize(
        session.range(6_000).selectExpr(
            "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN id END AS key", "id"
        )
    )
    with skew.repeated_join(left_df, "key", hot) as join:
        for step in (2, 4):
            right_df = session.range(0, 6_000, step).selectExpr(
                "id AS key", "-id AS value"
            )
            assert (
                "Exchange"
                not in physical_plan(join(right_df)).split("InMemoryTableScan")[0]
            )
            assert_same_rows(
                join(right_df), collect_rows(left_df.join(right_df, "key"))
            )
        n_partitions = (
            join(right_df)
            .filter("key = 8")
            .select(spark_partition_id())
            .distinct()
            .count()
        )
        assert (n_partitions > 1) == bool(hot)
    assert "InMemoryTableScan" not in physical_plan(join(right_df))
