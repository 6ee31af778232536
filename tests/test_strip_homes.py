"""Members that share many items are co-located in one strip, so an item's list is not replicated per member."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from reelgraph.operators import corating, tiles
from reelgraph.storage import materialize
from tests.helpers import collect_rows, session_with_task_rows


def test_similar_members_are_colocated_in_one_strip(spark, monkeypatch):
    session = session_with_task_rows(spark, 40_000)
    captured_dfs = []
    original_count = tiles._count
    cliques_df = session.range(100 * 21 * 10).selectExpr(
        "id DIV 10 AS member", "id DIV 210 * 10 + id % 10 AS item"
    )
    isolated_df = session.range(-20_000, 0).selectExpr("id AS member", "id AS item")
    cells_df = materialize(
        cliques_df.union(isolated_df).withColumn("member", xxhash64("member"))
    )
    monkeypatch.setattr(
        tiles,
        "_count",
        lambda df, *args: captured_dfs.append(df) or original_count(df, *args),
    )
    assert collect_rows(corating.weight_histogram(cells_df)) == [
        (10, 100 * 21 * 20 // 2)
    ]
    assert (
        captured_dfs[0].agg(F.sum(length("member"))).first()[0] < 9 * cliques_df.count()
    )


def test_popular_item_does_not_skew_strip_assignment(spark):
    members_df = spark.range(3_000).selectExpr(
        "id AS member", "7 AS anchor", "1 AS n_cells"
    )
    strip_sizes = Counter(
        strip
        for _, strip in tiles._assign_strips(
            members_df, n_strips=10, max_cells=30
        ).collect()
    )
    assert strip_sizes.total() == 3_000
    assert max(strip_sizes.values()) < 750
