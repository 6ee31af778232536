"""Tests for reports on small synthetic inputs, with expected values computed by hand rather than by SQL."""

import pytest

from reelgraph.operators import profiling
from reelgraph.operators.graph import audit_links
from reelgraph.sources.tables import SCHEMAS
from tests import helpers
from tests.helpers import assert_matches_sql, assert_same_rows

CELL_SCHEMA = "user_id bigint, movie_id bigint"


def test_quality_checks(spark):
    rows = [
        (1, 1, 3.0, 5),
        (1, 1, 3.0, 5),
        (1, 1, 3.25, 6),
        (None, 1, 0.0, None),
        (2, None, None, 7),
        (2, 2, 5.0, 8),
    ]
    expected = {
        "null_user_id": 1,
        "null_movie_id": 1,
        "null_rating": 1,
        "null_rated_at": 1,
    }
    expected |= {"off_scale": 2, "repeated_row": 1, "repeated_pair": 2}
    assert_same_rows(
        profiling.quality_checks(spark.createDataFrame(rows, SCHEMAS["ratings"])),
        expected.items(),
    )


def test_link_audit(spark):
    links = ["ab", "ab", "ba", "ac", "cc", "ax", "xx", ("a", None)]
    people_df = spark.createDataFrame([("a",), ("b",), ("c",)], ["id"])
    result_df = audit_links(
        people_df, spark.createDataFrame(map(tuple, links), ["src", "dst"])
    )
    expected = [
        ("mirrored", 3, 2),
        ("one_way", 1, 1),
        ("self_link", 1, 1),
        ("unknown_end", 2, 2),
        ("null_end", 1, 1),
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "wrong",
    ["id, id / 2 + IF(id = 3, 1e-6, 0) AS x", "greatest(id, 1) AS id, id / 2 AS x"],
)
def test_large_result_comparison_detects_single_mismatch(
    spark, empty_dir, monkeypatch, wrong
):
    monkeypatch.setattr(helpers, "MAX_ROWS_IN_PYTHON", 2)
    sql = "SELECT range AS id, range / 2 AS x FROM range(9)"
    assert_matches_sql(
        spark.sql("SELECT id, id / 2 AS x FROM range(9)"), empty_dir, sql
    )
    with pytest.raises(AssertionError):
        assert_matches_sql(spark.sql(f"SELECT {wrong} FROM range(9)"), empty_dir, sql)
