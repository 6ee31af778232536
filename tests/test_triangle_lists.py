"""Triangle counting prunes each edge's neighbour list to vertices that can still close a triangle."""

from itertools import combinations
from math import comb

from pyspark.sql import functions as F
from pyspark.sql.functions import size

from reelgraph.operators import centrality
from reelgraph.operators.graph import Graph
from tests.helpers import assert_same_rows


def test_clique_joins_one_candidate_neighbour_per_triangle(spark, monkeypatch):
    clique = Graph(
        spark.range(12),
        spark.createDataFrame(
            list(combinations(range(12), 2)), "src bigint, dst bigint"
        ),
    )
    captured_dfs = []
    original_join = centrality.balanced_join

    def join_spy(df, *args, **kwargs):
        captured_dfs.append(df)
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(centrality, "balanced_join", join_spy)
    assert_same_rows(
        centrality.count_triangles(clique),
        [(id_, 11, comb(11, 2), 1.0) for id_ in range(12)],
    )
    assert [df.agg(F.sum(size("later"))).first()[0] for df in captured_dfs] == [
        comb(12, 3)
    ]
