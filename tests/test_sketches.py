"""Distances in a large graph are estimated from sketches shuffled per block rather than per edge."""

import random
from collections import Counter

import pytest

from reelgraph.operators import paths
from tests import brute_force
from tests.helpers import (
    make_graph,
    collect_rows,
    list_scratch_tables,
    session_with_task_rows,
)


@pytest.mark.parametrize(
    ("kind", "name"),
    [("bigint", lambda n: n << 33), ("string", str)],
    ids=["numbers", "names"],
)
def test_large_graph_estimates_distances_without_joining_sketches_to_edges(
    spark, monkeypatch, kind, name
):
    rng = random.Random(5)
    pairs = (
        {(rng.randrange(n), n) for n in range(1, 500)}
        | {(0, n) for n in range(1, 500, 4)}
        | {(900, 901)}
    )
    edges = [(name(a), name(b)) for a, b in sorted(pairs)]
    tables_before = list_scratch_tables(spark)
    monkeypatch.delattr(paths, "balanced_join")
    result_df = paths.estimate_pairs_within(
        make_graph(session_with_task_rows(spark, 5_000), edges, kind=kind).edges,
        max_hops=4,
    )
    distance_counts = Counter(
        brute_force.distances(list(brute_force.neighbors(edges)), edges).values()
    )
    expected = {
        hops: sum(distance_counts[d] for d in range(1, hops + 1)) / 2
        for hops in range(1, 5)
    }
    assert dict(collect_rows(result_df)) == pytest.approx(expected, rel=0.05)
    assert list_scratch_tables(spark) == tables_before
