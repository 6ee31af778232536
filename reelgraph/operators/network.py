"""Build the user network from co-rating edges whose weight exceeds a statistical threshold."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expm1,
    lit,
    sqrt,
)

from reelgraph.functions.hashing import SEED, bucket
from reelgraph.functions.numeric import total
from reelgraph.operators.components import group_sizes, merge_components
from reelgraph.operators.corating import (
    Overlaps,
    co_rating_edges,
    split_hot_items,
    weight_histogram,
    with_shared_item_count,
)
from reelgraph.operators.graph import EDGE_COLUMNS, Graph
from reelgraph.operators.ranking import with_running_total
from reelgraph.operators.tables import union_with_label
from reelgraph.operators.tiles import measure_workload
from reelgraph.session import task_rows
from reelgraph.storage import materialize

# An edge is strong if its weight exceeds the mean plus this many standard deviations.
DEFAULT_THRESHOLD_STDDEVS = 4

# Run a pilot sample when the pair count exceeds the capacity of this many tasks. It samples about `PILOT_PAIRS`
# pairs, and `PILOT_MARGIN` times its threshold is used as the lower bound. These values only affect performance.
MIN_TASKS_FOR_PILOT = 4
PILOT_PAIRS = 150_000
PILOT_MARGIN = 0.6

# Number of standard errors that must fit within an estimate's tolerance.
SAFETY_MARGIN_STDDEVS = 4.5
# Minimum expected sample count for an edge that alone could shift the standard deviation by a tenth of the tolerance.
MIN_OBSERVATIONS = 10


@dataclass(frozen=True)
class Network:
    """A graph of all members and their strong edges, with its `threshold` (None if no edges exist) and `weight_stats`."""

    graph: Graph
    threshold: int | None
    weights: DataFrame


def member_vertices(cells: DataFrame) -> DataFrame:
    """Return one vertex per member, including isolated members."""
    return cells.select(col("member").alias("id")).distinct()


def weight_stats(histogram: DataFrame) -> DataFrame:
    """Return one row with `n_edges`, `mean_weight` and the sample `stddev_weight` over both directions of each edge."""
    weight = col("weight").cast("double")
    n, sum_weights, sum_squares = (
        F.sum(col("n_edges") * power) for power in (lit(1.0), weight, weight * weight)
    )
    return histogram.agg(
        total("n_edges").alias("n_edges"),
        (sum_weights / n).alias("mean_weight"),
        sqrt(
            2 * F.abs(n * sum_squares - sum_weights * sum_weights) / (n * (2 * n - 1))
        ).alias("stddev_weight"),
    )


def threshold_at(k: float = DEFAULT_THRESHOLD_STDDEVS) -> Column:
    """Return an expression over `weight_stats` for the mean plus `k` standard deviations, rounded half to even."""
    return (
        bround(col("mean_weight") + k * col("stddev_weight"))
        .cast("bigint")
        .alias("threshold")
    )


def weight_distribution(histogram: DataFrame) -> DataFrame:
    """Add `n_heavier`, the number of edges with a strictly greater weight."""
    cumulative = with_running_total(
        histogram, "n_heavier", col("n_edges"), [desc("weight")]
    )
    return cumulative.withColumn("n_heavier", col("n_heavier") - col("n_edges"))


def build_strong_network(
    cells: DataFrame, k: float = DEFAULT_THRESHOLD_STDDEVS
) -> Network:
    """Build the network of co-rating edges whose weight exceeds the mean plus `k` standard deviations.

    The threshold depends on every edge, but the full edge set is too large to store and expensive to recompute.
    A pilot sample estimates a conservative lower bound, then a single pass materializes the edges above it and
    only counts the rest. If the exact threshold is below that bound, a second pass recomputes the edges.
    """
    overlaps = split_hot_items(cells)
    lower_bound = max(_estimate_threshold_lower_bound(overlaps, k), overlaps.n_hits)
    edges_and_counts = materialize(overlaps.census(above=lower_bound))
    stats = weight_stats(overlaps.histogram(edges_and_counts))
    threshold = stats.select(threshold_at(k)).first()[0]
    if threshold is not None and threshold < lower_bound:
        edges = materialize(co_rating_edges(cells, above=threshold))
    else:
        edges = edges_and_counts.filter(col("weight") > lit(threshold)).select(
            *EDGE_COLUMNS, "weight"
        )
    return Network(Graph(member_vertices(cells), edges), threshold, stats)


def threshold_sweep(
    cells: DataFrame, k_values: Sequence[int] = (0, 1, 2, 4)
) -> DataFrame:
    """Return the threshold, edge count and component statistics for each `k`, using one pass over the pairs.

    The networks are nested, so components are built incrementally by adding edges from the highest threshold down.
    """
    base_network = build_strong_network(cells, min(k_values))
    thresholds = dict(
        zip(k_values, base_network.weights.select(*map(threshold_at, k_values)).first())
    )
    edge_filters = {
        k: col("weight") > lit(threshold) for k, threshold in thresholds.items()
    }
    edges = base_network.graph.edges
    n_vertices = base_network.graph.vertices.count()
    members = None
    is_merged = lit(False)
    summaries = {}
    for k in sorted(k_values, reverse=True):
        members = merge_components(
            members, edges.filter(edge_filters[k] & ~is_merged).select(EDGE_COLUMNS)
        )
        is_merged = edge_filters[k]
        n_isolated = n_vertices - total("size")
        summaries[k] = group_sizes(members).agg(
            lit(thresholds[k]).cast("bigint").alias("threshold"),
            edges.agg(count_if(edge_filters[k])).scalar().alias("n_edges"),
            (count("*") + n_isolated).alias("n_components"),
            n_isolated.alias("n_isolated"),
            coalesce(F.max("size"), lit(min(n_vertices, 1))).alias("max_size"),
        )
    return union_with_label("k", {k: summaries[k] for k in k_values})


def estimate_weight_stats(
    cells: DataFrame,
    sample_pairs: int = 50_000,
    tolerance: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Return the exact `total_weight` and an estimate of `weight_stats` within the relative `tolerance`.

    Members are hashed into buckets independently per item, and exact weights are computed for pairs that share a
    bucket. Higher-weight edges are more likely to be sampled, so each is weighted by its inverse inclusion
    probability (Horvitz and Thompson 1952). The sample starts at about `sample_pairs` pairs and grows until its
    estimated variance meets the tolerance.
    """
    total_weight = measure_workload(cells).n_pairs
    n_buckets = min(max(1, total_weight // sample_pairs), 2**31 - 1)
    while True:
        sample = materialize(_sampled_histogram(cells, n_buckets, seed))
        growth_factor = (
            _required_sample_factor(sample, n_buckets, tolerance)
            if n_buckets > 1
            else 0
        )
        if growth_factor <= 1:
            break
        n_buckets = max(1, int(n_buckets / (1.5 * growth_factor)))
    n_edges = coalesce(F.round(total_weight / col("mean_weight")), lit(0)).cast(
        "bigint"
    )
    stats = weight_stats(sample).withColumn("n_edges", n_edges)
    return stats.select(lit(total_weight).cast("bigint").alias("total_weight"), "*")


def _sampled_histogram(cells: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    """Return `(weight, n_edges, chance)`: the estimated edge count and inclusion probability for each weight."""
    if n_buckets == 1:
        return weight_histogram(cells).withColumn("chance", lit(1.0))
    bucketed = cells.withColumn("group", bucket(n_buckets, lit(seed), "item", "member"))
    src, dst = (
        bucketed.withColumnRenamed("member", endpoint) for endpoint in EDGE_COLUMNS
    )
    pairs = src.join(dst.hint("merge"), ["item", "group"]).filter(
        col("src") < col("dst")
    )
    edges = with_shared_item_count(
        materialize(pairs.select(EDGE_COLUMNS).distinct()), cells, "weight"
    )
    inclusion_prob = -expm1(col("weight") * math.log1p(-1 / n_buckets))
    return edges.groupBy("weight").agg(
        (count("*") / inclusion_prob).alias("n_edges"), inclusion_prob.alias("chance")
    )


def _required_sample_factor(
    sample: DataFrame, n_buckets: int, tolerance: float
) -> float:
    """Return the factor by which the sample must grow, given its standard errors and the risk of missing outliers."""
    n_edges, mean, stddev = weight_stats(sample).first()
    if not stddev:
        return n_buckets
    residual = col("weight") - mean
    influences = residual / mean, (residual * residual / stddev**2 - 1) / 2
    variance_factor = col("n_edges") * (1 / col("chance") - 1)
    variance = (
        max(
            sample.agg(
                *(
                    F.sum(variance_factor * influence * influence)
                    for influence in influences
                )
            ).first()
        )
        / n_edges**2
    )
    outlier_weight = stddev * math.sqrt(n_edges * tolerance / 5)
    return max(
        variance * (SAFETY_MARGIN_STDDEVS / tolerance) ** 2,
        MIN_OBSERVATIONS * n_buckets / outlier_weight,
    )


def _estimate_threshold_lower_bound(overlaps: Overlaps, k: float) -> int:
    n_pairs = overlaps.workload.n_pairs
    if n_pairs <= MIN_TASKS_FOR_PILOT * task_rows(overlaps.cells.sparkSession):
        return 1
    pilot_sample = overlaps.one_member_in(math.ceil(math.sqrt(n_pairs / PILOT_PAIRS)))
    estimated_threshold = (
        weight_stats(pilot_sample.histogram()).select(threshold_at(k)).first()[0]
    )
    return max(1, int(PILOT_MARGIN * (estimated_threshold or 0)))
