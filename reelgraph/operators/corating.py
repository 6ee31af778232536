"""Co-rating edges: pairs of members, weighted by their number of shared items.

A movie with `n` raters generates `n (n - 1) / 2` pairs, so a few hot items can dominate the cost. Operators
that do not need to output those pairs handle hot items separately: each member gets a bitmask of the hot
items it rated, pairs are generated from the regular items only, and pairs that share only hot items are
counted from the bitmasks. No item is dropped, and all results are exact.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from reelgraph.functions.hashing import SEED, bucket
from reelgraph.functions.numeric import total
from reelgraph.kernels.overlaps import edge_census, heaviest_per_member
from reelgraph.operators.graph import EDGE_COLUMNS, drop_self_loops, join_endpoints
from reelgraph.operators.ranking import Order, top_per_group, top_rows
from reelgraph.operators.ratings import drop_null_ids
from reelgraph.operators.skew import balanced_join, intersect_entries
from reelgraph.operators.tables import create_literal_df
from reelgraph.operators.tiles import (
    Workload,
    measure_workload,
    pairs_per_item,
    count_shared_items_between,
    count_shared_items_within,
)
from reelgraph.session import MAX_TASKS, task_count, task_rows
from reelgraph.storage import known_row_bound, materialize

WEIGHTED_EDGES_SCHEMA = "src bigint, dst bigint, weight bigint"
EDGE_SUMMARY_SCHEMA = f"{WEIGHTED_EDGES_SCHEMA}, hit_weight bigint, n_edges bigint"
HISTOGRAM_SCHEMA = "weight bigint, n_edges bigint"

# Fraction of all pairs that bitmasking must save: per hot item, and across all hot items, respectively.
MIN_HOT_ITEM_SAVING = 0.01
MIN_HOT_ITEM_SHARE = 1 / 3
# Counting by bitmask needs one entry per possible mask; neighbour search needs one per pair of masks.
MAX_HOT_ITEMS = 20
MAX_HOT_ITEMS_FOR_NEIGHBORS = 8
N_MOST_ACTIVE_MEMBERS = 100
# Once the selected members have this fraction of a large table's cells, it is cheaper to pair all members and filter.
MIN_SHARE_FOR_EDGE_SUMMARY = 0.05
# Members exceeding this fraction of the per-task row limit are salted across all tasks.
MAX_MEMBER_SHARE = 1 / 16
# Minimum support accepted by Spark's `freqItems`.
MIN_FREQUENT_SHARE = 1e-4


@dataclass(frozen=True)
class Overlaps:
    """Input for pair generation: the `cells` of regular items and per-member `masks` of the `n_hits` hot items."""

    cells: DataFrame
    workload: Workload
    n_hits: int = 0
    masks: DataFrame | None = None

    def census(self, above: float) -> DataFrame:
        """Summarise the pairs that share a regular item as `(src, dst, weight, hit_weight, n_edges)`.

        `weight` includes hot items, and every pair with `weight > n_hits` is covered. Pairs with `weight > above`
        get their own rows; the rest are aggregated into counts, in rows without endpoints.
        """
        return count_shared_items_within(
            self.cells,
            self.workload,
            partial(edge_census, above=above),
            EDGE_SUMMARY_SCHEMA,
        )

    def histogram(self, summary: DataFrame | None = None) -> DataFrame:
        """Return `(weight, n_edges)` over all pairs, reusing a `summary` from `census` if provided."""
        if summary is None:
            summary = self.census(above=math.inf)
            summary = materialize(summary) if self.n_hits else summary
        counts = summary.select("weight", "n_edges")
        if self.n_hits:
            mask_counts = create_literal_df(
                summary.sparkSession,
                self._pairs_by_hit_weight().items(),
                HISTOGRAM_SCHEMA,
            )
            double_counted = summary.filter(col("hit_weight") > 0).select(
                "hit_weight", -col("n_edges")
            )
            counts = counts.union(mask_counts).union(double_counted)
        return (
            counts.groupBy("weight")
            .agg(F.sum("n_edges").alias("n_edges"))
            .filter(col("n_edges") > 0)
        )

    def one_member_in(self, n: int) -> "Overlaps":
        """Return the overlaps for a hash-based sample of about `1 / n` of the members."""
        is_sampled = bucket(n, lit(SEED), "member") == 0
        workload = Workload(self.workload.n_cells // n, self.workload.n_pairs // n**2)
        masks = self.masks.filter(is_sampled) if self.n_hits else None
        return Overlaps(self.cells.filter(is_sampled), workload, self.n_hits, masks)

    def _pairs_by_hit_weight(self) -> dict[int, int]:
        """Count pairs by number of shared hot items, using the member counts of at most `2 ** MAX_HOT_ITEMS` masks.

        A sum over supersets counts the members who rated all of a given set of hot items. Inclusion-exclusion then
        gives the exact pair counts.
        """
        mask_counts = self.masks.groupBy("mask").count().toArrow()
        weights = range(1, self.n_hits + 1)
        support = np.zeros(2**self.n_hits, np.int64)
        support[mask_counts["mask"]] = mask_counts["count"]
        for bit in range(self.n_hits):
            halves = support.reshape(-1, 2, 2**bit)
            halves[:, 0] += halves[:, 1]
        n_bits = np.bitwise_count(np.arange(len(support)))
        n_pairs = {
            size: sum(math.comb(n, 2) for n in support[n_bits == size].tolist())
            for size in weights
        }
        return {
            w: sum(
                (-1) ** (size + w) * math.comb(size, w) * n_pairs[size]
                for size in weights
            )
            for w in weights
        }


def distinct_cells(
    ratings: DataFrame, member: str = "user_id", item: str = "movie_id", n_rows: int = 0
) -> DataFrame:
    """Deduplicate a ratings table into `(member, item)` cells, ignoring rating values.

    Duplicates are rare, so deduplication keeps nearly every row in memory. When `n_rows` is given, partitions are
    therefore sized by row count instead of bytes. Cells are partitioned by member, salting only hot members, so later
    aggregations by member shuffle one row per member instead of nearly one per cell. Sorting each partition by member
    also makes the member id compress very well, both in storage and in joins on member.
    """
    spark = ratings.sparkSession
    cells = drop_null_ids(ratings).select(member, item).toDF("member", "item")
    if n_rows <= task_rows(spark):
        return cells.distinct()
    support = max(MAX_MEMBER_SHARE * task_rows(spark) / n_rows, MIN_FREQUENT_SHARE)
    n_salts = when(
        col("member").isin(cells.freqItems(["member"], support).first()[0]), MAX_TASKS
    ).otherwise(1)
    salted = cells.withColumn("part", bucket(n_salts, "item")).repartition(
        task_count(spark, n_rows), "member", "part"
    )
    return salted.distinct().drop("part").sortWithinPartitions("member")


def materialize_cells(
    ratings: DataFrame, member: str = "user_id", item: str = "movie_id"
) -> DataFrame:
    """Materialize `distinct_cells`, since the operators below scan the result several times."""
    return materialize(
        distinct_cells(
            ratings, member, item, known_row_bound(ratings) or ratings.count()
        )
    )


def split_hot_items(cells: DataFrame, max_hits: int = MAX_HOT_ITEMS) -> Overlaps:
    """Encode up to `max_hits` of the most popular items as bitmasks, if that avoids generating enough pairs."""
    workload = measure_workload(cells)
    hot_threshold = max(
        task_rows(cells.sparkSession), int(MIN_HOT_ITEM_SAVING * workload.n_pairs)
    )
    max_hits = min(max_hits, MAX_HOT_ITEMS)
    min_pairs_saved = MIN_HOT_ITEM_SHARE * workload.n_pairs
    if (
        workload.most_pairs <= hot_threshold
        or workload.most_pairs * max_hits <= min_pairs_saved
    ):
        return Overlaps(cells, workload)
    candidates = (
        pairs_per_item(cells)
        .filter(col("n_pairs") > hot_threshold)
        .select("item", "n_pairs")
    )
    top_items = (
        candidates.orderBy(desc("n_pairs"), "item").limit(max_hits + 1).collect()
    )
    hot_items = dict(top_items[:max_hits])
    if sum(hot_items.values()) <= min_pairs_saved:
        return Overlaps(cells, workload)

    is_hot = col("item").isin(list(hot_items))
    bit = coalesce(
        *(when(col("item") == item, 1 << index) for index, item in enumerate(hot_items))
    )
    masks = materialize(
        cells.filter(is_hot).groupBy("member").agg(bit_or(bit).alias("mask"))
    )
    regular_cells = balanced_join(
        cells.filter(~is_hot), masks, "member", "left"
    ).fillna(0, ["mask"])
    max_item_pairs = (
        top_items[-1]["n_pairs"] if len(top_items) > max_hits else hot_threshold
    )
    remaining_workload = Workload(
        workload.n_cells, workload.n_pairs - sum(hot_items.values()), max_item_pairs
    )
    return Overlaps(regular_cells, remaining_workload, len(hot_items), masks)


def co_rating_edges(cells: DataFrame, above: int = 0) -> DataFrame:
    """Return `(src, dst, weight)` with `src < dst` for the pairs that share more than `above` items."""
    overlaps = split_hot_items(_filter_by_item_count(cells, above), max_hits=above)
    return (
        overlaps.census(above)
        .filter(col("weight") > above)
        .select(*EDGE_COLUMNS, "weight")
    )


def incident_edges(cells: DataFrame, members: DataFrame, above: int = 0) -> DataFrame:
    """Return the `co_rating_edges` with at least one endpoint in `members`, which must be distinct.

    Apart from two scans of `cells`, the cost scales with those members' items rather than the whole table.
    """
    member_ids = members.select("member")
    items = materialize(
        balanced_join(cells, member_ids, "member", "left_semi")
        .select("item")
        .distinct()
    )
    candidate_cells = balanced_join(cells, items, "item", "left_semi")
    overlaps = split_hot_items(
        _filter_by_item_count(candidate_cells, above), max_hits=above
    )
    member_cells = balanced_join(overlaps.cells, member_ids, "member", "left_semi")
    n_cells = overlaps.workload.n_cells
    if (
        n_cells > task_rows(cells.sparkSession)
        and member_cells.count() >= MIN_SHARE_FOR_EDGE_SUMMARY * n_cells
    ):
        edges = materialize(
            overlaps.census(above)
            .filter(col("weight") > above)
            .select(*EDGE_COLUMNS, "weight")
        )
        flagged = join_endpoints(
            edges, member_ids.toDF("id").withColumn("chosen", lit(True)), "left"
        )
        return flagged.filter(col("src_chosen") | col("dst_chosen")).select(
            *EDGE_COLUMNS, "weight"
        )
    summary = count_shared_items_between(
        member_cells,
        overlaps.cells,
        overlaps.workload,
        partial(edge_census, above=above),
        EDGE_SUMMARY_SCHEMA,
    )
    return drop_self_loops(summary).select(*EDGE_COLUMNS, "weight").distinct()


def weight_histogram(cells: DataFrame) -> DataFrame:
    """Return `(weight, n_edges)` over all co-rating edges, counting them in each task without materializing them."""
    return split_hot_items(cells).histogram()


def most_active_members(cells: DataFrame, n: int = N_MOST_ACTIVE_MEMBERS) -> list:
    """Return the ids of the `n` members with the most items."""
    top_members = (
        cells.groupBy("member").count().orderBy(desc("count"), "member").limit(n)
    )
    return [row["member"] for row in top_members.collect()]


def top_edges_by_weight(cells: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` edges by weight with their `position`, breaking ties by smallest ids.

    Edges among the most active members give a lower bound on the weight, so members with fewer items are pruned
    before pair generation. Any edge in the global top `n` is also in the top `n` of both its endpoints.
    """
    order = [desc("weight"), *EDGE_COLUMNS]
    active_member_edges = co_rating_edges(
        cells.filter(col("member").isin(most_active_members(cells)))
    )
    n_found, min_weight = (
        active_member_edges.orderBy(*order)
        .limit(n)
        .agg(count("*"), F.min("weight"))
        .first()
    )
    above = min_weight - 1 if n_found == n else 0
    candidates = nearest_members(_filter_by_item_count(cells, above), n, above).filter(
        col("src") < col("dst")
    )
    return top_rows(candidates.drop("position"), order, n)


def nearest_members(cells: DataFrame, k: int = 10, above: int = 0) -> DataFrame:
    """Return each member's top `k` edges with `weight > above` as `(src, position, dst, weight)`.

    Edges are ranked by descending weight, breaking ties by smallest id.
    """
    overlaps = split_hot_items(cells, MAX_HOT_ITEMS_FOR_NEIGHBORS)
    order = [desc("weight"), "dst"]
    tile_top_k = partial(heaviest_per_member, k=k, above=above)
    arcs = count_shared_items_within(
        overlaps.cells,
        overlaps.workload,
        tile_top_k,
        WEIGHTED_EDGES_SCHEMA,
        both_ways=True,
    )
    nearest = top_per_group(arcs, "src", order, k)
    if overlaps.n_hits <= above:
        return nearest
    candidates = nearest.drop("position").unionByName(
        _nearest_by_hot_items(overlaps, order, k).filter(col("weight") > above)
    )
    return top_per_group(
        candidates.groupBy(EDGE_COLUMNS).agg(F.max("weight").alias("weight")),
        "src",
        order,
        k,
    )


def with_shared_item_count(
    pairs: DataFrame, cells: DataFrame, output_col: str
) -> DataFrame:
    """Add the exact number of items each `(src, dst)` pair shares in `cells`. `pairs` must be distinct."""
    sides = (
        cells.select(col("member").alias(endpoint), "item") for endpoint in EDGE_COLUMNS
    )
    shared = intersect_entries(
        pairs.select(EDGE_COLUMNS), *sides, ("src", "dst"), "item"
    )
    return pairs.join(
        shared.groupBy(EDGE_COLUMNS).agg(count("*").alias(output_col)),
        EDGE_COLUMNS,
        "left",
    ).fillna(0, [output_col])


def count_row_pairs(ratings: DataFrame) -> DataFrame:
    """Return `n_rows`, the row count of a self-join on `movie_id`, without running the join."""
    movie_counts = (
        ratings.filter(col("movie_id").isNotNull()).groupBy("movie_id").count()
    )
    return movie_counts.agg(total(col("count") * col("count")).alias("n_rows"))


def _filter_by_item_count(cells: DataFrame, above: int) -> DataFrame:
    """Keep the cells of members with more than `above` items, since no other member can share that many."""
    if above <= 0:
        return cells
    eligible_members = cells.groupBy("member").count().filter(col("count") > above)
    return materialize(
        balanced_join(cells, eligible_members.select("member"), "member", "left_semi")
    )


def _nearest_by_hot_items(overlaps: Overlaps, order: Order, k: int) -> DataFrame:
    """Find nearest-neighbour candidates using only hot items.

    Members with the same mask tie, so only the `k + 1` smallest ids per mask need to be considered.
    """
    top_ids = (
        top_per_group(overlaps.masks, "mask", ["member"], k + 1)
        .select("member", "mask")
        .toDF("dst", "dst_mask")
    )
    candidates = top_ids.withColumn(
        "mask", explode(sequence(lit(1), lit(2**overlaps.n_hits - 1)))
    )
    n_shared = bit_count(col("mask").bitwiseAND(col("dst_mask")))
    candidates = candidates.select(
        "mask", "dst", n_shared.cast("bigint").alias("weight")
    )
    top_per_mask = broadcast(top_per_group(candidates, "mask", order, k + 1))
    arcs = overlaps.masks.withColumnRenamed("member", "src").join(top_per_mask, "mask")
    return arcs.filter(col("src") != col("dst")).select(*EDGE_COLUMNS, "weight")
