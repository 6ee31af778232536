"""Count shared items between members using a tiled sparse matrix multiplication.

The input is distinct `(member, item)` cells with integer ids: users and their movies, or vice versa.
Members are hash-partitioned into blocks, and a tile is a pair of blocks. For each item, a tile receives the two
short member lists for its blocks and computes the counts locally. This shuffles lists instead of pairs and needs
no aggregation across tasks. It also mitigates skew: a popular item is spread over all tiles, and a highly active
member over a whole row of tiles.

Larger tables need more blocks, and every cell is replicated once per block, so shuffle volume grows quadratically
with table size. When items have few members, each row of tiles is therefore merged into one strip, which receives
one packed member list per item. This costs a few bytes per pair, regardless of the number of strips.
Members with many shared items are co-located in the same strip so they can share one copy of each list.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
)

from reelgraph.functions.hashing import bucket, explode_buckets
from reelgraph.functions.numeric import count_unordered_pairs, total
from reelgraph.kernels.overlaps import (
    BOTH,
    LEFT,
    RIGHT,
    PairSummariser,
    make_tile_mapper,
)
from reelgraph.kernels.strips import (
    StripPartitioner,
    make_strip_mapper,
    pack_cells,
    pack_lists,
    unpack_cells,
)
from reelgraph.operators.skew import MAX_HOT_KEYS, balanced_join, salted_join
from reelgraph.session import MAX_TASKS, STREAMED_ROWS_MULTIPLIER, task_count, task_rows
from reelgraph.storage import materialize

# Up to this many blocks, replicating every list to all blocks is cheaper than looking up which ones need it.
SMALL_BLOCK_COUNT = 4
# Below this many members per list, strips are cheaper than square tiles.
MIN_LIST_LENGTH = 6
# Up to this many partners per cell, a table that is too large for one task is always partitioned into strips.
SMALL_PARTNER_COUNT = 128
# A group of members stays co-located unless it exceeds this fraction of a strip's workload.
MAX_GROUP_SHARE = 1 / 8
MIN_CELLS_PER_TASK = 20_000
MIN_PAIRS_PER_TILE = 200_000


@dataclass(frozen=True)
class Workload:
    """Input size statistics: cell count, total pair count, and the maximum pair count of any single item."""

    n_cells: int
    n_pairs: int
    most_pairs: int = 0

    @property
    def partners(self) -> float:
        """Average number of other members that share a cell's item."""
        return 2 * self.n_pairs / max(self.n_cells, 1)


def pairs_per_item(cells: DataFrame) -> DataFrame:
    """Return `(item, n_cells, n_pairs)` without generating the pairs."""
    return cells.groupBy("item").agg(
        count("*").alias("n_cells"), count_unordered_pairs(count("*")).alias("n_pairs")
    )


def measure_workload(cells: DataFrame) -> Workload:
    """Compute the workload statistics for pairing the members of `cells`."""
    aggregates = (
        total("n_cells"),
        total(col("n_pairs").cast("decimal(28, 0)")),
        coalesce(F.max("n_pairs"), lit(0)),
    )
    return Workload(*map(int, pairs_per_item(cells).agg(*aggregates).first()))


def count_shared_items_within(
    cells: DataFrame,
    workload: Workload,
    summariser: PairSummariser,
    schema: str,
    both_ways: bool = False,
) -> DataFrame:
    """Count shared items for every member pair that has at least one, and return the output of `summariser`.

    `summariser` runs in each tile's task. It takes arrays `src`, `dst` and `shared` and returns rows matching `schema`.
    Any additional integer column of `cells` is a member attribute, passed to it as `src_<name>` and `dst_<name>`.
    """
    spark = cells.sparkSession
    n_blocks = round(math.sqrt(2 * _tile_count(cells, workload)))
    lists_are_short = n_blocks > max(
        SMALL_BLOCK_COUNT, workload.partners / MIN_LIST_LENGTH
    )
    is_large_and_sparse = (
        workload.n_cells > task_rows(spark) and workload.partners <= SMALL_PARTNER_COUNT
    )
    if (lists_are_short or is_large_and_sparse) and workload.most_pairs <= math.comb(
        task_rows(spark), 2
    ):
        partitioner, packed_lists = _build_strips(cells, workload, both_ways)
        return _count(
            packed_lists,
            partitioner.n,
            workload,
            make_strip_mapper(summariser, partitioner),
            schema,
        )
    n_tiles = n_blocks * (n_blocks + 1) // 2
    return _count(
        _squares(cells, n_blocks, workload),
        n_tiles,
        workload,
        make_tile_mapper(summariser, both_ways),
        schema,
    )


def count_shared_items_between(
    left: DataFrame,
    right: DataFrame,
    workload: Workload,
    summariser: PairSummariser,
    schema: str,
) -> DataFrame:
    """Count shared items for each `src` in `left` and `dst` in `right`, as in `count_shared_items_within`.

    `workload` describes the larger side.
    """
    n_blocks = round(math.sqrt(_tile_count(left, workload)))
    left_lists = _member_lists(left, n_blocks, workload)
    right_lists = _member_lists(right, n_blocks, workload)
    block = col("block").cast("bigint")
    partner = col("partner").cast("bigint")
    left_replicated = _replicate_to_partner_blocks(
        left_lists, right_lists, n_blocks, workload
    )
    right_replicated = _replicate_to_partner_blocks(
        right_lists, left_lists, n_blocks, workload
    )
    tiles = left_replicated.withColumns(
        {"tile": block * n_blocks + partner, "side": lit(LEFT)}
    ).unionByName(
        right_replicated.withColumns(
            {"tile": partner * n_blocks + block, "side": lit(RIGHT)}
        )
    )
    return _count(
        tiles,
        n_blocks**2,
        workload,
        make_tile_mapper(summariser, both_ways=False),
        schema,
    )


def _tile_count(cells: DataFrame, workload: Workload) -> float:
    """Return the tile count needed to use the available cores, keep tasks short and respect the per-task row limit.

    A tile's cell count is bounded both by the size of its two blocks and by twice the number of pairs it counts.
    """
    spark = cells.sparkSession
    max_rows = task_rows(spark)
    tiles_for_parallelism = min(
        spark.sparkContext.defaultParallelism, workload.n_pairs // MIN_PAIRS_PER_TILE
    )
    tiles_for_memory = min(
        (workload.n_cells / max_rows) ** 2, workload.n_pairs / max_rows
    )
    return max(
        1,
        tiles_for_parallelism,
        workload.n_pairs / (STREAMED_ROWS_MULTIPLIER * max_rows),
        tiles_for_memory,
    )


def _squares(cells: DataFrame, n_blocks: int, workload: Workload) -> DataFrame:
    """Build the member lists for square tiles, with one tile per unordered pair of blocks."""
    member_lists = _member_lists(cells, n_blocks, workload)
    block, partner = col("block"), col("partner")
    replicated = _replicate_to_partner_blocks(
        member_lists, member_lists, n_blocks, workload
    ).filter((block != partner) | (size("member") > 1))
    tile = count_unordered_pairs(greatest(block, partner).cast("bigint") + 1) + least(
        block, partner
    )
    side = when(block < partner, LEFT).when(block > partner, RIGHT).otherwise(BOTH)
    return replicated.withColumns({"tile": tile, "side": side})


def _build_strips(
    cells: DataFrame, workload: Workload, both_ways: bool
) -> tuple[StripPartitioner, DataFrame]:
    """Return the strip partitioner and packed member lists, with one tile per strip. Each item must fit in one task."""
    spark = cells.sparkSession
    n_list_entries = workload.n_pairs * (2 if both_ways else 1)
    max_cells = task_rows(spark) / max(workload.partners, 1)
    min_hash = F.min(F.hash("item")).alias("anchor")
    members = materialize(
        cells.groupBy("member").agg(min_hash, count("*").alias("n_cells"))
    )
    hot_members = (
        members.filter(col("n_cells") > max_cells)
        .orderBy(desc("n_cells"), "member")
        .limit(MAX_HOT_KEYS)
    )
    partitioner = StripPartitioner(
        task_count(spark, n_list_entries),
        [row["member"] for row in hot_members.collect()],
        both_ways,
    )

    assignments = _assign_strips(
        members, partitioner.n, MAX_GROUP_SHARE * max_cells
    ).hint("shuffle_hash")
    assigned_cells = salted_join(
        cells, assignments, "member", "inner", partitioner.busy
    ).select(*cells.columns, "home")
    by_item = _pack_and_partition_by_item(
        assigned_cells,
        task_count(
            spark, max(workload.n_cells, n_list_entries / STREAMED_ROWS_MULTIPLIER)
        ),
    )
    packed_schema = ", ".join(
        f"{name} binary"
        for name in ("lengths", "own", *cells.columns)
        if name != "item"
    )
    return partitioner, by_item.mapInArrow(
        lambda batches: pack_lists(unpack_cells(batches), partitioner),
        f"tile bigint, {packed_schema}",
    )


def _pack_and_partition_by_item(cells: DataFrame, n_tasks: int) -> DataFrame:
    """Partition cells by item, shuffling them as compressed columns, which are much smaller than rows."""
    packed_schema = ", ".join(f"{name} binary" for name in cells.columns)
    pack = partial(pack_cells, n_tasks=n_tasks, max_cells=task_rows(cells.sparkSession))
    return cells.mapInArrow(pack, f"task int, {packed_schema}").repartitionById(
        n_tasks, "task"
    )


def _assign_strips(members: DataFrame, n_strips: int, max_cells: float) -> DataFrame:
    """Return `(member, home)` strip assignments, co-locating members with the same `anchor` (MinHash of their items).

    Two members share an anchor with probability equal to their Jaccard similarity. Groups larger than `max_cells`
    are split by salting; there are at most a few such groups per strip.
    """
    split_counts = members.groupBy("anchor").agg(
        ceil(F.sum("n_cells") / max(max_cells, 1)).alias("n_parts")
    )
    members_with_splits = members.join(
        broadcast(split_counts.filter(col("n_parts") > 1)), "anchor", "left"
    ).fillna(1, ["n_parts"])
    return members_with_splits.select(
        "member",
        bucket(n_strips, "anchor", bucket(col("n_parts"), "member")).alias("home"),
    )


def _is_sparse(cells: DataFrame, n_blocks: int, workload: Workload) -> bool:
    """Return whether a typical item is absent from most blocks, or full blocks would exceed the per-task row limit."""
    block_fits_in_task = workload.n_cells <= n_blocks * task_rows(cells.sparkSession)
    return not block_fits_in_task or n_blocks > max(
        SMALL_BLOCK_COUNT, workload.partners
    )


def _member_lists(cells: DataFrame, n_blocks: int, workload: Workload) -> DataFrame:
    """Return one row per item and block, with parallel arrays of member ids and member attributes."""
    member_columns = [name for name in cells.columns if name != "item"]
    n_tasks = task_count(cells.sparkSession, workload.n_cells, MIN_CELLS_PER_TASK)
    # Map-side aggregation does not shrink lists, so repartition first and aggregate once.
    partitioned = cells.withColumn("block", bucket(n_blocks, "member")).repartition(
        n_tasks, "item", "block"
    )
    if member_columns == ["member"]:
        member_lists = partitioned.groupBy("item", "block").agg(
            collect_list("member").alias("member")
        )
    else:
        member_lists = partitioned.groupBy("item", "block").agg(
            collect_list(struct(*member_columns)).alias("entries")
        )
        member_lists = member_lists.select(
            "item",
            "block",
            *(col("entries")[name].alias(name) for name in member_columns),
        )
    return (
        materialize(member_lists)
        if _is_sparse(cells, n_blocks, workload)
        else member_lists
    )


def _replicate_to_partner_blocks(
    member_lists: DataFrame, other_lists: DataFrame, n_blocks: int, workload: Workload
) -> DataFrame:
    """Replicate each list to every `partner` block or, for sparse data, to those where `other_lists` has its item."""
    if not _is_sparse(member_lists, n_blocks, workload):
        return member_lists.withColumn("partner", explode_buckets(n_blocks))
    partner_blocks = other_lists.groupBy("item").agg(
        collect_list("block").alias("partner")
    )
    joined = balanced_join(member_lists, partner_blocks, "item", hot=[])
    if workload.most_pairs > task_rows(member_lists.sparkSession):
        joined = joined.repartition(
            task_count(member_lists.sparkSession, workload.n_cells), "item", "block"
        )
    return joined.withColumn("partner", explode("partner"))


def _count(
    tiles: DataFrame, n_tiles: int, workload: Workload, kernel: Callable, schema: str
) -> DataFrame:
    max_useful_tasks = max(
        tiles.sparkSession.sparkContext.defaultParallelism,
        workload.n_pairs // MIN_PAIRS_PER_TILE,
    )
    n_tasks = min(n_tiles, max_useful_tasks, MAX_TASKS)
    assigned_tiles = tiles.drop("block", "partner").withColumn(
        "task", (col("tile") % n_tasks).cast("int")
    )
    return (
        assigned_tiles.repartitionById(n_tasks, "task")
        .groupBy("task", "tile")
        .applyInArrow(kernel, schema)
    )
