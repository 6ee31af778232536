"""Exact Jaccard similarity self-join on shingle sets, using set relationships to prune comparisons.

1. A count sketch of all shingles sorts each set by ascending frequency. The order only affects performance.
2. Identical sets form an equivalence class and are compared once. Likely near-duplicates form a family with a
   single entry per posting list, so heavily duplicated documents do not inflate the lists.
3. The inverted index of prefixes is probed with block skipping to generate candidate family pairs.
4. Adjacent families are merged into clusters. In a large cluster, the sets close to the pivot (the majority
   tokens) form a core: their distances to it guarantee that every pair links, so those links are counted
   without pairwise comparison.
5. Clusters are split into bounded-size partitions. Each partition pair that may contain more links is compared
   in a tile, where all overlaps are derived from those of one similar set. A tile returns link counts per set
   and a spanning forest, never the full list of pairs.

Shingles are identified by 56-bit hashes.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from reelgraph.functions.hashing import bucket
from reelgraph.kernels.pieces import Piece
from reelgraph.llm import set_relations as relations
from reelgraph.llm.batches import (
    PACKED_SCHEMA,
    Batches,
    flatten_to_bytes,
    map_sorted_groups,
    choose_bucket_count,
    pack_records,
    iter_runs,
    split_batches_by_bytes,
    sum_over_tasks,
    unpack_records,
)
from reelgraph.llm.tables import select_ids_and_texts, total_text_bytes
from reelgraph.llm.words import shingles, split_words
from reelgraph.operators.components import find_components
from reelgraph.operators.graph import symmetrize_edges
from reelgraph.operators.skew import balanced_join
from reelgraph.storage import (
    materialize,
    materialize_with_count,
    materialize_with,
    scratch_folder,
)

TEXT_BYTES_PER_SKETCH_CELL = 256
SKETCH_BITS = range(16, 25)
SETS_PER_PARTITION = 512
TOKENS_PER_PARTITION = 1 << 19
# A set's key (the `name` column) is its document id in an order-preserving byte encoding, followed by its digest.
SIGN_BIT = 1 << 63
ID_BYTES = 8
LINKS_SCHEMA = "src binary, dst binary, n_links bigint"


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    partition_size: int = SETS_PER_PARTITION,
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, n_links)` for every row with a non-null id.

    Text is split on ASCII whitespace, and A to Z are lowercased. Each document becomes the set of its distinct
    `width`-word shingles, or a single shingle if it has fewer words. Two rows are linked when their Jaccard
    similarity is at least `threshold`, and `component_id` is the smallest id in the connected component. Text
    that is null or has no words yields an empty set and no links. Each row is evaluated on its own text, so
    duplicate rows link to each other. Extra columns are ignored, and empty input returns no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive and the threshold above 0 and at most 1."
        )
    spark = docs.sparkSession
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    docs = select_ids_and_texts(docs).filter(col("doc_id").isNotNull())
    frequency_bins = spark.sparkContext.broadcast(_estimate_frequency_bins(docs, width))
    build_sets = partial(
        _build_shingle_sets,
        width=width,
        grades=frequency_bins,
        threshold=exact_threshold,
    )

    with scratch_folder(spark) as scratch:
        sets, metrics = materialize_with(
            build_sets(docs, prefixes=True), scratch, n_bytes=F.sum(length("tokens"))
        )
        classes = sets.groupBy(
            _extract_digest().alias("digest"), "family", "n_shingles"
        )
        classes = materialize(
            classes.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies")),
            scratch,
        )
        classes = classes.filter(col("n_shingles") > 0)
        candidates = materialize(
            _find_candidate_family_pairs(
                sets, (metrics["n_bytes"] or 0) // 8, exact_threshold
            ),
            scratch,
        )
        members, routes = _cluster_candidates(
            classes, candidates, partition_size, scratch
        )
        full_sets = build_sets(
            balanced_join(docs, members.select("doc_id"), "doc_id", "left_semi"),
            prefixes=False,
        )
        links = materialize(
            _compute_links(
                _flag_core_sets(full_sets, members, exact_threshold, scratch),
                routes,
                exact_threshold,
                partition_size,
            ),
            scratch,
        )
        return materialize(_assign_components(sets, classes, links, scratch))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the smallest id in each `jaccard_join` component, preserving all columns.

    Rows with the same id and text are deduplicated. Null ids and texts without words never match as near-duplicates.
    """
    components = jaccard_join(docs, width, threshold)
    is_representative = bool_or(col("doc_id") == col("component_id"))
    id_stats = components.groupBy("doc_id").agg(
        is_representative.alias("leads"), count("*").alias("n_rows")
    )
    duplicate_ids = materialize(id_stats.filter(~col("leads") | (col("n_rows") > 1)))
    deduplicated = balanced_join(
        docs, duplicate_ids.select("doc_id"), "doc_id", "left_anti"
    )
    repeated_ids, n_repeated = materialize_with_count(
        duplicate_ids.filter("leads").select("doc_id")
    )
    if n_repeated:
        deduplicated = deduplicated.union(
            balanced_join(docs, repeated_ids, "doc_id", "left_semi").dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return deduplicated.to(docs.schema)


def _estimate_frequency_bins(docs: DataFrame, width: int) -> np.ndarray:
    target_bits = (
        total_text_bytes(docs) // TEXT_BYTES_PER_SKETCH_CELL
    ).bit_length() - 1
    n_cells = 1 << min(max(target_bits, SKETCH_BITS[0]), SKETCH_BITS[-1])

    def update_sketch(sketch: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in split_batches_by_bytes([batch]):
            hashes, _ = shingles(split_words(chunk["text"]), width)
            np.add.at(sketch, relations.sketch_cells(hashes, n_cells), np.float32(1))

    return relations.quantize_counts(
        sum_over_tasks(docs.select("text"), update_sketch, n_cells, np.float32)
    )


def _build_shingle_sets(
    docs: DataFrame, width: int, grades: Broadcast, threshold: Fraction, prefixes: bool
) -> DataFrame:
    """Build each row's shingle set, key and family. If `prefixes` is true, `tokens` holds only the set's prefix."""

    def shingle_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_bytes(batches):
            sets = relations.build_sorted_token_sets(chunk["text"], width, grades.value)
            sizes = np.array([len(tokens) for tokens in sets])
            prefix_lengths = relations.prefix_length(sizes, threshold).tolist()
            columns = {
                "doc_id": chunk["doc_id"],
                "name": list(map(_encode_set_key, chunk["doc_id"].to_pylist(), sets)),
                "n_shingles": sizes,
                "family": list(map(relations.family_of, sets, prefix_lengths)),
                "tokens": [
                    tokens[:n].tobytes()
                    for tokens, n in zip(sets, prefix_lengths if prefixes else sizes)
                ],
            }
            yield pa.record_batch(columns)

    return docs.mapInArrow(
        shingle_batches,
        "doc_id bigint, name binary, n_shingles bigint, family bigint, tokens binary",
    )


def _encode_set_key(doc_id: int, tokens: np.ndarray) -> bytes:
    return (doc_id + SIGN_BIT).to_bytes(ID_BYTES, "big") + hashlib.sha256(
        tokens
    ).digest()[:16]


def _extract_digest(key_col: str = "name") -> Column:
    return substring(key_col, ID_BYTES + 1, 16)


def _extract_doc_id(key_col: str) -> Column:
    return (
        conv(F.hex(substring(key_col, 1, ID_BYTES)), 16, -10)
        .cast("bigint")
        .bitwiseXOR(-SIGN_BIT)
    )


def _find_candidate_family_pairs(
    sets: DataFrame, n_entries: int, threshold: Fraction
) -> DataFrame:
    """Return the `(src, dst)` pairs of distinct families that may be linked."""
    n_buckets = choose_bucket_count(sets.sparkSession, n_entries)

    def build_index(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_bytes(batches, "tokens"):
            tokens = np.frombuffer(flatten_to_bytes(chunk["tokens"])[0], np.uint64)
            families = chunk["family"].to_numpy()
            sizes = chunk["n_shingles"].to_numpy()
            entries = relations.build_index_entries(tokens, families, sizes, threshold)
            yield pack_records(entries, entries["token"] % n_buckets)

    def probe_bucket(rows: pa.Table) -> pa.Table:
        pair_counts = [
            pa.table(
                dict.fromkeys(
                    ["src", "dst", "needed", "count_all"], np.zeros(0, np.int64)
                )
            )
        ]
        for larger, smaller in relations.probe_inverted_lists(
            unpack_records(rows, relations.INDEX_ENTRY_DTYPE)
        ):
            src, dst = np.sort([larger["family"], smaller["family"]], axis=0)
            min_overlap = relations.min_common_tokens(
                smaller["size"].astype(np.int64), threshold
            )
            pairs = pa.table({"src": src, "dst": dst, "needed": min_overlap})
            pair_counts.append(
                pairs.group_by(pairs.column_names, use_threads=False).aggregate(
                    [([], "count_all")]
                )
            )
        return pa.concat_tables(pair_counts)

    index_buckets = (
        sets.select("family", "n_shingles", "tokens")
        .mapInArrow(build_index, PACKED_SCHEMA)
        .groupBy("bucket")
    )
    matches = index_buckets.applyInArrow(
        probe_bucket, "src bigint, dst bigint, needed bigint, count_all bigint"
    )
    has_min_overlap = F.sum("count_all") >= F.min("needed")
    return (
        matches.groupBy("src", "dst")
        .agg(has_min_overlap.alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def _cluster_candidates(
    classes: DataFrame, candidates: DataFrame, partition_size: int, scratch: str
) -> tuple[DataFrame, DataFrame]:
    """Return the classes to compare, tagged with their `cluster`, and the `(cluster, other)` pairs for routing them."""
    min_family = least("family", F.min("dst")).alias("cluster")
    clusters = materialize(
        symmetrize_edges(candidates)
        .groupBy(col("src").alias("family"))
        .agg(min_family),
        scratch,
    )

    def with_cluster(df: DataFrame, family_col: str, cluster_col: str) -> DataFrame:
        joined = balanced_join(
            df, clusters.toDF(family_col, cluster_col), family_col, "left"
        )
        return joined.withColumn(cluster_col, coalesce(cluster_col, family_col)).drop(
            family_col
        )

    classes = with_cluster(classes, "family", "cluster")
    candidate_routes = with_cluster(
        with_cluster(symmetrize_edges(candidates), "src", "cluster"), "dst", "other"
    )
    sizes = classes.groupBy("cluster").agg(
        count("*").alias("n_sets"), _partition_count(partition_size)
    )
    self_routes = sizes.filter(col("n_sets") > 1).select(
        "cluster", col("cluster").alias("other")
    )
    routes = materialize(self_routes.unionByName(candidate_routes).distinct(), scratch)
    routed_clusters = materialize(
        sizes.join(routes, "cluster", "left_semi").drop("n_sets"), scratch
    )
    return (
        materialize(balanced_join(classes, routed_clusters, "cluster"), scratch),
        routes,
    )


def _partition_count(partition_size: int) -> Column:
    return (
        ceil(
            greatest(
                count("*") / partition_size, F.sum("n_shingles") / TOKENS_PER_PARTITION
            )
        )
        .cast("int")
        .alias("n_parts")
    )


def _flag_core_sets(
    full_sets: DataFrame, members: DataFrame, threshold: Fraction, scratch: str
) -> DataFrame:
    """Return one set per member with an `in_core` flag. Large clusters derive a pivot from their first partition."""
    sets = full_sets.select(
        _extract_digest().alias("digest"), "name", "tokens"
    ).dropDuplicates(["name"])
    sets = balanced_join(sets, members, "digest", hot=[]).filter(
        _extract_doc_id("name") == col("doc_id")
    )
    is_large = col("n_parts") > 1
    sets, metrics = materialize_with(sets, scratch, any_large=bool_or(is_large))
    small_clusters = sets.filter(~is_large).withColumn("in_core", lit(False))
    if not metrics["any_large"]:
        return small_clusters

    def compute_pivot(partition: pa.Table) -> pa.Table:
        pivot = relations.majority_tokens(
            _unpack_token_arrays(partition["tokens"].combine_chunks())
        )
        return pa.table(
            {"cluster": partition["cluster"][:1], "pivot": [pivot.tobytes()]}
        )

    @arrow_udf("boolean")
    def in_core(tokens: pa.Array, pivots: pa.Array) -> pa.Array:
        pairs = zip(_unpack_token_arrays(tokens), _unpack_token_arrays(pivots))
        return pa.array([relations.is_in_core(*pair, threshold) for pair in pairs])

    first_partitions = sets.filter(
        is_large & (bucket(col("n_parts"), "digest") == 0)
    ).groupBy("cluster")
    pivots = materialize(
        first_partitions.applyInArrow(compute_pivot, "cluster bigint, pivot binary"),
        scratch,
    )
    large_clusters = balanced_join(sets.filter(is_large), pivots, "cluster", "left")
    large_clusters = large_clusters.withColumn(
        "in_core", in_core("tokens", "pivot")
    ).drop("pivot")
    return small_clusters.unionByName(materialize(large_clusters, scratch))


def _compute_links(
    sets: DataFrame, routes: DataFrame, threshold: Fraction, partition_size: int
) -> DataFrame:
    """Return `(src, dst, n_links)` rows, where set `dst` is connected to `src` and has `n_links` in one core or tile."""
    aggregations = (
        _partition_count(partition_size),
        F.sum("copies").alias("n_rows"),
        F.min("name").alias("first"),
    )
    tiers = materialize(
        sets.groupBy(struct("cluster", "in_core").alias("tier")).agg(*aggregations)
    )
    sets = balanced_join(
        sets.withColumn("tier", struct("cluster", "in_core")).drop("n_parts"),
        tiers,
        "tier",
    )
    tiles = _replicate_to_tiles(sets, routes, tiers)
    tile_links = map_sorted_groups(
        tiles, "tile", partial(_compare_tiles, threshold=threshold), LINKS_SCHEMA
    )
    return tile_links.union(
        sets.filter("in_core").select("first", "name", col("n_rows") - col("copies"))
    )


def _replicate_to_tiles(
    sets: DataFrame, routes: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Replicate each set once per partition it is compared with, tagged with the tile id and its join side(s)."""
    targets = tiers.select("tier.cluster", "tier", "n_parts").toDF(
        "other", "other_tier", "n_other_parts"
    )
    replicas = balanced_join(
        sets, materialize(routes.join(targets, "other")), "cluster"
    )
    replicas = replicas.filter(~col("in_core") | (col("other_tier") != col("tier")))
    replicas = replicas.withColumn(
        "number", explode(sequence(lit(0), col("n_other_parts") - 1))
    )
    partition_ids = xxhash64("tier", bucket(col("n_parts"), "digest")), xxhash64(
        "other_tier", "number"
    )
    tile = xxhash64(least(*partition_ids), greatest(*partition_ids)).alias("tile")
    sides = (partition_ids[0] <= partition_ids[1]).alias("on_left"), (
        partition_ids[0] >= partition_ids[1]
    ).alias("on_right")
    return replicas.select(tile, *sides, "name", "copies", "tokens")


def _unpack_token_arrays(packed: pa.Array) -> list[np.ndarray]:
    raw, offsets = flatten_to_bytes(packed)
    return np.split(np.frombuffer(raw, np.uint64), offsets[1:-1] // 8)


def _compare_tiles(batch: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    """Compare the sets in each tile. Return each linked set's component root, key and link count within the tile."""
    sets = _unpack_token_arrays(batch["tokens"])
    sizes = np.array([len(tokens) for tokens in sets])
    on_left, on_right, copies = (
        np.asarray(batch[name]) for name in ("on_left", "on_right", "copies")
    )
    root = np.arange(len(batch))
    n_links = np.zeros(len(batch), np.int64)
    for tile in iter_runs(batch["tile"].to_numpy()):
        left, right = (
            tile.start + np.flatnonzero(side[tile]) for side in (on_left, on_right)
        )
        if not (len(left) and len(right)):
            continue
        left_sets = [sets[row] for row in left]
        overlap = relations.compute_overlaps_via_pivot(
            left_sets, left_sets if left[0] == right[0] else [sets[r] for r in right]
        )
        union = sizes[left, None] + sizes[right] - overlap
        is_linked = (overlap * threshold.denominator >= union * threshold.numerator) & (
            left[:, None] != right
        )
        n_links[left], n_links[right] = (
            is_linked @ copies[right],
            copies[left] @ is_linked,
        )
        src, dst = np.nonzero(is_linked)
        root[tile] = (
            tile.start
            + Piece(
                batch["name"][tile], left[src] - tile.start, right[dst] - tile.start
            ).root
        )
    links = pa.record_batch(
        {"src": batch["name"].take(root), "dst": batch["name"], "n_links": n_links}
    )
    return links.filter(n_links > 0)


def _assign_components(
    sets: DataFrame, classes: DataFrame, links: DataFrame, scratch: str
) -> DataFrame:
    """Assign each row its class's component id and link count, including links to exact duplicates."""
    members = find_components(links.select("src", "dst")).members
    partials = [
        classes.filter(col("copies") > 1).select(
            "digest", "doc_id", (col("copies") - 1).alias("n_links")
        ),
        links.select(_extract_digest("dst"), _extract_doc_id("dst"), "n_links"),
        members.select(_extract_digest("id"), _extract_doc_id("component"), lit(0)),
    ]
    aggregations = F.min("doc_id").alias("component_id"), F.sum("n_links").alias(
        "n_links"
    )
    class_stats = materialize(
        partials[0]
        .union(partials[1])
        .union(partials[2])
        .groupBy("digest")
        .agg(*aggregations),
        scratch,
    )
    joined = balanced_join(
        sets.select("doc_id", "n_shingles", _extract_digest().alias("digest")),
        class_stats,
        "digest",
        "left",
    )
    defaults = {
        "component_id": coalesce("component_id", "doc_id"),
        "n_links": coalesce("n_links", lit(0)),
    }
    return joined.withColumns(defaults).drop("digest")
