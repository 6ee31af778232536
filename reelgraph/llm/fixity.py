"""Audit the fixity (data integrity) of web archive replicas using Merkle trees.

One tree is built per file and replica. Its leaves hash the stored bytes of the records, and each internal node
hashes, in order, the offsets and digests within one range of file offsets. The ranges are the same for all
replicas, so nodes can be compared by position. The audit compares the roots and descends only into branches that
differ: an intact file costs one row per replica, and a corrupt record one root-to-leaf path.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    lit,
    min_by,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelgraph.llm.batches import Batches
from reelgraph.llm.raw_files import read_files
from reelgraph.llm.warc import scan_archive
from reelgraph.operators.skew import balanced_join
from reelgraph.storage import materialize, materialize_with_count, scratch_folder

# Right shift from child to parent position at each level, giving 32 KB ranges, 2 MB ranges and the whole file.
LEVEL_SHIFTS = (15, 6, 42)
ROOT_LEVEL = len(LEVEL_SHIFTS)
TREE_SCHEMA = (
    "replica string, file string, level int, position bigint, parent bigint, digest binary, readable boolean, "
    "length bigint, record_id string, copy int, url string"
)
FINDING_COLUMNS = [
    "file",
    "replica",
    "finding",
    "offset",
    "length",
    "record_id",
    "url",
    "good_replica",
]


class MerkleNode(NamedTuple):
    """A leaf (level 0, at a byte offset) or an internal node. `copy` counts the file's earlier records with that id."""

    level: int
    position: int
    parent: int
    digest: bytes
    readable: bool
    length: int
    record_id: str | None = None
    copy: int | None = None
    url: str | None = None


def build_merkle_tree(content: bytes) -> list[MerkleNode]:
    """Return the Merkle tree nodes of one file, from the leaves to the root. An empty file has no nodes."""
    layer, id_counts = [], Counter()
    for offset, end, fields, _ in scan_archive(content):
        digest = hashlib.sha256(b"\0" + content[offset:end]).digest()
        record_id, url = map((fields or {}).get, ("warc-record-id", "warc-target-uri"))
        location = 0, offset, offset >> LEVEL_SHIFTS[0]
        layer.append(
            MerkleNode(
                *location,
                digest,
                fields is not None,
                end - offset,
                record_id,
                id_counts[record_id],
                url,
            )
        )
        id_counts[record_id] += 1
    nodes = list(layer)
    for shift in [*LEVEL_SHIFTS[1:], 0]:
        layer = [
            _build_parent_node(list(children), shift)
            for _, children in groupby(layer, lambda node: node.parent)
        ]
        nodes += layer
    return nodes


def read_replicas(spark: SparkSession, replica_paths: Mapping[str, str]) -> DataFrame:
    """Read the archive in each replica's directory as `(replica, file, content)` rows."""
    dfs = (
        read_files(spark, path).select(lit(name).alias("replica"), "*")
        for name, path in replica_paths.items()
    )
    return reduce(lambda acc, df: acc.union(df), dfs)


def build_trees(files: DataFrame) -> DataFrame:
    """Build Merkle trees from `(replica, file, content)` as `TREE_SCHEMA` rows. Each site can build and store its own."""
    node_type = to_arrow_type(StructType.fromDDL(TREE_SCHEMA))

    def build_nodes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replica, file, content in zip(*batch.columns):
                nodes = [
                    (replica.as_py(), file.as_py(), *node)
                    for node in build_merkle_tree(content.as_py() or b"")
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(nodes, node_type))

    valid_files = files.select("replica", "file", "content").dropna(
        subset=["replica", "file"]
    )
    return valid_files.mapInArrow(build_nodes, TREE_SCHEMA)


def write_trees(trees: DataFrame, path: str) -> DataFrame:
    """Write trees to the new directory `path`, partitioned by level so that each traversal step scans one partition."""
    trees.write.partitionBy("level").parquet(path)
    return trees.sparkSession.read.schema(TREE_SCHEMA).parquet(path)


def find_suspect_leaves(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return the leaves under the lowest-level ranges that differ between replicas or are unreadable."""
    trees = trees.where(col("replica").isin(*replicas))
    replicas_match = (size(collect_set("digest")) == 1) & (
        size(collect_set("replica")) == len(replicas)
    )
    nodes = trees.where(col("level") == ROOT_LEVEL)
    for level in reversed(range(ROOT_LEVEL)):
        by_branch = nodes.groupBy(
            struct("file", col("position").alias("parent")).alias("branch")
        )
        suspect_branches = by_branch.agg(
            (replicas_match & bool_and("readable")).alias("sound")
        ).where(~col("sound"))
        suspect_branches, n_suspect_branches = materialize_with_count(
            suspect_branches.select("branch")
        )
        if not n_suspect_branches:
            return trees.limit(0)
        children = trees.where(col("level") == level).withColumn(
            "branch", struct("file", "parent")
        )
        nodes = balanced_join(
            children, suspect_branches, "branch", "left_semi", hot=[]
        ).drop("branch")
    return nodes


def audit_replicas(files: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Report corruption in the given `replicas` of `(replica, file, content)`. The result is empty if all are intact.

    Each row has the `file`, `replica`, `finding`, `offset`, `length`, `record_id`, `url` and a `good_replica` to
    repair from. The correct version of a record is chosen by majority vote among its readable copies. Findings:

    - `unreadable`: this byte range of the replica cannot be parsed as a record;
    - `missing`: the replica has no readable copy of a record that is at this offset in the good replica;
    - `altered`: the replica's copy is valid, but differs from the correct version;
    - `disputed`: the readable copies differ and no version has a majority;
    - `extra`: the replica has a record that most replicas lack although they are readable at that offset;
    - `shifted`: the first record that has the correct content but a different offset than in most replicas.

    A null, empty or absent file is treated as missing all records. Rows with a null replica or file name are
    skipped, duplicate rows count once, and extra columns are ignored.
    """
    with scratch_folder(files.sparkSession) as scratch:
        trees = write_trees(build_trees(files), f"{scratch}/trees")
        leaves = materialize(
            find_suspect_leaves(trees, replicas)
            .distinct()
            .withColumnRenamed("position", "offset")
        )
    unreadable_columns = {
        "finding": lit("unreadable"),
        "good_replica": lit(None).cast("string"),
    }
    unreadable = leaves.where(~col("readable")).withColumns(unreadable_columns)
    return unreadable.select(FINDING_COLUMNS).union(
        _classify_suspect_records(leaves, replicas)
    )


def _build_parent_node(children: list[MerkleNode], shift: int) -> MerkleNode:
    payload = b"".join(
        child.position.to_bytes(8, "big") + child.digest for child in children
    )
    level = children[0].level + 1
    position = children[0].parent
    readable = all(child.readable for child in children)
    length = sum(child.length for child in children)
    return MerkleNode(
        level,
        position,
        position >> shift,
        hashlib.sha256(b"\1" + payload).digest(),
        readable,
        length,
    )


def _classify_suspect_records(leaves: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Classify suspect records by majority vote. Each record has one row per replica, and rows per file are bounded."""
    record_key = ["file", "record_id", "copy"]
    readable_records = leaves.where("readable").select(
        *record_key, "replica", "digest", "offset", "length", "url"
    )
    votes = count("*").over(Window.partitionBy(*record_key, "digest")).alias("votes")
    offset_votes = (
        count("*")
        .over(Window.partitionBy(*record_key, "digest", "offset"))
        .alias("place_votes")
    )
    version = struct(
        votes, offset_votes, "replica", "digest", "offset", "length", "url"
    ).alias("version")
    best_versions = (
        readable_records.repartition(*record_key)
        .select(*record_key, version)
        .groupBy(record_key)
    )
    best_versions = best_versions.agg(
        F.max("version").alias("best"), count("*").alias("n_holders")
    )

    # A replica that is unreadable or has no data at a record's offset does not count as a vote that the record is extra.
    gaps = collect_list(when(~col("readable"), struct("offset", "length"))).alias(
        "gaps"
    )
    replica_gaps = leaves.groupBy("file", "replica").agg(gaps)
    rows = best_versions.withColumn("replica", explode(lit(list(replicas)))).join(
        readable_records, [*record_key, "replica"], "left"
    )
    rows = rows.join(replica_gaps, ["file", "replica"], "left")
    in_gap = exists(
        "gaps",
        lambda gap: col("best.offset").between(
            gap["offset"], gap["offset"] + gap["length"]
        ),
    )
    confirms_absence = col("digest").isNull() & ~coalesce(in_gap, lit(True))
    rows = rows.withColumn(
        "denied",
        2 * count_if(confirms_absence).over(Window.partitionBy(record_key))
        > len(replicas),
    )

    is_missing = col("digest").isNull()
    has_majority = 2 * col("best.votes") > col("n_holders")
    finding = (
        when(col("denied"), when(~is_missing, "extra"))
        .when(is_missing, "missing")
        .when(~has_majority, "disputed")
        .when(col("digest") != col("best.digest"), "altered")
        .when(col("offset") != col("best.offset"), "shifted")
    )
    rows = rows.withColumns(
        {
            "finding": finding,
            "good_replica": when(has_majority & ~col("denied"), col("best.replica")),
        }
        | {name: coalesce(name, f"best.{name}") for name in ("offset", "length", "url")}
    ).where(col("finding").isNotNull())
    dedup_key = when(col("finding") != "shifted", struct(*record_key))
    deduplicated = rows.groupBy("file", "replica", dedup_key).agg(
        min_by(struct(*FINDING_COLUMNS), "offset").alias("row")
    )
    return deduplicated.select("row.*")
