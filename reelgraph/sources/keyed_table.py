"""A Parquet table with crash-safe upserts."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from reelgraph.functions.hashing import bucket
from reelgraph.operators.tables import create_literal_df
from reelgraph.storage import (
    list_committed_tables,
    glob_paths,
    read_text_file,
    delete_owned_dir,
    write_text_file,
)

BUCKETS_KEY = "spark.reelgraph.tableBuckets"


class BucketPart(NamedTuple):
    """The data written to one bucket by one version: either a delta of changed rows or a full snapshot."""

    version: int
    is_snapshot: bool
    bucket: int


class KeyedTable:
    """A merge-on-read table, bucketed by its first key column, that returns the latest row for each key.

    Each bucket holds a snapshot and later deltas. An upsert writes only the changed rows to a version directory
    that becomes visible once committed. Rewriting a version overwrites it, so batch retries are idempotent. A
    bucket with `max_changes` deltas is compacted into a new snapshot, and lookups scan only their keys' buckets.

    A new table takes its bucket count from `spark.reelgraph.tableBuckets`, which defaults to one per core.
    Superseded parts are deleted only if this instance wrote them; those from earlier runs are skipped on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.max_changes = max_changes
        self._written: set[int] = set()
        if not (n_buckets := read_text_file(spark, f"{path}/_BUCKETS")):
            n_buckets = spark.conf.get(
                BUCKETS_KEY, str(spark.sparkContext.defaultParallelism)
            )
            write_text_file(spark, f"{path}/_BUCKETS", n_buckets)
        self.n_buckets = int(n_buckets)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if nothing has been committed."""
        return max(self._versions(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the state prior to `before`, which must be the latest or next version."""
        return self._rows(_active_parts(self._parts(before)))

    def near(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but scan only the buckets for `keys_df`, whose single column holds values of the first key."""
        buckets = {
            bucket_id
            for (bucket_id,) in keys_df.toDF(self.keys[0])
            .select(self._bucket())
            .distinct()
            .collect()
        }
        return self._rows(
            [
                part
                for part in _active_parts(self._parts(before))
                if part.bucket in buckets
            ]
        )

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert `df` as the given version. Keys in `df` must be unique."""
        prior_parts = self._parts(before=version)
        active_parts = _active_parts(prior_parts)
        delta_counts = Counter(
            part.bucket for part in active_parts if not part.is_snapshot
        )
        buckets_to_compact = [
            bucket_id
            for bucket_id, count in delta_counts.items()
            if count >= self.max_changes
        ]
        df = df.select(*(col(field.name).cast(field.dataType) for field in self.schema))
        if buckets_to_compact:
            df = self._overlay(
                self._rows(
                    [part for part in active_parts if part.bucket in buckets_to_compact]
                ),
                df,
            )
        is_snapshot = self._bucket().isin(buckets_to_compact) | lit(not active_parts)
        bucketed = df.withColumns(
            {"snapshot": is_snapshot.cast("int"), "bucket": self._bucket()}
        )
        writer = (
            bucketed.hint("rebalance", "bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.partitionBy("snapshot", "bucket").parquet(self._folder(version))
        self._written.add(version)
        self._remove(
            set(prior_parts) - set(active_parts),
            {part.version for part in active_parts},
        )

    def _remove(
        self, superseded_parts: set[BucketPart], active_versions: set[int]
    ) -> None:
        owned = (part for part in superseded_parts if part.version in self._written)
        for path in {
            (
                self._folder(*part)
                if part.version in active_versions
                else self._folder(part[0])
            )
            for part in owned
        }:
            delete_owned_dir(self.spark, path)

    def _bucket(self) -> Column:
        return bucket(
            self.n_buckets, col(self.keys[0]).cast(self.schema[self.keys[0]].dataType)
        )

    def _rows(self, parts: Sequence[BucketPart]) -> DataFrame:
        snapshots, deltas = (
            [part for part in parts if part.is_snapshot == flag]
            for flag in (True, False)
        )
        base_df = (
            self._scan(snapshots)
            if snapshots
            else create_literal_df(self.spark, [], self.schema.toDDL())
        )
        base_df = base_df.select(self.schema.names)
        latest = max_by(struct(*self.schema.names), "version").alias("row")
        if not deltas:
            return base_df
        return self._overlay(
            base_df, self._scan(deltas).groupBy(self.keys).agg(latest).select("row.*")
        )

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        updated_keys = updates_df.select(struct(*self.keys).alias("_replaced"))
        return base_df.join(
            updated_keys, struct(*self.keys) == col("_replaced"), "left_anti"
        ).unionByName(updates_df)

    def _versions(self) -> set[int]:
        return {
            int(name.removeprefix("version="))
            for name in list_committed_tables(self.spark, f"{self.path}/versions")
        }

    def _parts(self, before: int | None) -> list[BucketPart]:
        versions = {
            version
            for version in self._versions()
            if before is None or version < before
        }
        paths = glob_paths(self.spark, self._folder("*", "*", "*"))
        parts = (
            BucketPart(*map(int, re.findall(r"=(\d+)", path)[-3:])) for path in paths
        )
        return [part for part in parts if part.version in versions]

    def _folder(self, *partition_values: int | str) -> str:
        segments = (
            f"{name}={value}"
            for name, value in zip(("version", "snapshot", "bucket"), partition_values)
        )
        return "/".join([self.path, "versions", *segments])

    def _scan(self, parts: Iterable[BucketPart]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self._folder())
        return reader.parquet(*(self._folder(*part) for part in parts))


def _active_parts(parts: Sequence[BucketPart]) -> list[BucketPart]:
    latest_snapshot_versions = {
        part.bucket: part.version for part in sorted(parts) if part.is_snapshot
    }
    return [
        part
        for part in parts
        if part.version >= latest_snapshot_versions.get(part.bucket, 0)
    ]
