"""Utilities for transferring size-bounded Arrow batches between Spark and NumPy."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from reelgraph.session import task_count

# Bytes of text per Arrow batch sent to a task, and per slab (the sub-batch converted to arrays at once).
BATCH_BYTES = 2 << 20
SLAB_BYTES = 1 << 20
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
PACKED_SCHEMA = "bucket int, records binary"
BUCKETS_PER_TASK = 16
SUM_TASKS_PER_CORE = 4
CELLS_PER_CHUNK = 8192

Batches = Iterable[pa.RecordBatch]


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at `BATCH_BYTES`, unless the session already sets a limit.

    By default a text batch is tens of megabytes, which the executor and its Python worker each buffer several times.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)


def flatten_to_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array over `data`, with values delimited by `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def iter_runs(*columns: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal rows."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(is_run_start(*columns)).tolist(), len(columns[0])]
        )
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size exceeds `limit` by at most the size of the last row."""
    return iter_runs(lengths_to_offsets(sizes)[:-1] // limit)


def split_batches_by_bytes(
    batches: Batches, column: str = "text", limit: int = SLAB_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `limit` bytes of `column`. Individual values are never split."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch[rows]


def with_text_results(
    docs: DataFrame, compute: Callable[[pa.Array], Mapping], schema: str
) -> DataFrame:
    """Add the columns of `schema` by applying `compute` to each slab of texts, replacing columns of the same name."""
    limit_batch_bytes(docs.sparkSession)
    result_type = StructType.fromDDL(schema)

    @arrow_udf(result_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(compute(slab["text"]))
            for slab in split_batches_by_bytes(pa.table({"text": texts}).to_batches())
        ]
        return pa.concat_batches(results).to_struct_array()

    result = process_texts(col("text").cast("string"))
    return docs.withColumns({name: result[name] for name in result_type.names})


def map_sorted_groups(
    df: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `compute` to batches that are sorted by the integer `key` and contain only complete groups.

    For groups that are bounded and mostly tiny, this avoids the per-group call overhead of `applyInArrow`.
    """

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield compute(pa.concat_batches([*buffered, batch[:last_group_start]]))
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield compute(pa.concat_batches(buffered))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def choose_bucket_count(spark: SparkSession, n_records: float) -> int:
    """Choose enough buckets for `pack_records` that each is a small share of a task's input and no task is empty."""
    return BUCKETS_PER_TASK * task_count(spark, n_records, least_rows=50_000)


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one `PACKED_SCHEMA` row per bucket, to avoid shuffling small records individually."""
    order = np.argsort(buckets)
    buckets = buckets[order].astype(np.int32)
    starts = np.flatnonzero(is_run_start(buckets))
    offsets = np.append(starts, len(records)) * records.itemsize
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "records": binary_array(records.take(order).tobytes(), offsets),
        }
    )


def unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize rows produced by `pack_records` into an array of `dtype`."""
    return np.frombuffer(flatten_to_bytes(packed["records"].combine_chunks())[0], dtype)


def build_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Build a structured array with the given columns as its fields."""
    return np.asarray(np.rec.fromarrays(columns, dtype))


def sum_over_tasks(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: int | tuple,
    dtype: type = np.float64,
) -> np.ndarray:
    """Accumulate each task's batches into an array of the given `shape`, and return the sum across tasks.

    The partial sums are merged on the cluster, chunk by chunk, so the driver collects only one array.
    """

    def sum_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            accumulate(total, batch)
        if total.any():
            offsets = (
                np.append(np.arange(0, total.size, CELLS_PER_CHUNK), total.size)
                * total.itemsize
            )
            chunks = binary_array(total.tobytes(), offsets)
            yield pa.record_batch(
                {"bucket": np.arange(len(chunks), dtype=np.int32), "records": chunks}
            )

    def sum_chunks(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(chunk.as_buffer(), dtype)
            for batch in batches
            for chunk in batch["records"]
        )
        yield pa.record_batch(
            {"bucket": pa.array(key, pa.int32()), "records": [total.tobytes()]}
        )

    n_tasks = SUM_TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    partial_sums = df.coalesce(n_tasks).mapInArrow(sum_batches, PACKED_SCHEMA)
    chunks = sorted(
        partial_sums.groupBy("bucket").applyInArrow(sum_chunks, PACKED_SCHEMA).collect()
    )
    if not chunks:
        return np.zeros(shape, dtype)
    return np.frombuffer(b"".join(chunk.records for chunk in chunks), dtype).reshape(
        shape
    )
