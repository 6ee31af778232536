"""Vectorised helpers for expanding and batching array index ranges."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

VALUES_PER_BATCH = 1_000_000
# Number of length buckets per power of two. Ranges are padded so that similar lengths can share a batch.
LENGTHS_PER_DOUBLING = 6


def range_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the given ranges into parallel arrays of range indices and element indices."""
    return np.repeat(np.arange(len(starts)), lengths), range_indices(starts, lengths)


def batch_by_length(counts: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, int]]:
    """Yield `(ids, max_count)` batches of ids with similar non-zero row counts, where each row has `width` values."""
    ids = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 0) :]
    length_bucket = np.ceil(LENGTHS_PER_DOUBLING * np.log2(counts[ids]))
    for start, end in pairwise(
        np.flatnonzero(np.diff(length_bucket, prepend=-1, append=-1))
    ):
        n_batches = -(
            -(end - start) * int(counts[ids[end - 1]]) * width // VALUES_PER_BATCH
        )
        for batch in np.array_split(ids[start:end], min(n_batches, end - start)):
            yield batch, int(counts[batch[-1]])


def iter_row_batches(n_rows: int, width: int) -> Iterator[np.ndarray]:
    """Yield batches of row indices for `n_rows` rows of `width` values each."""
    batch_size = max(1, VALUES_PER_BATCH // width)
    return (
        np.arange(start, min(start + batch_size, n_rows))
        for start in range(0, n_rows, batch_size)
    )
