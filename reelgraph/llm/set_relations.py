"""Task-local steps of the Jaccard join: sorting token sets, probing inverted lists and computing a tile's overlaps.

Index-level and answer-level skipping follow Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set
similarity join", 2017. The extended prefixes follow Wang, Li and Feng, "Can we beat the prefix filtering?", 2012.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelgraph.kernels.arrays import expand_ranges
from reelgraph.llm.batches import (
    lengths_to_offsets,
    is_run_start,
    slice_by_size,
    build_records,
)
from reelgraph.llm.words import mix64, shingles, split_words

# A token is a shingle hash with its grade (quantized frequency) in the top byte, so rare tokens sort first.
HASH_BITS = 56
HASH_MASK = np.uint64((1 << HASH_BITS) - 1)
# Counts within this many standard deviations of the sketch's median may be noise; they share the lowest bins.
NOISE_STD_DEVS = 4
NOISE_BINS = 64
PAIRS_PER_BATCH = 1 << 20
CELLS_PER_BATCH = 1 << 21

# An inverted index entry. `reach` is the maximum candidate set size allowed by the token's position in the set.
INDEX_ENTRY_DTYPE = np.dtype(
    [("token", "<u8"), ("family", "<i8"), ("size", "<i4"), ("reach", "<i4")]
)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize each sketch count to one byte, using linear bins within the noise range and log2 bins above it."""
    p16, median = np.quantile(counts, [0.16, 0.5])
    excess = (counts.astype(np.float32) - np.float32(median)) / np.float32(
        NOISE_STD_DEVS * max(median - p16, 1)
    )
    linear_bins = np.maximum(excess + 1, 0) * (NOISE_BINS // 2)
    return np.where(
        excess < 1, linear_bins, NOISE_BINS + np.log2(np.maximum(excess, 1))
    ).astype(np.uint8)


def sketch_cells(hashes: np.ndarray, n_cells: int) -> np.ndarray:
    """Map each shingle hash to its sketch cell. `n_cells` must be a power of two."""
    return hashes.view(np.int64) & (n_cells - 1)


def build_sorted_token_sets(
    texts: pa.Array, width: int, grades: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct tokens of each text in ascending order."""
    hashes, bounds = shingles(split_words(texts), width)
    tokens = (
        grades[sketch_cells(hashes, len(grades))].astype(np.uint64) << HASH_BITS
        | hashes & HASH_MASK
    )
    for start, end in pairwise(bounds.tolist()):
        tokens[start:end].sort()
    is_first = np.append(is_run_start(tokens), True)
    is_first[bounds] = True
    return np.split(tokens[is_first[:-1]], lengths_to_offsets(is_first)[bounds[1:-1]])


def min_common_tokens(size, threshold: Fraction):
    """Return how many prefix tokens a set of this size must share with a candidate of equal or greater size."""
    return np.minimum(3 + size // 64, _min_overlap(size, threshold))


def prefix_length(size, threshold: Fraction):
    """Return the prefix length that covers the first `min_common_tokens` tokens shared with any matching set."""
    return size - _min_overlap(size, threshold) + min_common_tokens(size, threshold)


def family_of(tokens: np.ndarray, n_prefix: int) -> int:
    """Compute a grouping key that near-duplicates are likely to share.

    The key sums the two smallest hashes among tokens about as frequent as the last prefix token. This excludes a
    document's own edits when its body is common, and boilerplate when its body is rare.
    """
    if not len(tokens):
        return 0
    grade = int(tokens[n_prefix - 1]) >> HASH_BITS
    bounds = (
        np.array(
            [0, NOISE_BINS] if grade < NOISE_BINS else [grade, grade + 1], np.uint64
        )
        << HASH_BITS
    )
    hashes = tokens[slice(*tokens.searchsorted(bounds))] & HASH_MASK
    return int(np.partition(hashes, min(1, len(hashes) - 1))[:2].sum())


def build_index_entries(
    tokens: np.ndarray, families: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Build merged index entries from the concatenated set prefixes in `tokens`."""
    set_idx, position = expand_ranges(
        np.zeros_like(sizes), prefix_length(sizes, threshold)
    )
    size = sizes[set_idx]
    max_overlap = size - np.maximum(
        position + 1 - min_common_tokens(sizes, threshold)[set_idx], 0
    )
    reach = (
        max_overlap
        * (threshold.numerator + threshold.denominator)
        // threshold.numerator
        - size
    )
    return merge_entries(
        build_records(
            INDEX_ENTRY_DTYPE,
            tokens,
            families[set_idx],
            size,
            reach.clip(0, np.iinfo(np.int32).max),
        )
    )


def merge_entries(entries: np.ndarray) -> np.ndarray:
    """Merge entries by token and family, keeping the minimum `size` and maximum `reach` so no candidate is lost."""
    entries = entries.take(
        np.argsort(entries["token"] ^ mix64(entries["family"].view(np.uint64)))
    )
    group_starts = np.flatnonzero(is_run_start(entries["token"], entries["family"]))
    merged = entries.take(group_starts)
    merged["size"] = np.minimum.reduceat(entries["size"], group_starts)
    merged["reach"] = np.maximum.reduceat(entries["reach"], group_starts)
    return merged


def probe_inverted_lists(
    entries: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield entry pairs that share a token and whose sizes are within each other's `reach`, smaller set second.

    Each inverted list is split into blocks of equal set size, sorted by token position (descending `reach`).
    A probe skips blocks that are out of range and stops scanning a block at the first entry that fails the
    position filter, since all later entries fail it too.
    """
    entries = entries.take(np.argsort(entries["token"]))
    is_start = np.append(is_run_start(entries["token"]), True)
    entries = merge_entries(entries[~(is_start[:-1] & is_start[1:])])
    entries = entries.take(
        np.lexsort((-entries["reach"], entries["size"], entries["token"]))
    )
    size, reach = entries["size"], entries["reach"]
    is_list_start = is_run_start(entries["token"])
    is_block_start = is_run_start(entries["token"], size)
    list_key = (np.cumsum(is_list_start) - 1) << 32
    block_id = np.cumsum(is_block_start) - 1
    block_start = np.flatnonzero(is_block_start)

    first_block = np.maximum.accumulate((list_key + reach)[block_start]).searchsorted(
        list_key + size
    )
    end_block = (list_key + size)[block_start].searchsorted(
        list_key + np.minimum(size, reach), "right"
    )
    n_blocks = np.maximum(end_block - first_block, 0)
    position_key = (block_id << 32) - reach
    max_candidates = (
        np.arange(len(entries)) + 1 - block_start[np.minimum(first_block, block_id)]
    )
    for probes in slice_by_size(max_candidates, PAIRS_PER_BATCH):
        probe, block = expand_ranges(first_block[probes], n_blocks[probes])
        probe += probes.start
        scan_end = np.minimum(
            position_key.searchsorted((block << 32) - size[probe], "right"), probe
        )
        scan_idx, candidate = expand_ranges(
            block_start[block], scan_end - block_start[block]
        )
        yield entries.take(probe[scan_idx]), entries.take(candidate)


def compute_overlaps_via_pivot(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of every (left, right) pair of sets, using the first left set as a pivot.

    Given the pivot P and the symmetric differences S' = S ^ P and T' = T ^ P,

        |S & T| = |P & T| - |P - S| + |S' & T'|,

    so once the pivot's overlaps are known, only the few tokens where similar sets differ from it are compared.
    """
    pivot = left[0]
    left_overlap, left_idx, left_token = left_diff = _diff_against_pivot(pivot, left)
    right_overlap, right_idx, right_token = (
        left_diff if right is left else _diff_against_pivot(pivot, right)
    )
    overlaps = right_overlap - (len(pivot) - left_overlap)[:, None]

    tokens, counts = np.unique(left_token, return_counts=True)
    shared = (
        tokens[counts > 1] if right is left else np.intersect1d(tokens, right_token)
    )
    batch_size = max(1, CELLS_PER_BATCH // max(overlaps.shape))
    for start in range(0, len(shared), batch_size):
        columns = shared[start : start + batch_size]
        left_matrix = _incidence_matrix(len(left), left_idx, left_token, columns)
        overlaps += (
            left_matrix
            @ _incidence_matrix(len(right), right_idx, right_token, columns).T
        ).astype(np.int64)
    if right is left:
        np.fill_diagonal(overlaps, [len(tokens) for tokens in left])
    return overlaps


def majority_tokens(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the tokens present in more than half of the sets: their shared content without individual edits."""
    tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
    return tokens[2 * counts > len(sets)]


def is_in_core(tokens: np.ndarray, pivot: np.ndarray, threshold: Fraction) -> bool:
    """Check whether a set is close enough to the pivot that any two such sets are guaranteed to match.

    Two sets that lack `r` and `r'` of the pivot's `n` tokens and add `a` and `a'` have a similarity of at least
    `(n - r - r') / (n + a + a')`, so each may use half of the slack allowed by the threshold.
    """
    n_shared = len(np.intersect1d(tokens, pivot, assume_unique=True))
    n_missing = len(pivot) - n_shared
    n_added = len(tokens) - n_shared
    return len(pivot) - 2 * n_missing >= threshold * (len(pivot) + 2 * n_added)


def _min_overlap(size, threshold: Fraction):
    return -(-size * threshold.numerator // threshold.denominator)


def _diff_against_pivot(
    pivot: np.ndarray, sets: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each set's overlap with the pivot, and the set indices and tokens of the symmetric differences."""
    tokens, set_idx = np.concatenate(sets), np.repeat(
        np.arange(len(sets)), [len(tokens) for tokens in sets]
    )
    pivot_idx = pivot.searchsorted(tokens)
    in_pivot = pivot.take(pivot_idx, mode="clip") == tokens
    is_missing = np.ones((len(sets), len(pivot)), bool)
    is_missing[set_idx[in_pivot], pivot_idx[in_pivot]] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    overlap = len(pivot) - np.bincount(missing_rows, minlength=len(sets))
    return (
        overlap,
        np.append(missing_rows, set_idx[~in_pivot]),
        np.append(pivot[missing_cols], tokens[~in_pivot]),
    )


def _incidence_matrix(
    n_sets: int, set_idx: np.ndarray, tokens: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    col_idx = columns.searchsorted(tokens)
    found = columns.take(col_idx, mode="clip") == tokens
    matrix = np.zeros((n_sets, len(columns)), np.float32)
    matrix[set_idx[found], col_idx[found]] = 1
    return matrix
