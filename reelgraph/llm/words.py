"""Split a batch of texts into words and shingles, represented as 64-bit hashes."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelgraph.kernels.arrays import range_indices, expand_ranges
from reelgraph.llm.batches import flatten_to_bytes, lengths_to_offsets

# Lookup tables of UTF-8 word bytes. The first excludes ASCII whitespace; the second also excludes ASCII punctuation.
NON_WHITESPACE_TABLE = bytes(chr(byte) not in string.whitespace for byte in range(256))
NON_SEPARATOR_TABLE = bytes(
    chr(byte) not in string.whitespace + string.punctuation for byte in range(256)
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA, *_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """Word `i` is `folded[starts[i]:ends[i]]`. Text `t` begins at byte `offsets[t]` and at word `bounds[t]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    folded: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in 8-byte chunks."""
    chunks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    hashes = mix64(
        (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span, step = expand_ranges(np.ones_like(long_spans), n_tail_chunks)
    tail = (
        chunks[starts[long_spans][span] + 8 * step]
        & _LOW_BYTE_MASKS[np.minimum(lengths[long_spans][span] - 8 * step, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tail) + step.astype(np.uint64)),
        lengths_to_offsets(n_tail_chunks)[:-1],
    )
    return hashes


def split_words(
    texts: pa.Array, word_byte_table: bytes = NON_WHITESPACE_TABLE
) -> Words:
    """Split each text into words, lowercasing ASCII letters only. Null texts produce no words."""
    data, offsets = flatten_to_bytes(texts)
    is_word_byte = np.frombuffer(b"\0" + data.translate(word_byte_table) + b"\0", bool)
    previous = is_word_byte[:-1]
    current = is_word_byte[1:]
    is_start = current > previous
    is_end = previous > current
    is_start[offsets], is_end[offsets] = current[offsets], previous[offsets]
    starts = np.flatnonzero(is_start)
    ends = np.flatnonzero(is_end)
    lowercased = data.lower()
    hashes = hash_spans(lowercased, starts, ends - starts)
    return Words(
        hashes, np.searchsorted(starts, offsets), lowercased, offsets, starts, ends
    )


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every window of `width` consecutive words, in order, and the per-text offsets.

    A text with fewer than `width` words produces one shingle of all its words. A text with no words produces none.
    """
    n_words = np.diff(words.bounds)
    padded = np.append(words.hashes, np.zeros(width, np.uint64))
    rolling_hashes = words.hashes.copy()
    for step in range(1, width):
        short_text_starts = words.bounds[:-1][(n_words > 0) & (n_words <= step)]
        short_text_hashes = rolling_hashes[short_text_starts]
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[step : step + len(rolling_hashes)]
        rolling_hashes[short_text_starts] = short_text_hashes
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return mix64(
        rolling_hashes[range_indices(words.bounds[:-1], n_shingles)]
    ), lengths_to_offsets(n_shingles)


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that contains each word or shingle."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
