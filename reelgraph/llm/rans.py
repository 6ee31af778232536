"""Static range asymmetric numeral system (rANS) coder for token ids (Duda 2013), interleaved as in Giesen 2014.

Token `i` is assigned to lane `i % n_lanes`. Each lane has its own state, and all lanes share one stream of 32-bit
words, so each vectorised step processes one token per lane.
"""

import zlib

import numpy as np

from reelgraph.llm.batches import lengths_to_offsets
from reelgraph.llm.tokenizer import ID_TYPE

PRECISION = 20
WORD_BITS = 32
# Renormalisation keeps each state within [2 ** FLOOR_BITS, 2 ** (FLOOR_BITS + WORD_BITS)).
FLOOR_BITS = 30
TOKENS_PER_LANE = 512
MAX_LANES = 4096


class CorruptDataError(ValueError):
    """Raised when stored token data fails an integrity check."""


class FrequencyTable:
    """Quantised token frequencies: the number of slots, out of `2 ** PRECISION`, allocated to each id."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, "<i8")
        if self.frequencies.sum() != 1 << PRECISION:
            raise CorruptDataError("The frequencies do not add up.")
        self.first_slots = lengths_to_offsets(self.frequencies)[:-1]
        self.checksum = zlib.crc32(np.trim_zeros(self.frequencies, "b"))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Allocate one slot to each observed id and distribute the rest in proportion to the counts."""
        free_slots = (1 << PRECISION) - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"A table holds at most {1 << PRECISION} different ids.")
        frequencies = (counts > 0) + (
            counts * (free_slots / max(counts.sum(), 1))
        ).astype(np.int64)
        frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
        return cls(frequencies)

    def owners(self) -> np.ndarray:
        """Return the lookup table from slot to token id."""
        n_ids = len(self.frequencies)
        return np.repeat(
            np.arange(n_ids, dtype=np.min_scalar_type(n_ids)), self.frequencies
        )


def encode(ids: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, np.ndarray]:
    """Encode token ids. Return the final lane states, which initialise the decoder, and the word stream."""
    n_lanes = min(max(len(ids) // TOKENS_PER_LANE, 1), MAX_LANES)
    states = np.full(n_lanes, 1 << FLOOR_BITS, "<i8")
    words = [np.zeros(0, "<u4")]
    for start in reversed(range(0, len(ids), n_lanes)):
        symbols = ids[start : start + n_lanes].astype(np.intp)
        state = states[: len(symbols)]
        frequency = table.frequencies[symbols]
        if not frequency.all():
            raise ValueError("An id is missing from the frequency table.")
        renorm_lanes = np.flatnonzero(
            state >= frequency << (FLOOR_BITS + WORD_BITS - PRECISION)
        )
        words.append(state[renorm_lanes].astype("<u4"))
        state[renorm_lanes] >>= WORD_BITS
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (quotient << PRECISION) + remainder + table.first_slots[symbols]
    return states, np.concatenate(words[::-1])


def decode(
    states: np.ndarray, words: np.ndarray, n_ids: int, table: FrequencyTable
) -> np.ndarray:
    """Decode the output of `encode`. All words must be consumed and all lanes end in the encoder's initial state."""
    states = states.copy()
    slot_to_id = table.owners()
    ids = np.empty(n_ids, ID_TYPE)
    n_read = 0
    for start in range(0, n_ids, len(states)):
        state = states[: n_ids - start]
        slot = state & ((1 << PRECISION) - 1)
        ids[start : start + len(state)] = symbols = slot_to_id[slot].astype(np.intp)
        state[:] = (
            table.frequencies[symbols] * (state >> PRECISION)
            + slot
            - table.first_slots[symbols]
        )
        renorm_lanes = np.flatnonzero(state < 1 << FLOOR_BITS)
        if n_read + len(renorm_lanes) > len(words):
            raise CorruptDataError("A block ends too early.")
        state[renorm_lanes] = (
            state[renorm_lanes] << WORD_BITS
            | words[n_read : n_read + len(renorm_lanes)]
        )
        n_read += len(renorm_lanes)
    if n_read != len(words) or (states != 1 << FLOOR_BITS).any():
        raise CorruptDataError("A block does not decode back to its first state.")
    return ids
