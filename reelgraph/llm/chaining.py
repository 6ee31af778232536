"""Seed-chain-extend alignment of one document against one source, as in genome mapping but over words.

Seeds are minimizers (Roberts et al. 2004), and chains use the sum-of-gaps cost of Abouelhoda and Ohlebusch 2005.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from reelgraph.llm.batches import lengths_to_offsets, is_run_start
from reelgraph.llm.words import Words, mix64, owners, shingles

MAX_WINDOW = 256
# Penalty per word skipped in either text between two matches. Each matched word scores 1.
GAP_COST = 0.125
# In highly repetitive text, one seed per this many words is enough.
REPEAT_STRIDE = 32
# Maximum edits in a single alignment gap, and the number of consecutive matching words that close a gap.
MAX_GAP_EDITS = 12
RESUME_WORDS = 3


class Match(NamedTuple):
    """An exact match of `length` words, at `start` in the document and `source_start` in the source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """A document word range and a source word range that differ by at most `n_edits` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    n_edits: int


def minimizers(
    words: Words, k: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and position of the minimizer of every `window` consecutive k-mers.

    Two texts that share `k + window - 1` consecutive words share a seed.
    """
    hashes, bounds = shingles(words, k)
    text_ids = owners(bounds)
    _, min_indices = _window_minima(hashes, text_ids, window)
    min_indices = min_indices[is_run_start(min_indices)]
    seeds = hashes[min_indices]
    text_ids = text_ids[min_indices]
    positions = min_indices - bounds[text_ids]
    is_new_seed = is_run_start(seeds, text_ids, positions // REPEAT_STRIDE)
    return seeds[is_new_seed], text_ids[is_new_seed], positions[is_new_seed]


def runs_with_known_seeds(
    words: Words, k: int, window: int, width: int, aligned: np.ndarray
) -> np.ndarray:
    """Return the start of each `width`-word run whose seed is fully `aligned` or occurs earlier in the same text."""
    hashes, bounds = shingles(words, k)
    text_ids = owners(bounds)
    window_starts, min_indices = _window_minima(hashes, text_ids, window)
    is_start = is_run_start(min_indices)
    text_ids = text_ids[window_starts]
    _, first_indices = np.unique(
        hashes[min_indices[is_start]] ^ mix64(text_ids[is_start].view(np.uint64)),
        return_index=True,
    )
    is_duplicate = np.ones(is_start.sum(), bool)
    is_duplicate[first_indices] = False
    word_offsets = (words.bounds - bounds)[text_ids]
    is_known = is_duplicate[np.cumsum(is_start) - 1] | (
        count_within(aligned, min_indices + word_offsets, k) == k
    )
    starts = window_starts + word_offsets
    return starts[is_known & (starts + width <= words.bounds[text_ids + 1])]


def count_within(mask: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Count the true values of `mask` in the window of `width` words at each start."""
    prefix_sums = lengths_to_offsets(mask)
    return prefix_sums[starts + width] - prefix_sums[starts]


def _window_minima(
    hashes: np.ndarray, text_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and argmin of every `window` consecutive k-mers within a text, as indices into `hashes`."""
    n_windows = max(len(hashes) - window + 1, 0)
    # Store the offset within the window in the low byte, so the minimum also encodes its position.
    high_bits = hashes & ~np.uint64(0xFF)
    minima = high_bits[:n_windows].copy()
    for offset in range(1, window):
        np.minimum(
            minima,
            high_bits[offset : offset + n_windows] | np.uint64(offset),
            out=minima,
        )
    window_starts = np.flatnonzero(
        text_ids[:n_windows] == text_ids[window - 1 : window - 1 + n_windows]
    )
    return window_starts, window_starts + (minima.view(np.int64)[window_starts] & 0xFF)


class FenwickMax:
    """Fenwick tree for prefix maxima over `size` elements, with updates and queries in logarithmic time."""

    def __init__(self, size: int, min_value):
        self._lowest = min_value
        self._nodes = [min_value] * (size + 1)

    def offer(self, index: int, value) -> None:
        """Set the element at `index` to the maximum of its current value and `value`."""
        node = index + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], value)
            node += node & -node

    def before(self, index: int):
        """Return the maximum over the prefix `[0, index)`."""
        prefix_max = self._lowest
        while index:
            prefix_max = max(prefix_max, self._nodes[index])
            index &= index - 1
        return prefix_max


def chain_scores(matches: Sequence[Match], k: int) -> list[tuple[float, int]]:
    """Return the score and predecessor index (or -1) of the best chain ending at each match, given in document order.

    A match may follow another whose last seed of `k` words begins earlier in both texts. The gap cost separates into
    one term per match, so finding the best predecessor is a prefix maximum query over source positions.
    """
    last_seeds = sorted(
        (m.start + m.length - k, m.source_start + m.length - k, i)
        for i, m in enumerate(matches)
    )
    source_positions = sorted({source_position for _, source_position, _ in last_seeds})
    tree = FenwickMax(len(source_positions), (-math.inf, -1))
    n_inserted = 0
    scores = []
    for match in matches:
        while last_seeds[n_inserted][0] < match.start:
            position, source_position, predecessor = last_seeds[n_inserted]
            adjusted_score = scores[predecessor][0] + GAP_COST * (
                position + source_position + 2 * k
            )
            tree.offer(
                bisect_left(source_positions, source_position),
                (adjusted_score, predecessor),
            )
            n_inserted += 1
        adjusted_score, predecessor = tree.before(
            bisect_left(source_positions, match.source_start)
        )
        gain = adjusted_score - GAP_COST * (match.start + match.source_start)
        scores.append(
            (match.length + gain, predecessor) if gain > 0 else (match.length, -1)
        )
    return scores


def collinear_chains(matches: Sequence[Match], k: int) -> Iterator[list[Match]]:
    """Partition matches, given in document order, into collinear chains, highest score first."""
    scores = chain_scores(matches, k)
    unassigned = set(range(len(matches)))
    for index in sorted(unassigned, key=lambda i: -scores[i][0]):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = scores[index][1]
        if chain:
            yield chain[::-1]


def edit_distance(a: Sequence, b: Sequence, max_edits: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds `max_edits`, using the diagonal transition algorithm."""
    wavefront = {0: -1}
    for n_edits in range(max_edits + 1):
        previous, wavefront = wavefront, {}
        for diagonal in range(max(-n_edits, -len(a)), min(n_edits, len(b)) + 1):
            i = max(
                previous.get(diagonal, -2) + 1,
                previous.get(diagonal + 1, -2) + 1,
                previous.get(diagonal - 1, -1),
            )
            i = min(i, len(a), len(b) - diagonal)
            wavefront[diagonal] = i + _match_length(a, b, i, i + diagonal)
        if wavefront.get(len(b) - len(a)) == len(a):
            return n_edits
    return None


class Aligner:
    """Aligns chains between two lists of words, keeping each alignment's identity at or above `min_identity`."""

    def __init__(self, words: list[int], source: list[int], min_identity: float):
        self._forward = (words, source)
        self._backward = (words[::-1], source[::-1])
        self._edits_per_word = 1 - min_identity + 1e-9

    def align(self, chain: Sequence[Match]) -> Iterator[Alignment]:
        """Align a chain's gaps by edit distance, split it where they exceed the edit budget, and extend the ends."""
        alignment = run = None
        for match in chain:
            if (
                run
                and match.start < run.end
                and match.start - run.start == match.source_start - run.source_start
            ):
                continue
            run = self._exact_run(match)
            if run.end - run.start < match.length or (
                alignment and run.end <= alignment.end
            ):
                continue
            merged = alignment and self._bridge(alignment, run)
            if alignment and not merged:
                yield self._extend(alignment, *self._forward)
            alignment = merged or self._mirror(
                self._extend(self._mirror(run), *self._backward)
            )
        if alignment:
            yield self._extend(alignment, *self._forward)

    def _exact_run(self, match: Match) -> Alignment:
        i, j, (words, source) = match.start, match.source_start, self._forward
        n_right = _match_length(words, source, i, j)
        n_left = _match_length(*self._backward, len(words) - i, len(source) - j)
        return Alignment(i - n_left, i + n_right, j - n_left, j + n_right, 0)

    def _mirror(self, alignment: Alignment) -> Alignment:
        n, m = map(len, self._forward)
        start, end, source_start, source_end, n_edits = alignment
        return Alignment(n - end, n - start, m - source_end, m - source_start, n_edits)

    def _allowance(self, alignment: Alignment, end: int) -> int:
        return min(
            MAX_GAP_EDITS,
            int((end - alignment.start) * self._edits_per_word) - alignment.n_edits,
        )

    def _bridge(self, alignment: Alignment, run: Alignment) -> Alignment | None:
        words, source = self._forward
        overlap = max(
            0, alignment.end - run.start, alignment.source_end - run.source_start
        )
        if overlap >= run.end - run.start:
            return None
        gaps = (
            words[alignment.end : run.start + overlap],
            source[alignment.source_end : run.source_start + overlap],
        )
        n_edits = edit_distance(*gaps, self._allowance(alignment, run.end))
        if n_edits is None:
            return None
        return alignment._replace(
            end=run.end, source_end=run.source_end, n_edits=alignment.n_edits + n_edits
        )

    def _extend(
        self, alignment: Alignment, words: list[int], source: list[int]
    ) -> Alignment:
        """Extend the alignment past its last seed while the texts resynchronize within the edit budget."""
        lookahead = MAX_GAP_EDITS + RESUME_WORDS
        while offsets := _find_resync_point(
            words[alignment.end : alignment.end + lookahead],
            source[alignment.source_end : alignment.source_end + lookahead],
        ):
            i = alignment.end + offsets[0]
            j = alignment.source_end + offsets[1]
            n_equal = _match_length(words, source, i, j)
            gaps = words[alignment.end : i], source[alignment.source_end : j]
            n_edits = edit_distance(*gaps, self._allowance(alignment, i + n_equal))
            if n_edits is None:
                break
            alignment = alignment._replace(
                end=i + n_equal,
                source_end=j + n_equal,
                n_edits=alignment.n_edits + n_edits,
            )
        return alignment


def _match_length(a: Sequence, b: Sequence, i: int, j: int) -> int:
    n, limit = 0, min(len(a) - i, len(b) - j)
    while n < limit and a[i + n] == b[j + n]:
        n += 1
    return n


def _find_resync_point(a: list[int], b: list[int]) -> tuple[int, int] | None:
    """Return the nearest offsets at which the two lists share `RESUME_WORDS` consecutive words, or None."""
    ngrams_a, ngrams_b = (
        list(zip(*(words[offset:] for offset in range(RESUME_WORDS))))
        for words in (a, b)
    )
    candidates = [
        (ngrams_a.index(ngram), ngrams_b.index(ngram))
        for ngram in set(ngrams_a).intersection(ngrams_b)
    ]
    return min(candidates, key=lambda offsets: (max(offsets), offsets), default=None)
