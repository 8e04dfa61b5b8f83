"""Suffix array, Burrows-Wheeler transform (BWT) and LCP array of one shard, up to a threshold.

The longest common prefix (LCP) array uses the breadth-first interval expansion of Beller, Gog,
Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler
transform" (2013). Texts are cyclic arrays of small integers.
"""

from __future__ import annotations

import numpy as np


def _sort_with_indices(
    keys: np.ndarray, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    When a key and its index fit in 64 bits, sorting the packed values is much faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 64:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys), dtype=np.uint64))
    return packed >> index_bits, (packed & (2**index_bits - 1)).view(np.int64)


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by at least their first ``depth`` symbols using generalized prefix doubling."""
    ranks = symbols.astype(np.uint64)
    prefix_length = 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        n_parts = max(2, (64 - len(ranks).bit_length()) // rank_bits)
        keys = ranks
        for part in range(1, n_parts):
            keys = keys << rank_bits | np.roll(ranks, -part * prefix_length)
        keys, order = _sort_with_indices(keys, rank_bits * n_parts)
        prefix_length *= n_parts
        if prefix_length >= depth:
            return order
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint64)


class BackwardSearch:
    """A wavelet matrix over a Burrows-Wheeler transform, least significant bit first.

    Its levels form a stable radix sort, which is the last-to-first (LF) mapping. Mapping a string's
    row interval through both branches of each level gives the intervals of all its left extensions.
    """

    def __init__(self, bwt: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(bwt.max()).bit_length()):
            is_one = bwt & (1 << bit) != 0
            ones_before = np.zeros(len(bwt) + 1, np.int32)
            np.cumsum(is_one, dtype=np.int32, out=ones_before[1:])
            self._levels.append((ones_before, len(bwt) - int(ones_before[-1])))
            bwt = np.concatenate([bwt.compress(~is_one), bwt.compress(is_one)])

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map the row intervals of strings to those of all their one-symbol left extensions."""
        for ones_before, n_zeros in self._levels:
            start_ones = ones_before.take(starts)
            end_ones = ones_before.take(ends)
            starts = np.concatenate([starts - start_ones, start_ones + n_zeros])
            ends = np.concatenate([ends - end_ones, end_ones + n_zeros])
            non_empty = np.flatnonzero(starts < ends)
            starts = starts.take(non_empty)
            ends = ends.take(non_empty)
        return starts, ends


def compute_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Compute each row's common prefix length with the previous row, capped at ``threshold``.

    Pass ``k`` processes the intervals of strings of length ``k + 1``. If an interval ends at an
    unvisited row, that row's LCP is ``k``, and only those intervals are extended further. Each row
    is therefore visited at most once, and rows inside long repeats are never visited.
    """
    search, n_rows = BackwardSearch(bwt), len(bwt)
    lcp = np.full(n_rows + 1, threshold, np.min_scalar_type(threshold))
    lcp[[0, n_rows]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([n_rows], np.int32)
    for length in range(threshold):
        starts, ends = search.extend(starts, ends)
        unvisited = np.flatnonzero(lcp.take(ends) == threshold)
        starts = starts.take(unvisited)
        ends = ends.take(unvisited)
        lcp[ends] = length
    return lcp[:-1]


def min_by_prefix(symbols: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    """For each suffix, return the minimum value among those sharing its first ``length`` symbols."""
    suffixes = suffix_array(symbols, length)
    group_starts = np.flatnonzero(
        compute_lcp_array(symbols[suffixes - 1], length) < length
    )
    min_values = np.empty_like(values)
    group_sizes = np.diff(group_starts, append=len(symbols))
    min_values[suffixes] = np.repeat(
        np.minimum.reduceat(values[suffixes], group_starts), group_sizes
    )
    return min_values
