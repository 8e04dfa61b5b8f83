"""Locality-sensitive hashing for edit distance between word sequences.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each
step emits the current symbol, and a random bit derived from that symbol and the step decides
whether to advance. Walks over similar sequences resynchronize soon after an edit, so a small edit
distance becomes a small Hamming distance, which can be detected by sampling a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

SAMPLES_PER_KEY = 3
# A walk advances half a symbol per step on average. This limit means it rarely leaves its window.
STEPS_PER_SYMBOL = 1.5


def _random_odd(rng: np.random.Generator, shape: tuple[int, ...]) -> np.ndarray:
    return rng.integers(2**64, size=shape, dtype=np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class WalkHasher:
    """Computes LSH keys by sampling steps from independent repetitions of a CGK random walk.

    ``coins`` holds the multipliers that hash a symbol to a random bit. ``samples`` holds a
    multiplier at each sampled step and 0 elsewhere. Both have shape (step, repetition, 1).
    """

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def random(
        cls, width: int, n_repetitions: int, rng: np.random.Generator
    ) -> WalkHasher:
        """Create a hasher for windows of ``width`` symbols, sampling one step per walk segment."""
        segment_len = max(1, round(STEPS_PER_SYMBOL * width / SAMPLES_PER_KEY))
        shape = (SAMPLES_PER_KEY * segment_len, n_repetitions, 1)
        sample_offsets = rng.integers(
            segment_len, size=(SAMPLES_PER_KEY, 1, n_repetitions)
        )
        sample_mask = (np.arange(segment_len)[:, None] == sample_offsets).reshape(shape)
        return cls(_random_odd(rng, shape), _random_odd(rng, shape) * sample_mask)

    def embed(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator:
        """Yield each step's emitted symbol per repetition and window, or 0 past the window end."""
        positions = np.tile(starts, (self.coins.shape[1], 1))
        for multipliers in self.coins:
            emitted = symbols.take(positions, mode="clip") * (positions < ends)
            yield emitted
            positions += (emitted * multipliers >> 63).view(np.int64)

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return one LSH key per repetition and window. Different repetitions share no keys."""
        keys = np.zeros((self.coins.shape[1], len(starts)), np.uint64)
        for emitted, multipliers in zip(
            self.embed(symbols, starts, ends), self.samples
        ):
            keys += emitted * multipliers
        return keys


def find_best_substring_match(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of ``text`` closest to ``pattern``.

    Uses the bit-parallel search of Myers (1999): the bits of ``v_pos`` and ``v_neg`` mark the +1
    and -1 vertical deltas in a column of the distance matrix. Ties go to the earliest end offset.
    """
    symbol_masks: dict[int, int] = {}
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row_bit) - bool(h_neg & last_row_bit)
        h_pos, h_neg = h_pos << 1, h_neg << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best
