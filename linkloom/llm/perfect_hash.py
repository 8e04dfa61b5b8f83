"""A minimal perfect hash function: maps n known keys to 0..n - 1 using under four bits per key.

Implements the multi-level bit arrays of Limasset et al., "Fast and scalable minimal perfect hashing
for massive key sets" (2017). At each level, keys that do not collide set their cell's bit, and
colliding keys move to the next level. A key's slot is its rank: the number of preceding set bits.
"""

from __future__ import annotations

import numpy as np

from linkloom.llm.arrays import lengths_to_bounds, mix64

CELLS_PER_KEY = 2
MAX_LEVELS = 64


def hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash each row of an integer matrix. Different seeds produce different collisions."""
    hashes = mix64(np.array([seed]))
    for column in keys.T:
        hashes = mix64(hashes ^ column.astype(np.uint64))
    return hashes


def _hash_to_cells(keys: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    return (hash_keys(keys, level) % np.uint64(n_cells)).astype(np.int64)


class PerfectHash:
    """A minimal perfect hash, stored as level sizes and bit arrays packed into 64-bit words."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray) -> None:
        self._sizes, self._words = sizes, words
        self._ranks = lengths_to_bounds(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function from distinct keys, one per row."""
        levels = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("a perfect hash needs distinct keys")
            n_cells = 64 * (CELLS_PER_KEY * len(keys) // 64 + 1)
            cells = _hash_to_cells(keys, len(levels), n_cells)
            levels.append(np.bincount(cells, minlength=n_cells) == 1)
            keys = keys[~levels[-1][cells]]
        bits = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        )
        return cls(np.array([len(level) for level in levels], "<i8"), bits.view("<u8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (offset, n_cells) in enumerate(
            zip(lengths_to_bounds(self._sizes), self._sizes)
        ):
            word_idx, bit_idx = np.divmod(
                offset + _hash_to_cells(keys[pending], level, n_cells), 64
            )
            prefix_bits = self._words[word_idx] << (63 - bit_idx).astype(np.uint64)
            hit = prefix_bits >> 63 == 1
            slots[pending[hit]] = (
                self._ranks[word_idx] + np.bitwise_count(prefix_bits) - 1
            )[hit]
            pending = pending[~hit]
            if not len(pending):
                break
        return slots

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and bit arrays as little-endian 64-bit words."""
        n_levels = len(self._sizes).to_bytes(8, "little")
        return n_levels + self._sizes.tobytes() + self._words.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        """Deserialize the output of ``to_bytes``."""
        words = np.frombuffer(data, "<u8")
        sizes, bits = np.split(words[1:], [int(words[0])])
        return cls(sizes.view("<i8"), bits)
