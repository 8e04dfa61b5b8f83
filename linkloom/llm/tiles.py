"""Compare the shingle sets in a tile using a bitmap filter followed by exact verification.

A *signature* sets one bit per shingle, chosen by its hash. A bit set in only one of two signatures
implies a shingle present in only one of the sets, so the Hamming distance gives an upper bound on
the overlap (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from linkloom.llm.arrays import unpack_binary

MIN_SIGNATURE_BITS = 2**9
MAX_SIGNATURE_BITS = 2**16


def signature(shingles: np.ndarray, set_size: int) -> bytes:
    """Build a bitmap of the given shingles, with a power-of-two width based on ``set_size``."""
    n_bits = min(
        max(2 << set_size.bit_length(), MIN_SIGNATURE_BITS), MAX_SIGNATURE_BITS
    )
    bits = np.zeros(n_bits, bool)
    bits[shingles % np.uint64(n_bits)] = True
    return np.packbits(bits).tobytes()


def _fold_to_common_width(signatures: pa.ChunkedArray) -> np.ndarray:
    """OR-fold signatures to the narrowest width and stack them as the rows of a matrix.

    A folded signature is identical to one built at the narrower width.
    """
    bitmaps = [np.frombuffer(raw, np.uint64) for raw in signatures.to_pylist()]
    width = min(map(len, bitmaps))
    return np.stack(
        [np.bitwise_or.reduce(bitmap.reshape(-1, width)) for bitmap in bitmaps]
    )


class Tile:
    """A batch of shingle sets to compare pairwise, along with their known connected components.

    Each row has ``n_shingles``, ``n_shared`` (shingles also found in another document), a
    ``signature`` of the shared shingles, and a ``component_id`` common to already connected sets.
    """

    def __init__(self, rows: pa.Table, percent: int) -> None:
        self._rows = rows.sort_by("set_id")
        self._percent = percent
        self._sizes, self._shared = (
            self._rows[name].to_numpy() for name in ("n_shingles", "n_shared")
        )
        self._bitmaps = _fold_to_common_width(self._rows["signature"])
        self._groups = self._rows["component_id"].to_numpy().copy()

    def _suffices(self, overlap, left: int, right):
        return 100 * overlap >= self._percent * (
            self._sizes[left] + self._sizes[right] - overlap
        )

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set with earlier candidates from other components, by descending overlap bound."""
        for left in range(1, len(self._groups)):
            candidates = np.flatnonzero(self._groups[:left] != self._groups[left])
            xor_counts = np.bitwise_count(
                self._bitmaps[candidates] ^ self._bitmaps[left]
            )
            left_shared = self._shared[left]
            right_shared = self._shared[candidates]
            upper_bound = (
                left_shared + right_shared - xor_counts.sum(axis=1, dtype=np.int64)
            ) // 2
            upper_bound = np.minimum(upper_bound, np.minimum(left_shared, right_shared))
            keep_idx = np.flatnonzero(self._suffices(upper_bound, left, candidates))
            if len(keep_idx):
                yield left, candidates[
                    keep_idx[np.argsort(-upper_bound[keep_idx], kind="stable")]
                ]

    def suspects(self) -> dict:
        """Group sets into candidate clusters by signature, dropping components with no candidates.

        The ``cluster`` ID is a hash of its members, so it is the same in every tile that finds it.
        """
        in_cluster = np.zeros(len(self._groups), bool)
        for left, candidates in self._candidates():
            in_cluster[left] = True
            self._groups[np.isin(self._groups, self._groups[candidates])] = (
                self._groups[left]
            )
        set_ids = self._rows["set_id"].to_numpy()
        cluster_ids = np.zeros(len(in_cluster), np.uint64)
        for group in np.unique(self._groups[in_cluster]):
            members = self._groups == group
            in_cluster |= members
            cluster_ids[members] = xxh3_64_intdigest(set_ids[members].tobytes())
        return {
            "cluster": cluster_ids.view(np.int64)[in_cluster],
            "set_id": set_ids[in_cluster],
            "component_id": self._rows["component_id"].to_numpy()[in_cluster],
        }

    @cached_property
    def _sets(self) -> list[np.ndarray]:
        shingles, bounds = unpack_binary(self._rows["shared"], np.uint64)
        return np.split(shingles, bounds[1:-1])

    def _overlap(self, left: int, right: int) -> int:
        """Compute the exact intersection size from the sorted arrays in the ``shared`` column."""
        left_set = self._sets[left]
        right_set = self._sets[right]
        return np.count_nonzero(
            left_set.take(left_set.searchsorted(right_set), mode="clip") == right_set
        )

    def _described(self, matches: list[tuple[int, int, int]]) -> dict:
        left_idx, right_idx, overlaps = np.array(matches, np.int64).reshape(-1, 3).T
        doc_ids = self._rows["doc_id"].to_numpy()
        return {
            "doc_id": np.maximum(doc_ids[left_idx], doc_ids[right_idx]),
            "other_id": np.minimum(doc_ids[left_idx], doc_ids[right_idx]),
            "similarity": overlaps
            / (self._sizes[left_idx] + self._sizes[right_idx] - overlaps),
        }

    def all_links(self) -> dict:
        """Return every pair of sets that meets the Jaccard similarity threshold."""
        pairs = (
            (left, right)
            for left, candidates in self._candidates()
            for right in candidates
        )
        pair_overlaps = (
            (left, right, self._overlap(left, right)) for left, right in pairs
        )
        return self._described(
            [(*pair, n) for *pair, n in pair_overlaps if self._suffices(n, *pair)]
        )

    def spanning_links(self) -> dict:
        """Return the links needed to complete a spanning forest of the similarity graph.

        Already connected sets are not compared, so a group of n near-duplicates takes about n
        intersections.
        """
        matches = []
        for left, candidates in self._candidates():
            while len(candidates):
                right, candidates = candidates[0], candidates[1:]
                if self._suffices(overlap := self._overlap(left, right), left, right):
                    matches.append((left, right, overlap))
                    self._groups[self._groups == self._groups[right]] = self._groups[
                        left
                    ]
                    candidates = candidates[
                        self._groups[candidates] != self._groups[left]
                    ]
        return self._described(matches)
