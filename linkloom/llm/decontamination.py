"""Benchmark decontamination: find exact and approximate matches of benchmark items in documents.

Items are grouped into size classes by length. For each class, a window of that length starts at
every word of a document and is hashed with CGK random walks. Documents and items are also hashed in
reverse, so an item can be matched from either end. A window that shares a key with an item is
verified by exact edit distance. Windows with more out-of-vocabulary (OOV) words or bigrams, meaning
those absent from the benchmark, than the allowed edits could explain are pruned without loss of
recall.
"""

from __future__ import annotations

import math
import warnings
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    inline,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from linkloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    merge_spans,
    bounds_to_run_ids,
    concat_ranges,
    run_sums,
    top_bits,
    unpack_binary,
)
from linkloom.llm.batches import Columns, annotate, text_bytes
from linkloom.llm.cgk import WalkHasher, find_best_substring_match
from linkloom.llm.words import Words, split_terms
from linkloom.runtime.workspace import Workspace

SIZE_CLASS_GROWTH = 1.25
FILTER_BITS = 22
KEYS_PER_PASS = 2**16
RECALL_TRIALS = 200
REPETITIONS = (8, 16, 32, 64, 128, 256, 512)
BLOCK_BYTES = 8 * 2**20
# Per-item overhead added to the text size when sizing blocks. This also bounds the keys per block.
ITEM_BYTES = 256

LEAK_SCHEMA = "item_id long, n_edits int, start long, end long"


@dataclass(frozen=True)
class LeakCriteria:
    """Match thresholds and target recall for leak detection.

    An item of n words may differ by ``edit_percent`` of n inserted, deleted or substituted words.
    Exact matches are always found; ``recall`` applies to matches with the maximum allowed edits.
    Items under ``min_words`` words must match exactly. If they also have under ``min_chars``
    letters and digits, a leak is indistinguishable from a chance match, so they are skipped with a
    warning. In scripts without spaces, each character counts as a word.
    """

    edit_percent: int = 20
    recall: float = 0.98
    min_words: int = 5
    seed: int = 0
    min_chars: int = 5

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_percent < 50 and 0 < self.recall <= 1 and self.min_words > 0
        ):
            raise ValueError(f"out of range: {self}")

    def edits(self, n_words):
        """Return the maximum number of edits allowed for items of the given length."""
        return n_words * self.edit_percent // 100 * (n_words >= self.min_words)


@dataclass(frozen=True)
class _SizeClass:
    """LSH table for items of similar length: sorted ``keys`` and the item index for each key."""

    width: int
    max_edits: int
    hasher: WalkHasher
    keys: np.ndarray
    items: np.ndarray
    recall: float = 0.0

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the distinct (item, window start) pairs that share a key, packed as integers."""
        pairs = [np.empty(0, np.int64)]
        batch_size = KEYS_PER_PASS // self.hasher.coins.shape[1]
        for offset in range(0, len(starts), batch_size):
            batch = starts[offset : offset + batch_size]
            keys = self.hasher.keys(
                symbols, batch, ends[offset : offset + batch_size]
            ).ravel()
            low = np.searchsorted(self.keys, keys)
            hits = np.flatnonzero(self.keys.take(low, mode="clip") == keys)
            sizes = np.searchsorted(self.keys, keys[hits], "right") - low[hits]
            items = self.items[concat_ranges(low[hits], sizes)].astype(np.int64)
            pairs.append(
                np.unique(
                    items * len(symbols) + np.repeat(batch[hits % len(batch)], sizes)
                )
            )
        return np.concatenate(pairs)

    def candidates(
        self, symbols: np.ndarray, bounds: np.ndarray, oov_counts: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item and window start (word index) of each collision, in either direction."""
        n_words = len(symbols)
        window_params = (self.width, self.max_edits)
        windows = _find_candidate_windows(oov_counts, bounds, *window_params)
        items, starts = np.divmod(self.collisions(symbols, *windows), max(1, n_words))
        reverse_counts = [counts[-1] - counts[::-1] for counts in oov_counts]
        windows = _find_candidate_windows(
            reverse_counts, n_words - bounds[::-1], *window_params
        )
        reverse_items, reverse_starts = np.divmod(
            self.collisions(symbols[::-1].copy(), *windows), max(1, n_words)
        )
        return np.append(items, reverse_items), np.append(
            starts, n_words - 1 - reverse_starts
        )


def _compute_filter_cells(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the membership filter cell of each word and of each bigram."""
    bigrams = symbols[:-1] * GOLDEN_GAMMA + symbols[1:]
    return top_bits(symbols, FILTER_BITS), top_bits(bigrams, FILTER_BITS)


def _count_chars(words: Words) -> np.ndarray:
    """Count the characters in the words of each text."""
    vocab_bytes, vocab_bounds = unpack_binary(words.vocabulary)
    return run_sums(
        run_sums(vocab_bytes & 0xC0 != 0x80, vocab_bounds)[words.codes], words.bounds
    )


class BenchmarkIndex:
    """LSH tables for one block of benchmark items, with repetitions tuned to the target recall."""

    def __init__(self, items: pa.Table, tolerance: LeakCriteria) -> None:
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = split_terms(items["text"], letters_apart=True)
        self._tolerance = tolerance
        self._ids = items["item_id"].to_pylist()
        self._symbols = words.hashes()
        self._bounds = words.bounds
        self._lengths = np.diff(words.bounds)
        self._familiar = np.unique(
            np.concatenate(_compute_filter_cells(self._symbols))
        ).astype(np.int32)
        self._classes: list[_SizeClass] = []
        rng = np.random.default_rng(tolerance.seed)
        is_long_enough = (self._lengths >= tolerance.min_words) | (
            _count_chars(words) >= tolerance.min_chars
        )
        if n_skipped := np.count_nonzero(self._lengths[~is_long_enough]):
            warnings.warn(
                f"{n_skipped} items are too short to be looked for", stacklevel=2
            )
        remaining = np.flatnonzero(is_long_enough & (self._lengths > 0))
        while len(remaining):
            in_class = (
                self._lengths[remaining]
                <= SIZE_CLASS_GROWTH * self._lengths[remaining].min()
            )
            self._classes.append(self._calibrated(remaining[in_class], rng))
            remaining = remaining[~in_class]

    @property
    def recall(self) -> float:
        """The lowest recall of any size class, measured on items with the maximum allowed edits."""
        return min((size_class.recall for size_class in self._classes), default=1.0)

    def _item(self, item: int) -> list[int]:
        return self._symbols[self._bounds[item] : self._bounds[item + 1]].tolist()

    def _scattered(self, item: int, rng: np.random.Generator) -> list[int]:
        """Return the item with the maximum edits at random positions, padded with OOV words."""
        words = self._item(item)
        n_edits = self._tolerance.edits(len(words))
        oov_words = rng.integers(2**64, size=n_edits + 2, dtype=np.uint64).tolist()
        for word, edit_type in zip(oov_words[2:], rng.integers(3, size=n_edits)):
            pos = rng.integers(len(words))
            words[pos : pos + (edit_type != 0)] = [word] if edit_type != 1 else []
        return [oov_words[0], *words, oov_words[1]]

    def _clustered(self, item: int, rng: np.random.Generator) -> list[int]:
        """Return the item with the longest allowed span inserted, deleted or substituted."""
        words = self._item(item)
        edit_type = rng.integers(3)
        n_edits = self._tolerance.edits(len(words))
        oov_words = rng.integers(
            2**64, size=n_edits * (edit_type != 1), dtype=np.uint64
        ).tolist()
        pos = rng.integers(len(words) - n_edits + 1)
        return [*words[:pos], *oov_words, *words[pos + n_edits * (edit_type != 0) :]]

    def _clipped(self, item: int, rng: np.random.Generator) -> list[int]:
        """Return the item truncated by the maximum edits, split randomly between its two ends."""
        words = self._item(item)
        n_edits = self._tolerance.edits(len(words))
        return words[rng.integers(n_edits + 1) :][: len(words) - n_edits]

    def _keys(self, members: np.ndarray, width: int, hasher: WalkHasher) -> np.ndarray:
        """Compute the members' keys from each end, at offsets of 0 and half the allowed edits.

        A window cannot start outside its text, so the offset keys find items truncated at both ends.
        """
        lengths, keys = self._lengths[members], []
        forward = self._symbols, self._bounds[members]
        backward = (
            self._symbols[::-1].copy(),
            len(self._symbols) - self._bounds[members + 1],
        )
        for symbols, item_starts in forward, backward:
            for starts in (
                item_starts,
                item_starts + self._tolerance.edits(lengths) // 2,
            ):
                ends = np.minimum(starts + width, item_starts + lengths)
                keys.append(hasher.keys(symbols, starts, ends).ravel())
        return np.concatenate(keys)

    def _recall(
        self, table: _SizeClass, expected_items: np.ndarray, trials: list[np.ndarray]
    ) -> float:
        """Return the fraction of trials that collide with the item they were generated from."""
        symbols = np.concatenate(trials)
        bounds = lengths_to_bounds(list(map(len, trials)))
        items, positions = table.candidates(symbols, bounds, self._foreign(symbols))
        trial_ids = bounds_to_run_ids(bounds)[positions]
        return len(np.unique(trial_ids[expected_items[trial_ids] == items])) / len(
            trials
        )

    def _calibrated(self, members: np.ndarray, rng: np.random.Generator) -> _SizeClass:
        """Build a table, doubling the repetitions until each perturbation meets the target recall."""
        width = int(self._lengths[members].min())
        max_edits = int(self._tolerance.edits(self._lengths[members].max()))
        sampled_items = rng.choice(members, RECALL_TRIALS)
        trial_sets = [
            [np.array(perturb(item, rng), np.uint64) for item in sampled_items]
            for perturb in (self._scattered, self._clustered, self._clipped)
        ]
        for n_repetitions in REPETITIONS:
            hasher = WalkHasher.random(width, n_repetitions, rng)
            keys = self._keys(members, width, hasher)
            order = np.argsort(keys)
            items = members[order % len(members)].astype(np.int32)
            table = _SizeClass(width, max_edits, hasher, keys[order], items)
            recall = min(
                self._recall(table, sampled_items, trials) for trials in trial_sets
            )
            if recall >= self._tolerance.recall:
                break
        else:
            warnings.warn(
                f"items of {width} words reach a recall of only {recall}", stacklevel=2
            )
        return replace(table, recall=recall)

    def _foreign(self, symbols: np.ndarray) -> list[np.ndarray]:
        """Return cumulative counts of OOV words and of OOV bigrams."""
        is_oov = np.ones(2**FILTER_BITS, bool)
        is_oov[self._familiar] = False
        return [
            lengths_to_bounds(is_oov.take(cells)).astype(np.int32)
            for cells in _compute_filter_cells(symbols)
        ]

    def _suspects(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield candidate (row, item) pairs, each with a word range that would cover the match."""
        oov_counts = self._foreign(symbols)
        for table in self._classes:
            items, positions = table.candidates(symbols, bounds, oov_counts)
            rows = np.searchsorted(bounds, positions, "right") - 1
            radius = self._lengths[items] + table.max_edits + table.width
            low = np.maximum(positions - radius, bounds[rows])
            high = np.minimum(positions + radius, bounds[rows + 1])
            # Offset the ranges by item and row so that only ranges of the same pair are merged.
            stride = len(symbols) + len(bounds)
            low, high = merge_spans(
                items * stride + rows + low, items * stride + rows + high
            )
            rows = (
                np.searchsorted(bounds + np.arange(len(bounds)), low % stride, "right")
                - 1
            )
            candidates = rows, low // stride, low % stride - rows, high % stride - rows
            yield from zip(*(column.tolist() for column in candidates))

    def _verified(self, item: int, region: list[int]) -> tuple[int, int, int] | None:
        """Return the best match as (edits, first word, last word), or None if over the limit."""
        pattern = self._item(item)
        n_edits, end = find_best_substring_match(pattern, region)
        if n_edits > self._tolerance.edits(len(pattern)):
            return None
        window = region[max(0, end - len(pattern) - n_edits) : end]
        return (
            n_edits,
            end - find_best_substring_match(pattern[::-1], window[::-1])[1],
            end - 1,
        )

    def search(self, texts: pa.Array) -> Columns:
        """Return the ``leaks`` column: for each text, the best match of each item found in it."""
        words = split_terms(texts, letters_apart=True)
        symbols = words.hashes()
        occurrences = defaultdict(list)
        for row, item, low, high in self._suspects(symbols, words.bounds):
            if match := self._verified(item, symbols[low:high].tolist()):
                n_edits, first, last = match
                offset = words.text_bounds[row]
                start = words.starts[low + first] - offset
                end = words.ends[low + last] - offset
                occurrences[row, item].append((n_edits, int(start), int(end)))
        leaks = [[] for _ in range(len(texts))]
        for (row, item), matches in sorted(occurrences.items()):
            leaks[row].append((self._ids[item], *min(matches)))
        return {"leaks": leaks}


def _find_candidate_windows(
    oov_counts: list[np.ndarray], bounds: np.ndarray, width: int, max_edits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the windows that could be the prefix of an edited item.

    An edit introduces at most one OOV word and two OOV bigrams. Windows never cross text bounds.
    """
    n_words = bounds[-1]
    oov_words, oov_bigrams = (
        np.pad(counts, (0, width + 1), "edge") for counts in oov_counts
    )
    starts = np.flatnonzero(
        oov_bigrams[width - 1 :][:n_words] - oov_bigrams[:n_words] <= 2 * max_edits
    )
    starts = starts[oov_words[starts + width] - oov_words[starts] <= max_edits]
    ends = np.minimum(starts + width, bounds[np.searchsorted(bounds, starts, "right")])
    n_missing = starts + width - ends
    words_ok = oov_words[ends] - oov_words[starts] + n_missing <= max_edits
    bigrams_ok = (
        oov_bigrams[ends - 1] - oov_bigrams[starts] + n_missing <= 2 * max_edits
    )
    return starts[words_ok & bigrams_ok], ends[words_ok & bigrams_ok]


def _iter_item_blocks(
    benchmark: DataFrame, block_bytes: int, workspace: Workspace
) -> Iterator[pa.Table]:
    """Yield the distinct items in blocks of about ``block_bytes``, collected one at a time."""
    items = benchmark.select(
        col("item_id").cast("long"), text_bytes().alias("text")
    ).distinct()
    items = workspace.save(items, n_bytes=F.sum(length("text") + ITEM_BYTES))
    n_blocks = max(
        1, math.ceil((workspace.measure(items, "n_bytes") or 0) / block_bytes)
    )
    for block in range(n_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).toArrow()


def _find_block_leaks(
    docs: DataFrame, index: BenchmarkIndex, workspace: Workspace
) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    schema = f"leaks array<struct<{LEAK_SCHEMA}>>"
    annotated = annotate(
        docs.select("doc_id", "text"),
        lambda texts: broadcast_index.value.search(texts),
        schema,
    )
    leaks = workspace.save(annotated.select("doc_id", _row_key(), inline("leaks")))
    broadcast_index.destroy()
    return leaks


def _row_key() -> Column:
    """Build a join key that distinguishes rows with a duplicate or null ``doc_id``."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash")).alias("row_key")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    workspace: Workspace,
    tolerance: LeakCriteria = LeakCriteria(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document row and ``benchmark`` item (item_id, text) that it contains.

    The columns are ``doc_id``, ``row_key``, ``item_id``, ``n_edits``, and the byte offsets
    ``start`` and ``end`` of the best match (the earliest on ties). Case, punctuation and whitespace
    are ignored. Null and empty texts on either side never match, and duplicate items count once.

    Documents are never shuffled. The benchmark is broadcast in blocks of about ``block_bytes`` of
    text, with one pass over the documents per block, so it can be arbitrarily large.
    """
    blocks = _iter_item_blocks(benchmark, block_bytes, workspace)
    block_leaks = [
        _find_block_leaks(docs, BenchmarkIndex(items, tolerance), workspace)
        for items in blocks
    ]
    return reduce(DataFrame.union, block_leaks)


def summarize_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and minimum ``n_edits`` per document row."""
    totals = leaks.groupBy("row_key").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.min("n_edits").alias("n_edits"),
    )
    return (
        docs.select("doc_id", _row_key())
        .join(totals, "row_key", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            "n_edits",
        )
        .fillna(0, ["n_items"])
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no match in ``leaks``, unchanged."""
    keyed_docs = docs.select(_row_key(), struct("*").alias("document"))
    return keyed_docs.join(
        leaks.select("row_key").distinct(), "row_key", "anti"
    ).select("document.*")
