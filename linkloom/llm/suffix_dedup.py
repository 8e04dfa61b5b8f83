"""Exact substring deduplication with a sharded suffix array.

A *window* is a substring of the minimum length, and its *anchor* (minimizer) is the minimum hash of
its shorter substrings. Equal windows have equal anchors, so the index can be sharded by anchor:

1. An aggregation finds the anchors that occur in multiple documents. Only windows with these
   anchors can be duplicates.
2. Each such anchor is assigned a shard. Anchors whose first occurrences are adjacent are
   co-located, so a long duplicate is shuffled as one *passage* rather than as overlapping windows.
   Anchors with higher load are co-located with fewer neighbours, and the most skewed ones are
   sharded by window instead.
3. Each shard builds the suffix array and the Burrows-Wheeler transform of its passages, and derives
   common prefixes up to the minimum length. This compares the actual bytes, so hash collisions in
   the earlier steps can add work but cannot change the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    merge_spans,
    mix64,
    concat_ranges,
    run_bounds,
    sliding_extreme,
    unpack_binary,
)
from linkloom.llm.batches import OutputSchema
from linkloom.llm.blocks import (
    LAST_ID,
    Arrays,
    Block,
    BlockedCorpus,
    KeyAggregation,
    KeyGroups,
    Spans,
)
from linkloom.llm.bwt import min_by_prefix
from linkloom.llm.words import hash_all
from linkloom.runtime.workspace import shuffle_partitions

CORPUS_BYTES_PER_SHARD = 2**20
# Positions and loads are measured in units of this many bytes.
UNIT = 64
# Load thresholds and bucket widths (in units). Anchors first seen in one bucket share a shard.
LOAD_STEPS = np.array([64, 1024])
STRETCHES = np.array([256, 16, 1])
SKEW_LOAD_THRESHOLD = 30_000
SHARD_BY_WINDOW = -1

REPORT_FIELDS = {"place": np.uint16, "load": np.uint16, "several": np.bool_}
RESPONSE_FIELDS = {"shard": np.int32}
PASSAGE_SCHEMA = (
    "shard int, block int, doc_id long, start long, end long, passage binary"
)


def window_anchors(text: bytes, length: int) -> np.ndarray:
    """Compute the anchor of each ``length``-byte window. ``text`` must have at least one window."""
    width = max(8, length * 3 // 5)
    words64 = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)).copy()
    n_hashes = len(text) - width + 1
    hashes = words64[width - 8 :] * GOLDEN_GAMMA
    for offset in range(0, width - 8, 8):
        hashes ^= hashes >> 29
        hashes += words64[offset : offset + n_hashes]
        hashes *= GOLDEN_GAMMA
    return sliding_extreme(np.minimum, hashes, length - width + 1)


def _find_first_occurrences(
    block: Block, spans: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode spans by text, and flag those with the smallest ``doc_id`` per text."""
    data, text_to_code = block.data.tobytes(), {}
    texts = (data[start:end] for start, end in zip(*map(memoryview, spans)))
    codes = np.fromiter(
        (text_to_code.setdefault(text, len(text_to_code)) for text in texts), np.int64
    )
    doc_ids = block.ids[block.row_at(spans[0])]
    min_doc_ids = np.full(len(text_to_code), LAST_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return codes, min_doc_ids[codes] == doc_ids


@dataclass(frozen=True)
class _SubstringSearch:
    """The executor-side steps of a duplicate substring search."""

    length: int
    n_shards: int
    census: KeyAggregation
    crowded_load: int

    def _anchor_runs(self, block: Block) -> tuple[np.ndarray, np.ndarray, KeyGroups]:
        """Find runs of windows with the same anchor. Return starts, sizes and anchor groups."""
        runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
        for offset, text in zip(block.bounds.tolist(), block.texts.to_pylist()):
            if len(text) >= self.length:
                anchors = window_anchors(text, self.length)
                bounds = run_bounds(anchors)
                run_starts = bounds[:-1]
                runs.append(
                    (run_starts + offset, bounds[1:] - run_starts, anchors[run_starts])
                )
        starts, sizes, anchors = map(np.concatenate, zip(*runs))
        return starts, sizes, KeyGroups(self.census.keys(mix64(anchors)))

    def report(self, block: Block) -> tuple[np.ndarray, Arrays]:
        starts, sizes, anchors = self._anchor_runs(block)
        rows = block.row_at(starts)
        load = anchors.reduce(np.add, sizes // UNIT + 1)
        return anchors.keys, {
            "place": anchors.reduce(np.minimum, starts) // UNIT % 2**16,
            "load": np.minimum(load, np.iinfo(np.uint16).max),
            "several": anchors.reduce(np.minimum, rows)
            < anchors.reduce(np.maximum, rows),
        }

    def assign_shards(
        self, anchors: KeyGroups, stats: Arrays
    ) -> tuple[np.ndarray, Arrays]:
        is_shared = (anchors.sizes > 1) | anchors.reduce(
            np.logical_or, stats["several"]
        )
        load = anchors.reduce(np.add, stats["load"].astype(np.int64))
        first_pos = anchors.reduce(
            np.minimum, stats["block"].astype(np.int64) << 16 | stats["place"]
        )
        bucket = first_pos - first_pos % STRETCHES[np.searchsorted(LOAD_STEPS, load)]
        shard = np.where(
            load > self.crowded_load, SHARD_BY_WINDOW, self._shards(mix64(bucket))
        )
        return anchors.expand(is_shared), {"shard": shard}

    def _shards(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.n_shards)).astype(np.int32)

    def _routed_spans(self, block: Block, notes: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the start, end and shard of each passage in a block, in text order."""
        starts, sizes, anchors = self._anchor_runs(block)
        shared, responses = self.census.answers_for(anchors, notes)
        starts = starts[shared]
        sizes = sizes[shared]
        shards = responses["shard"]
        # Contiguous runs have the same difference between their start and their cumulative size.
        # Runs of skewed anchors are not merged, as shorter runs are more often exact duplicates.
        offsets = lengths_to_bounds(sizes)
        passage_bounds = run_bounds(
            shards, np.where(shards == SHARD_BY_WINDOW, starts, starts - offsets[:-1])
        )
        starts = starts[passage_bounds[:-1]]
        shards = shards[passage_bounds[:-1]]
        return (
            starts,
            starts + np.diff(offsets[passage_bounds]) + self.length - 1,
            shards,
        )

    def _windows(
        self, block: Block, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[Spans, Spans]:
        """Split passages into windows. Return the block's first occurrences and its duplicates.

        Equal windows in one document are either all kept or all removed. Overlapping ones merge
        into one span, so periodic text of any length yields at most one span per byte of its period.
        """
        starts = concat_ranges(starts, ends - starts - self.length + 1)
        codes, is_first = _find_first_occurrences(block, (starts, starts + self.length))
        dup_starts = starts[~is_first]
        # Offset spans by code and row so that only equal windows in the same document merge.
        stride = len(block.data) + len(block.bounds)
        starts = starts[is_first]
        shifted = codes[is_first] * stride + block.row_at(starts) + starts
        starts, ends = (
            edges % stride for edges in merge_spans(shifted, shifted + self.length)
        )
        return block.moved_back(starts, ends), block.merge(
            dup_starts, dup_starts + self.length
        )

    def passages(self, block: Block, notes: pa.Table) -> dict:
        """Emit a block's passages for indexing, each under the first document that contains it.

        Duplicates in the block's later documents are merged and sent to any shard without text.
        """
        starts, ends, shards = self._routed_spans(block, notes)
        _, is_first = _find_first_occurrences(block, (starts, ends))
        skewed = is_first & (shards == SHARD_BY_WINDOW)
        unskewed = is_first & (shards != SHARD_BY_WINDOW)
        windows, dup_windows = self._windows(block, starts[skewed], ends[skewed])
        dup_spans = starts[~is_first], ends[~is_first]
        dup_starts, dup_ends = block.merge(*map(np.append, dup_spans, dup_windows))

        data, starts, ends = block.data.tobytes(), starts[unskewed], ends[unskewed]
        texts = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        window_texts = [
            data[start : start + self.length] for start in windows[0].tolist()
        ]
        shards = np.append(shards[unskewed], self._shards(hash_all(window_texts)))
        starts, ends = map(np.append, (starts, ends), windows)
        starts = np.append(starts, dup_starts)
        return {
            "shard": np.append(
                shards, self._shards(mix64(dup_starts + (block.number << 32)))
            ),
            "block": np.full(len(starts), block.number),
            "doc_id": block.ids[block.row_at(starts)],
            "start": starts,
            "end": np.append(ends, dup_ends),
            "passage": texts + window_texts + [b""] * len(dup_starts),
        }

    def repeats(self, shard: pa.Table) -> dict:
        """Find the spans of a shard's passages covered by windows seen in earlier documents."""
        blocks, doc_ids, starts, ends = (
            shard[name].to_numpy() for name in ("block", "doc_id", "start", "end")
        )
        encoded = shard["passage"].combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        min_doc_ids = KeyGroups(codes).reduce(np.minimum, doc_ids)
        data, bounds = unpack_binary(encoded.dictionary)
        span_bounds, first_offsets, last_offsets = self._repeated_windows(
            data, bounds, min_doc_ids
        )

        sizes = np.diff(bounds)[codes]
        is_duplicate = (doc_ids > min_doc_ids[codes]) | (sizes == 0)
        n_spans = np.where(is_duplicate, 0, np.diff(span_bounds)[codes])
        row_idx = np.repeat(np.arange(len(doc_ids)), n_spans)
        span_idx = concat_ranges(span_bounds[codes], n_spans)
        # Measure from the end, because a single window may represent a longer span.
        tail_lengths = sizes[row_idx] - last_offsets[span_idx] - self.length
        return {
            "block": np.concatenate([blocks[is_duplicate], blocks[row_idx]]),
            "start": np.concatenate(
                [starts[is_duplicate], starts[row_idx] + first_offsets[span_idx]]
            ),
            "end": np.concatenate([ends[is_duplicate], ends[row_idx] - tail_lengths]),
        }

    def _repeated_windows(
        self, data: np.ndarray, bounds: np.ndarray, min_doc_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find runs of windows that also occur in a passage with a smaller ``doc_id``.

        Return the run bounds per passage, and the offsets of each run's first and last window.
        """
        alphabet = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16)
        symbols = np.insert(alphabet[data], bounds[1:], 0)
        sizes = np.diff(bounds) + 1
        bounds = lengths_to_bounds(sizes)
        doc_ranks = np.repeat(
            np.unique(min_doc_ids, return_inverse=True)[1].astype(np.int32), sizes
        )
        is_duplicate = min_by_prefix(symbols, doc_ranks, self.length) < doc_ranks
        # Exclude each passage's trailing windows, which overlap its separator.
        overrun = np.minimum(sizes, self.length)
        is_duplicate[concat_ranges(bounds[1:] - overrun, overrun)] = False
        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False))
        span_bounds = np.searchsorted(edges[::2], bounds)
        passage_starts = np.repeat(bounds[:-1], np.diff(span_bounds))
        return (
            span_bounds,
            edges[::2] - passage_starts,
            edges[1::2] - 1 - passage_starts,
        )


def _extract_spans(block: Block, notes: pa.Table) -> Spans:
    return notes["start"].to_numpy(), notes["end"].to_numpy()


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 50, crowded_load: int = SKEW_LOAD_THRESHOLD
) -> DataFrame:
    """Remove substrings of ``min_length`` bytes or more that also occur under a smaller ``doc_id``.

    Text is compared as UTF-8 bytes. Matches never cross documents, may overlap, and are evaluated
    against the original input. The result has the input columns with the remaining bytes as
    ``text`` (binary, as a removal may split a character), plus ``n_bytes`` (the original size),
    ``n_removed`` and ``removed`` (the maximal byte spans). To limit skew, an anchor with roughly
    ``crowded_load`` or more occurrences is spread across all shards.

    Rows with the same ``doc_id`` are not deduplicated against each other, and repeats within one
    text are kept. A null ``doc_id`` sorts last. A null text is returned as empty.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8")
    corpus = BlockedCorpus.of(docs)
    aggregation = KeyAggregation(
        corpus.count, REPORT_FIELDS, RESPONSE_FIELDS, coarse=True
    )
    n_shards = max(corpus.count, math.ceil(corpus.n_bytes / CORPUS_BYTES_PER_SHARD))
    search = _SubstringSearch(min_length, n_shards, aggregation, crowded_load)
    span_schema = OutputSchema("block int, start long, end long")

    assignments_df = aggregation.take(corpus, search.report, search.assign_shards)
    duplicates_df = (
        corpus.apply(assignments_df, search.passages, OutputSchema(PASSAGE_SCHEMA))
        # Indexing costs far more per byte than Spark assumes when it coalesces small partitions.
        .repartition(shuffle_partitions(docs.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: span_schema.table(**search.repeats(shard)), span_schema.spark
        )
    )
    return corpus.cut(duplicates_df, _extract_spans)
