"""Removing repeated passages by content-defined chunking.

Chunk boundaries depend only on the few bytes around them, so a passage is cut in the same places
wherever it stands, and an insertion disturbs only the chunks next to it.
"""

from __future__ import annotations

import itertools
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from linkloom.llm.arrays import (
    lengths_to_bounds,
    mix64,
    run_bounds,
    sliding_extreme,
    unpack_binary,
)
from linkloom.llm.batches import OutputSchema
from linkloom.llm.blocks import (
    Arrays,
    Block,
    BlockedCorpus,
    KeyAggregation,
    KeyGroups,
    Spans,
)
from linkloom.llm.words import WHITESPACE

MAX_RADII = 6
GEAR_BITS = 16
GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)
# A cut after white space beats any other, and a cut inside a character never wins.
_BOUNDARY_PRIORITY = (
    np.where(np.isin(np.arange(256), list(WHITESPACE)), 2, 1).astype(np.uint32)
    << GEAR_BITS
)
# Where so many bytes on each side of a short run differ from the owner's, no text needs to travel.
CONTEXT_BYTES = 8
# A longer stretch without white space is not kept in one piece.
MAX_WORD_BYTES = 48

REPORT_FIELDS = {
    "owner": np.int64,
    "place": np.uint32,
    "before": np.uint8,
    "after": np.uint8,
}
RESPONSE_FIELDS = REPORT_FIELDS | {"home": np.int32}
MESSAGE_SCHEMA = "block int, source long, size long, runs binary, sure binary"
CONTEXT_SCHEMA = "before binary, after binary"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash ``h = (h << 1) + GEAR[byte]`` after each byte.

    A byte is shifted out after GEAR_BITS steps, so doubling the reach four times gives all values.
    """
    hashes, reach = GEAR_TABLE.take(data), 1
    while reach < GEAR_BITS:
        hashes[reach:] += hashes[:-reach] << reach
        reach *= 2
    return hashes


def chunk_bounds(text: bytes, radius: int) -> list[int]:
    """Cut a text wherever the gear hash is as high as anywhere else within ``radius`` bytes.

    Chunks have about twice ``radius`` bytes. Only where maxima tie, in text with a short period,
    are they as short as that period. One of over MAX_RADII radii is cut again at its best score.
    Unlike a bit mask with a minimum size, the rule has no memory, so two texts agree again right
    after a difference.
    """
    if len(text) <= 2 * radius + 1:
        return [0, len(text)] if text else [0]
    data = np.frombuffer(text, np.uint8)
    scores = (_BOUNDARY_PRIORITY.take(data[:-1]) | gear_hashes(data[:-1])) * (
        data[1:] & 0xC0 != 0x80
    )
    nearby = sliding_extreme(np.maximum, scores, radius)
    rivals = np.maximum(nearby[: -radius - 1], nearby[radius + 1 :])
    cuts = np.flatnonzero(scores[radius:-radius] >= rivals) + (radius + 1)
    bounds = [0, *cuts[scores[cuts - 1] > 0].tolist(), len(text)]
    limit, pieces = MAX_RADII * radius, itertools.pairwise(bounds)
    while long := [(start, end) for start, end in pieces if end - start > limit]:
        pieces = []
        for start, end in long:
            cut = (
                start
                + radius
                + 1
                + int(scores[start + radius : end - radius - 1].argmax())
            )
            bounds.append(cut)
            pieces += (start, cut), (cut, end)
    return sorted(bounds)


def _hash_contexts(block: Block, starts: np.ndarray) -> np.ndarray:
    """A one-byte hash of the FLANK bytes from each start, which may lie just outside the block."""
    data = np.pad(block.data, CONTEXT_BYTES)
    eights = np.ndarray(len(data) - CONTEXT_BYTES + 1, "<u8", data, strides=(1,))
    return mix64(eights[starts + CONTEXT_BYTES]).astype(np.uint8)


def _get_first_occurrences(digests: KeyGroups, facts: Arrays) -> Arrays:
    """Per digest, the facts of its first occurrence in the document with the least id."""
    owner = facts["owner"]
    owns = digests.expand(digests.reduce(np.minimum, owner)) == owner
    first = digests.reduce(
        np.minimum, np.where(owns, np.arange(len(owner)), len(owner))
    )
    return {name: values[first] for name, values in facts.items()}


def _flag_duplicate_chunks(
    digests: KeyGroups, facts: Arrays
) -> tuple[np.ndarray, Arrays]:
    answers = _get_first_occurrences(digests, facts | {"home": facts["block"]})
    return digests.expand(answers["owner"]) < facts["owner"], answers


def _common_prefix_length(one: bytes, other: bytes) -> int:
    """The length of the common prefix."""
    size = min(len(one), len(other))
    difference = int.from_bytes(one[:size], "big") ^ int.from_bytes(other[:size], "big")
    return size - (difference.bit_length() + 7) // 8


def _find_safe_boundary(text: bytes, places: range) -> int:
    """The first of some places that splits no word, or else the first that splits no character."""
    for at in places:
        if at in (0, len(text)) or text[at - 1] in WHITESPACE or text[at] in WHITESPACE:
            return at
    return next((at for at in places if text[at] & 0xC0 != 0x80), places[-1])


@dataclass(frozen=True)
class _ChunkSearch:
    """The steps of one search, as tasks run them."""

    radius: int
    min_bytes: int
    census: KeyAggregation

    @property
    def _reach(self) -> int:
        """How far to compare around a run. A longer match holds another chunk, which goes on."""
        return max(self.min_bytes, 2 * (MAX_RADII + 1) * self.radius + GEAR_BITS)

    def _periodic_windows(self, block: Block, bounds: np.ndarray) -> np.ndarray:
        """The starts of windows of ``min_bytes`` that cover each periodic stretch in every phase.

        Maxima tie only some way into a stretch, so its true ends are found by comparing bytes.
        """
        sizes = np.diff(bounds)
        rows = block.row_at(bounds[:-1])
        data = block.data.tobytes()
        runs = run_bounds(rows, sizes)
        found = [np.empty(0, np.int64)]
        for run in np.flatnonzero(
            sizes[runs[:-1]] <= min(self.radius, self.min_bytes)
        ).tolist():
            period = int(sizes[runs[run]])
            row = rows[runs[run]]
            start, end = bounds[runs[run : run + 2]].tolist()
            behind = data[max(start - self._reach, block.bounds[row]) : start + period][
                ::-1
            ]
            ahead = data[end - period : min(end + self._reach, block.bounds[row + 1])]
            first = start - _common_prefix_length(behind, behind[period:])
            last = end + _common_prefix_length(ahead, ahead[period:]) - self.min_bytes
            if first <= last:
                tiles = [
                    *range(first, last, self.min_bytes // period * period),
                    last - period + 1,
                ]
                found.append(
                    np.add.outer(tiles, range(period)).clip(first, last).ravel()
                )
        return np.concatenate(found)

    def _chunks(self, block: Block) -> tuple[Spans, KeyGroups, Arrays]:
        """The spans of a block's chunks, the chunks grouped by digest, and their facts.

        A single period would match any short run of it, so it is widened to ``min_bytes``.
        """
        sizes = [
            np.diff(chunk_bounds(text, self.radius)) for text in block.texts.to_pylist()
        ]
        bounds = lengths_to_bounds(np.concatenate([np.empty(0, np.int64), *sizes]))
        starts, ends = bounds[:-1].copy(), bounds[1:].copy()
        short = np.flatnonzero(ends - starts <= min(self.radius, self.min_bytes))
        rows = block.row_at(starts[short])
        ends[short] = np.minimum(starts[short] + self.min_bytes, block.bounds[rows + 1])
        starts[short] = np.maximum(ends[short] - self.min_bytes, block.bounds[rows])
        windows = self._periodic_windows(block, bounds)
        starts, ends = np.append(starts, windows), np.append(
            ends, windows + self.min_bytes
        )
        data = block.data.tobytes()
        chunks = (
            data[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
        )
        digests = KeyGroups(np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64))
        facts = {
            "owner": block.ids[block.row_at(starts)],
            "place": starts,
            "before": _hash_contexts(block, starts - CONTEXT_BYTES),
            "after": _hash_contexts(block, ends),
        }
        return (starts, ends), digests, facts

    def report(self, block: Block) -> tuple[np.ndarray, Arrays]:
        _, digests, facts = self._chunks(block)
        return digests.keys, _get_first_occurrences(digests, facts)

    def ask(self, block: Block, notes: pa.Table) -> dict:
        """Ask the owners' blocks for the bytes around each run of chunks that could be long enough.

        A question is put once, however many copies it is for. In a last row, the block tells itself
        where those copies are, and which spans go in any case.
        """
        (starts, ends), digests, own = self._chunks(block)
        first = {
            name: digests.expand(values)
            for name, values in _get_first_occurrences(digests, own).items()
        }
        first["home"] = np.full(len(starts), block.number)
        owned_elsewhere, answers = self.census.answers_for(digests, notes)
        for name, values in answers.items():
            first[name][owned_elsewhere] = values
        repeated = np.flatnonzero(first["owner"] < own["owner"])
        sure = np.column_stack(block.merge(starts[repeated], ends[repeated]))
        sure = sure[sure[:, 1] - sure[:, 0] >= self.min_bytes]

        # A run is a stretch of chunks that follow one another in their owner too.
        sources = first["home"] << 32 | first["place"]
        jumps = np.cumsum((starts > np.roll(ends, 1)) | (starts < np.roll(starts, 1)))
        steady = block.row_at(starts), jumps, first["owner"], sources - starts
        runs = run_bounds(
            repeated - np.arange(len(repeated)), *(x[repeated] for x in steady)
        )
        heads = repeated[runs[:-1]]
        tails = repeated[runs[1:] - 1]
        sizes = ends[tails] - starts[heads]
        hopeful = sizes + 2 * CONTEXT_BYTES > self.min_bytes
        hopeful |= first["before"][heads] == own["before"][heads]
        hopeful |= first["after"][tails] == own["after"][tails]
        runs = np.column_stack([sources[heads], sizes, starts[heads]])[hopeful]
        sources, sizes = np.unique(runs[:, :2], axis=0).T
        return {
            "block": np.append(sources >> 32, block.number),
            "asker": np.full(len(sources) + 1, block.number),
            "source": np.append(sources, 0),
            "size": np.append(sizes, 0),
            "runs": [b""] * len(sources) + [runs.tobytes()],
            "sure": [b""] * len(sources) + [sure.tobytes()],
        }

    def answer(self, block: Block, questions: pa.Table) -> dict:
        """Return each question to its asker, with the owner's bytes before and after the run."""
        sizes = questions["size"].to_numpy()
        starts = questions["source"].to_numpy() % 2**32
        reach = self._reach * (sizes > 0)
        ends, data = starts + sizes, block.data.tobytes()
        lows = np.maximum(starts - reach, block.bounds[block.row_at(starts)])
        highs = np.minimum(
            ends + reach, block.bounds[np.searchsorted(block.bounds, ends)]
        )
        return {
            name: questions[name] for name in ("source", "size", "runs", "sure")
        } | {
            "block": questions["asker"],
            "before": [
                data[low:start] for low, start in zip(lows.tolist(), starts.tolist())
            ],
            "after": [
                data[end:high] for end, high in zip(ends.tolist(), highs.tolist())
            ],
        }

    def repeats(self, block: Block, answers: pa.Table) -> Spans:
        """The spans to remove: runs grown to the true ends of their match, cut back to words."""
        columns = (
            answers[name].to_pylist() for name in ("source", "size", "before", "after")
        )
        around = {(source, size): sides for source, size, *sides in zip(*columns)}
        runs = unpack_binary(answers["runs"], np.int64)[0].reshape(-1, 3)
        texts = block.texts.to_pylist()
        origins = block.bounds.tolist()
        spans = array("q", unpack_binary(answers["sure"])[0].tobytes())
        for source, size, start, row in zip(
            *map(memoryview, (*runs.T, block.row_at(runs[:, 2])))
        ):
            (before, after), text, at = (
                around[source, size],
                texts[row],
                start - origins[row],
            )
            n_before = _common_prefix_length(
                before[::-1], text[max(0, at - len(before)) : at][::-1]
            )
            n_after = _common_prefix_length(
                after, text[at + size : at + size + len(after)]
            )
            if n_before + size + n_after >= self.min_bytes:
                spans.extend((start - n_before, start + size + n_after))

        starts, ends = block.merge(*np.array(spans, np.int64).reshape(-1, 2).T)
        for span, row in enumerate(block.row_at(starts).tolist()):
            places = range(starts[span] - origins[row], ends[span] - origins[row] + 1)
            starts[span] = origins[row] + _find_safe_boundary(
                texts[row], places[:MAX_WORD_BYTES]
            )
            ends[span] = origins[row] + _find_safe_boundary(
                texts[row], places[::-1][:MAX_WORD_BYTES]
            )
        return starts[starts < ends], ends[starts < ends]


def remove_duplicate_chunks(
    docs: DataFrame, radius: int = 14, min_bytes: int = 100
) -> DataFrame:
    """Cut out of each text the passages that a document with a smaller ``doc_id`` also has.

    Chunks are compared by a 64-bit digest, and the least ``doc_id`` that holds one is its owner.
    Each run of repeated chunks is extended, byte by byte, as far as it agrees with its owner. It
    goes if it then has at least ``min_bytes`` bytes, so common phrases stay. A passage too short to
    hold one whole chunk is not noticed. Cuts fall between words where there are any, and never
    inside a character. The result has the input's columns with the shortened ``text``, and
    ``n_bytes`` (before), ``n_removed`` and ``removed``, the list of byte spans in the original.

    Rows that share a ``doc_id`` take nothing from each other, and repeats within one text stay. A
    null ``doc_id`` counts as the greatest. A null text comes back empty.
    """
    if radius < 1:
        raise ValueError("radius must be positive")
    blocks = BlockedCorpus.of(docs)
    census = KeyAggregation(blocks.count, REPORT_FIELDS, RESPONSE_FIELDS, coarse=False)
    search = _ChunkSearch(radius, min_bytes, census)
    owners = census.take(blocks, search.report, _flag_duplicate_chunks)
    questions = blocks.apply(
        owners, search.ask, OutputSchema(f"{MESSAGE_SCHEMA}, asker int")
    )
    answers = blocks.apply(
        questions, search.answer, OutputSchema(f"{MESSAGE_SCHEMA}, {CONTEXT_SCHEMA}")
    )
    shortened = blocks.cut(answers, search.repeats)
    return shortened.withColumn("text", col("text").cast("string"))
