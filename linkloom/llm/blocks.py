"""Aggregate fingerprints across a corpus without shuffling one row per occurrence.

Documents are hash-partitioned by id into *blocks* of roughly equal size, so neither a single source
nor a group of duplicates causes skew. In a ``KeyAggregation``, each block emits one partial
aggregate per distinct fingerprint. The partials are shuffled into buckets by fingerprint and
reduced, and only the relevant results are sent back to the blocks. All data exchanged between one
block and one bucket is packed into a single row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from linkloom.llm.arrays import (
    lengths_to_bounds,
    merge_spans,
    build_struct_lists,
    pack_binary,
    run_bounds,
    run_sums,
    unpack_binary,
)
from linkloom.llm.batches import OutputSchema, quoted, ship_library, text_bytes
from linkloom.runtime.skew import HotKeySalts

# Estimated per-row overhead in bytes, excluding the text.
ROW_BYTES = 32
MIN_BLOCK_BYTES = 2**18
BLOCK_BYTES = 4 * 2**20
MAX_BLOCK_BYTES = 32 * 2**20
MANY_BLOCKS = 4096
LAST_ID = np.iinfo(np.int64).max
CUT_COLUMNS = ("n_bytes", "n_removed", "removed")
CUT_SCHEMA = (
    "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>"
)

Arrays = dict[str, np.ndarray]
Fields = Mapping[str, type]
Spans = tuple[np.ndarray, np.ndarray]


def block_count(n_bytes: int, cores: int) -> int:
    """Choose the number of blocks for a corpus.

    Small corpora are spread across the cores. Very large ones use larger blocks to pack more data
    into each shuffled row.
    """
    block_size = min(max(BLOCK_BYTES, n_bytes / MANY_BLOCKS), MAX_BLOCK_BYTES)
    return max(
        1, min(cores, n_bytes // MIN_BLOCK_BYTES), math.ceil(n_bytes / block_size)
    )


class Block:
    """One block's rows, sorted so their order is deterministic across passes and retries.

    In ``ids``, a null ``doc_id`` is replaced with the largest possible id.
    """

    def __init__(self, key: tuple, rows: pa.Table) -> None:
        self.number = key[0].as_py()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = self.rows["doc_id"].fill_null(LAST_ID).to_numpy()
        self.texts = self.rows["text"].combine_chunks()
        self.data, self.bounds = unpack_binary(self.texts)

    def row_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the row index for each byte offset into ``data``."""
        return np.searchsorted(self.bounds, offsets, "right") - 1

    def merge(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Merge overlapping or adjacent spans of ``data`` within each document."""
        # Shift spans by their row index so they cannot merge across document boundaries.
        row_indices = self.row_at(starts)
        return self.moved_back(*merge_spans(starts + row_indices, ends + row_indices))

    def moved_back(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Convert spans shifted by their row index back to offsets into ``data``."""
        row_indices = (
            np.searchsorted(self.bounds + np.arange(len(self.bounds)), starts, "right")
            - 1
        )
        return starts - row_indices, ends - row_indices


class KeyGroups:
    """A group-by index for aggregating values by key in NumPy."""

    def __init__(self, keys: np.ndarray) -> None:
        self._order = np.argsort(keys)
        sorted_keys = keys[self._order]
        bounds = run_bounds(sorted_keys)
        self._starts = bounds[:-1]
        self.keys = sorted_keys[self._starts]
        self.sizes = np.diff(bounds)

    def reduce(self, function: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Return one aggregate per distinct key."""
        return function.reduceat(values[self._order], self._starts)

    def expand(self, group_values: np.ndarray) -> np.ndarray:
        """Repeat each group's value for all its members, in the original input order."""
        values = np.empty(len(self._order), group_values.dtype)
        values[self._order] = np.repeat(group_values, self.sizes)
        return values


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus with the columns ``block``, ``doc_id``, ``text`` (bytes) and optionally ``rest``."""

    rows: DataFrame
    count: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> BlockedCorpus:
        """Measure a corpus and partition it into blocks. Other columns go in the ``rest`` struct."""
        ship_library(docs.sparkSession)
        n_rows, n_bytes = docs.agg(F.count("*"), F.sum(length(text_bytes()))).first()
        n_bytes = (n_bytes or 0) + ROW_BYTES * n_rows
        n_blocks = block_count(
            n_bytes, docs.sparkSession.sparkContext.defaultParallelism
        )
        doc_id = col("doc_id").cast("long")
        text = text_bytes().alias("text")
        passthrough_cols = docs.drop("doc_id", "text", *CUT_COLUMNS).columns
        rest = (
            [struct(*map(quoted, passthrough_cols)).alias("rest")]
            if passthrough_cols
            else []
        )

        def assign_blocks(*columns: Column) -> DataFrame:
            block = pmod(xxhash64(*columns), lit(n_blocks)).cast("int").alias("block")
            return docs.select(block, doc_id, text, *rest)

        if HotKeySalts.find(docs.select("doc_id"), "doc_id", n_rows).counts:
            # Many rows may be identical, so hash a generated row id to avoid skew. These ids are
            # nondeterministic, so checkpoint to keep the block assignment stable.
            return cls(
                assign_blocks(monotonically_increasing_id()).checkpoint(),
                n_blocks,
                n_bytes,
            )
        return cls(assign_blocks(doc_id, text), n_blocks, n_bytes)

    def apply(
        self,
        side_input: DataFrame,
        block_fn: Callable[[Block, pa.Table], Mapping],
        output_schema: OutputSchema,
    ) -> DataFrame:
        """Cogroup the corpus with ``side_input`` on ``block`` and apply ``block_fn`` per block."""

        def apply_to_block(key, rows, side_rows):
            return output_schema.table(**block_fn(Block(key, rows), side_rows))

        # Re-alias the columns to avoid ambiguity, since the side input derives from the same rows.
        blocks = self.rows.toDF(*self.rows.columns).groupBy("block")
        return blocks.cogroup(side_input.groupBy("block")).applyInArrow(
            apply_to_block, output_schema.spark
        )

    def cut(
        self, side_input: DataFrame, select_spans: Callable[[Block, pa.Table], Spans]
    ) -> DataFrame:
        """Remove the spans of ``Block.data`` returned by ``select_spans``.

        Spans must not cross document boundaries. The result has the corpus's columns, with the
        remaining bytes as ``text``, plus CUT_COLUMNS.
        """
        schema = StructType.fromDDL(f"doc_id long, text binary, {CUT_SCHEMA}")
        passthrough_fields = [
            field for field in self.rows.schema if field.name == "rest"
        ]
        output_schema = OutputSchema(StructType([*schema, *passthrough_fields]))

        def remove_block_spans(block: Block, side_rows: pa.Table) -> Mapping:
            columns = dict(zip(block.rows.column_names, block.rows.columns))
            return columns | _remove_spans(block, *select_spans(block, side_rows))

        rest = ["rest.*"] if passthrough_fields else []
        return self.apply(side_input, remove_block_spans, output_schema).select(
            "doc_id", "text", *rest, *CUT_COLUMNS
        )


def _remove_spans(block: Block, starts: np.ndarray, ends: np.ndarray) -> dict:
    starts, ends = block.merge(starts, ends)
    span_bounds = np.searchsorted(starts, block.bounds)
    doc_starts = block.bounds[block.row_at(starts)]
    segment_bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(block.data)]]
    )
    keep_mask = np.repeat(
        np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds)
    )
    n_bytes = np.diff(block.bounds)
    n_removed = run_sums(ends - starts, span_bounds)
    return {
        "text": pack_binary(
            block.data[keep_mask], lengths_to_bounds(n_bytes - n_removed)
        ),
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "removed": build_struct_lists(
            span_bounds, start=starts - doc_starts, end=ends - doc_starts
        ),
    }


@dataclass(frozen=True)
class KeyAggregation:
    """A two-phase aggregation by key.

    ``reported`` defines the fields of the partial aggregates, and ``answered`` those of the results.

    The top bits of a 64-bit key determine its bucket. A ``coarse`` aggregation shuffles only the
    next 32 bits, so about one key in ten thousand collides with another. This is suitable for
    prefilters that are followed by an exact check.
    """

    n_blocks: int
    reported: Fields
    answered: Fields
    coarse: bool

    @property
    def _bucket_shift(self) -> int:
        return 64 - self.n_blocks.bit_length()

    @property
    def _dropped_bits(self) -> int:
        return self._bucket_shift - 32 if self.coarse else 0

    @property
    def _sent_type(self) -> type:
        return np.uint32 if self.coarse else np.uint64

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Convert well-mixed hashes to aggregation keys, zeroing the low bits if ``coarse``."""
        return hashes >> self._dropped_bits << self._dropped_bits

    def take(
        self,
        blocks: BlockedCorpus,
        map_fn: Callable[[Block], tuple[np.ndarray, Arrays]],
        reduce_fn: Callable[[KeyGroups, Arrays], tuple[np.ndarray, Arrays]],
    ) -> DataFrame:
        """Run the aggregation and return its results as a side input for the blocks.

        ``map_fn`` returns a block's sorted distinct keys and their partial aggregates.
        ``reduce_fn`` receives a bucket's partials, each with its source ``block``. It selects which
        partials receive a result and computes the result for each distinct key.
        """
        partial_schema = _packed_schema(self.reported)
        result_schema = _packed_schema(self.answered)

        def map_block(key, rows):
            block = Block(key, rows)
            keys, partials = map_fn(block)
            block_ids = np.full(len(keys), block.number)
            return partial_schema.table(
                **self._packed(block_ids, keys, partials, self.reported)
            )

        def reduce_bucket(rows):
            keys, partials = self._unpacked(rows.sort_by("block"), self.reported)
            groups = KeyGroups(keys)
            selected, results = reduce_fn(groups, partials)
            results = {
                name: groups.expand(values)[selected]
                for name, values in results.items()
            }
            packed = self._packed(
                partials["block"][selected], keys[selected], results, self.answered
            )
            return result_schema.table(**packed)

        partials_df = blocks.rows.groupBy("block").applyInArrow(
            map_block, partial_schema.spark
        )
        return partials_df.groupBy("bucket").applyInArrow(
            reduce_bucket, result_schema.spark
        )

    def answers_for(
        self, groups: KeyGroups, side_rows: pa.Table
    ) -> tuple[np.ndarray, Arrays]:
        """Return the indices of a block's key occurrences that have a result, and those results."""
        keys, results = self._unpacked(side_rows.sort_by("bucket"), self.answered)
        result_indices = np.full(len(groups.keys), -1)
        result_indices[np.searchsorted(groups.keys, keys)] = np.arange(len(keys))
        result_indices = groups.expand(result_indices)
        matched = np.flatnonzero(result_indices >= 0)
        return matched, {
            name: results[name][result_indices[matched]] for name in self.answered
        }

    def _packed(
        self, block_ids: np.ndarray, keys: np.ndarray, values: Arrays, fields: Fields
    ) -> dict:
        buckets = keys >> self._bucket_shift
        bounds = run_bounds(block_ids, buckets)
        return {
            "block": block_ids[bounds[:-1]],
            "bucket": buckets[bounds[:-1]],
            "keys": pack_binary(
                (keys >> self._dropped_bits).astype(self._sent_type), bounds
            ),
            **{
                name: pack_binary(values[name].astype(dtype), bounds)
                for name, dtype in fields.items()
            },
        }

    def _unpacked(self, rows: pa.Table, fields: Fields) -> tuple[np.ndarray, Arrays]:
        encoded_keys, bounds = unpack_binary(rows["keys"], self._sent_type)
        buckets = np.repeat(
            rows["bucket"].to_numpy().astype(np.uint64), np.diff(bounds)
        )
        keys = (
            buckets << self._bucket_shift
            | encoded_keys.astype(np.uint64) << self._dropped_bits
        )
        values = {
            name: unpack_binary(rows[name], dtype)[0] for name, dtype in fields.items()
        }
        return keys, values | {
            "block": np.repeat(rows["block"].to_numpy(), np.diff(bounds))
        }


def _packed_schema(fields: Fields) -> OutputSchema:
    packed_ddl = ", ".join(f"{name} binary" for name in ("keys", *fields))
    return OutputSchema(f"block int, bucket int, {packed_ddl}")
