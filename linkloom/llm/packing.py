"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each round range-partitions and sorts the pending pieces together with the gaps (free space) of the
open sequences, largest first. In this order, a piece's best fit is the nearest preceding gap not
taken by a larger piece, so the assignment reduces to bracket matching. A prefix sum gives each row
its nesting depth, and a matched gap and piece are adjacent among the rows of that depth. Pieces
with the same best fit are assigned in rank order, with later ones falling back to the next gaps.
The gap sizes are then updated, and unplaced pieces carry over to the next round.

Pieces are processed in bands of decreasing size, so small pieces do not fragment the gaps that
larger ones need. The number of rounds scales with the log of the capacity, not with corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from linkloom.llm.arrays import pack_binary, concat_ranges
from linkloom.llm.batches import (
    OutputSchema,
    select_id_and_bytes,
    ship_library,
    iter_slices,
    repartition_small_corpus,
)
from linkloom.llm.tokens import Vocabulary
from linkloom.runtime.ordering import BLOCK_COLUMN, ROW_COLUMN, sorted_blocks
from linkloom.runtime.workspace import Workspace

CAPACITY = 2048
ROWS_PER_TASK = 2_000_000
# Each state row is either a pending piece (null sequence_id) or a gap (null piece_id).
STATE = ("piece_id", "sequence_id", "size")


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents, splitting only those longer than ``capacity`` into pieces of that length.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``ids`` (little-endian uint32). A null or empty text produces one piece with only
    the end token. Duplicate rows each produce their own pieces.
    """
    ship_library(docs.sparkSession)
    schema = OutputSchema("doc_id long, piece int, start long, length long, ids binary")

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in iter_slices(batch["text"])
        ):
            ids, bounds = vocabulary.encode(rows["text"])
            n_pieces = -(-np.diff(bounds) // capacity)
            row = np.repeat(np.arange(len(rows)), n_pieces)
            piece = concat_ranges(0, n_pieces)
            piece_bounds = np.append(bounds[row] + piece * capacity, len(ids))
            yield schema.batch(
                doc_id=rows["doc_id"].take(row),
                piece=piece,
                start=piece * capacity,
                length=np.diff(piece_bounds),
                ids=pack_binary(ids, piece_bounds),
            )

    return repartition_small_corpus(select_id_and_bytes(docs)).mapInArrow(
        split_batches, schema.spark
    )


def min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, given piece and gap counts by size.

    Pieces of at least a given size fit only in gaps of at least that size. Any excess, in tokens or
    in piece count, requires new sequences, so opening this many never wastes one.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    lower_bound = 0
    for min_size in np.flatnonzero(piece_counts).tolist():
        excess_tokens = int(
            (piece_counts[min_size:] - gap_counts[min_size:]) @ sizes[min_size:]
        )
        excess_pieces = int(
            piece_counts[min_size:].sum() - gap_counts @ (sizes // min_size)
        )
        lower_bound = max(
            lower_bound,
            -(-excess_tokens // capacity),
            -(-excess_pieces // (capacity // min_size)),
        )
    return lower_bound


def _counts_by_size(state: DataFrame, capacity: int, work: Workspace) -> np.ndarray:
    """Count pieces and gaps by size. Collects at most two rows per size to the driver."""
    counts = np.zeros((2, capacity + 1), np.int64)
    by_size = work.adopt(state).groupBy(col("piece_id").isNull(), "size").count()
    for is_gap, size, n in by_size.collect():
        counts[int(is_gap), size] = n
    return counts


def _add_gap_offers(
    state: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Explode large gaps into multiple offers so that they can take several pieces per round.

    Each successive offer is the space left after placing one more piece of the largest size.
    ``room`` holds the full gap size. The number of offers is bounded by a small multiple of the
    number of pieces and gaps.
    """
    smallest, largest = np.flatnonzero(piece_counts)[[0, -1]].tolist()
    max_extra_offers = min(
        4 * math.ceil(piece_counts.sum() / gap_counts[largest:].sum()),
        len(gap_counts) // largest + 1,
    )
    size = col("size")
    is_piece = col("piece_id").isNotNull()
    min_offer = greatest(size - max_extra_offers * largest, lit(smallest))
    stop = when(is_piece | (size < smallest), size).otherwise(min_offer)
    offers = explode(sequence(size, stop, lit(-largest))).alias("size")
    return state.select("piece_id", "sequence_id", size.alias("room"), offers)


def _match_pieces_to_gaps(blocks: DataFrame) -> DataFrame:
    """Assign each piece the ``sequence_id`` and ``room`` of its matched gap, if any."""
    is_piece = col("piece_id").isNotNull()
    rows = blocks.withColumn("step", when(is_piece, -1).otherwise(1))
    step = col("step")
    run_keys = [BLOCK_COLUMN, "size", "step"]
    runs = rows.groupBy(*run_keys).agg(
        F.min(ROW_COLUMN).alias("first"), F.sum(step).alias("change")
    )
    start_depth = F.sum("change").over(Window.orderBy("first")) - col("change")
    # Small enough to broadcast: at most two runs per size, plus one per block.
    run_depths = broadcast(runs.select(*run_keys, "first", start_depth.alias("before")))
    depth = (
        col("before")
        + step * (col(ROW_COLUMN) - col("first"))
        + (~is_piece).cast("int")
    )
    depth_window = Window.partitionBy("depth").orderBy(ROW_COLUMN)
    gap_columns = {
        name: when(is_piece, lag(name).over(depth_window)).otherwise(col(name))
        for name in ("sequence_id", "room")
    }
    return (
        rows.join(run_depths, run_keys)
        .withColumn("depth", depth)
        .withColumns(gap_columns)
    )


def _apply_placements(matched: DataFrame, capacity: int) -> DataFrame:
    """Compute each placed piece's ``offset``, and keep one row per gap with its remaining size."""
    size = col("size")
    room = col("room")
    is_piece = col("piece_id").isNotNull()
    unmatched_key = when(col("sequence_id").isNull(), col("piece_id"))
    window = Window.partitionBy("sequence_id", unmatched_key).orderBy(
        asc_nulls_last("piece_id")
    )
    used = F.sum(when(is_piece, size).otherwise(0)).over(window)
    return (
        matched.filter(is_piece | (size == room))
        .withColumn("used", used)
        .select(
            "piece_id",
            "sequence_id",
            when(is_piece, size)
            .otherwise(room - col("used"))
            .cast("int")
            .alias("size"),
            when(is_piece, capacity - room + col("used") - size).alias("offset"),
        )
    )


def _band_floor(largest: int, capacity: int) -> int:
    """Return the size at or below which pieces are deferred to a later round."""
    return min(largest // 2, capacity // 4) if largest > capacity // 8 else 0


def _run_placement_rounds(
    queue: DataFrame, capacity: int, work: Workspace
) -> Iterator[DataFrame]:
    """Yield each round's placements until all pieces are placed.

    Each round places at least the largest pending piece, and usually its whole size band.
    """
    state = queue.limit(0)
    n_sequences = 0
    ceiling = capacity
    queued_counts, gap_counts = _counts_by_size(queue, capacity, work)
    piece_counts = np.zeros_like(queued_counts)
    while (sizes := np.flatnonzero(queued_counts + piece_counts)).size:
        floor = _band_floor(int(sizes[-1]), capacity)
        band = queue.filter(col("size").between(floor + 1, ceiling))
        piece_counts[floor + 1 :] += queued_counts[floor + 1 :]
        queued_counts[floor + 1 :], ceiling = 0, floor

        n_new = min_new_sequences(piece_counts, gap_counts)
        new_sequences = work.spark.range(
            n_sequences, n_sequences + n_new, 1, n_new // ROWS_PER_TASK + 1
        )
        usable = state.filter(col("size") >= int(sizes[0]))
        state = usable.union(band).union(
            new_sequences.select(lit(None), "id", lit(capacity))
        )
        gap_counts[capacity] += n_new
        n_sequences += n_new

        sort_keys = [desc("size"), asc_nulls_first("piece_id"), "sequence_id"]
        blocks = sorted_blocks(
            _add_gap_offers(state, piece_counts, gap_counts), sort_keys, work
        )
        round_result = work.save(
            _apply_placements(_match_pieces_to_gaps(blocks), capacity)
        )
        work.release(blocks)
        yield round_result.filter(col("offset").isNotNull()).drop("size")
        state = round_result.filter(col("offset").isNull()).select(*STATE)
        piece_counts, gap_counts = _counts_by_size(state, capacity, work)


def pack_pieces(
    pieces: DataFrame, work: Workspace, capacity: int = CAPACITY
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and the ``offset`` within that sequence.

    Sequences are filled contiguously from 0 to at most ``capacity``. The placement rounds use only
    lengths, so their partitioning scales with the number of pieces rather than corpus size. The
    other columns are joined back at the end. Pieces of equal length are placed in input order.
    Raises ValueError if a length is null, below 1 or above ``capacity``.
    """
    length = col("length")
    payload = pieces.drop("sequence_id", "offset")
    piece_id = monotonically_increasing_id().alias("piece_id")
    indexed = payload.select(piece_id, length, struct("*").alias("row"))
    indexed = work.save(indexed, valid=count_if(length.between(1, capacity)))
    if work.measure(indexed, "valid") < work.count(indexed):
        raise ValueError(f"every length must be from 1 to {capacity}")
    null_long = lit(None).cast("long")
    queue = indexed.select("piece_id", null_long, length.cast("int")).toDF(*STATE)
    empty_placements = queue.select(
        "piece_id", "sequence_id", null_long.alias("offset")
    ).limit(0)
    with work.looping(work.count(indexed)):
        placements = reduce(
            DataFrame.union,
            _run_placement_rounds(queue, capacity, work),
            empty_placements,
        )
    return indexed.join(placements, "piece_id").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
