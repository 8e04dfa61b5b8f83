"""Tests for splitting documents into pieces and bin-packing them into sequences."""

import bisect
import random
from collections import defaultdict

import numpy as np
import pytest

from linkloom.llm import packing
from linkloom.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    min_new_sequences,
)
from linkloom.llm.tokens import Vocabulary
from linkloom.runtime.ordering import BLOCK_COLUMN, sorted_blocks
from linkloom.runtime.workspace import PARTITIONS_SETTING, session_settings
from tests.llm.corpora import edge_case_rows, documents, sorted_rows, reference_encoder
from tests.support.plain import frame


def count_sequences(packed_rows, capacity):
    """Return the sequence count, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def test_packing_efficiency_is_close_to_sequential_best_fit(
    spark, work, as_if_large, small_partitions
):
    rng = random.Random(0)
    lengths = [min(int(rng.lognormvariate(6.3, 1)) + 1, 2048) for _ in range(2000)]
    lengths += [1] * 1500 + [700] * 500
    rows = [(n % 3000, length, "old", n) for n, length in enumerate(lengths)]
    pieces_df = frame(
        spark, rows, "piece_id long, length long, offset string, row long"
    )
    packed_rows = pack_pieces(pieces_df, work).collect()
    assert sorted((row.row, row.length) for row in packed_rows) == list(
        enumerate(lengths)
    )
    assert count_sequences(packed_rows, 2048) <= 1.01 * count_best_fit_bins(
        lengths, 2048
    )


def test_partitions_per_round_depend_on_piece_count(
    spark, work, as_if_large, small_partitions, monkeypatch
):
    block_counts = []

    def sorted_blocks_spy(*args):
        blocks_df = sorted_blocks(*args)
        block_counts.append(len({row[BLOCK_COLUMN] for row in blocks_df.collect()}))
        return blocks_df

    monkeypatch.setattr(packing, "sorted_blocks", sorted_blocks_spy)
    with session_settings(spark, {PARTITIONS_SETTING: "200"}):
        packed_df = pack_pieces(
            frame(spark, [(50,)] * 3000, "length int"), work, capacity=100
        )
    assert set(block_counts) == {3}
    assert count_sequences(packed_df.collect(), 100) == 1500


def test_competing_pieces_get_best_and_second_best_fit(spark, work):
    pieces_df = frame(spark, [(60,), (75,), (78,), (90,), (21,), (21,)], "length int")
    packed_rows = pack_pieces(pieces_df, work, capacity=100).collect()
    assert sorted(row.offset for row in packed_rows if row.length == 21) == [75, 78]


def test_min_new_sequences_returns_lower_bound():
    def histogram(*sizes):
        return np.bincount(np.array(sizes, int), minlength=11)

    assert min_new_sequences(histogram(6, 6, 6), histogram()) == 3
    assert min_new_sequences(histogram(4, 4, 4), histogram(3, 3, 3, 3)) == 2
    assert min_new_sequences(histogram(4, 4, 1), histogram(9)) == 0


def test_pieces_and_sequences_preserve_token_ids(spark, work):
    rows = edge_case_rows()
    encode = reference_encoder("word_bpe_49k.json", 0)
    expected = [
        (
            doc_id,
            pos // 64,
            pos,
            len(ids[pos : pos + 64]),
            np.array(ids[pos : pos + 64], "<u4").tobytes(),
        )
        for doc_id, ids in ((doc_id, encode(text)) for doc_id, text in rows)
        for pos in range(0, len(ids), 64)
    ]
    vocabulary = Vocabulary.load(spark, "word_bpe_49k.json", 0)
    pieces_df = split_into_pieces(documents(spark, rows, "length"), vocabulary, 64)
    packed_df = work.save(pack_pieces(pieces_df, work, 64))
    packed_rows = packed_df.collect()
    assert sorted_rows(row[:5] for row in packed_rows) == sorted_rows(expected)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(packed_rows, 64)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_empty_input_produces_no_sequences(spark, work):
    assert pack_pieces(frame(spark, [], "length int"), work).collect() == []


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(spark, work, length):
    with pytest.raises(ValueError, match="every length"):
        pack_pieces(frame(spark, [(length,)], "length int"), work)
