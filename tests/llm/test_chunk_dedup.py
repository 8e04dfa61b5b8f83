"""Tests for content-defined chunking and chunk deduplication."""

import itertools
import re

import numpy as np
import pytest

from linkloom.llm.blocks import BlockedCorpus
from linkloom.llm.chunk_dedup import (
    GEAR_TABLE,
    chunk_bounds,
    gear_hashes,
    remove_duplicate_chunks,
)
from tests.llm.corpora import edge_case_rows, documents, sorted_rows, generate_text


def split_chunks(text, radius=14):
    data = (text or "").encode()
    return [
        data[start:end] for start, end in itertools.pairwise(chunk_bounds(data, radius))
    ]


def test_gear_hashes_match_rolling_hash_definition():
    data = np.frombuffer(generate_text(50, 1, "bb").encode(), np.uint8)
    expected = itertools.accumulate(
        GEAR_TABLE[data].tolist(), lambda h, gear: ((h << 1) + gear) % 2**16
    )
    assert gear_hashes(data).tolist() == list(expected)


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(2000, 1)
    before = split_chunks(text)
    after = split_chunks(f"new start {text[:5000]} new middle {text[5000:]}")
    assert b"".join(before) == text.encode()
    assert min(map(len, before)) > 14
    assert len(before) > 300
    assert len(set(before) - set(after)) <= 6


def test_text_without_spaces_splits_on_character_boundaries():
    chunks = split_chunks(generate_text(300, 1, "cc").replace(" ", "語"))
    assert len([chunk.decode() for chunk in chunks]) > 50


def reference_duplicate_spans(rows):
    """Yield each row's id, bytes and duplicate mask, computed by brute force.

    The mask marks whole words covered by 100-byte windows that also occur under a smaller id.
    """
    first_doc_ids = {}
    for doc_id, text in sorted(
        rows, key=lambda row: 2**63 if row[0] is None else row[0]
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - 99):
            if first_doc_ids.setdefault(data[offset : offset + 100], doc_id) != doc_id:
                duplicate_mask[offset : offset + 100] = b"x" * 100
        for word in re.finditer(rb"\S+", data):
            if not all(duplicate_mask[word.start() : word.end()]):
                duplicate_mask[word.start() : word.end()] = bytes(len(word[0]))
        yield doc_id, data, duplicate_mask


def brute_force_dedup(rows):
    for doc_id, data, duplicate_mask in reference_duplicate_spans(rows):
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, deduplicated.decode(), len(data) - len(deduplicated)


def test_removes_only_duplicate_passages(spark, many_blocks):
    passages = [generate_text(51, f"passage {n}") for n in range(100)]
    base_rows = [
        (
            n,
            f"{generate_text(n % 40, n)} {passages[n % 100]} {generate_text(30, -n - 1)}",
        )
        for n in range(300)
    ]
    duplicate_text = base_rows[0][1]
    short_quote = f"{generate_text(40, 401)} {passages[0][:60]}"
    rows = [*base_rows, (400, duplicate_text), (401, short_quote), *edge_case_rows()]
    result = remove_duplicate_chunks(
        documents(spark, rows, "block", "removed")
    ).collect()
    actual = [(row.doc_id, row.text, row.n_removed) for row in result]
    assert sorted_rows(actual) == sorted_rows(brute_force_dedup(rows))

    removed = {row.doc_id: row.n_removed for row in result}
    assert not any(removed[n] for n in [*range(100), 401, 9100, 9101])
    assert all(1 <= removed[n] / len(passages[n % 100]) < 1.05 for n in range(100, 300))
    assert removed[400] == len(base_rows[0][1])


def test_chunk_length_is_at_most_six_times_radius():
    assert (
        max(map(len, split_chunks(generate_text(30_000, 1).replace(" ", "")))) <= 6 * 14
    )


def duplicate_byte_offsets(text, earlier_text):
    """Find by brute force the offsets covered by 100-byte windows shared with ``earlier_text``."""
    text, earlier_text = text.encode(), earlier_text.encode()
    starts = [
        offset
        for offset in range(len(text) - 99)
        if text[offset : offset + 100] in earlier_text
    ]
    return {offset for start in starts for offset in range(start, start + 100)}


def removed_byte_offsets(spark, texts):
    rows = sorted(
        remove_duplicate_chunks(documents(spark, list(enumerate(texts)))).collect()
    )
    return [{offset for span in row.removed for offset in range(*span)} for row in rows]


@pytest.mark.parametrize("unit", ["the ", "=", "語", "buy it now "])
def test_removes_repetitive_run_only_if_earlier_run_meets_min_length(
    spark, many_blocks, unit
):
    counts = [80 // len(unit.encode()), 230, 200]
    texts = [
        f"{generate_text(30, n)} {unit * k}{generate_text(30, -n - 1)}"
        for n, k in enumerate(counts)
    ]
    removed_short, removed_first, removed_second = removed_byte_offsets(spark, texts)
    duplicate_offsets = duplicate_byte_offsets(texts[2], texts[1])
    assert not removed_short and not removed_first
    assert removed_second <= duplicate_offsets
    assert len(duplicate_offsets - removed_second) <= 8


def test_measures_and_removes_passages_at_exact_boundaries(spark, many_blocks):
    passages = [
        generate_text(40, f"passage {n}")[: 90 if n < 20 else 130] for n in range(40)
    ]
    rows = [
        (
            n,
            f"{generate_text(20, n)} {n} {passages[n % 40]} {n} {generate_text(9, -n - 1)}",
        )
        for n in range(80)
    ]
    result = remove_duplicate_chunks(documents(spark, rows)).select(
        "doc_id", "text", "n_removed"
    )
    actual = result.collect()
    assert sorted_rows(actual) == sorted_rows(brute_force_dedup(rows))
    assert {row.doc_id for row in actual if row.n_removed} == set(range(60, 80))


def test_matches_earlier_run_just_above_min_length(spark, many_blocks):
    texts = [f"1 {'The ' * 25}1", f"2 {'The ' * 200}2"]
    assert removed_byte_offsets(spark, texts) == [
        set(),
        duplicate_byte_offsets(texts[1], texts[0]),
    ]


def test_identical_rows_do_not_skew_blocks(spark, many_blocks, as_if_large):
    text = generate_text(60, 1)
    docs = documents(spark, [(1, text), *[(None, text)] * 300])
    assert (
        max(
            n for _, n in BlockedCorpus.of(docs).rows.groupBy("block").count().collect()
        )
        < 100
    )
    deduplicated = remove_duplicate_chunks(docs).select("doc_id", "text").collect()
    assert sorted_rows(deduplicated) == [(1, text), *[(None, "")] * 300]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_duplicate_chunks(documents(spark, [])).collect() == []
