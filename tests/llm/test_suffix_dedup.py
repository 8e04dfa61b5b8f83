"""Tests for exact substring deduplication against a brute-force reference."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import bwt
from linkloom.llm.blocks import BlockedCorpus
from linkloom.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    edited,
    sorted_rows,
    generate_text,
)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 200]), min_size=1, max_size=60),
    st.integers(1, 14),
)
def test_lcp_array_matches_common_prefixes_up_to_threshold(text, threshold):
    symbols = np.array(text, np.uint16)
    suffixes = bwt.suffix_array(symbols, threshold)
    prefixes = [(text * (threshold + 1))[pos : pos + threshold] for pos in suffixes]
    assert sorted(suffixes) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert bwt.compute_lcp_array(symbols[suffixes - 1], threshold).tolist() == expected


def test_suffix_array_sorts_keys_too_wide_to_pack_with_position():
    symbols = np.array([2**31, 5, 2**31, 5, 7, 2**31], np.uint32)
    assert bwt.suffix_array(symbols, 6).tolist() == [3, 1, 4, 2, 0, 5]


def brute_force_duplicate_spans(rows, length):
    texts = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, text in sorted(texts, key=lambda row: row[1]):
        for pos in range(len(text) - length + 1):
            min_rank_by_window.setdefault(text[pos : pos + length], rank)
    for doc_id, rank, text in texts:
        spans = []
        for pos in range(len(text) - length + 1):
            if min_rank_by_window[text[pos : pos + length]] < rank:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= pos else pos,
                        pos + length,
                    )
                )
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        deduplicated = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        yield doc_id, deduplicated, len(text), len(text) - len(deduplicated), spans


def make_repetitive_rows():
    rng = random.Random(1)
    passage = generate_text(30, "common", "bb")
    original = generate_text(200, "original")
    window = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=50))
    texts = [
        *(f"{generate_text(8, n)} {passage} {generate_text(8, -n)}" for n in range(90)),
        *(edited(original, n % 7, n) for n in range(20)),
        *("".join(rng.choices(["a" * 20, "b" * 15, "ab"], k=12)) for _ in range(20)),
        *(
            f"1{window}1",
            f"2{window}2",
            f"3{window[:49]}3",
            window[:25],
            window[25:],
            window,
            window * 2,
        ),
        "é" * 3000,
        "a" + "é" * 40,
    ]
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize(("length", "crowded_load"), [(50, 30_000), (50, 4), (9, 40)])
def test_deduplication_matches_brute_force(spark, many_blocks, length, crowded_load):
    rows = make_repetitive_rows()
    docs_df = documents(spark, rows, "block", "rest", "n_removed", "a.b")
    result = remove_duplicate_substrings(docs_df, length, crowded_load).collect()
    assert {(row.block, row.rest, row["a.b"]) for row in result} == {
        ("block", "rest", "a.b")
    }
    actual = [
        (r.doc_id, r.text, r.n_bytes, r.n_removed, [*map(tuple, r.removed)])
        for r in result
    ]
    assert sorted_rows(actual) == sorted_rows(brute_force_duplicate_spans(rows, length))


def test_long_periodic_text_is_indexed_once_per_distinct_window(
    spark, many_blocks, monkeypatch
):
    outputs, original_apply = [], BlockedCorpus.apply

    def apply_spy(*args):
        outputs.append(original_apply(*args))
        return outputs[-1]

    monkeypatch.setattr(BlockedCorpus, "apply", apply_spy)
    rows = [
        (1, "abc" * 17),
        (2, f"<{'abc' * 40_000}|{'=' * 70_000}>"),
        *[(3, "=" * 500)] * 2,
        (4, f"{'bca' * 9000} {generate_text(20, 4)} {'=' * 49} {'cab' * 20}"),
        *[(5, "xy" * 400)] * 2,
        (6, "yx" * 25),
    ]
    result = remove_duplicate_substrings(
        documents(spark, rows), crowded_load=4
    ).collect()
    actual = [
        (r.doc_id, r.text, r.n_bytes, r.n_removed, [*map(tuple, r.removed)])
        for r in result
    ]
    assert sorted_rows(actual) == sorted_rows(brute_force_duplicate_spans(rows, 50))
    assert outputs[0].count() < 300


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_removes_nothing_from_corpus_without_text(spark, rows):
    result_df = remove_duplicate_substrings(documents(spark, rows))
    assert sorted_rows(result_df.collect()) == [
        (doc_id, b"", 0, 0, []) for doc_id, _ in rows
    ]
