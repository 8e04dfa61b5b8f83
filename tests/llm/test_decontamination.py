"""Tests for benchmark leak detection against exact edit distance. All items are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.cgk import WalkHasher, find_best_substring_match
from linkloom.llm.decontamination import (
    BenchmarkIndex,
    LeakCriteria,
    drop_contaminated,
    find_leaks,
    summarize_leaks,
)
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    edited,
    sorted_rows,
    generate_text,
)
from tests.support.plain import frame

ITEM_SCHEMA = "item_id long, text string"


def edit_distances_by_end_offset(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=70), st.text("abc", max_size=40))
def test_bit_parallel_edit_distance_is_exact(pattern, text):
    distances = edit_distances_by_end_offset(pattern, text)
    assert find_best_substring_match(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_random_walk_emits_only_window_symbols_in_order():
    rng = np.random.default_rng(0)
    symbols = rng.integers(2**64, size=20, dtype=np.uint64)
    steps = WalkHasher.random(12, 50, rng).embed(symbols, np.array([3]), np.array([9]))
    for walk in np.array(list(steps))[:, :, 0].T:
        visited = list(dict.fromkeys(walk.tolist()))
        assert visited == [*symbols[3:9].tolist(), 0][: len(visited)]


def test_search_has_high_recall_and_exact_distances():
    items = [generate_text(10 + n, f"item {n}") for n in range(50)]
    index = BenchmarkIndex(
        pa.table({"item_id": range(50), "text": items}), LeakCriteria()
    )
    edited_items = [
        edited(items[n % 50], (10 + n % 50) * (n // 50) // 25, n) for n in range(400)
    ]
    texts = [
        f"{generate_text(n % 3, n)} {leak} {generate_text(n % 7, -n - 1)}"
        for n, leak in enumerate(edited_items)
    ]
    n_expected = n_detected = 0
    for n, (text, leaks) in enumerate(
        zip(texts, index.search(pa.array(texts))["leaks"])
    ):
        pattern = items[n % 50].split()
        distance = min(edit_distances_by_end_offset(pattern, text.split()))
        is_leak = distance <= len(pattern) // 5
        assert [leak[:2] for leak in leaks] in ([(n % 50, distance)] * is_leak, [])
        assert leaks or distance > 0
        n_expected = n_expected + is_leak
        n_detected = n_detected + len(leaks)
    assert 250 < n_expected < 400
    assert n_detected / n_expected >= 0.98
    assert index.recall >= 0.98


@pytest.mark.parametrize(
    "lost",
    [range(8), range(11), range(48, 59), range(4, 15), [*range(5), *range(53, 59)]],
)
def test_detects_items_with_deleted_spans_at_text_boundaries(lost):
    items = [generate_text(59, f"item {n}") for n in range(200)]
    index = BenchmarkIndex(
        pa.table({"item_id": range(200), "text": items}), LeakCriteria()
    )
    texts = [" ".join(np.delete(item.split(), lost)) for item in items]
    results = enumerate(index.search(pa.array(texts))["leaks"])
    assert (
        sum([leak[:2] for leak in leaks] == [(n, len(lost))] for n, leaks in results)
        >= 196
    )


def test_detects_short_items_and_items_without_spaces():
    cjk_text = "山の上の小さな𠮷村には、青い猫が何匹住んでいますか"
    items = ["purple quartz lantern", "Kalominurate", cjk_text, "no"]
    with pytest.warns(UserWarning, match="1 items are too short"):
        index = BenchmarkIndex(
            pa.table({"item_id": range(4), "text": items}), LeakCriteria()
        )
    cases = {
        "a Purple, quartz lantern!": [(0, 0, 2, 24)],
        "no purple glass lantern": [],
        "kalominurate": [(1, 0, 0, 12)],
        "kalominurates": [],
        f"問題{cjk_text}答え": [(2, 0, 6, 6 + len(cjk_text.encode()))],
        cjk_text.replace("猫", "犬").replace("、", "！"): [
            (2, 1, 0, len(cjk_text.encode()))
        ],
    }
    assert index.search(pa.array(list(cases)))["leaks"] == list(cases.values())


def test_detects_leaks_despite_formatting_and_across_benchmark_blocks(spark, work):
    item_a = generate_text(20, "one item", "bb")
    item_b = generate_text(60, "twice")
    benchmark = [
        (1, item_a),
        (1, item_a),
        (None, item_b),
        (3, None),
        (4, ""),
        (5, "x"),
        (6, generate_text(90, 6)),
    ]
    reformatted = item_a.upper().replace(" ", ",\n")
    tokens = item_a.split()
    rows = [
        (1, f"{generate_text(30_000, 1)} «{reformatted}»"),
        (2, f"{edited(item_a, 1, 2)} {item_a} and {item_b}"),
        (2, "another text under the same id"),
        (3, " ".join(tokens[:10])),
        (4, " ".join(tokens[10:])),
        *edge_case_rows(),
    ]
    docs = documents(spark, rows, "leaks", "row_key")
    leaks = find_leaks(
        docs, frame(spark, benchmark, ITEM_SCHEMA), work, block_bytes=800
    )
    (leak,) = leaks.filter("doc_id = 1").collect()
    assert rows[0][1].encode()[leak.start : leak.end].decode() == reformatted

    n_items = [
        sum(item in (text or "") for item in (item_a, item_b, reformatted))
        for _, text in rows
    ]
    expected = [(row[0], n > 0, n, 0 if n else None) for row, n in zip(rows, n_items)]
    assert sorted_rows(summarize_leaks(docs, leaks).collect()) == sorted_rows(expected)
    clean_rows = [(*row, "leaks", "row_key") for row, n in zip(rows, n_items) if not n]
    assert sorted_rows(drop_contaminated(docs, leaks).collect()) == sorted_rows(
        clean_rows
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, generate_text(9, 1))]), ([(1, generate_text(9, 1))], [])],
)
def test_empty_corpus_or_benchmark_returns_no_leaks(spark, work, rows, items):
    assert (
        find_leaks(
            documents(spark, rows), frame(spark, items, ITEM_SCHEMA), work
        ).collect()
        == []
    )


def test_texts_without_words_have_no_leaks():
    index = BenchmarkIndex(
        pa.table({"item_id": [1], "text": [generate_text(9, 1)]}), LeakCriteria()
    )
    assert index.search(pa.array(["", " . "])) == {"leaks": [[], []]}
