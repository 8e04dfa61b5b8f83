"""Tests for repetition metrics against a pure-Python reference implementation."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from linkloom.llm.batches import iter_slices
from linkloom.llm.quality import QualityRules, evaluate_repetition
from tests.llm.corpora import edge_case_rows, documents, generate_text

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_quality(text):
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    duplicate_lines = [
        line
        for i, line in enumerate(lines)
        if line in lines[:i] and WORD_PATTERN.search(line)
    ]
    n_chars = len("".join(words))
    metrics = {
        "n_words": len(words),
        "word_chars": n_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": len("".join(WORD_PATTERN.findall(" ".join(duplicate_lines))))
        / max(n_chars, 1),
    }
    for n in range(5, 11):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        covered = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(n)
        }
        metrics[f"dup_{n}gram_share"] = sum(len(words[i]) for i in covered) / max(
            n_chars, 1
        )
        if n == 8:
            metrics["n_repeat_words"] = len(covered)
    base_failed = len(words) < 20 or 100 * metrics["n_repeat_words"] > 30 * len(words)
    within_limits = all(
        metrics[name] <= limit for name, limit in QualityRules().share_limits().items()
    )
    return metrics | {
        "base_failed": base_failed,
        "kept": within_limits and not base_failed,
    }


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    eight_words = generate_text(8, "eight", "cc")
    tokens = ["a ", "é ", "#b ", "\n", " \n", "a\r\n"]
    texts = [
        *("".join(rng.choices(tokens, k=rng.randrange(120))) for _ in range(100)),
        *(
            eight_words,
            eight_words,
            f"{eight_words} {generate_text(200, 1)} {eight_words}",
            "a " * 8,
            "a " * 9,
        ),
        *(generate_text(19, 1), generate_text(20, 1)),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result = evaluate_repetition(
        documents(spark, rows, "kept", "N_WORDS", "row")
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        input_fields = {"doc_id": row.doc_id, "text": row.text, "row": "row"}
        assert row.asDict() == input_fields | compute_expected_quality(row.text or "")


@pytest.mark.parametrize(("limit", "kept"), [(0.5, True), (0.49, False)])
def test_ngram_share_limit_is_inclusive(spark, limit, kept):
    rules = QualityRules(min_words=1, max_ngram_shares={2: limit})
    assert (
        evaluate_repetition(documents(spark, [(1, "a b c a b d e f")]), rules)
        .first()
        .kept
        == kept
    )


def test_empty_corpus_returns_no_rows(spark):
    assert evaluate_repetition(documents(spark, [])).collect() == []


def test_slices_are_bounded_without_splitting_texts():
    texts = pa.array(["aa", "bb", "c" * 9, "", "dddd", "e"])
    assert list(iter_slices(texts, 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
