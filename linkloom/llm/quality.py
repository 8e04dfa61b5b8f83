"""Quality rules based on repetition within a document.

The default thresholds come from Rae et al., "Scaling Language Models" (2021), table A1.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    bounds_to_run_ids,
    run_sums,
    unpack_binary,
)
from linkloom.llm.batches import Columns, annotate
from linkloom.llm.words import Words, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for a document. Shares are fractions of the characters in its words."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_share: float = 0.20
    max_ngram_shares: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)

    def share_limits(self) -> dict[str, float]:
        """Return the share thresholds, keyed by column name."""
        ngram_limits = {
            _share_column_name(n): limit for n, limit in self.max_ngram_shares.items()
        }
        return {"dup_line_share": self.max_line_share, **ngram_limits}


def _share_column_name(n: int) -> str:
    return f"dup_{n}gram_share"


def _duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    tie_idx = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order[tie_idx]] = is_duplicate[order[tie_idx + 1]] = True
    return is_duplicate


def _find_repeated_ngrams(
    words: Words, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length n with the start positions of n-grams repeated within their document.

    The rolling hashes are extended by one word per length. An n-gram can repeat only if its prefix
    does, so few candidates remain after the shortest length.
    """
    word_hashes = mix64(np.arange(len(words.vocabulary)))[words.codes]
    doc_idx = bounds_to_run_ids(words.bounds)
    starts = np.arange(len(word_hashes))
    words_left = words.bounds[1:][doc_idx] - starts
    hashes = mix64(~doc_idx)
    for n in range(1, max(lengths) + 1):
        hashes = hashes * GOLDEN_GAMMA + word_hashes.take(starts + (n - 1), mode="clip")
        if n in lengths:
            keep_idx = np.flatnonzero(words_left >= n)
            keep_idx = keep_idx[_duplicate_mask(hashes[keep_idx])]
            starts = starts[keep_idx]
            words_left = words_left[keep_idx]
            hashes = hashes[keep_idx]
            yield n, starts


def _count_duplicate_lines(text: bytes) -> tuple[int, int]:
    """Count the non-blank lines that duplicate an earlier line, and their word characters."""
    seen, n_lines, n_chars = set(), 0, 0
    for line in text.split(b"\n"):
        if line in seen and (words := line.split()):
            n_lines += 1
            n_chars += len(b"".join(words).decode(errors="replace"))
        seen.add(line)
    return n_lines, n_chars


def _compute_repetition_metrics(lengths: set[int], texts: pa.Array) -> Columns:
    words = split_words(texts)
    vocab_bytes, vocab_bounds = unpack_binary(words.vocabulary)
    char_counts = run_sums(vocab_bytes & 0xC0 != 0x80, vocab_bounds)[words.codes]
    symbol_counts = run_sums(np.isin(vocab_bytes, list(SYMBOLS)), vocab_bounds)[
        words.codes
    ]
    n_dup_lines, dup_line_chars = np.array(
        [_count_duplicate_lines(text) for text in texts.to_pylist()]
    ).T
    word_chars = run_sums(char_counts, words.bounds)
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": word_chars,
        "n_symbols": run_sums(symbol_counts, words.bounds),
        "n_dup_lines": n_dup_lines,
        "dup_line_share": dup_line_chars / np.maximum(word_chars, 1),
    }
    for n, starts in _find_repeated_ngrams(words, lengths | {REPEAT_WINDOW}):
        is_covered = np.zeros(len(char_counts), bool)
        for offset in range(n):
            is_covered[starts + offset] = True
        covered_idx = np.flatnonzero(is_covered)
        bounds = np.searchsorted(covered_idx, words.bounds)
        metrics[_share_column_name(n)] = run_sums(
            char_counts[covered_idx], bounds
        ) / np.maximum(word_chars, 1)
        if n == REPEAT_WINDOW:
            metrics["n_repeat_words"] = np.diff(bounds)
    return metrics


def evaluate_repetition(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to every document, without a shuffle.

    Words are split on ASCII whitespace and compared verbatim. The new columns are:

    - ``n_words``, ``word_chars`` (their code points) and ``n_symbols`` (characters in SYMBOLS).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line, and their ``dup_line_share``.
    - ``n_repeat_words``: words covered by a repeated 8-gram, including its first occurrence.
    - ``dup_<n>gram_share``: the fraction of ``word_chars`` covered by repeated n-grams.
    - ``base_failed``: the document has too few words or too many repeated words.
    - ``kept``: the base rules pass and every share is at or below its threshold.

    A null or empty text scores 0 on every metric, and ``kept`` is false.
    """
    limits = rules.share_limits()
    fields = [f"{name} long" for name in COUNT_COLUMNS] + [
        f"{name} double" for name in limits
    ]
    metrics_df = annotate(
        docs,
        partial(_compute_repetition_metrics, set(rules.max_ngram_shares)),
        ", ".join(fields),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    within_limits = (col(name) <= limit for name, limit in limits.items())
    passes_rules = reduce(operator.and_, within_limits, ~base_failed)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_rules})
