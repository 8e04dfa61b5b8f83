"""License notice detection using word-level alignment against templates."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkloom.llm.batches import Columns, annotate
from linkloom.llm.license_notices import CATEGORIES, NOTICES, Notice
from linkloom.llm.patience import align
from linkloom.llm.words import Words, split_terms

# On each side of an anchor word, search STRETCH times the template's word count plus SLACK_WORDS.
STRETCH, SLACK_WORDS = 1.5, 2

SUMMARY_COLUMNS = ("license", "category", "coverage")
SCHEMA = (
    "license string, category string, coverage double, notices array<struct<"
    "license: string, category: string, coverage: double, start: long, end: long>>"
)


class _Match(NamedTuple):
    n_aligned: int
    coverage: float
    first: int
    last: int
    notice: Notice


@dataclass(frozen=True)
class _Template:
    notice: Notice
    terms: list[bytes]
    required: frozenset[int]

    @classmethod
    def parse(cls, notice: Notice) -> _Template:
        parts = split_terms(pa.array(re.split("[{}]", notice.text)))
        terms = parts.vocabulary.take(parts.codes).to_pylist()
        if not terms or notice.category not in CATEGORIES:
            raise ValueError(
                f"the notice of {notice.license} needs words and a known category"
            )
        required_spans = zip(parts.bounds[1::2].tolist(), parts.bounds[2::2].tolist())
        return cls(
            notice, terms, frozenset(i for span in required_spans for i in range(*span))
        )


class _Scan:
    """Template matcher for a batch of tokenized texts. Terms absent from the batch get code -1."""

    def __init__(self, words: Words, terms: list[bytes]) -> None:
        self._words = words
        codes = pc.index_in(
            pa.array(terms, pa.large_binary()), words.vocabulary
        ).fill_null(-1)
        self._codes = dict(zip(terms, codes.to_pylist()))
        self._places: dict[int, list[int]] = {-1: []}

    def _places_of(self, code: int) -> list[int]:
        if code not in self._places:
            self._places[code] = np.flatnonzero(self._words.codes == code).tolist()
        return self._places[code]

    def _regions(
        self, template: _Template, term_codes: list[int], min_aligned: int
    ) -> set[tuple]:
        """Return candidate regions around anchor words, at least one of which is in every match.

        The anchor is the longest required word. If none is required and a match may omit k words,
        the anchors are the k + 1 longest words.
        """
        candidates = sorted(template.required) or range(len(term_codes))
        longest_first = sorted(candidates, key=lambda i: -len(template.terms[i]))
        bounds, regions = self._words.bounds, set()
        for i in longest_first[
            : 1 if template.required else len(term_codes) - min_aligned + 1
        ]:
            before, after = (
                int(STRETCH * n) + SLACK_WORDS for n in (i, len(term_codes) - i - 1)
            )
            for pos in self._places_of(term_codes[i]):
                text_id = int(bounds.searchsorted(pos, "right")) - 1
                start, end = bounds[text_id : text_id + 2].tolist()
                regions.add(
                    (text_id, max(start, pos - before), min(end, pos + after + 1))
                )
        return regions

    def matches(
        self, template: _Template, min_coverage: float
    ) -> Iterator[tuple[int, _Match]]:
        """Yield (text index, match) for every match of ``template``."""
        term_codes = [self._codes[term] for term in template.terms]
        min_aligned = next(
            n
            for n in range(1, len(term_codes) + 1)
            if n / len(term_codes) >= min_coverage
        )
        is_present = np.array(term_codes) >= 0
        if (
            is_present.sum() < min_aligned
            or not is_present[list(template.required)].all()
        ):
            return
        for text_id, start, end in self._regions(template, term_codes, min_aligned):
            region = self._words.codes[start:end].tolist()
            if sum(map(set(region).__contains__, term_codes)) < min_aligned:
                continue
            pairs = align(region, term_codes)
            if len(pairs) >= min_aligned and template.required <= {i for _, i in pairs}:
                span = start + pairs[0][0], start + pairs[-1][0]
                yield text_id, _Match(
                    len(pairs), len(pairs) / len(term_codes), *span, template.notice
                )


def _resolve_overlaps(matches: list[_Match]) -> list[_Match]:
    covered, selected = set(), []
    for match in sorted(
        matches, key=lambda m: (-m.n_aligned, -m.coverage, m.last - m.first, m)
    ):
        span = range(match.first, match.last + 1)
        if covered.isdisjoint(span):
            covered.update(span)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)


def _described(match: _Match, words: Words, text_id: int) -> dict:
    text_start = words.text_bounds[text_id]
    return {
        "license": match.notice.license,
        "category": match.notice.category,
        "coverage": match.coverage,
        "start": int(words.starts[match.first] - text_start),
        "end": int(words.ends[match.last] - text_start),
    }


def _scan(templates: list[_Template], min_coverage: float, texts: pa.Array) -> Columns:
    words = split_terms(texts)
    scanner = _Scan(
        words, list({term for template in templates for term in template.terms})
    )
    matches_by_text = defaultdict(list)
    for template in templates:
        for text_id, match in scanner.matches(template, min_coverage):
            matches_by_text[text_id].append(match)
    notices = [
        [
            _described(match, words, text_id)
            for match in _resolve_overlaps(matches_by_text[text_id])
        ]
        for text_id in range(len(texts))
    ]
    most_restrictive = [
        max(
            text_notices,
            key=lambda notice: CATEGORIES.index(notice["category"]),
            default={"coverage": 0.0},
        )
        for text_notices in notices
    ]
    summary = {
        name: [notice.get(name) for notice in most_restrictive]
        for name in SUMMARY_COLUMNS
    }
    return summary | {"notices": notices}


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, min_coverage: float = 0.8
) -> DataFrame:
    """Annotate each document with the license notices found in its text, without a shuffle.

    A notice matches when at least ``min_coverage`` of its words align, in order, with a span of the
    text. Matching ignores case, punctuation and line breaks, and tolerates a few inserted words.
    When matches overlap, the one with the most aligned words is kept.

    The ``notices`` column lists the matches in text order with their byte spans. ``license``,
    ``category`` and ``coverage`` describe the most restrictive match, with ties going to the first.
    A text with no notice, including a null or empty one, gets an empty list, a null license and
    category, and coverage 0.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    return annotate(
        docs, partial(_scan, list(map(_Template.parse, notices)), min_coverage), SCHEMA
    )
