"""Tests for patience alignment and license scanning."""

import itertools
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.license_notices import NOTICES, Notice
from linkloom.llm.licenses import scan_licenses
from linkloom.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpora import edge_case_rows, documents, generate_text


@settings(deadline=None)
@given(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence)
    assert all(
        list(c) != sorted(c)
        for c in itertools.combinations(values, len(subsequence) + 1)
    )


@settings(deadline=None)
@given(st.text("abcdefg", max_size=25), st.text("abcdefg", max_size=25))
def test_align_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in itertools.pairwise(pairs))
    assert bool(pairs) == bool(set(text) & set(template))
    assert len(align(template, template)) == len(template)


def test_align_matches_words_unique_only_within_gap():
    assert (
        len(align("the x cat saw y the z dog".split(), "the cat saw the dog".split()))
        == 5
    )


def scan_texts(spark, texts, **options):
    result_df = scan_licenses(documents(spark, enumerate(texts), "license"), **options)
    return sorted(result_df.collect(), key=lambda row: row.doc_id)


def test_distinguishes_each_notice_from_similar_notices(spark):
    notice_texts = [re.sub("[{}]", "", notice.text) for notice in NOTICES]
    texts = [
        f"{generate_text(30, n, 'bb')}\n{text}\n{generate_text(9, n)}"
        for n, text in enumerate(notice_texts)
    ]
    for row, notice, notice_text in zip(
        scan_texts(spark, texts), NOTICES, notice_texts, strict=True
    ):
        (match,) = row.notices
        assert (row.license, row.category, row.coverage) == (
            notice.license,
            notice.category,
            1,
        )
        assert row.text.encode()[
            match.start : match.end
        ].decode() == notice_text.rstrip(".")


def test_handles_reworded_repeated_and_missing_notices(spark):
    cases = {
        " * LICENSED under\n * the “Apache” Software License (version 2.0)": [
            "Apache-2.0"
        ],
        "Provided under the GNU General Public License, version 3.": ["GPL-3.0"],
        f"{generate_text(30_000, 1)} Released under the MIT License.": ["MIT"],
        "Released under the MIT License. " * 3: ["MIT"] * 3,
        "Licensed under CC BY-NC 4.0. Released under the MIT License.": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        "Licensed under the GNU General Public License, version 9.": [],
        "License MIT the under released": [],
        "She studied at MIT under a license to kill time.": [],
    }
    rows = scan_texts(spark, cases)
    assert [[notice.license for notice in row.notices] for row in rows] == list(
        cases.values()
    )
    assert rows[1].coverage == 8 / 9
    assert rows[4].category == "restricted"


def test_notice_without_required_words_allows_partial_match(spark):
    custom_notices = [Notice("Own", "restricted", "one two three four five")]
    rows = scan_texts(
        spark,
        ["two three four five", "one two three four", "one two five"],
        notices=custom_notices,
    )
    assert [row.license for row in rows] == ["Own", "Own", None]


def test_edge_case_rows_have_no_license(spark):
    rows = scan_licenses(documents(spark, edge_case_rows())).collect()
    assert [row[2:] for row in rows] == [(None, None, 0, [])] * len(edge_case_rows())
    assert scan_texts(spark, []) == []
