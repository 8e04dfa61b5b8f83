"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import itertools
import random

import pytest

from linkloom.llm.clusters import connected_components
from linkloom.llm.jaccard_join import (
    keep_one_per_group,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    edited,
    sorted_rows,
    generate_text,
    words,
)
from tests.support.plain import frame


def get_shingles(text, n_words):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - n_words + 1, 1)) if tokens else []
    return frozenset(tuple(tokens[start : start + n_words]) for start in starts)


def brute_force_jaccard_clusters(rows, n_words, percent):
    shingle_sets = [(doc_id, get_shingles(text, n_words)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in itertools.combinations(shingle_sets, 2):
        if (
            a & b
            and None not in (id_a, id_b)
            and 100 * len(a & b) >= percent * len(a | b)
        ):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def make_near_duplicate_rows():
    base_text = generate_text(132, "crowd")
    chain_words = words(400, "chain")
    threshold_words = words(23, "threshold")
    texts = [
        *(edited(base_text, n % 6, n) for n in range(90)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 7)),
        *(
            edited(generate_text(20 + 9 * n, n), n_edits, n_edits)
            for n in range(15)
            for n_edits in range(4)
        ),
        *(" ".join(threshold_words[:n]) for n in (23, 20, 16)),
        *(
            "Two words",
            "two\tWORDS\n",
            "two words more",
            "ÄRGER",
            "ärger",
            "a " * 6,
            "a " * 5,
        ),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize(
    ("n_words", "percent", "cell_sets"), [(4, 85, 4), (5, 80, 1024)]
)
def test_groups_match_brute_force(
    spark, work, many_blocks, n_words, percent, cell_sets
):
    rows = make_near_duplicate_rows()
    docs = documents(spark, rows, "component_id", "count")
    groups = work.save(
        find_near_duplicate_groups(docs, work, n_words, percent, cell_sets)
    )
    expected = brute_force_jaccard_clusters(rows, n_words, percent)
    assert sorted_rows(groups.collect()) == sorted_rows(expected)

    deduplicated = keep_one_per_group(docs, groups)
    canonical_ids = {
        (component,) for _, _, component in expected if component is not None
    }
    assert deduplicated.columns == docs.columns
    assert sorted_rows(deduplicated.select("doc_id").collect()) == sorted_rows(
        [*canonical_ids, *[(None,)] * 3]
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, work, many_blocks):
    rows = make_near_duplicate_rows()[: -len(edge_case_rows())]
    canonical_ids = {}
    expected = []
    for doc_id, text in rows:
        if (
            canonical_id := canonical_ids.setdefault(get_shingles(text, 5), doc_id)
        ) != doc_id:
            expected.append((doc_id, canonical_id, 1.0))
    for (a, id_a), (b, id_b) in itertools.combinations(canonical_ids.items(), 2):
        if 5 * len(a & b) >= 4 * len(a | b):
            expected.append((id_b, id_a, len(a & b) / len(a | b)))
    actual = find_similar_pairs(documents(spark, rows), work, cell_sets=8)
    assert sorted(actual.collect()) == sorted(expected)


def test_empty_corpus_returns_no_groups(spark, work):
    assert find_near_duplicate_groups(documents(spark, []), work).collect() == []


def test_chain_and_star_form_two_components(spark, work):
    chain = random.Random(0).sample(range(12), 12)
    edges = [*itertools.pairwise(chain), *((500, n) for n in range(100, 200)), (7, 7)]
    actual = connected_components(frame(spark, edges, "a long, b long"), work)
    star = dict.fromkeys([*range(100, 200), 500], 100)
    assert dict(actual.collect()) == dict.fromkeys(chain, 0) | star
