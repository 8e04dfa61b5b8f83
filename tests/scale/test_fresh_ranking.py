"""Tests for the shuffle size of PageRank computed from scratch."""

import pytest

from linkloom.operators import rank
from tests.scale.graphs import TITLE_BYTES, make_long_title_link_lists
from tests.support.plain import collect_by_title, make_link_graph


def compute_title_keyed_ranks(graph, work):
    return collect_by_title(
        rank.pagerank(rank.init_ranks(graph, graph.count()), work), "rank"
    )


def test_rank_from_scratch_does_not_shuffle_titles_every_iteration(spark, work, watch):
    link_lists = make_long_title_link_lists()
    graph = make_link_graph(spark, link_lists)
    tracker = watch()
    ranks_df = rank.rank_from_scratch(graph, work, keep_links=True)
    assert tracker.shuffled < 9 * TITLE_BYTES * len(link_lists)
    assert collect_by_title(ranks_df, "links") == link_lists
    assert collect_by_title(ranks_df, "rank") == pytest.approx(
        compute_title_keyed_ranks(graph, work)
    )


def test_merges_rows_with_duplicate_titles(spark, work):
    graph = make_link_graph(spark, {"A": ["C"], "B": ["A"], "C": []})
    graph = graph.union(make_link_graph(spark, {"A": ["B"]}))
    actual = collect_by_title(rank.rank_from_scratch(graph, work), "rank")
    assert actual == pytest.approx(compute_title_keyed_ranks(graph, work))
