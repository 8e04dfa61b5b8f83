"""Tests for the shuffle size of PageRank run to convergence."""

import pytest

from linkloom.operators.settling import rank_converged
from tests.scale.graphs import TITLE_BYTES, make_long_title_link_lists
from tests.support.plain import collect_by_title, make_link_graph, settled_ranks


def test_rank_converged_does_not_shuffle_titles_every_iteration(spark, work, watch):
    link_lists = make_long_title_link_lists()
    tracker = watch()
    ranks_df, _ = rank_converged(make_link_graph(spark, link_lists), work)
    assert collect_by_title(ranks_df, "rank") == pytest.approx(
        settled_ranks(link_lists), rel=1e-3
    )
    assert tracker.shuffled < 9 * TITLE_BYTES * len(link_lists)
