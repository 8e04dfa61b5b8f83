"""Tests for betweenness estimation on graphs too large to process a pivot batch at once."""

import pytest

from linkloom.operators import bridges
from tests.support import plain


def test_split_batch_is_exact_and_stores_one_row_per_page(
    work, watch, as_if_large, monkeypatch
):
    edges = {
        title: {"Hub", *targets}
        for title, targets in plain.generate_random_edges(24, 10, 1).items()
    }
    edges["Hub"] = set(edges)
    monkeypatch.setattr(bridges, "VALUES_PER_CORE", 1)
    monkeypatch.setattr("linkloom.runtime.workspace.MIN_PARTITION_ROWS", 150)
    batch_sizes = []
    trackers = []
    original_run_batch = bridges._run_batch

    def run_batch_spy(totals, routes, reverse_routes, pivots, work):
        assert routes.hubs.counts and reverse_routes.hubs.counts
        batch_sizes.append(pivots.count())
        trackers.append(watch())
        return original_run_batch(totals, routes, reverse_routes, pivots, work)

    monkeypatch.setattr(bridges, "_run_batch", run_batch_spy)
    graph = plain.make_indexed_graph(work, edges)
    result_df = bridges.estimate_betweenness(graph, work, error=0, first_pivots=8)
    expected, _ = plain.brandes_betweenness(edges)
    assert plain.collect_by_title(result_df, "approx_paths") == pytest.approx(
        {t: expected[t] for t in edges}
    )
    assert batch_sizes == [12, 13] and max(trackers[0].rows) <= 2 * graph.n_pages
