"""Tests for harmonic centrality disk usage when only a few neighborhoods are still growing."""

from collections import Counter

import pytest

from linkloom.operators import distances
from tests.support import plain


def test_converged_neighborhoods_are_not_rewritten_during_chain_traversal(work, watch):
    edges = {f"Alone{n}": set() for n in range(1000)} | {
        f"C{n}": {f"C{n + 1}"} for n in range(8)
    }
    edges["C8"] = set()
    graph = plain.make_indexed_graph(work, edges)
    tracker = watch()
    result_df = distances.harmonic_centrality(graph, work)
    expected = Counter(dict.fromkeys(edges, 0.0))
    for source in edges:
        expected.update(
            {
                title: 1 / hops
                for title, hops in plain.shortest_path_lengths(edges, source).items()
                if hops
            }
        )
    assert plain.collect_by_title(result_df, "approx_centrality") == pytest.approx(
        expected
    )
    assert min(tracker.rows) < 10 and sum(tracker.rows) < 3 * graph.n_pages
