"""Tests for the size of intermediate tables written when suggesting links."""

import math
from collections import defaultdict

import pytest

from linkloom.models import suggestions
from tests.support import plain


def test_prunes_candidates_before_write_and_scores_sharded_hub_exactly(
    work, watch, monkeypatch
):
    monkeypatch.setattr(suggestions, "ENTRIES_PER_SHARD", 400)
    edges = plain.generate_random_edges(150, 900, seed=3)
    edges["Hub"] = set(sorted(edges)[:100])
    graph = plain.make_indexed_graph(work, edges)
    tracker = watch()
    neighbors = plain.to_undirected(edges)
    actual = defaultdict(list)
    for row in suggestions.suggest_links(graph, work, k=3).orderBy("place").collect():
        actual[row.title].append(row.score)
    assert max(tracker.rows) <= 3 * graph.n_edges

    def compute_score(title, candidate):
        resource_allocation = sum(
            1 / len(neighbors[common])
            for common in neighbors[title] & neighbors[candidate]
        )
        popularity = math.sqrt(
            sum(candidate in edges[page] for page in neighbors[candidate]) / len(edges)
        )
        return (
            resource_allocation
            + suggestions.LINK_BACK_BONUS * (title in edges[candidate])
            + popularity
        )

    for title, targets in edges.items():
        scores = [
            compute_score(title, candidate)
            for candidate in edges.keys() - targets - {title}
        ]
        assert actual[title] == pytest.approx(sorted(scores, reverse=True)[:3])
