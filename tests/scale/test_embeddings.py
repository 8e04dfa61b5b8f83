"""Tests for the shuffle size of page embeddings."""

from linkloom.models import embeddings
from tests.support import plain


def test_vectors_are_shuffled_per_partition_not_per_edge(work, watch):
    edges = {f"P{n}": {f"P{(n + 3**k) % 2000}" for k in range(7)} for n in range(2000)}
    edges["Hub"] = set(edges)
    graph = plain.make_indexed_graph(work, edges)
    tracker = watch()
    result_df = embeddings.page_embeddings(graph, work)
    degrees = {
        title: len(neighbors) for title, neighbors in plain.to_undirected(edges).items()
    }
    assert plain.collect_by_title(result_df, "degree") == degrees
    assert tracker.shuffled < 3500 * graph.n_pages
