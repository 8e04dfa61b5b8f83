"""Tests for the disk usage of distance profiles."""

from linkloom.operators import distances
from tests.support.plain import make_indexed_graph, generate_random_edges


def test_sketches_from_previous_hops_do_not_accumulate_on_disk(work, watch):
    graph = make_indexed_graph(work, generate_random_edges(600, 1800, seed=1))
    tracker = watch()
    assert distances.distance_profile(graph, work).count() == 10
    assert min(tracker.on_disk[-3:]) < 500 * graph.n_edges
