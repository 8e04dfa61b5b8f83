"""Tests for connected components of a document graph."""

import itertools
import random

from linkloom.llm.clusters import connected_components
from tests.support.plain import frame

EDGE_SCHEMA = "one long, other long"


def test_labels_chain_and_star_components_with_min_id(
    spark, work, as_if_large, small_partitions
):
    chain = random.Random(0).sample(range(-20, 20), 40)
    leaves = range(1000, 2500)
    edges = [*itertools.pairwise(chain), *((5000, leaf) for leaf in leaves)]
    edges += [(100, 101), (101, 100), (200, 200)]
    actual = connected_components(frame(spark, edges, EDGE_SCHEMA), work).collect()
    components = [chain, [*leaves, 5000], [100, 101]]
    expected = [
        (doc_id, min(component)) for component in components for doc_id in component
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_empty_edge_list_returns_no_components(spark, work):
    assert connected_components(frame(spark, [], EDGE_SCHEMA), work).collect() == []
