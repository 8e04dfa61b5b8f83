"""Tests for shuffles in the local moving phase of community detection."""

import re

from pyspark.sql.functions import lit

from linkloom.models import communities
from linkloom.operators.edges import endpoints, undirected_edges, with_occurrence_count
from tests.support.plain import make_indexed_graph, generate_random_edges


def test_only_hub_messages_are_shuffled_twice(work, monkeypatch):
    graph = make_indexed_graph(work, generate_random_edges(40, 120, seed=5))
    edges_df = undirected_edges(graph, work).withColumn("weight", lit(1))
    nodes_df = work.save(
        with_occurrence_count(graph.pages.select("id"), endpoints(edges_df), "degree")
    )
    original_cut, shuffled_by_community = work.cut, []

    def cut_spy(state_df):
        plan = state_df._jdf.queryExecution().executedPlan().toString()
        shuffled_by_community.append(
            bool(re.search(r"Exchange hashpartitioning\(\S+, community#", plan))
        )
        return original_cut(state_df)

    def compute_assignments():
        return sorted(
            communities._move_nodes(
                nodes_df, edges_df, 2 * edges_df.count(), 0, work
            ).collect()
        )

    monkeypatch.setattr(work, "cut", cut_spy)
    without_hubs = compute_assignments()
    assert shuffled_by_community and not any(shuffled_by_community)
    monkeypatch.setattr(communities, "HUB_DEGREE", 6)
    assert compute_assignments() == without_hubs and shuffled_by_community[-1]
