"""Tests that compare approximate algorithms with exact results."""

import bisect
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from linkloom.operators import bridges, distances, sketches, walks
from tests.support import plain
from tests.support.plain import collect_by_title, make_link_graph, make_indexed_graph


def assert_heavy_hitters(rows, counts):
    total = sum(counts.values())
    assert {target for target, n in counts.items() if n >= total / 1000} <= {
        r.target for r in rows
    }
    for target, approx_links, n_total in rows:
        assert n_total == total
        assert counts[target] >= total / 2000 >= abs(approx_links - counts[target])


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    frequent_target = floor(sqrt(row_id / 2))
    links_df = spark.range(600_000).select(
        when(row_id % 2 == 0, frequent_target)
        .otherwise(-row_id)
        .cast("string")
        .alias("target")
    )
    counts = Counter(links_df.toArrow()["target"].to_pylist())
    assert_heavy_hitters(sketches.heavy_link_targets(links_df).collect(), counts)


def test_quantiles_stay_accurate_after_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 3)
    n_rows = 3_000_000
    ranking_df = spark.range(0, n_rows, 1, 20).selectExpr(
        f"double(id * 7919 % {n_rows}) AS rank"
    )
    quantiles = sketches.rank_quantiles(ranking_df).collect()
    assert [row.n_ranks for row in quantiles] == [n_rows] * len(
        sketches.QUANTILES_PER_MILLE
    )
    assert all(
        abs(row.rank / n_rows - row.per_mille / 1000) < 0.0005 for row in quantiles
    )
    assert sketches.rank_quantiles(ranking_df.filter("rank < 0")).collect() == []
    assert sketches.rank_quantiles(ranking_df.limit(0)).collect() == []


def test_walks_do_not_depend_on_partitioning(spark, work):
    graph_df = make_link_graph(
        spark, {"A": ["B", "C", "Nowhere"], "B": ["A", "", "C"], "C": []}
    )
    runs = [walks.random_walk_rank(graph_df.repartition(n), work) for n in (1, 3)]
    assert collect_by_title(runs[0], "approx_rank") == collect_by_title(
        runs[1], "approx_rank"
    )


def test_harmonic_centrality_bounds_iterations_and_sources_on_long_chain(
    work, monkeypatch
):
    edges = plain.generate_random_edges(100, 9000, seed=2) | {
        f"T{n}": {f"T{n + 1}"} for n in range(1000)
    }
    edges["P0"].add("T0")
    edges["T1000"] = set()
    source_counts = []
    original_growing_balls = distances._growing_balls

    def spy_growing_balls(routes_df, *args):
        source_counts.append(routes_df.select("src").distinct().count())
        return original_growing_balls(routes_df, *args)

    monkeypatch.setattr(distances, "_growing_balls", spy_growing_balls)
    result_df = distances.harmonic_centrality(make_indexed_graph(work, edges), work)
    expected = Counter()
    for source in edges:
        expected.update(
            {
                title: 1 / n
                for title, n in plain.shortest_path_lengths(edges, source).items()
                if n
            }
        )
    assert collect_by_title(result_df, "approx_centrality") == pytest.approx(
        expected, rel=0.1
    )
    assert len(source_counts) <= 8
    assert max(source_counts[1:]) <= 1000


@pytest.mark.parametrize("n_levels", [4, bridges.LEVELS_BEFORE_DOUBLING])
def test_betweenness_is_exact_when_every_page_is_a_pivot(work, monkeypatch, n_levels):
    monkeypatch.setattr(bridges, "LEVELS_BEFORE_DOUBLING", n_levels)
    chain = {f"T{n}": {f"T{n + 1}"} for n in range(8)}
    edges = {
        **plain.generate_random_edges(28, 120, seed=1),
        **chain,
        "T8": {"P0"},
        "Alone": set(),
    }
    expected = plain.betweenness(edges)
    n_pairs = sum(len(plain.shortest_path_lengths(edges, title)) - 1 for title in edges)
    result_df = work.keep(
        bridges.estimate_betweenness(make_indexed_graph(work, edges), work, error=0)
    )
    assert collect_by_title(result_df, "approx_paths") == pytest.approx(expected)
    expected_shares = {title: paths / n_pairs for title, paths in expected.items()}
    assert collect_by_title(result_df, "path_share") == pytest.approx(expected_shares)


def test_betweenness_finds_bridge_between_communities_with_few_pivots(work):
    edges = {"Bridge": {"aP0", "aP1", "bP0", "bP1"}}
    for community in "ab":
        for title, targets in plain.generate_random_edges(
            40, 400, seed=community
        ).items():
            edges[community + title] = {community + target for target in targets}
    for title in edges["Bridge"]:
        edges[title].add("Bridge")
    result_df = bridges.estimate_betweenness(
        make_indexed_graph(work, edges), work, error=1, first_pivots=12
    )
    shares = collect_by_title(result_df, "path_share")
    assert max(shares, key=shares.get) == "Bridge"
    assert shares["Bridge"] == pytest.approx(2 * 40 * 40 / (81 * 80), rel=0.1)


def test_small_components_are_exact_and_unsampled_pages_report_nonzero_error(work):
    edges = {
        "Hub": set(),
        "A": {"B"},
        "B": {"C"},
        "C": set(),
        "X": {"Y"},
        "Y": {"Z"},
        "Z": set(),
    }
    for n in range(60):
        edges |= {f"Far{n}": {f"Near{n}"}, f"Near{n}": {"Hub"}}
    result_df = bridges.estimate_betweenness(
        make_indexed_graph(work, edges), work, error=5, first_pivots=8
    )
    rows = {row.title: row for row in result_df.collect()}
    assert [(rows[title].approx_paths, rows[title].share_error) for title in "BY"] == [
        (1, 0)
    ] * 2
    assert any(rows[f"Near{n}"].approx_paths == 0 for n in range(60))
    assert all(
        rows[f"Near{n}"].share_error > rows[f"Far{n}"].share_error == 0
        for n in range(60)
    )


def test_betweenness_error_is_relative_to_largest_path_share(work):
    edges = {"Hub": set()}
    for n in range(120):
        edges |= {f"Far{n}": {f"Near{n}"}, f"Near{n}": {"Hub"}}
    shares = collect_by_title(
        bridges.estimate_betweenness(make_indexed_graph(work, edges), work),
        "path_share",
    )
    assert [shares[f"Near{n}"] for n in range(120)] == pytest.approx(
        [1 / 360] * 120, rel=0.05
    )
