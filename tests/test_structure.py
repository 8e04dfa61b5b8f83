"""Compare graph algorithms with brute-force results on graphs that exercise rare code paths."""

import itertools
import random
from fractions import Fraction

import pytest

from linkloom.operators import categories, density, indexes, overlap
from linkloom.queries.structure import core_numbers
from tests.support import plain
from tests.support.plain import (
    collect_by_title,
    frame,
    make_link_graph,
    make_indexed_graph,
)


def chain(length, prefix="N"):
    """Build a directed path graph whose link order is unrelated to title order."""
    titles = [f"{prefix}{n * 7919 % 10007}" for n in range(length)]
    return {title: set(titles[n + 1 : n + 2]) for n, title in enumerate(titles)}


def make_cycle_graph(length, prefix):
    edges = chain(length, prefix)
    edges[list(edges)[-1]].add(f"{prefix}0")
    return edges


def expected_strong_components(edges):
    return {
        title: (min(group), len(group))
        for title, group in plain.strongly_connected_components(edges).items()
    }


def test_core_numbers_match_peeling_algorithm(spark, data_dir):
    edges = plain.read_edges(data_dir)
    neighbours = plain.to_undirected(edges)
    cores = plain.core_numbers(edges)
    expected = {title: (len(neighbours[title]), cores[title]) for title in edges}
    assert (
        collect_by_title(core_numbers(spark, data_dir), "degree", "core_number")
        == expected
    )


def test_core_numbers_are_exact_when_bounds_drop_below_tracked_levels(
    work, monkeypatch
):
    monkeypatch.setattr(density, "TIGHTENING_STEPS", 1)
    monkeypatch.setattr(density, "WATCHED_LEVELS", 1)
    edges = plain.generate_random_edges(40, 200, seed=6)
    result = density.core_numbers(make_indexed_graph(work, edges), work)
    assert collect_by_title(result, "core_number") == plain.core_numbers(edges)


def tangled_categories():
    rng = random.Random(0)
    names = [f"Category:{n}" for n in range(2000)]
    return {name: set(rng.sample(names, 3)) for name in names}


def chained_categories():
    parents = make_cycle_graph(400, "Category:")
    names = list(parents)
    parents[names[50]].add(names[120])
    return parents | {f"P{n}": {names[n % 3], names[200 + n % 2]} for n in range(20)}


@pytest.mark.parametrize("shape", [tangled_categories, chained_categories])
def test_category_rollup_handles_cycles_and_chains(spark, work, shape):
    parents = shape()
    ranks = {title: 1.0 + n % 7 for n, title in enumerate(parents)}
    expected = {}
    for title, direct_parents in parents.items():
        for category, distance in plain.shortest_path_lengths(
            parents, *direct_parents
        ).items():
            n_members, n_descendants, total_rank, depth = expected.get(
                category, (0, 0, 0, 0)
            )
            totals = (
                n_members + (distance == 0),
                n_descendants + 1,
                total_rank + ranks[title],
            )
            expected[category] = (*totals, max(depth, distance + 1))
    rows = [
        (title, category, ranks[title])
        for title, direct_parents in parents.items()
        for category in direct_parents
    ]
    members = frame(spark, rows, "title STRING, category STRING, rank DOUBLE")
    result = categories.category_tree_rank(work.save(members), work)
    assert {row[0]: row[1:] for row in result.collect()} == expected


def expected_top_cocited(edges, k):
    referrers = {title: {t for t in edges if title in edges[t]} for title in edges}
    expected = set()
    for title, sources in referrers.items():
        candidates = sorted(
            (-len(sources & referrers[t]), t) for t in edges if t != title
        )
        top_k = enumerate(candidates[:k], start=1)
        expected |= {
            (title, other, position, -n) for position, (n, other) in top_k if -n > 1
        }
    return sorted(expected)


def test_cocitation_prunes_candidate_pairs_when_long_link_lists_overlap(
    work, monkeypatch
):
    rng, edges = random.Random(1), {f"P{n}": set() for n in range(1000)}
    edges |= {f"List{n}": set(rng.sample(sorted(edges), 300)) for n in range(16)}
    candidate_dfs = []
    find_candidates = overlap._contenders

    def spy_find_candidates(*args):
        candidate_dfs.append(find_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(overlap, "_contenders", spy_find_candidates)
    result = overlap.cocited_pages(make_indexed_graph(work, edges), work, 4)
    assert sorted(result.drop("similarity").collect()) == expected_top_cocited(edges, 4)
    # Over 300,000 page pairs co-occur in at least one link list.
    assert work.count(candidate_dfs[0]) < 80_000


@pytest.mark.parametrize("short_list", [0, 6])
def test_cocitation_is_exact_with_duplicate_and_overlapping_long_link_lists(
    work, short_list
):
    rng = random.Random(5)
    edges = plain.generate_random_edges(70, 260, seed=5)
    titles = sorted(edges)
    edges.update({f"Mirror{n}": set(titles[5:]) for n in range(2)})
    edges.update({f"List{n}": set(rng.sample(titles, 25)) for n in range(3)})
    result = overlap.cocited_pages(make_indexed_graph(work, edges), work, 4, short_list)
    assert sorted(result.drop("similarity").collect()) == expected_top_cocited(edges, 4)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_finds_all_pairs_meeting_jaccard_threshold(work, threshold):
    rng = random.Random(9)
    targets = [f"T{n}" for n in range(14)]
    edges = {
        f"P{n}": set(rng.sample(targets, rng.randrange(3, 15))) for n in range(120)
    }
    expected = [
        (a, b, len(edges[a] & edges[b]))
        for a, b in itertools.combinations(
            sorted(t for t in edges if len(edges[t]) >= 5), 2
        )
        if Fraction(len(edges[a] & edges[b]), len(edges[a] | edges[b])) >= threshold
    ]
    graph = make_indexed_graph(work, {**edges, **dict.fromkeys(targets, ())})
    result = overlap.similar_link_lists(graph, work, threshold)
    assert sorted(result.drop("similarity").collect()) == expected


def test_backlink_index_is_complete_and_sorted_for_hub_page(spark, work, as_if_large):
    titles = sorted(f"P{n}" for n in range(1201))
    index = indexes.backlink_index(
        make_link_graph(spark, dict.fromkeys(titles, ["Hub", "Hub"])), work
    )
    assert sorted(index.collect()) == [
        ("Hub", n + 1, titles[500 * n : 500 * (n + 1)], 1201) for n in range(3)
    ]


def test_mutual_links_count_duplicates_and_skip_invalid_and_self_links(spark):
    adjacency = {
        "A": ["B", "A", None, "B", "", "C", "b", "Missing"],
        "B": ["B", "B", "A"],
        "C": [],
        None: ["A", None],
    }
    pairs = indexes.mutual_links(make_link_graph(spark, adjacency))
    assert [tuple(row) for row in pairs.collect()] == [("A", "B", 2, 1)]
