"""Tests for PageRank and its variants on graphs small enough to verify by hand."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkloom import Workspace
from linkloom.operators import link_tables, rank, settling, variants
from linkloom.queries.variants import rank_converged
from tests.support import plain
from tests.support.datasets import page
from tests.support.plain import collect_by_title, frame, make_link_graph

STATE_SCHEMA = "title STRING, links ARRAY<STRING>, rank DOUBLE"

DUMPS = {
    "basic": [page("A", "B", "C"), page("B", "C"), page("C", "A"), page("D", "C")],
    "cycle": [page("A", "B"), page("B", "C"), page("C", "A")],
    "leaky": [
        page("A", "B", "B", "A", "Nowhere"),
        page("B", "", "C", ""),
        page("C"),
        page("D", "A|alias", "a"),
        "",
        "   ",
    ],
    "duplicates": [
        page("A", "B"),
        page("A", "C"),
        page("A"),
        page("B", "A"),
        page("C"),
    ],
    "empty": [""],
}


def make_initial_state(name, work):
    return rank.build_dump_state(
        frame(work.spark, [(v,) for v in DUMPS[name]], "value STRING"), work
    )


@pytest.mark.parametrize(
    ("dump", "iterations", "expected"),
    [
        ("basic", 1, [0.3625, 0.25625, 0.68125, 0.15]),
        ("basic", 2, [0.7290625, 0.3040625, 0.649375, 0.15]),
        ("basic", 10, [1.2556626051, 0.6643921391, 1.3393220428, 0.15]),
        ("cycle", 10, [1 - 2 / 3 * 0.85**10] * 3),
        ("cycle", 23, [1 - 2 / 3 * 0.85**23] * 3),
        ("leaky", 1, [0.1925, 0.235, 0.235, 0.15]),
        ("leaky", 10, [0.1904761923, 0.2309523845, 0.2481547691, 0.15]),
        ("duplicates", 1, [0.32, 0.32, 0.32]),
        ("duplicates", 2, [0.422, 0.15, 0.422]),
        ("duplicates", 10, [0.2775, 0.15, 0.385875]),
        ("empty", 10, []),
    ],
)
def test_pagerank_matches_known_values(work, dump, iterations, expected):
    ranks = collect_by_title(
        rank.pagerank(make_initial_state(dump, work), work, iterations), "rank"
    )
    assert ranks == pytest.approx(dict(zip("ABCD", expected)), abs=1e-9)


def test_rank_of_page_without_inlinks_equals_reset_value(work):
    assert (
        collect_by_title(
            rank.pagerank(make_initial_state("basic", work), work), "rank"
        )["D"]
        == 0.15
    )


def test_iterations_can_be_split_between_runs_and_single_steps(work):
    initial_state = make_initial_state("duplicates", work)
    resumed = rank.pagerank(rank.pagerank_step(initial_state), work, 2, keep_links=True)
    resumed = collect_by_title(rank.pagerank(resumed, work, 3), "rank")
    assert resumed == pytest.approx(
        collect_by_title(rank.pagerank(initial_state, work, 6), "rank")
    )


TITLES = ["A", "B", "Ｚ", "𠮷"]
LINKS_STRATEGY = st.lists(st.sampled_from([*TITLES, "", "Nowhere"]), max_size=5)
ROWS_STRATEGY = st.lists(
    st.tuples(st.sampled_from(TITLES), LINKS_STRATEGY, st.floats(0, 9)), max_size=9
)


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=ROWS_STRATEGY,
    partitions=st.integers(1, 4),
    damping=st.floats(0, 1),
    reset=st.floats(0, 1),
)
def test_pagerank_matches_reference_implementation(
    spark, rows, partitions, damping, reset
):
    with Workspace(spark) as work:
        state = frame(spark, rows, STATE_SCHEMA).repartition(partitions)
        ranks = collect_by_title(rank.pagerank(state, work, 3, damping, reset), "rank")
    assert ranks == pytest.approx(plain.ranks(rows, 3, damping, reset))
    assert all(value >= reset for value in ranks.values())


def test_ties_are_ordered_by_utf8_bytes_and_respect_limit(spark):
    rows = [("𠮷", 1.0), ("a", 1.0), ("Ｚ", 1.0), ("z", 2.0)]
    ranking = frame(spark, rows, "title STRING, rank DOUBLE")
    assert [row.title for row in rank.sort_ranks(ranking).collect()] == [
        "z",
        "a",
        "Ｚ",
        "𠮷",
    ]
    assert collect_by_title(rank.top_ranks(ranking, 3), "position") == {
        "z": 1,
        "a": 2,
        "Ｚ": 3,
    }


@pytest.mark.parametrize(
    "schema",
    [
        "title INT, links ARRAY<STRING>",
        "title STRING, links STRING",
        "title STRING, links ARRAY<INT>",
        "name STRING, links ARRAY<STRING>",
        "title STRING, links ARRAY<STRING>, start_rank STRING",
    ],
)
def test_rejects_link_table_with_invalid_schema(spark, schema):
    with pytest.raises(ValueError, match="a link table needs"):
        link_tables.link_table_to_graph(frame(spark, [], schema))


def test_at_least_one_iteration_is_required(work):
    with pytest.raises(ValueError, match="at least 1"):
        rank.pagerank(frame(work.spark, [], STATE_SCHEMA), work, 0)


def test_converged_ranks_are_within_tolerance(spark, data_dir):
    expected = plain.settled_ranks(plain.read_link_lists(data_dir))
    assert collect_by_title(rank_converged(spark, data_dir), "rank") == pytest.approx(
        expected, rel=1e-3
    )


CYCLE_WITH_INLINKS = {
    "A": ["B"],
    "B": ["A"],
    **{f"Feeder {n}": ["A"] for n in range(30)},
}


def test_exact_warm_start_takes_one_iteration_and_poor_start_still_converges(
    spark, work
):
    graph = make_link_graph(spark, CYCLE_WITH_INLINKS)
    expected = plain.settled_ranks(CYCLE_WITH_INLINKS)
    exact_start = frame(spark, list(expected.items()), "title STRING, rank DOUBLE")
    assert settling.rank_converged(graph, work, exact_start)[1] == 1
    poor_start = frame(
        spark, [("A", 500.0), ("Gone", 9.0)], "title STRING, rank DOUBLE"
    )
    ranking, _ = settling.rank_converged(graph, work, poor_start, tolerance=0.01)
    assert collect_by_title(ranking, "rank") == pytest.approx(expected, rel=0.01)


def test_raises_when_ranks_do_not_converge(spark, work):
    with pytest.raises(settling.NotConvergedError):
        settling.rank_converged(
            make_link_graph(spark, CYCLE_WITH_INLINKS), work, max_iterations=3
        )


def test_rank_by_topic_handles_multiple_topic_batches(spark, work, monkeypatch):
    monkeypatch.setattr(variants, "SCORES_PER_LOOP", 2)
    graph = make_link_graph(spark, {"A": ["B"], "B": [], "C": []})
    seeds = frame(spark, list(zip("ABBC", "abcc")), "title STRING, topic STRING")
    rows = variants.rank_by_topic(graph, seeds, work).collect()
    assert {f"{topic}/{title}": value for topic, title, value in rows} == pytest.approx(
        {"a/A": 0.15, "a/B": 0.1275, "b/B": 0.15, "c/B": 0.075, "c/C": 0.075}
    )
