"""Tests for the ML models: invariants on any input and accuracy on held-out data."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, when

from linkloom.models import communities, spam, suggestions, topics
from linkloom.operators.edges import build_simple_graph
from linkloom.queries import inputs_sql, learning
from linkloom.sources.tables import SCHEMAS
from tests.support import plain
from tests.support.compare import run_sql
from tests.support.plain import (
    collect_by_title,
    frame,
    make_link_graph,
    make_indexed_graph,
)

# Minimum sample sizes for accuracy checks; smaller samples are too noisy.
MIN_PAGES = 100
MIN_HIDDEN_EDGES = 500
MIN_TEST_PAGES = 100
MIN_TEST_PAGES_PER_KIND = 15


def get_latest_labels(data_dir, label_col):
    """Return the split (train, test or unlabelled) and latest label of each page in the dump."""
    statement = f"""
        SELECT title, answer,
               CASE held_out WHEN true THEN 'test' WHEN false THEN 'train'
                             ELSE 'unlabelled' END AS role
        FROM (SELECT DISTINCT title FROM dump) LEFT JOIN (
            SELECT title, {label_col} AS answer, held_out FROM page_labels WHERE answer IS NOT NULL
            QUALIFY label_id = max(label_id) OVER (PARTITION BY title)) USING (title)"""
    return run_sql(inputs_sql.query(inputs_sql.DUMP, statement), data_dir)


def test_communities_are_connected_and_report_modularity(spark, data_dir):
    edges = plain.read_edges(data_dir)
    rows = learning.link_communities(spark, data_dir).collect()
    assert sorted(row.title for row in rows) == sorted(edges)
    members = defaultdict(set)
    neighbours = plain.to_undirected(edges)
    for row in rows:
        members[row.community].add(row.title)
    for name, group in members.items():
        assert (
            name == min(group)
            and group <= plain.shortest_path_lengths(neighbours, name).keys()
        )
    modularity = plain.modularity(edges, {row.title: row.community for row in rows})
    for row in rows:
        assert row.n_pages == len(members[row.community])
        assert math.isclose(row.modularity, modularity, abs_tol=1e-12)
    assert len(edges) < MIN_PAGES or modularity > 0.4


def test_communities_do_not_depend_on_partitioning(spark, work):
    graph = make_link_graph(spark, plain.generate_random_edges(60, 150, seed=2))
    indexed_graphs = [
        build_simple_graph(graph.repartition(n), work, stable_ids=True) for n in (1, 5)
    ]
    runs = [communities.detect_communities(indexed, work) for indexed in indexed_graphs]
    assert collect_by_title(runs[0], "community") == collect_by_title(
        runs[1], "community"
    )


def test_spam_pages_score_higher_than_non_spam_pages(spark, data_dir, tmp_path):
    pages = get_latest_labels(data_dir, "is_spam")
    scored = learning.link_spam_model(spark, data_dir, str(tmp_path / "model"))
    scores = collect_by_title(scored, "spam_score")
    assert collect_by_title(scored, "role") == {
        row["title"]: row["role"] for row in pages
    }
    assert all(0 <= score <= 1 for score in scores.values())
    spam_scores, non_spam_scores = (
        [
            scores[row["title"]]
            for row in pages
            if row["role"] == "test" and row["answer"] is label
        ]
        for label in (True, False)
    )
    if min(len(spam_scores), len(non_spam_scores)) >= MIN_TEST_PAGES_PER_KIND:
        assert (tmp_path / "model" / "metadata").exists()
        assert plain.pairwise_auc(spam_scores, non_spam_scores) > 0.9


def test_topic_model_is_accurate_on_held_out_pages(spark, data_dir):
    pages = get_latest_labels(data_dir, "topic")
    result = learning.page_topic_model(spark, data_dir)
    predicted = collect_by_title(result, "predicted_topic")
    assert collect_by_title(result, "role") == {
        row["title"]: row["role"] for row in pages
    }
    assert set(predicted.values()) <= {
        row["answer"] for row in pages if row["role"] == "train"
    }
    hits = [
        predicted[row["title"]] == row["answer"]
        for row in pages
        if row["role"] == "test"
    ]
    assert len(hits) < MIN_TEST_PAGES or sum(hits) > 0.85 * len(hits)


def test_topic_label_propagates_to_end_of_chain(spark, work):
    chain = {f"C{n}": {f"C{n + 1}"} for n in range(49)} | {"C49": set()}
    graph = make_indexed_graph(
        work, chain | {"S1": {"S2"}, "S2": set(), "Island": set()}
    )
    seed_topics = {"C0": "birds", "S1": "ships", "S2": "ships"}
    rows = [
        (n, title, topic, None, False)
        for n, (title, topic) in enumerate(seed_topics.items())
    ]
    predicted = topics.predict_topics(
        graph, frame(spark, rows, SCHEMAS["page_labels"]), work
    )
    expected = dict.fromkeys(chain, "birds") | dict.fromkeys(
        ["S1", "S2", "Island"], "ships"
    )
    assert collect_by_title(predicted, "predicted_topic") == expected


def test_held_out_labels_do_not_leak_into_models(spark, work):
    graph = make_indexed_graph(work, plain.generate_random_edges(30, 70, seed=4))
    rows = [(n, f"P{n}", "ab"[n % 2], n % 2 == 0, n % 3 == 0) for n in range(24)]
    labels = frame(spark, rows, SCHEMAS["page_labels"])
    held_out = col("held_out")
    altered_labels = labels.withColumns(
        {
            "topic": when(held_out, "c").otherwise(col("topic")),
            "is_spam": col("is_spam") != held_out,
        }
    )
    predictions, features = [], []
    for df in (labels, altered_labels):
        predictions.append(
            collect_by_title(topics.predict_topics(graph, df, work), "predicted_topic")
        )
        features.append(
            collect_by_title(spam.spam_features(graph, df, work), "label", "features")
        )
    assert predictions[0] == predictions[1]
    for title, (label, vector) in features[0].items():
        assert label == features[1][title][0]
        assert list(vector) == pytest.approx(list(features[1][title][1]))


def test_models_return_defaults_when_training_labels_are_insufficient(
    spark, work, tmp_path
):
    graph = make_indexed_graph(work, {"A": {"B"}, "B": set()})
    rows = [(1, "A", None, True, False), (2, "B", "b", False, True)]
    labels = frame(spark, rows, SCHEMAS["page_labels"])
    predicted = topics.predict_topics(graph, labels, work)
    assert collect_by_title(predicted, "predicted_topic") == {"A": None, "B": None}
    examples = spam.spam_features(graph, labels, work)
    assert not spam.train_spam_model(examples, str(tmp_path))
    assert collect_by_title(spam.score_spam(examples, None), "spam_score") == {
        "A": 0.5,
        "B": 0.5,
    }


def test_suggestions_exclude_existing_links_and_recover_held_out_links(spark, data_dir):
    edges = plain.read_edges(data_dir)
    held_out = {
        title: min(targets, key=lambda target: (target < title, target))
        for title, targets in edges.items()
        if len(targets) >= 5
    }
    rows_by_title = defaultdict(list)
    for row in sorted(
        learning.link_suggestions(spark, data_dir).collect(), key=lambda r: r.place
    ):
        rows_by_title[row.title].append(row)
        assert row.was_hidden == (held_out.get(row.title) == row.suggested)
        assert (
            row.suggested in edges
            and row.suggested != row.title
            and math.isfinite(row.score)
        )
        assert row.was_hidden or row.suggested not in edges[row.title]
    for rows in rows_by_title.values():
        assert [row.place for row in rows] == list(
            range(1, len({r.suggested for r in rows}) + 1)
        )
        assert len(rows) <= 10 and rows == sorted(rows, key=lambda row: -row.score)
    n_recovered = sum(row.was_hidden for rows in rows_by_title.values() for row in rows)
    assert len(held_out) < MIN_HIDDEN_EDGES or n_recovered > 0.25 * len(held_out)


def test_suggestions_are_exact_top_k_with_small_initial_scan_depth(work, monkeypatch):
    monkeypatch.setattr(suggestions, "FIRST_DEPTH", 5)
    monkeypatch.setattr(suggestions, "DEEPENING", 5)
    edges = plain.generate_random_edges(100, 250, seed=7)
    edges |= {"Hub": set(sorted(edges)[:70]), "Island": set()}
    neighbours = plain.to_undirected(edges)
    graph = make_indexed_graph(work, edges)
    in_degrees = {
        title: sum(title in targets for targets in edges.values()) for title in edges
    }

    def expected_score(title, other):
        resource_allocation = sum(
            1 / len(neighbours[v]) for v in neighbours[title] & neighbours[other]
        )
        bonus = suggestions.LINK_BACK_BONUS * (title in edges[other])
        return resource_allocation + bonus + math.sqrt(in_degrees[other] / len(edges))

    actual_scores = defaultdict(list)
    for row in suggestions.suggest_links(graph, work, k=3).orderBy("place").collect():
        assert row.score == pytest.approx(expected_score(row.title, row.suggested))
        actual_scores[row.title].append(row.score)
    for title, targets in edges.items():
        scores = [
            expected_score(title, other) for other in edges.keys() - targets - {title}
        ]
        assert actual_scores[title] == pytest.approx(sorted(scores, reverse=True)[:3])


def test_suggests_all_missing_links_in_small_graph(work):
    graph = make_indexed_graph(
        work, {"A": {"B"}, "B": {"C"}, "C": set()}, stable_ids=True
    )
    pairs = suggestions.suggest_links(graph, work).select("title", "suggested")
    assert sorted(pairs.collect()) == [("A", "C"), ("B", "A"), ("C", "A"), ("C", "B")]


def test_embeddings_are_more_similar_for_linked_than_unlinked_pages(spark, data_dir):
    neighbours = plain.to_undirected(plain.read_edges(data_dir))
    result = learning.page_embeddings(spark, data_dir)
    vectors = collect_by_title(result, "embedding")
    assert collect_by_title(result, "degree") == {
        title: len(others) for title, others in neighbours.items()
    }
    for title, vector in vectors.items():
        assert len(vector) == 32 and math.hypot(*vector) == pytest.approx(
            float(bool(neighbours[title]))
        )
    if len(neighbours) >= MIN_PAGES:
        rng, titles = random.Random(0), sorted(neighbours)
        linked_pairs = rng.choices(
            [(a, b) for a in titles for b in sorted(neighbours[a])], k=1000
        )
        sampled_pairs = (rng.sample(titles, 2) for _ in range(1000))
        unlinked_pairs = [(a, b) for a, b in sampled_pairs if b not in neighbours[a]]
        dot_products = (
            [sum(x * y for x, y in zip(vectors[a], vectors[b])) for a, b in pairs]
            for pairs in (linked_pairs, unlinked_pairs)
        )
        assert plain.pairwise_auc(*dot_products) > 0.88
