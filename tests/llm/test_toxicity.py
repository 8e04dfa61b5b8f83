"""Tests for the sparse FTRL learner and the toxicity model. All toxic terms are made-up words."""

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm import toxicity
from linkloom.llm.arrays import lengths_to_bounds
from linkloom.llm.batches import ship_library
from linkloom.llm.ftrl import Ftrl
from linkloom.llm.toxicity import (
    extract_features,
    fit_toxicity_model,
    extract_known_features,
    score_toxicity,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, edge_case_rows, documents, generate_text
from tests.support.plain import frame

LABEL_SCHEMA = "doc_id long, toxic int"


def test_ftrl_learns_sparse_weights_on_informative_features():
    feature_matrix = np.random.default_rng(0).random((600, 200)) < 0.05
    labels = feature_matrix[:, :3].any(axis=1)
    features = feature_matrix.nonzero()[1]
    bounds = lengths_to_bounds(feature_matrix.sum(axis=1))
    weights, intercept = Ftrl().fit(features, bounds, labels, 200)
    assert ((feature_matrix @ weights + intercept > 0) == labels).all()
    assert weights[:3].min() > 5
    assert np.count_nonzero(weights) < 20


def test_batch_features_match_per_text_and_known_feature_extraction():
    texts = pa.array(
        [generate_text(30, 1), "one two one two", *filter(None, EDGE_CASE_TEXTS), ""]
    )
    batched = set(zip(*extract_features(texts)))
    per_text = {
        (n, f) for n in range(len(texts)) for f in extract_features(texts[n : n + 1])[1]
    }
    assert batched == per_text
    known = np.unique([feature for _, feature in batched])[::3]
    assert set(zip(*extract_known_features(known, texts))) == {
        (n, f) for n, f in batched if f in known
    }


def example(n):
    """Return a (text, label) pair. "wug" and "blick" are toxic only close together and in that order."""
    filler = generate_text(1, f"filler {n}")
    phrases = [
        f"Grumbl{filler}!",
        f"wug {filler} blick",
        f"blick {filler} wug",
        "wug",
        "blick",
    ]
    return f"{generate_text(20, n)} {phrases[n % 5]} {generate_text(20, -n - 1)}", int(
        n % 5 < 2
    )


def test_learns_and_detects_stems_and_skip_grams_at_any_position(spark, work):
    texts, labels = zip(*map(example, range(500)))
    long_toxic_row = (600, f"{generate_text(30_000, 'host')} wug nu blick")
    docs_df = documents(
        spark, [*enumerate(texts), long_toxic_row, *edge_case_rows()], "score", "label"
    )
    edge_case_labels = [(0, 0), (2, None), (None, 1), (9000, 0), (9102, 0), (7777, 1)]
    label_rows = [*enumerate(labels[:400]), *edge_case_labels]
    model = fit_toxicity_model(
        docs_df, frame(spark, label_rows, LABEL_SCHEMA), work, max_examples=300
    )
    assert len(model.weights) < 50

    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == docs_df.count()
    toxic_ids = {n for n, label in enumerate(labels) if label} | {600}
    for row in scored_rows:
        assert row.predicted == (row.doc_id in toxic_ids) == (row.score >= 0.7)
        assert 0 <= row.score <= 1


def test_selects_rare_toxic_term_over_many_frequent_features(spark):
    neutral_text = generate_text(160_000, 1)
    assert len(extract_features(pa.array([neutral_text]))[1]) > 600_000
    toxic_texts = [f"{neutral_text} {n}" for n in range(3)] + ["wug 3", "wug 4"]
    clean_texts = [f"{neutral_text} {n}" for n in range(5, 11)] + [
        f"note {n}" for n in range(11, 111)
    ]
    rows = [
        (text, int(n < len(toxic_texts)))
        for n, text in enumerate(toxic_texts + clean_texts)
    ]
    examples_df = frame(spark, rows, "text string, label int")
    ship_library(spark)
    selected = toxicity._select_features(
        examples_df, len(toxic_texts), len(clean_texts), limit=1
    )
    assert selected.tolist() == extract_features(pa.array(["wug"]))[1].tolist()


@pytest.mark.parametrize("rows", [[], [(1, "wug"), (2, None)]])
def test_predicts_non_toxic_without_training_labels(spark, work, rows):
    docs_df = documents(spark, rows)
    model = fit_toxicity_model(docs_df, frame(spark, [], LABEL_SCHEMA), work)
    assert [row[2:] for row in score_toxicity(docs_df, model).collect()] == [
        (0.5, 0)
    ] * len(rows)
