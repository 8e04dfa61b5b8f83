"""Tests for the bidirectional GRU and language identification."""

import numpy as np
import pytest

from linkloom.llm.gru import BiGru
from linkloom.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from linkloom.llm.sampling import sample_per_label
from tests.llm.corpora import (
    SYLLABLES,
    edge_case_rows,
    documents,
    sorted_rows,
    generate_text,
)
from tests.support.plain import frame

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(30, n, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    rows += [
        (100, None, "aa"),
        (101, "1 2 3", "digits"),
        (102, "kalomi", None),
        (None, "nu", "aa"),
    ]
    return fit_language_model(frame(spark, rows, LABELLED_SCHEMA), n_steps=150)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BiGru(*(param.astype(float) for param in BiGru.random(5, 4, 3, rng)))
    symbols = rng.integers(5, size=(7, 2))
    labels = np.array([2, 0])
    weights = rng.random((7, 2))

    def loss():
        return -(
            np.log(network.probabilities(symbols)[:, labels, [0, 1]]) * weights
        ).sum()

    for param, gradient in zip(network, network.gradient(symbols, labels, weights)):
        perturbation = rng.normal(0, 1e-7, param.shape)
        loss_before = loss()
        param += perturbation
        assert loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_identifies_language_of_unseen_texts(spark, model):
    languages = list(SYLLABLES) * 30
    rows = [(n, generate_text(3 + n, -n - 1, lang)) for n, lang in enumerate(languages)]
    for row in identify_languages(
        documents(spark, rows, "score", "found"), model
    ).collect():
        assert (row.lang_pred, row.found) == (languages[row.doc_id], "found")
        assert 0.8 < row.score <= 1
        assert sum(entry.probability for entry in row.languages) == pytest.approx(1)


def test_labels_every_byte_and_scores_full_text(spark, model):
    head = generate_text(2000, 1, "aa")
    tail = generate_text(4000, 1, "bb")
    labels = model.label_bytes(f"{head} {tail}")
    assert len(labels) == len(f"{head} {tail}".encode())
    assert labels[: len(head)].count("aa") > 0.98 * len(head)
    assert labels[len(head) :].count("aa") < 0.02 * len(head)
    (row,) = identify_languages(
        documents(spark, [(1, f"{head} {tail}")]), model
    ).collect()
    assert row.lang_pred == "bb"
    assert 0.65 < row.score < 0.85


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    docs = documents(spark, edge_case_rows(), "score", "document")
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(edge_case_rows())
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred != "und") == (row.score > 0) == has_letter
    expected = [
        (r.doc_id, r.text, "score", "document") for r in predictions if r.score >= 0.5
    ]
    assert sorted_rows(filter_by_language(docs, model).collect()) == sorted_rows(
        expected
    )


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_language_model(frame(spark, [], LABELLED_SCHEMA))
    assert identify_languages(documents(spark, [(1, "kalo")]), empty_model).first()[
        2:
    ] == ("und", 0, [])
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_sample_is_bounded_keeps_rare_labels_and_is_partition_independent(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id < 4, 'rare', 'common') AS label"
    )
    sample = sorted(sample_per_label(df, 100).collect())
    assert [row.label for row in sample] == ["rare"] * 4 + ["common"] * 50
    assert sorted(sample_per_label(df.repartition(3), 100).collect()) == sample
