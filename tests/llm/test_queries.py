"""Tests for report queries on real data, checked against SQL, held-out labels or substring search."""

import zlib

import duckdb
import pytest

from linkloom.llm import queries, queries_sql
from tests.llm.corpora import data_folder, table_column
from tests.support.compare import assert_same_rows, collect_rows, get_queries_with_sql

CASES = [
    pytest.param(*case, id=name)
    for name, *case in get_queries_with_sql(queries, queries_sql)
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql(spark, query, sql):
    data_dir = data_folder("sf0.001")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table().to_pylist()
    assert_same_rows(collect_rows(query(spark, data_dir)), expected)


def test_language_accuracy_on_held_out_documents(spark):
    labels = table_column("documents", "lang")
    rows = queries.document_languages(spark, data_folder()).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_detects_held_out_toxic_documents(spark):
    labels = table_column("labels", "toxic")
    rows = queries.toxicity_scores(spark, data_folder()).filter("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    assert outcomes.count((1, 1)) >= 4 * outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes)


def test_flags_documents_containing_benchmark_text(spark):
    benchmark_items = table_column("benchmark", "text").values()
    texts = table_column("documents", "text")
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items)
    }
    flagged = (
        queries.benchmark_leaks(spark, data_folder()).filter("contaminated").collect()
    )
    assert contaminated_ids <= {row.doc_id for row in flagged}
    assert 0 < len(flagged) < 0.05 * len(texts)


def test_detects_documents_with_license_notice(spark):
    texts = table_column("documents", "text")
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if "License" in text or "rights reserved" in text
    }
    rows = (
        queries.license_findings(spark, data_folder())
        .filter("license IS NOT NULL")
        .collect()
    )
    assert len(expected_ids ^ {row.doc_id for row in rows}) <= 0.05 * len(expected_ids)
