"""Machine learning queries on the link graph: communities, predictions and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.models import communities, embeddings, spam, suggestions, topics
from linkloom.operators.edges import build_simple_graph
from linkloom.queries.inputs import load_dump_state, load_table_simple_graph
from linkloom.runtime.workspace import Workspace, new_shared_path
from linkloom.sources.tables import load_table, write_table


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of pages that link mostly to each other."""
    with Workspace(spark) as work:
        graph = load_table_simple_graph(data_dir, work, stable_ids=True)
        return work.keep(communities.detect_communities(graph, work))


def link_spam_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a link-farm classifier, then score every dump page with the saved model."""
    output = output or new_shared_path(spark, "spam-model")
    with Workspace(spark) as work:
        graph = build_simple_graph(load_dump_state(data_dir, work), work)
        features = spam.spam_features(
            graph, load_table(spark, data_dir, "page_labels"), work
        )
        is_trained = spam.train_spam_model(features, output)
        return work.keep(spam.score_spam(features, output if is_trained else None))


def page_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a topic for each dump page from the labelled pages in its neighbourhood."""
    with Workspace(spark) as work:
        graph = build_simple_graph(load_dump_state(data_dir, work), work)
        labels = load_table(spark, data_dir, "page_labels")
        return work.keep(topics.predict_topics(graph, labels, work))


def link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ten new links per page and flag those that match a held-out link."""
    with Workspace(spark) as work:
        graph = load_table_simple_graph(data_dir, work, stable_ids=True)
        return work.keep(suggestions.evaluate_suggestions(graph, work))


def page_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a low-dimensional embedding per page, with similar vectors for related pages."""
    with Workspace(spark) as work:
        vectors = embeddings.page_embeddings(
            load_table_simple_graph(data_dir, work, stable_ids=True), work
        )
        return write_table(vectors, output or new_shared_path(spark, "embeddings"))
