"""Topic prediction by label propagation over links (Zhou et al., 2004)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, max_by, struct

from linkloom.models.labels import assign_split_roles
from linkloom.operators.edges import SimpleGraph, symmetrize_edges, undirected_edges
from linkloom.operators.flow import DAMPING
from linkloom.operators.traversal import least_values
from linkloom.runtime.ordering import with_position
from linkloom.runtime.skew import PartitionedJoinSide, skew_lookup_join
from linkloom.runtime.workspace import Workspace

PROPAGATION_STEPS = 4


def _propagate_nearest_prediction(
    predictions: DataFrame, edges: DataFrame, work: Workspace
) -> DataFrame:
    """Fill in each reachable page's missing ``guess`` from the nearest page that has one."""
    fill_edges = work.save(
        skew_lookup_join(edges, predictions.select("id").toDF("dst"), "dst", "anti")
    )
    if not work.count(fill_edges):
        return predictions
    topics = work.save(
        with_position(predictions.select("guess").distinct(), ["guess"], work)
    )
    # Every edge has length n_topics, so a distance modulo n_topics is the seed's topic index.
    n_topics = work.count(topics)
    topic_index = (col("position") - 1).alias("value")
    seeds = skew_lookup_join(predictions, topics, "guess").select("id", topic_index)
    fill_edges, n_edges = fill_edges.withColumn("length", lit(n_topics)), work.count(
        fill_edges
    )
    distances = least_values(fill_edges, seeds, n_edges + work.count(predictions), work)
    topic_positions = distances.select(
        "id", (col("value") % n_topics + 1).alias("position")
    )
    return skew_lookup_join(topic_positions, topics, "position").select("id", "guess")


def predict_topics(
    graph: SimpleGraph,
    labels: DataFrame,
    work: Workspace,
    steps: int = PROPAGATION_STEPS,
) -> DataFrame:
    """Return each page's ``role`` and ``predicted_topic``.

    Training pages seed their topic, and every page splits its scores evenly among its neighbours,
    which limits a hub's influence on each. Pages more than ``steps`` hops from every training page
    take the topic of the nearest page with a prediction, at any distance. Only connected components
    with no training label fall back to the most frequent training topic.
    """
    pages = work.save(assign_split_roles(graph.pages, labels, "topic"))
    train = pages.filter(col("answer").isNotNull())
    seeds = train.select("id", "answer", lit(1.0)).toDF("src", "topic", "score")
    pairs = undirected_edges(graph, work)
    edges = symmetrize_edges(pairs)
    n_edges = 2 * work.count(pairs)
    share = col("score") * DAMPING / col("count")
    # Casting to float masks summation-order error, so equal scores tie in every run.
    top_topic = max_by("topic", struct(col("score").cast("float"), "topic"))

    with work.looping(n_edges):
        degrees = edges.groupBy("src").count()
        neighbours = PartitionedJoinSide.partition(
            edges, "src", n_edges, work, attach=degrees
        )
        scores = seeds
        for _ in range(steps):
            messages = seeds.union(
                neighbours.join(scores).select("dst", "topic", share)
            )
            scores = messages.groupBy("src", "topic").agg(F.sum("score").alias("score"))
        predictions = work.cut(
            scores.groupBy(col("src").alias("id")).agg(top_topic.alias("guess"))
        )

    predictions = _propagate_nearest_prediction(predictions, edges, work)
    most_frequent = (
        train.groupBy("answer").count().orderBy(desc("count"), "answer").first()
    )
    fallback = lit(most_frequent["answer"] if most_frequent else None)
    predicted = coalesce("guess", fallback).alias("predicted_topic")
    return pages.join(predictions, "id", "left").select("title", "role", predicted)
