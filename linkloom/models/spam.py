"""Link spam classifier based on graph structure and the labels of neighbouring pages."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log, log1p

from linkloom.functions.numbers import ratio_or_zero
from linkloom.models.labels import assign_split_roles
from linkloom.operators.density import count_triangles
from linkloom.operators.edges import (
    SimpleGraph,
    rename_for_endpoint,
    symmetrize_edges,
    undirected_edges,
    with_occurrence_count,
)
from linkloom.runtime.skew import skew_lookup_join
from linkloom.runtime.workspace import Workspace

REGULARIZATION = 0.01
MAX_FIT_ITERATIONS = 50
# Additive smoothing for spam and clean evidence, so that tiny values cannot dominate their ratio.
EVIDENCE_PRIOR = 0.02
DEFAULT_SCORE = 0.5


def _propagate_to_neighbours(
    edges: DataFrame, pages: DataFrame, columns: list[str], prefix: str
) -> DataFrame:
    """Split each page's values in ``columns`` evenly among its neighbours and sum per recipient."""
    shares = pages.select(
        "id", *(ratio_or_zero(col(c), col("degree")).alias(c) for c in columns)
    )
    received = skew_lookup_join(
        edges, rename_for_endpoint(shares, "src"), "src"
    ).groupBy(col("dst").alias("id"))
    return received.agg(
        *(F.sum(f"src_{name}").alias(f"{prefix}_{name}") for name in columns)
    )


def spam_features(graph: SimpleGraph, labels: DataFrame, work: Workspace) -> DataFrame:
    """Return each page's ``role``, ``features`` and, for training pages, ``label``.

    The features are in- and out-degree, link reciprocity, clustering coefficient, and training
    labels propagated over one and two hops. A page's own label is subtracted from its two-hop
    features to prevent label leakage.
    """
    pairs = undirected_edges(graph, work)
    edges = symmetrize_edges(pairs)
    pages = assign_split_roles(
        count_triangles(graph.pages, pairs, work), labels, "is_spam"
    )
    for endpoint, name in (("src", "out_pages"), ("dst", "in_pages")):
        pages = with_occurrence_count(pages, graph.edges.select(endpoint), name)
    train_label = col("answer")
    flags = {
        "spam": train_label.eqNullSafe(True),
        "clean": train_label.eqNullSafe(False),
        "any": lit(True),
    }
    indicators = {name: flag.cast("double") for name, flag in flags.items()}
    pages = work.save(pages.withColumns(indicators))
    one_hop = _propagate_to_neighbours(edges, pages, list(flags), "near")
    pages = work.save(pages.join(one_hop, "id", "left").fillna(0.0))
    two_hop = _propagate_to_neighbours(edges, pages, ["near_spam", "near_clean"], "far")
    pages = pages.join(two_hop, "id", "left").fillna(0.0)

    degree = col("degree")
    self_weight = ratio_or_zero(col("near_any"), degree)
    evidence = [col("near_spam"), col("near_clean")]
    evidence += [
        col(f"far_near_{kind}") - col(kind) * self_weight for kind in ("spam", "clean")
    ]
    features = array(
        log1p("out_pages"),
        log1p("in_pages"),
        ratio_or_zero(col("out_pages") + col("in_pages") - degree, degree),
        col("clustering"),
        *(log(value + EVIDENCE_PRIOR) for value in evidence),
    )
    label = train_label.cast("double").alias("label")
    examples = work.save(
        pages.select("title", "role", label, features.alias("features"))
    )
    return examples.withColumn("features", array_to_vector("features"))


def train_spam_model(examples: DataFrame, path: str) -> bool:
    """Fit the model and save it at ``path``. Return False if either class has no examples."""
    train = examples.filter(col("label").isNotNull())
    if train.select("label").distinct().count() < 2:
        return False
    estimator = LogisticRegression(regParam=REGULARIZATION, maxIter=MAX_FIT_ITERATIONS)
    estimator.fit(train).write().overwrite().save(path)
    return True


def score_spam(examples: DataFrame, path: str | None) -> DataFrame:
    """Return each page's ``spam_score`` from the model at ``path``, or DEFAULT_SCORE if None."""
    if path is None:
        return examples.select("title", "role", lit(DEFAULT_SCORE).alias("spam_score"))
    scored = LogisticRegressionModel.load(path).transform(examples)
    return scored.select(
        "title", "role", vector_to_array("probability")[1].alias("spam_score")
    )
