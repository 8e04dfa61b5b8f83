"""Prepare editor-assigned page labels for the models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, when


def get_latest_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return the latest non-null ``label_column`` value per title, with its ``held_out`` flag."""
    non_null_labels = labels.filter(col(label_column).isNotNull())
    return non_null_labels.groupBy("title").agg(
        *(max_by(name, "label_id").alias(name) for name in (label_column, "held_out"))
    )


def assign_split_roles(
    pages: DataFrame, labels: DataFrame, label_column: str
) -> DataFrame:
    """Add ``role`` (train, test or unlabelled) and ``answer`` (the label, for train pages only)."""
    held_out = col("held_out")
    role = when(held_out, "test").when(~held_out, "train").otherwise("unlabelled")
    train_label = when(~held_out, col(label_column))
    pages_with_labels = pages.join(
        get_latest_labels(labels, label_column), "title", "left"
    )
    return pages_with_labels.select(
        *pages.columns, role.alias("role"), train_label.alias("answer")
    )


def get_trusted_titles(trusted: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the curated ``trusted`` titles plus those whose latest label is non-spam."""
    non_spam = get_latest_labels(labels, "is_spam").filter(~col("is_spam"))
    return trusted.select("title").union(non_spam.select("title"))
