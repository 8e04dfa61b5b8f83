"""Readers and writers for the standard Parquet input tables and job output tables."""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.runtime import files

SCHEMAS = {
    "dump_lines": "line_id BIGINT, file_name STRING, value STRING",
    "page_changes": (
        "change_id BIGINT, title STRING, kind STRING, changed_at TIMESTAMP,"
        " received_at TIMESTAMP, value STRING"
    ),
    "page_labels": "label_id BIGINT, title STRING, topic STRING, is_spam BOOLEAN, held_out BOOLEAN",
    "trusted_pages": "title STRING, topic STRING",
    "state_lines": "line_id BIGINT, value STRING",
    "page_graph": "title STRING, links ARRAY<STRING>, start_rank DOUBLE",
    "crawl_links": "link_id BIGINT, source STRING, target STRING, weight BIGINT, seen_at TIMESTAMP",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return files.child(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the standard input tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return the stored rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table with data that may derive from it, always keeping one complete copy.

    The data is first written to a sibling staging folder, which is retained if the overwrite fails.
    """
    staging_path = f"{path.rstrip('/')}.new-{uuid.uuid4().hex}"
    saved_df = write_table(write_table(df, staging_path), path)
    files.delete_owned_path(df.sparkSession, staging_path)
    return saved_df


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write a table unless a previous run completed it, and return the stored rows."""
    spark = df.sparkSession
    if not files.is_complete(spark, path):
        write_table(df, path)
        files.mark_complete(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def split_into_equal_ranges(
    df: DataFrame, range_col: Column, n_ranges: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive, equal-width ranges of the integer column ``range_col``."""
    min_value, max_value = df.agg(F.min(range_col), F.max(range_col)).first()
    if min_value is None:
        return [df] * n_ranges
    bounds = [
        min_value + (max_value - min_value + 1) * index // n_ranges
        for index in range(n_ranges + 1)
    ]
    return [
        df.filter(range_col.between(low, high - 1))
        for low, high in itertools.pairwise(bounds)
    ]
