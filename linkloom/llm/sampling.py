"""Deterministic, size-limited sampling of labelled rows for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, map_from_arrays

from linkloom.functions.numbers import uniform_hash
from linkloom.runtime.ordering import top_per_group

MAX_LABELS = 1000


def assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id``, so other systems can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def sample_per_label(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hash, stratified by ``label`` with equal quotas.

    Each quota is at least one, and a label below its quota keeps all its rows. Rows with a null
    label are dropped. Rows are prefiltered so that little more than the sample is shuffled.
    """
    df = df.filter(col("label").isNotNull())
    label_counts = dict(df.groupBy("label").count().take(MAX_LABELS + 1))
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"there are over {MAX_LABELS} distinct labels")
    if not label_counts:
        return df
    quota = max(1, max_rows // len(label_counts))
    fractions = [(1.2 * quota + 20) / count for count in label_counts.values()]
    fraction = map_from_arrays(lit(list(label_counts)), lit(fractions))[col("label")]
    row_hash = uniform_hash(*map(col, df.columns))
    return top_per_group(
        df.filter(row_hash < fraction).distinct(), ["label"], [row_hash], quota
    ).drop("place")
