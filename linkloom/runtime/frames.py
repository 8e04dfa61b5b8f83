"""DataFrame utilities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline

SMALL_SCAN_BYTES = 8 * 2**20


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1).select(inline(array().cast(f"array<struct<{schema}>>"))).limit(0)
    )


def optimization_barrier(expr: Column) -> Column:
    """Evaluate ``expr`` once per row by preventing the optimizer from inlining or folding it."""
    return explode(array(expr))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, in bytes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan so that expensive parsing is not limited to one or two tasks."""
    if estimated_bytes(df) > SMALL_SCAN_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
