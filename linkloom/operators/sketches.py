"""Approximate aggregations using bounded-size sketches, for when exact results are too costly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

from linkloom.functions.dates import utc_date
from linkloom.operators.crawl import filter_valid_observations
from linkloom.runtime.skew import SKETCHES_PER_MERGE, frequent_values

# 2**14 registers give a standard error of 0.8% in about 8 KB. Small sets use a few bytes per item.
REFERRER_SKETCH_BITS = 14
HEAVY_SHARE = 0.001
QUANTILES_PER_MILLE = (100, 250, 500, 750, 900, 990, 999)
# Bounds a quantile's position error to 0.01% of the row count at 99% confidence, in under 1 MB.
QUANTILE_SKETCH_SIZE = 2**15


def daily_referrer_sketches(observations: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the sources for each ``target`` and UTC ``seen_date``."""
    seen_date = utc_date(col("seen_at")).alias("seen_date")
    sketch = hll_sketch_agg("source", REFERRER_SKETCH_BITS).alias("sketch")
    return (
        filter_valid_observations(observations).groupBy("target", seen_date).agg(sketch)
    )


def combine_referrer_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge any set of daily sketches into ``n_days`` and ``approx_referrers`` per target."""
    return daily_sketches.groupBy("target").agg(
        count("*").cast("int").alias("n_days"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_referrers"),
    )


def heavy_link_targets(
    observations: DataFrame, min_share: float = HEAVY_SHARE
) -> DataFrame:
    """Find the heavy hitters: all targets that account for at least ``min_share`` of the rows.

    Targets below half of ``min_share`` are never returned. Each task builds one frequent-items
    sketch, sized to keep the count error under a quarter of ``min_share``. Only sketches and their
    counts are shuffled.
    """
    target = col("target")
    counts = frequent_values(
        observations.filter(target != ""), target, math.ceil(6 / min_share)
    )
    # The total row count sorts first, and the limit leaves room for every possible heavy hitter.
    top = counts.orderBy(desc("n"), "value").limit(math.ceil(2 / min_share) + 1)
    top = top.select("*", F.max("n").over(Window.partitionBy())).dropna()
    targets = top.toDF("target", "approx_links", "n_total")
    return targets.filter(col("approx_links") >= 0.75 * min_share * col("n_total"))


def rank_quantiles(
    ranking: DataFrame, per_mille: Sequence[int] = QUANTILES_PER_MILLE
) -> DataFrame:
    """Estimate the ``rank`` quantile at each ``per_mille`` without sorting.

    Each task builds one KLL sketch. Sketches are merged by tree aggregation, so no task receives
    all of them. KLL compaction is randomized, so results can vary between runs within the error
    bound.
    """
    sketch = kll_sketch_agg_double("rank", QUANTILE_SKETCH_SIZE).alias("sketch")
    merged = kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    parent = floor(col("node") / SKETCHES_PER_MERGE).alias("node")
    leaves = ranking.select("rank", spark_partition_id().alias("node"))
    root = leaves.groupBy(parent).agg(sketch).groupBy(parent).agg(merged).agg(merged)
    root = root.withColumn("n_ranks", kll_sketch_get_n_double("sketch")).filter(
        "n_ranks > 0"
    )
    ranks = kll_sketch_get_quantile_double("sketch", lit([n / 1000 for n in per_mille]))
    quantiles = inline(arrays_zip(lit(list(per_mille)), ranks)).alias(
        "per_mille", "rank"
    )
    return root.select(quantiles, "n_ranks")
