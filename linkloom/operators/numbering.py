"""Adjacency lists encoded with numeric ids, for loops that repeatedly shuffle link targets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from linkloom.runtime.skew import skew_lookup_join
from linkloom.runtime.workspace import Workspace

# All unmatched slots share this id, so map-side aggregation sums their lost contributions into
# one row per task.
MISSING_PAGE_ID = -1
# Offset between consecutive partitions in Spark's monotonically_increasing_id().
PARTITION_STRIDE = 2**33


@dataclass(frozen=True)
class IndexedGraph:
    """Saved ``pages`` with ``id``, ``title`` and ``links``. ``size`` is rows plus link slots."""

    pages: DataFrame
    n_pages: int
    size: int

    @classmethod
    def save(cls, graph: DataFrame, work: Workspace) -> IndexedGraph:
        """Save the graph and assign row ids without a shuffle.

        Ids are interleaved across partitions to keep them small.
        """
        rows = graph.select("title", "links", monotonically_increasing_id().alias("id"))
        partition_id = expr(f"id div {PARTITION_STRIDE}")
        rows = work.save(
            rows, slots=F.sum(array_size("links")), last=F.max(partition_id)
        )
        n_rows = work.count(rows)
        n_partitions = (work.measure(rows, "last") or 0) + 1
        pages = rows.withColumn(
            "id", col("id") % PARTITION_STRIDE * n_partitions + partition_id
        )
        return cls(pages, n_rows, n_rows + (work.measure(rows, "slots") or 0))

    def has_unique_titles(self) -> bool:
        """Return whether all titles are unique and non-null, as the other methods require."""
        return self.pages.agg(count_distinct("title")).first()[0] == self.n_pages

    def lists(self, work: Workspace) -> DataFrame:
        """Return the graph with ``title`` and ``links`` encoded as ids.

        List lengths are preserved, but link order is not. Inside ``Workspace.looping``, the result
        has the same partitioning as an aggregation by title.
        """
        pages = work.adopt(self.pages)
        slots = pages.select("id", explode("links").alias("title")).dropna()
        targets = pages.select("title", col("id").alias("target")).hint("shuffle_hash")
        matched = skew_lookup_join(slots, targets, "title").repartition("id")
        matched = matched.groupBy("id").agg(collect_list("target").alias("found"))
        slot_counts = pages.select(
            "id", coalesce(array_size("links"), lit(0)).alias("n_slots")
        )
        matched_ids = coalesce("found", array())
        padding = array_repeat(
            lit(MISSING_PAGE_ID).cast("long"), col("n_slots") - F.size(matched_ids)
        )
        adjacency = slot_counts.join(matched.hint("shuffle_hash"), "id", "left")
        return adjacency.select(
            col("id").alias("title"), concat(matched_ids, padding).alias("links")
        )

    def numbered(self, df: DataFrame) -> DataFrame:
        """Replace each ``title`` with its id, dropping rows whose title is not in the graph."""
        matched = df.join(self.pages.drop("links"), "title")
        return matched.withColumn("title", col("id")).drop("id")

    def titled(self, df: DataFrame) -> DataFrame:
        """Decode the ids in ``title`` back to titles and add each page's ``links``."""
        return self.pages.join(df.withColumnRenamed("title", "id"), "id").drop("id")
