"""Jobs that incrementally update a stored graph and its ranks from a change feed."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_micros

from linkloom.operators import changes
from linkloom.operators.settling import rank_converged
from linkloom.runtime import files
from linkloom.runtime.workspace import Workspace
from linkloom.sources.batch_table import BatchTable
from linkloom.sources.tables import (
    split_into_equal_ranges,
    replace_table,
    write_once,
    write_table,
)

RERANK_TOLERANCE = 0.01
HISTORY_SCHEMA = "title STRING, rank DOUBLE, week_start DATE"


class StoredGraph:
    """A merge-on-read link graph, stored as an immutable base table plus each page's latest edit.

    A merge writes only the edited pages. Merges are idempotent, and the result does not depend on
    how edits are ordered or batched.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._base_folder = files.child(path, "base")
        self._edits = BatchTable(
            spark, files.child(path, "edits"), changes.EDIT_SCHEMA, changes.latest_edits
        )

    def start_from(self, base: DataFrame) -> None:
        """Write ``base``, a graph with one row per title, unless the base table already exists."""
        write_once(base.select("title", "links"), self._base_folder)

    def merge(self, feed: DataFrame, batch_id: int | None = None) -> None:
        """Merge change feed rows under ``batch_id``, which defaults to the next batch ID."""
        batch_id = self._edits.next_batch_id() if batch_id is None else batch_id
        self._edits.write(changes.latest_edits(changes.parse_edits(feed)), batch_id)

    def edited_pages(self) -> DataFrame:
        """Return the latest edit for each edited page, including deletes."""
        return self._edits.read()

    def read(self) -> DataFrame:
        """Return the current graph, with the ``change_id`` applied to each edited page."""
        reader = self._spark.read.schema("title STRING, links ARRAY<STRING>")
        return changes.apply_edits(
            reader.parquet(self._base_folder), self.edited_pages()
        )


def merge_feed(graph: StoredGraph, feed: DataFrame, n_batches: int) -> None:
    """Merge a change feed backlog in batches that cover equal ranges of ``received_at``."""
    for batch in split_into_equal_ranges(feed, unix_micros("received_at"), n_batches):
        graph.merge(batch)


def write_converged_ranks(
    graph: DataFrame, path: str, tolerance: float = RERANK_TOLERANCE
) -> None:
    """Run PageRank to convergence and write the ranks as a table."""
    with Workspace(graph.sparkSession) as work:
        ranking, _ = rank_converged(graph, work, tolerance=tolerance)
        write_table(ranking, path)


def update_converged_ranks(
    graph: DataFrame, path: str, tolerance: float = RERANK_TOLERANCE
) -> DataFrame:
    """Rerank an edited graph to convergence, warm-starting from the ranks stored at ``path``.

    The stored table is replaced with the new ranks, a flag for new pages and the number of
    iterations the update took.
    """
    spark = graph.sparkSession
    stored_ranks = spark.read.schema("title STRING, rank DOUBLE").parquet(path)
    with Workspace(spark) as work:
        ranking, iterations = rank_converged(graph, work, stored_ranks, tolerance)
        existing_titles = stored_ranks.select("title", lit(False).alias("is_new"))
        updated = ranking.join(existing_titles, "title", "left").fillna(
            True, ["is_new"]
        )
        return replace_table(updated.withColumn("rounds", lit(iterations)), path)


def write_weekly_ranks(
    base: DataFrame,
    feed: DataFrame,
    path: str,
    weeks: Sequence[datetime.date] | None = None,
) -> DataFrame:
    """Rank the graph as of the end of each week, and return the history stored at ``path``.

    ``weeks`` lists week start dates (Mondays) and defaults to every week with an edit. These weeks
    are ranked in a single loop, and only their partitions of the history are overwritten.
    """
    spark = base.sparkSession
    edits = changes.parse_edits(feed)
    weeks = changes.edited_weeks(edits) if weeks is None else sorted(set(weeks))
    if any(week.weekday() for week in weeks):
        raise ValueError("weeks are named by their Mondays")
    with Workspace(spark) as work:
        ranks = changes.weekly_ranks(base, edits, weeks, work)
        writer = ranks.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("week_start").parquet(path)
        # Dynamic partition overwrite leaves stale rows for weeks whose graph is now empty.
        nonempty_weeks = {
            week for (week,) in ranks.select("week_start").distinct().collect()
        }
        for week in set(weeks) - nonempty_weeks:
            write_table(
                ranks.drop("week_start").limit(0),
                files.child(path, f"week_start={week}"),
            )
    return (
        spark.read.schema(HISTORY_SCHEMA)
        .parquet(path)
        .select("week_start", "title", "rank")
    )
