"""Streaming jobs that consume a wiki's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, max_by, size, struct, when
from pyspark.sql.streaming import DataStreamWriter

from linkloom.operators import changes
from linkloom.operators.rank import rank_from_scratch, rank_dump
from linkloom.plans.maintenance import StoredGraph
from linkloom.runtime import files
from linkloom.runtime.skew import skew_lookup_join
from linkloom.runtime.workspace import Workspace
from linkloom.sources.batch_table import BatchTable
from linkloom.sources.tables import write_once
from linkloom.streaming.job import StreamJob

RANKING_SCHEMA = "title STRING, rank DOUBLE"
DELTA_SCHEMA = (
    "change_id BIGINT, title STRING, changed_at TIMESTAMP, added ARRAY<STRING>,"
    " removed ARRAY<STRING>, batch_id BIGINT"
)
ALERT_SCHEMA = (
    "change_id BIGINT, title STRING, changed_at TIMESTAMP, reason STRING, rank DOUBLE"
)
KEY_PAGE_MIN_RANK = 1.0


class CurrentGraph(StreamJob):
    """Maintains the latest version of each edited page, or a tombstone if it was deleted."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(spark, store)
        self._graph = StoredGraph(spark, self.folder("graph"))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._graph.merge)

    def result(self) -> DataFrame:
        return self._graph.edited_pages()


def _latest_deltas(differences: DataFrame) -> DataFrame:
    entry = struct("title", "changed_at", "added", "removed", "batch_id")
    latest = differences.groupBy("change_id").agg(
        max_by(entry, "batch_id").alias("entry")
    )
    return latest.select("change_id", "entry.*")


class LinkDeltas(StreamJob):
    """Logs the links that each edit added and removed, using the dump ``lines`` as the baseline.

    All versions are retained because a late edit can fall between any two of them. In that case
    the late edit's delta is written and its successor's delta is replaced.
    """

    def __init__(self, spark: SparkSession, store: str, lines: DataFrame) -> None:
        super().__init__(spark, store)
        self._base = write_once(changes.base_graph(lines), self.folder("base"))
        self._versions = BatchTable(spark, self.folder("versions"), changes.EDIT_SCHEMA)
        self._log = BatchTable(spark, self.folder("log"), DELTA_SCHEMA, _latest_deltas)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return changes.parse_edits(stream).writeStream.foreachBatch(self.update)

    def update(self, edits: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's edits and log the deltas for them and their successors."""
        new_edits = self._versions.write(edits, batch_id)
        new_ids = new_edits.select(col("change_id").alias("new_id")).distinct()
        with Workspace(self.spark) as work:
            adjacent_edits = changes.get_adjacent_edits(
                self._versions.read(), new_edits, work
            )
            deltas = changes.link_differences(self._base, adjacent_edits, work)
            candidates = deltas.withColumn(
                "new_id", explode(array("change_id", "follows"))
            )
            affected = candidates.join(new_ids, "new_id", "semi")
            batch_deltas = affected.withColumn("batch_id", lit(batch_id).cast("long"))
            self._log.write(_latest_deltas(batch_deltas), batch_id)

    def result(self) -> DataFrame:
        return changes.link_deltas(self._log.read())


class RankRefresh(StreamJob):
    """Merges edits into the graph of the dump ``lines`` and publishes a ranking per micro-batch.

    Publishing is atomic: readers see either the previous ranking or the complete new one.
    """

    def __init__(self, spark: SparkSession, store: str, lines: DataFrame) -> None:
        super().__init__(spark, store)
        self._graph = StoredGraph(spark, self.folder("graph"))
        self._graph.start_from(changes.base_graph(lines))
        self._ranking = BatchTable(spark, self.folder("ranking"), RANKING_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.update)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch, then recompute and publish the full ranking."""
        self._graph.merge(batch_df, batch_id)
        with Workspace(self.spark) as work:
            self._ranking.replace(rank_from_scratch(self._graph.read(), work), batch_id)

    def result(self) -> DataFrame:
        return self._ranking.read()


class KeyPageAlerts(StreamJob):
    """Emits one alert for each edit that deletes a key page or leaves it without links.

    Key pages have a rank of at least ``min_rank`` in the dump ``lines``. They are computed once,
    when the job first starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        lines: DataFrame,
        min_rank: float = KEY_PAGE_MIN_RANK,
    ) -> None:
        super().__init__(spark, store)
        key_pages_path = self.folder("key-pages")
        if not files.is_complete(spark, key_pages_path):
            with Workspace(spark) as work:
                write_once(
                    rank_dump(lines, work).filter(col("rank") >= min_rank),
                    key_pages_path,
                )
        self._key_pages = spark.read.schema(RANKING_SCHEMA).parquet(key_pages_path)
        self._alerts = BatchTable(spark, self.folder("alerts"), ALERT_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        edits_without_links = changes.parse_edits(stream).filter(size("links") == 0)
        reason = (
            when(col("is_deleted"), "deleted").otherwise("no_links").alias("reason")
        )
        candidates = edits_without_links.select(
            "change_id", "title", "changed_at", reason
        )
        return candidates.writeStream.foreachBatch(self.update)

    def update(self, candidates: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's alerts, deduplicated against earlier batches."""
        with Workspace(self.spark) as work:
            alerts = skew_lookup_join(
                work.save(candidates.distinct()), self._key_pages, "title"
            )
            existing_alerts = self._alerts.read(before=batch_id)
            self._alerts.write(
                alerts.join(existing_alerts, "change_id", "anti"), batch_id
            )

    def result(self) -> DataFrame:
        return self._alerts.read()
