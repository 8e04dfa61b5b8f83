"""Streaming aggregations over a crawl's link targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    current_timestamp,
    desc,
    explode,
    lit,
    stack,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from linkloom.functions.dates import utc_date
from linkloom.operators.crawl import filter_valid_observations
from linkloom.runtime.ordering import top_per_group
from linkloom.sources.batch_table import BatchTable
from linkloom.streaming.job import StreamJob

INLINK_SCHEMA = (
    "target STRING, n_sightings BIGINT, n_referrers BIGINT, first_seen TIMESTAMP,"
    " last_seen TIMESTAMP"
)
GAIN_SCHEMA = "seen_date DATE, target STRING, n_new BIGINT"
TRENDING_TARGETS = 20


def _merge_inlink_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("target").agg(
        F.sum("n_sightings").alias("n_sightings"),
        F.sum("n_referrers").alias("n_referrers"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


class InlinkCounts(StreamJob):
    """Maintains exact counts of distinct observations and referrers per target.

    Each row is exploded into two facts: an observation and a source-target link. Stateful
    deduplication emits each fact once, so per-batch counts are additive. State is keyed by fact
    rather than by target, which spreads a hot target across all partitions.

    Rows sharing a ``link_id`` are duplicates, so observations alone give the first and last times.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(spark, store)
        self._counts = BatchTable(
            spark, self.folder("counts"), INLINK_SCHEMA, _merge_inlink_counts
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        is_sighting = col("is_sighting")
        facts = filter_valid_observations(stream).withColumn(
            "is_sighting", explode(lit([True, False]))
        )
        facts = facts.select(
            "target",
            when(is_sighting, col("link_id")).alias("link_id"),
            when(~is_sighting, col("source")).alias("source"),
            # Null-id rows are not duplicates, but dedup keeps only one such observation per target.
            when(is_sighting | col("link_id").isNull(), col("seen_at")).alias(
                "seen_at"
            ),
        )
        new_facts = facts.dropDuplicates(["target", "link_id", "source"])
        return new_facts.writeStream.foreachBatch(self.update)

    def update(self, new_facts: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's deduplicated facts to the stored counts."""
        increments = new_facts.groupBy("target").agg(
            count("link_id").alias("n_sightings"),
            count("source").alias("n_referrers"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
        self._counts.write(increments, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


def _net_gains(gains: DataFrame) -> DataFrame:
    totals = gains.groupBy("seen_date", "target").agg(F.sum("n_new").alias("n_new"))
    return totals.filter(col("n_new") != 0)


class TrendingTargets(StreamJob):
    """Tracks the targets that gain the most new referrers on each UTC date.

    A link counts as new on its first-seen date. When a late row moves that date back, the earlier
    date's count is incremented and the later one's is decremented. Dates are held in streaming
    state keyed by link, so a micro-batch updates only the links it contains.
    """

    def __init__(
        self, spark: SparkSession, store: str, k: int = TRENDING_TARGETS
    ) -> None:
        super().__init__(spark, store)
        self._k = k
        self._gains = BatchTable(spark, self.folder("gains"), GAIN_SCHEMA, _net_gains)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        links = filter_valid_observations(stream).filter(col("source") != col("target"))
        key_columns = ["source", "target"]
        date = col("seen_date")
        link_dates = links.select(
            *key_columns, utc_date(col("seen_at")).alias("seen_date")
        ).dropna()
        # In a streaming query this is the micro-batch timestamp, which is stable across retries.
        batch_time = current_timestamp()
        new_dates = link_dates.dropDuplicates().withColumn(
            "entry", struct(date, batch_time.alias("at"))
        )
        updated_links = new_dates.groupBy(*key_columns).agg(
            collect_list("entry").alias("dates")
        )
        previous_entries = F.filter("dates", lambda entry: entry["at"] != batch_time)
        first_seen_dates = updated_links.select(
            "target",
            array_min("dates.seen_date").alias("seen_date"),
            array_min(previous_entries["seen_date"]).alias("old_date"),
        )
        return first_seen_dates.writeStream.outputMode("update").foreachBatch(
            self.update
        )

    def update(self, first_seen_dates: DataFrame, batch_id: int) -> None:
        """Adjust daily gains using each link's first-seen date before and after the micro-batch."""
        date = col("seen_date")
        old_date = col("old_date")
        changed_links = first_seen_dates.filter(old_date.isNull() | (date < old_date))
        deltas = stack(lit(2), date, lit(1), old_date, lit(-1)).alias(
            "seen_date", "n_new"
        )
        corrections = changed_links.select("target", deltas).filter(date.isNotNull())
        self._gains.write(_net_gains(corrections), batch_id)

    def result(self) -> DataFrame:
        order = [desc("n_new"), "target"]
        top_targets = top_per_group(self._gains.read(), ["seen_date"], order, self._k)
        return top_targets.select("seen_date", "target", "place", "n_new")
