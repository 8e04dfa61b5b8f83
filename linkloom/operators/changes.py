"""Temporal graph operators over a base dump and its change feed.

Changes are ordered by event time rather than arrival time, with the change id as a tie-breaker
for equal timestamps.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    explode,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from linkloom.functions import markup
from linkloom.functions.dates import utc_week_start
from linkloom.functions.slots import distinct_targets
from linkloom.operators.extract import build_link_graph
from linkloom.operators.flow import SCORES_PER_LOOP
from linkloom.operators.rank import merge_duplicate_pages, rank_versions
from linkloom.runtime.frames import empty_frame, repartition_small_scan
from linkloom.runtime.ordering import with_position, with_previous
from linkloom.runtime.skew import skew_lookup_join
from linkloom.runtime.workspace import Workspace

PUT = "put"
DELETE = "delete"
CHANGE_ORDER = ("changed_at", "change_id")
EDIT_SCHEMA = "title STRING, change_id BIGINT, changed_at TIMESTAMP, is_deleted BOOLEAN, links ARRAY<STRING>"


def base_graph(lines: DataFrame) -> DataFrame:
    """Build the base graph from a dump, with one row per title so that edits can be applied."""
    return merge_duplicate_pages(build_link_graph(repartition_small_scan(lines))).drop(
        "n_rows"
    )


def parse_edits(feed: DataFrame) -> DataFrame:
    """Parse the feed's put and delete events into ``EDIT_SCHEMA``, dropping untitled pages."""
    is_deleted = col("kind") == DELETE
    links = when(is_deleted, array()).otherwise(markup.link_slots(col("value")))
    return feed.filter((col("title") != "") & col("kind").isin(PUT, DELETE)).select(
        "title",
        "change_id",
        "changed_at",
        is_deleted.alias("is_deleted"),
        links.alias("links"),
    )


def latest_edits(edits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest edit for each title.

    Deletes are kept as tombstones, so a late-arriving older put cannot restore the page.
    """
    latest_edit = F.max(struct(*CHANGE_ORDER, "is_deleted", "links")).alias("edit")
    latest = edits.groupBy(*by, "title").agg(latest_edit)
    return latest.select(
        *by,
        "title",
        "edit.change_id",
        "edit.changed_at",
        "edit.is_deleted",
        "edit.links",
    )


def apply_edits(base: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``latest_edits``, adding ``change_id`` to edited pages."""
    unchanged = base.select("title", "links").join(latest, "title", "anti")
    upserts = latest.filter(~col("is_deleted")).select("title", "links", "change_id")
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def link_differences(base: DataFrame, edits: DataFrame, work: Workspace) -> DataFrame:
    """Deduplicate edits and return the link targets that each one ``added`` and ``removed``.

    ``follows`` is the id of the page's previous edit, or null for its first. Sorting a heavily
    edited page is distributed across tasks.
    """
    edits = work.save(edits.drop("is_deleted").dropDuplicates(["change_id"]))
    base_versions = base.join(edits.select("title").distinct(), "title", "semi")
    # The base version has a null timestamp, so it sorts first.
    versions = edits.unionByName(base_versions, allowMissingColumns=True)
    version = struct("change_id", distinct_targets(col("links")).alias("targets"))
    versions = versions.select("title", *CHANGE_ORDER, version.alias("version"))
    version_pairs = with_previous(
        versions, "version", CHANGE_ORDER, work, within=["title"]
    )
    new_targets = col("version.targets")
    old_targets = coalesce("previous.targets", array())
    return version_pairs.filter(col("change_id").isNotNull()).select(
        "change_id",
        "title",
        "changed_at",
        col("previous.change_id").alias("follows"),
        array_except(new_targets, old_targets).alias("added"),
        array_except(old_targets, new_targets).alias("removed"),
    )


def get_adjacent_edits(
    history: DataFrame, new_edits: DataFrame, work: Workspace
) -> DataFrame:
    """Return the edits in ``history`` needed to diff ``new_edits`` against adjacent versions.

    For each title, select the edits within the range of its new edits, plus the nearest one on
    either side. The lookup reads only key columns, and partial aggregation reduces each task's
    out-of-range edits to the nearest ones before the shuffle.
    """
    sort_key = struct(*CHANGE_ORDER)
    ranges = new_edits.groupBy("title").agg(
        F.min(sort_key).alias("low"), F.max(sort_key).alias("high")
    )
    keys = skew_lookup_join(
        history.select("title", *CHANGE_ORDER), work.save(ranges), "title"
    )
    is_before = sort_key < col("low")
    is_after = sort_key > col("high")
    in_range_id = when(~is_before & ~is_after, col("change_id"))
    nearest_id = coalesce(F.max(when(is_before, sort_key)), F.min(sort_key))[
        "change_id"
    ].alias("change_id")
    required_ids = (
        keys.groupBy("title", is_before, in_range_id)
        .agg(nearest_id)
        .select("change_id")
    )
    return skew_lookup_join(history, work.save(required_ids), "change_id", "semi")


def link_deltas(differences: DataFrame) -> DataFrame:
    """Explode ``link_differences`` by edit and ``target``; ``delta`` is added or removed."""
    edit_cols = ["change_id", "title", "changed_at"]
    unpivoted = differences.unpivot(edit_cols, ["added", "removed"], "delta", "targets")
    target = explode("targets").alias("target")
    return unpivoted.select("change_id", target, "title", "changed_at", "delta")


def link_history(base: DataFrame, edits: DataFrame, work: Workspace) -> DataFrame:
    """Return the numbered validity periods of each title-to-target link (SCD Type 2).

    ``valid_from`` is null for links from the base dump, and ``valid_to`` is null for current
    links. A link's additions and removals alternate, so its events are paired by position.
    """
    link_key = ["title", "target"]
    deltas = work.save(link_deltas(link_differences(base, edits, work)))
    base_links = base.select(
        "title", explode(distinct_targets(col("links"))).alias("target")
    )
    changed_links = work.save(deltas.select(*link_key).distinct())
    events = deltas.unionByName(
        base_links.join(changed_links, link_key, "semi"), allowMissingColumns=True
    )
    numbered = with_position(events.drop("delta"), CHANGE_ORDER, work, within=link_key)
    is_period_start = col("position") % 2 == 1
    period_no = ceil(col("position") / 2).cast("int").alias("period_no")
    periods = numbered.groupBy(*link_key, period_no).agg(
        F.max(when(is_period_start, col("changed_at"))).alias("valid_from"),
        F.max(when(~is_period_start, col("changed_at"))).alias("valid_to"),
    )
    unchanged = base_links.join(changed_links, link_key, "anti").withColumn(
        "period_no", lit(1)
    )
    return periods.unionByName(unchanged, allowMissingColumns=True)


def rank_movers(base: DataFrame, latest: DataFrame, work: Workspace) -> DataFrame:
    """Compare each page's rank in ``base`` with its rank after applying ``latest_edits``."""
    replacements = latest.select("title", col("change_id").alias("replaced_by"))
    upserts = latest.filter(~col("is_deleted")).select("title", "links", "change_id")
    base_versions = base.join(replacements, "title", "left")
    versions = base_versions.unionByName(upserts, allowMissingColumns=True)
    snapshot_filters = {
        "old_rank": col("change_id").isNull(),
        "new_rank": col("replaced_by").isNull(),
    }
    by_title = rank_versions(versions, snapshot_filters, work).groupBy("title")
    ranks = by_title.agg(*(F.max(name).alias(name) for name in snapshot_filters))

    old_rank = col("old_rank")
    new_rank = col("new_rank")
    status = (
        when(old_rank.isNull(), "added")
        .when(new_rank.isNull(), "removed")
        .otherwise("kept")
    )
    ratio = (new_rank / old_rank).alias("ratio")
    return ranks.select("title", status.alias("status"), old_rank, new_rank, ratio)


def edited_weeks(edits: DataFrame) -> list[datetime.date]:
    """Collect the Monday of each week with an edit. The result size is bounded by the time span."""
    weeks = edits.select(utc_week_start(col("changed_at"))).distinct()
    return sorted(week for (week,) in weeks.collect())


def weekly_ranks(
    base: DataFrame, edits: DataFrame, weeks: Sequence[datetime.date], work: Workspace
) -> DataFrame:
    """Rank the graph snapshot at the end of each given week, identified by ``week_start``."""
    dated_edits = edits.withColumn("since", utc_week_start(col("changed_at")))
    base_versions = base.select("title", "links", lit(False).alias("is_deleted"))
    versions = latest_edits(dated_edits, by=["since"]).unionByName(
        base_versions, allowMissingColumns=True
    )
    # Window partitions stay small: a title has at most one version per week, regardless of edits.
    next_version_start = lead("since").over(
        Window.partitionBy("title").orderBy("since")
    )
    live_versions = versions.withColumn("until", next_version_start).filter(
        ~col("is_deleted")
    )
    if len(weeks) > SCORES_PER_LOOP:
        live_versions = work.save(live_versions)

    def is_valid_during(first_week: datetime.date, last_week: datetime.date) -> Column:
        since, until = col("since"), col("until")
        return (since.isNull() | (since <= last_week)) & (
            until.isNull() | (until > first_week)
        )

    history = empty_frame(work.spark, "title STRING, week_start DATE, rank DOUBLE")
    for start in range(0, len(weeks), SCORES_PER_LOOP):
        batch = weeks[start : start + SCORES_PER_LOOP]
        snapshot_filters = {str(week): is_valid_during(week, week) for week in batch}
        ranks = rank_versions(
            live_versions.filter(is_valid_during(min(batch), max(batch))),
            snapshot_filters,
            work,
        )
        ranks = ranks.unpivot("title", list(snapshot_filters), "week", "rank").dropna()
        history = history.union(ranks.select("title", to_date("week"), "rank"))
    return history
