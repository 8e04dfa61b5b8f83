"""Queries over the dump and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import changes
from linkloom.plans import maintenance
from linkloom.runtime.workspace import Workspace, new_shared_path
from linkloom.sources.tables import load_table

MERGE_BATCHES = 3


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.base_graph(load_table(spark, data_dir, "dump_lines"))


def _load_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "page_changes")


def _latest_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.latest_edits(changes.parse_edits(_load_change_feed(spark, data_dir)))


def apply_page_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the dump's graph and merge the change feed into it in batches, in arrival order."""
    graph = maintenance.StoredGraph(
        spark, output or new_shared_path(spark, "stored-graph")
    )
    graph.start_from(_base(spark, data_dir))
    maintenance.merge_feed(graph, _load_change_feed(spark, data_dir), MERGE_BATCHES)
    return graph.read()


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's validity intervals, from when it was added to when it was removed."""
    with Workspace(spark) as work:
        edits = changes.parse_edits(_load_change_feed(spark, data_dir))
        return work.keep(
            changes.link_history(work.save(_base(spark, data_dir)), edits, work)
        )


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page's rank before and after the edits."""
    with Workspace(spark) as work:
        base = _base(spark, data_dir)
        latest_edits = _latest_edits(spark, data_dir)
        return work.keep(changes.rank_movers(base, latest_edits, work))


def rerank_warm_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dump's converged ranks, then use them as a warm start to rank the edited graph."""
    output = output or new_shared_path(spark, "settled-ranks")
    with Workspace(spark) as work:
        base = work.save(_base(spark, data_dir))
        maintenance.write_converged_ranks(base, output)
        edited_graph = changes.apply_edits(base, _latest_edits(spark, data_dir))
        return maintenance.update_converged_ranks(edited_graph, output)


def weekly_rank_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an end-of-week ranking snapshot for every week with an edit."""
    output = output or new_shared_path(spark, "rank-history")
    return maintenance.write_weekly_ranks(
        _base(spark, data_dir), _load_change_feed(spark, data_dir), output
    )
