"""Reports on a dump's standard PageRank results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.markup import NAMESPACES
from linkloom.operators import categories, reports
from linkloom.operators.rank import pagerank
from linkloom.queries.inputs import compute_dump_ranking, load_dump_state
from linkloom.runtime.workspace import Workspace


def rank_mass_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost rank mass by cause and the maximum rank change for each iteration."""
    with Workspace(spark) as work:
        return work.keep(reports.rank_mass_audit(load_dump_state(data_dir, work), work))


def rank_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributors to each page's rank."""
    with Workspace(spark) as work:
        return work.keep(reports.rank_sources(load_dump_state(data_dir, work), work))


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing link targets with their link and referrer counts and the rank lost to them."""
    with Workspace(spark) as work:
        return work.keep(reports.wanted_pages(load_dump_state(data_dir, work), work))


def namespace_rank_share(
    spark: SparkSession, data_dir: str, namespaces: Sequence[str] = NAMESPACES
) -> DataFrame:
    """Compute each namespace's share of pages and of total rank."""
    with Workspace(spark) as work:
        return work.keep(
            reports.namespace_rank_share(
                compute_dump_ranking(data_dir, work), namespaces
            )
        )


def rank_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total rank in each percentile bucket of pages."""
    with Workspace(spark) as work:
        return work.keep(
            reports.rank_concentration(compute_dump_ranking(data_dir, work), work)
        )


def anchor_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each page's inbound anchor text, weighted by the rank of the referring pages."""
    with Workspace(spark) as work:
        state = load_dump_state(data_dir, work)
        return work.keep(reports.anchor_text_index(state, pagerank(state, work), work))


def _ranked_members(data_dir: str, work: Workspace) -> DataFrame:
    state = load_dump_state(data_dir, work)
    return categories.ranked_members(state, pagerank(state, work), work)


def top_pages_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-ranked pages in each category."""
    with Workspace(spark) as work:
        return work.keep(
            categories.top_pages_per_category(_ranked_members(data_dir, work))
        )


def category_tree_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page count and rank over all descendants of each category."""
    with Workspace(spark) as work:
        return work.keep(
            categories.category_tree_rank(_ranked_members(data_dir, work), work)
        )
