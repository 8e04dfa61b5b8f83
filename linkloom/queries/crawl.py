"""Ranking queries over crawl data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import crawl
from linkloom.runtime.workspace import Workspace
from linkloom.sources.tables import load_table


def _latest_links(data_dir: str, work: Workspace) -> DataFrame:
    return crawl.get_latest_links(load_table(work.spark, data_dir, "crawl_links"), work)


def rank_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank crawled pages using the links from each page's latest fetch."""
    with Workspace(spark) as work:
        return work.keep(crawl.rank_edge_list(_latest_links(data_dir, work), work))


def rank_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank crawled pages, weighting each link by how often it is followed."""
    with Workspace(spark) as work:
        return work.keep(crawl.rank_weighted(_latest_links(data_dir, work), work))


def rank_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank crawled sites using cross-site links."""
    with Workspace(spark) as work:
        return work.keep(crawl.rank_sites(_latest_links(data_dir, work), work))
