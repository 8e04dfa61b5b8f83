"""Queries for standard PageRank and its individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkloom.operators import rank, redirects
from linkloom.operators.flow import DAMPING, ITERATIONS, RESET
from linkloom.plans.saved_graph import rank_link_table
from linkloom.queries.inputs import (
    compute_dump_ranking,
    load_dump_state,
    load_saved_state,
    load_table_graph,
    load_table_pages,
    load_table_state,
)
from linkloom.runtime.workspace import Workspace, new_shared_path
from linkloom.sources.tables import load_table


def top_ranks(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` highest-ranked pages in the dump."""
    with Workspace(spark) as work:
        return work.keep(rank.top_ranks(compute_dump_ranking(data_dir, work), k))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the dump and return each page with its links and final rank."""
    with Workspace(spark) as work:
        return work.keep(
            rank.pagerank(load_dump_state(data_dir, work), work, keep_links=True)
        )


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump's state after one PageRank iteration."""
    with Workspace(spark) as work:
        return work.keep(rank.pagerank_step(load_dump_state(data_dir, work)))


def rank_graph_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    reset: float = RESET,
) -> DataFrame:
    """Rank the link table using its scores as initial ranks, and write the result."""
    link_table = load_table(spark, data_dir, "page_graph")
    return rank_link_table(
        link_table,
        output or new_shared_path(spark, "ranks"),
        iterations,
        damping,
        reset,
    )


def rank_resolved_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dump with markup cleaned and redirects resolved, so no rank is lost to aliases."""
    with Workspace(spark) as work:
        lines = load_table(spark, data_dir, "dump_lines")
        return work.keep(redirects.rank_resolved_links(lines, work))


def merge_duplicate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the link table by title."""
    return load_table_pages(spark, data_dir)


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-degree (length of ``links``) of each link table row that has a title."""
    return rank.out_degrees(load_table_graph(spark, data_dir)).drop("links")


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link table row's rank contribution per outgoing link."""
    return rank.rank_contributions(load_table_state(spark, data_dir))


def inbound_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the link table's rank contributions by target and flag targets that exist as pages."""
    titles = (
        load_table_graph(spark, data_dir)
        .select(col("title").alias("target"))
        .distinct()
    )
    mass = rank.inbound_mass(rank_contributions(spark, data_dir))
    return mass.join(titles.withColumn("is_page", lit(True)), "target", "left").fillna(
        False
    )


def attach_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each page in the link table with its inbound rank mass."""
    mass = rank.inbound_mass(rank_contributions(spark, data_dir))
    return rank.attach_mass(load_table_pages(spark, data_dir).drop("n_rows"), mass)


def damp_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the damped rank of each page in the link table from its inbound rank mass."""
    return rank.damp_ranks(attach_mass(spark, data_dir)).drop("links")


def project_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select titles and ranks from the saved graph."""
    return rank.project_ranks(load_saved_state(spark, data_dir))


def sort_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved graph's titles and ranks, sorted by descending rank."""
    return rank.sort_ranks(project_ranks(spark, data_dir))
