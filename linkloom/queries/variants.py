"""Queries for PageRank variants and other link analysis scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkloom.models.labels import get_trusted_titles
from linkloom.operators import settling, variants
from linkloom.queries.inputs import load_dump_state, load_table_graph
from linkloom.runtime.workspace import Workspace
from linkloom.sources.tables import load_table


def rank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the link table until the ranks converge to within 0.1%."""
    with Workspace(spark) as work:
        ranking, iterations = settling.rank_converged(
            load_table_graph(spark, data_dir), work
        )
        return work.keep(ranking.withColumn("rounds", lit(iterations)))


def rank_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the link table's ranks as probabilities that sum to one."""
    with Workspace(spark) as work:
        return work.keep(
            variants.rank_normalized(load_table_graph(spark, data_dir), work)
        )


def damping_sweep(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = variants.DAMPING_PERCENTS,
) -> DataFrame:
    """Compute the link table's ranks for several damping factors, given as percentages."""
    with Workspace(spark) as work:
        return work.keep(
            variants.damping_sweep(load_table_graph(spark, data_dir), work, percents)
        )


def rank_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run topic-sensitive PageRank on the dump, seeded with each topic's trusted pages."""
    with Workspace(spark) as work:
        seed_pages = load_table(spark, data_dir, "trusted_pages")
        return work.keep(
            variants.rank_by_topic(load_dump_state(data_dir, work), seed_pages, work)
        )


def spam_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each dump page's rank that comes from untrusted pages."""
    trusted_titles = get_trusted_titles(
        load_table(spark, data_dir, "trusted_pages"),
        load_table(spark, data_dir, "page_labels"),
    )
    with Workspace(spark) as work:
        return work.keep(
            variants.spam_mass(load_dump_state(data_dir, work), trusted_titles, work)
        )


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for each page in the link table."""
    with Workspace(spark) as work:
        return work.keep(
            variants.hubs_and_authorities(load_table_graph(spark, data_dir), work)
        )
