"""Shared loaders that build query inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import link_tables, rank
from linkloom.operators.edges import SimpleGraph, build_simple_graph
from linkloom.runtime.workspace import Workspace
from linkloom.sources.graph_files import parse_state_lines, select_valid_state
from linkloom.sources.tables import load_table


def load_dump_state(data_dir: str, work: Workspace) -> DataFrame:
    """Parse the dump once and materialize its graph with initial ranks."""
    return rank.build_dump_state(
        load_table(work.spark, data_dir, "dump_lines").select("value"), work
    )


def compute_dump_ranking(data_dir: str, work: Workspace) -> DataFrame:
    """Compute standard PageRank for the dump."""
    return rank.rank_dump(load_table(work.spark, data_dir, "dump_lines"), work)


def load_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from ``state_lines``."""
    return select_valid_state(
        parse_state_lines(load_table(spark, data_dir, "state_lines"))
    )


def load_table_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the graph from ``page_graph`` without deduplicating titles."""
    return link_tables.link_table_to_graph(
        load_table(spark, data_dir, "page_graph")
    ).select("title", "links")


def load_table_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the graph from ``page_graph``, deduplicated by title."""
    return rank.merge_duplicate_pages(load_table_graph(spark, data_dir))


def load_table_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``page_graph`` rows that have a valid score as a PageRank state."""
    return link_tables.scored_state(load_table(spark, data_dir, "page_graph"))


def load_table_simple_graph(
    data_dir: str, work: Workspace, stable_ids: bool = False
) -> SimpleGraph:
    """Load ``page_graph`` as a simple graph."""
    return build_simple_graph(load_table_graph(work.spark, data_dir), work, stable_ids)
