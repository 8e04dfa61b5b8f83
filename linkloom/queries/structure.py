"""Queries that compute exact structural properties of a link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import components, density, indexes, overlap
from linkloom.operators.edges import build_simple_graph
from linkloom.queries.inputs import (
    load_dump_state,
    load_table_simple_graph,
    load_table_pages,
)
from linkloom.runtime.files import child
from linkloom.runtime.workspace import Workspace, new_shared_path
from linkloom.sources.tables import load_table, write_table


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions of the link table."""
    return indexes.degree_distribution(load_table_pages(spark, data_dir))


def encode_graph_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the link table as a title dictionary and a graph of dense integer ids."""
    output = output or new_shared_path(spark, "encoded")
    with Workspace(spark) as work:
        dictionary, encoded = indexes.encode_graph_ids(
            load_table_pages(spark, data_dir), work
        )
        dictionary = write_table(dictionary, child(output, "titles"))
        encoded = write_table(encoded, child(output, "graph"))
    return dictionary.join(encoded, "page_no").select("title", "page_no", "link_nos")


def mutual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of pages that link to each other."""
    return indexes.mutual_links(load_table_pages(spark, data_dir))


def cocited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pages most frequently co-cited with each page."""
    with Workspace(spark) as work:
        return work.keep(
            overlap.cocited_pages(load_table_simple_graph(data_dir, work), work)
        )


def similar_link_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page pairs with near-duplicate outgoing links, typical of mirrors and link farms."""
    with Workspace(spark) as work:
        return work.keep(
            overlap.similar_link_lists(load_table_simple_graph(data_dir, work), work)
        )


def triangle_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient."""
    with Workspace(spark) as work:
        return work.keep(
            density.triangle_clustering(load_table_simple_graph(data_dir, work), work)
        )


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's core number in the k-core decomposition."""
    with Workspace(spark) as work:
        return work.keep(
            density.core_numbers(load_table_simple_graph(data_dir, work), work)
        )


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weakly connected components."""
    with Workspace(spark) as work:
        return work.keep(
            components.weak_components(load_table_simple_graph(data_dir, work), work)
        )


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components and flag those that are rank sinks."""
    with Workspace(spark) as work:
        return work.keep(
            components.strong_components(load_table_simple_graph(data_dir, work), work)
        )


def bow_tie_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each page a bow-tie region relative to the largest strongly connected component."""
    with Workspace(spark) as work:
        return work.keep(
            components.bow_tie_regions(load_table_simple_graph(data_dir, work), work)
        )


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dump page's distance and predecessor on a shortest path from the trusted pages."""
    with Workspace(spark) as work:
        graph = build_simple_graph(load_dump_state(data_dir, work), work)
        seed_pages = load_table(spark, data_dir, "trusted_pages")
        return work.keep(components.click_depth(graph, seed_pages, work))
