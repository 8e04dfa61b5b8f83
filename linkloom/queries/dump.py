"""Queries that parse, validate and index a dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import extract, indexes, rank, redirects
from linkloom.plans import dump_care
from linkloom.queries.inputs import load_dump_state
from linkloom.runtime.files import child
from linkloom.runtime.workspace import Workspace, new_shared_path
from linkloom.sources.tables import load_table, write_table


def _load_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "dump_lines").select("line_id", "value")


def nonempty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty dump lines, which count towards the page total."""
    return extract.nonempty_lines(_load_dump_lines(spark, data_dir))


def count_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump's page count and the initial rank per page."""
    return extract.count_pages(_load_dump_lines(spark, data_dir))


def extract_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title from every line that has one."""
    return extract.extract_titles(_load_dump_lines(spark, data_dir)).drop("value")


def extract_text_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text blocks from every line that has a title."""
    return extract.extract_text_blocks(_load_dump_lines(spark, data_dir))


def extract_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dump's links as an ordered edge list."""
    links = extract.extract_links(_load_dump_lines(spark, data_dir))
    return write_table(links, output or new_shared_path(spark, "links"))


def build_link_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dump's graph with initial ranks, ready for PageRank iterations."""
    with Workspace(spark) as work:
        state = rank.out_degrees(
            rank.build_dump_state(_load_dump_lines(spark, data_dir), work)
        )
        graph = state.select("line_id", "title", "links", "out_degree", "rank")
        return write_table(graph, output or new_shared_path(spark, "graph"))


def init_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial rank for every line that has a title."""
    lines = _load_dump_lines(spark, data_dir)
    n_pages = extract.count_pages(lines).first()["n_pages"]
    return rank.init_ranks(extract.build_link_graph(lines), n_pages).drop("links")


def validate_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each file's lines by validation status and quarantine the invalid ones."""
    lines = load_table(spark, data_dir, "dump_lines")
    return dump_care.validate_dump(
        lines, output or new_shared_path(spark, "quarantine")
    )


def join_split_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the dump with one page per line and quarantine incomplete pages."""
    output = output or new_shared_path(spark, "repaired")
    lines = load_table(spark, data_dir, "dump_lines")
    return dump_care.repair_dump(
        lines, child(output, "dump"), child(output, "incomplete")
    )


def clean_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each link into its target page, section and label."""
    with Workspace(spark) as work:
        return work.keep(
            redirects.clean_link_targets(_load_dump_lines(spark, data_dir), work)
        )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final target, flagging broken redirects and cycles."""
    with Workspace(spark) as work:
        versions = redirects.latest_versions(_load_dump_lines(spark, data_dir), work)
        return work.keep(redirects.resolve_redirects(versions, work))


def page_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's in-degree and out-degree, flagging orphans and dead ends."""
    with Workspace(spark) as work:
        return work.keep(indexes.page_degrees(load_dump_state(data_dir, work), work))


def backlink_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sorted referrers of every link target, in chunks of 500."""
    with Workspace(spark) as work:
        index = indexes.backlink_index(load_dump_state(data_dir, work), work)
        return write_table(index, output or new_shared_path(spark, "backlinks"))
