"""Parse dump lines into titles, text blocks, links and a link graph, without a shuffle.

Columns other than ``value``, such as a line id or a file name, are passed through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, lit, posexplode

from linkloom.functions import markup


def _passthrough_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name != "value"]


def nonempty_lines(lines: DataFrame) -> DataFrame:
    """Drop null and empty lines. Whitespace-only lines are kept."""
    return lines.filter(col("value") != "")


def count_pages(lines: DataFrame) -> DataFrame:
    """Return one row with ``n_pages`` (non-empty lines, titled or not) and ``start_rank``."""
    page_count = nonempty_lines(lines).agg(count("*").alias("n_pages"))
    return page_count.withColumn("start_rank", 1 / greatest("n_pages", lit(1)))


def extract_titles(lines: DataFrame) -> DataFrame:
    """Add ``title`` and drop lines without one."""
    return lines.withColumn("title", markup.usable_title(col("value")))


def extract_text_blocks(lines: DataFrame) -> DataFrame:
    """Explode titled lines into one row per text block: ``title``, ``block_pos``, ``block``."""
    blocks = posexplode(markup.text_blocks(col("value"))).alias("block_pos", "block")
    return extract_titles(lines).select(*_passthrough_columns(lines), "title", blocks)


def extract_links(lines: DataFrame) -> DataFrame:
    """Explode titled lines into ``title``, ``link_pos``, ``target`` rows, including empty links."""
    links = posexplode(markup.link_targets(col("value"))).alias("link_pos", "target")
    return extract_titles(lines).select(*_passthrough_columns(lines), "title", links)


def build_link_graph(lines: DataFrame) -> DataFrame:
    """Build one adjacency-list row per titled line. Duplicate titles are not merged."""
    links = markup.link_slots(col("value")).alias("links")
    return extract_titles(lines).select(*_passthrough_columns(lines), "title", links)
