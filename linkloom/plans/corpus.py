"""The main job: read a dump's text files and produce a sorted ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.flow import DAMPING, ITERATIONS, RESET
from linkloom.operators.rank import build_dump_state, pagerank, sort_ranks
from linkloom.runtime.workspace import Workspace
from linkloom.sources.graph_files import write_graph
from linkloom.sources.ranking_files import load_ranking, write_ranking
from linkloom.sources.text import Paths, check_no_path_overlap, scan_pages


def rank_corpus(
    spark: SparkSession,
    inputs: Paths,
    output: str | None = None,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    reset: float = RESET,
    single_file: bool = True,
) -> DataFrame:
    """Rank every page of a dump and return the ranking, also writing it to ``output`` if given.

    Existing output is overwritten only after the ranks have been computed.
    """
    lines = scan_pages(spark, inputs).select("value")
    check_no_path_overlap(lines, output)
    with Workspace(spark) as work:
        ranking = pagerank(
            build_dump_state(lines, work), work, iterations, damping, reset
        )
        if not output:
            return sort_ranks(work.keep(ranking))
        write_ranking(ranking, output, single_file)
    return load_ranking(spark, output)


def save_link_graph(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    format: str = "parquet",
    rejects: str | None = None,
) -> None:
    """Parse a dump once and save its graph with initial ranks for later iterations."""
    lines = scan_pages(spark, inputs).select("value")
    check_no_path_overlap(lines, output, rejects)
    with Workspace(spark) as work:
        write_graph(build_dump_state(lines, work), output, format, rejects)
