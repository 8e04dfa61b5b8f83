"""Jobs that start from a saved graph or an external link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.flow import DAMPING, ITERATIONS, RESET
from linkloom.operators.link_tables import build_initial_state
from linkloom.operators.rank import graph_size, pagerank, pagerank_step
from linkloom.runtime import files
from linkloom.runtime.workspace import Workspace
from linkloom.sources.graph_files import read_graph
from linkloom.sources.ranking_files import (
    load_ranking,
    with_sort_tiebreaker,
    write_ranking,
)
from linkloom.sources.tables import write_table
from linkloom.sources.text import Paths, check_no_path_overlap


def step_saved_graph(
    spark: SparkSession,
    graph: Paths,
    output: str,
    format: str = "parquet",
    rejects: str | None = None,
    damping: float = DAMPING,
    reset: float = RESET,
) -> DataFrame:
    """Advance a saved graph by one iteration, save the new state as Parquet and return it."""
    state = read_graph(spark, graph, format, rejects)
    check_no_path_overlap(state, output)
    with Workspace(spark) as work:
        # A step reads its state twice, so materialize text input to avoid a costly second parse.
        state = work.save(state) if format == "text" else state
        return write_table(pagerank_step(state, damping, reset), output)


def resume_saved_ranking(
    spark: SparkSession,
    graph: Paths,
    done: int,
    output: str,
    format: str = "parquet",
    rejects: str | None = None,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    reset: float = RESET,
    single_file: bool = True,
) -> DataFrame:
    """Resume PageRank from a graph saved after ``done`` iterations and write the final ranking."""
    if not 0 <= done <= iterations:
        raise ValueError(
            f"the iterations done must be between 0 and {iterations}, not {done}"
        )
    state = read_graph(spark, graph, format, rejects)
    check_no_path_overlap(state, output)
    with Workspace(spark) as work:
        if done < iterations:
            state = work.save(state, size=graph_size())
            ranking = pagerank(state, work, iterations - done, damping, reset)
        else:
            ranking = with_sort_tiebreaker(state, work)
        write_ranking(ranking, output, single_file)
    return load_ranking(spark, output)


def sort_saved_ranking(
    spark: SparkSession,
    graph: Paths,
    output: str,
    format: str = "parquet",
    rejects: str | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Sort and write a saved graph's existing ranks, preserving duplicate titles and rows."""
    return resume_saved_ranking(
        spark, graph, 0, output, format, rejects, iterations=0, single_file=single_file
    )


def rank_link_table(
    table: DataFrame,
    output: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    reset: float = RESET,
) -> DataFrame:
    """Rank a table of ``title``, ``links`` and optional ``start_rank``, and write the ranks.

    New output is written directly from the iteration loop. Existing output is overwritten only
    after the ranks have been computed.
    """
    spark = table.sparkSession
    check_no_path_overlap(table, output)
    with Workspace(spark) as work:

        def write_ranks(ranking: DataFrame) -> DataFrame:
            output_exists = files.exists(spark, output)
            return write_table(work.save(ranking) if output_exists else ranking, output)

        state = build_initial_state(table, work)
        return work.adopt(
            pagerank(state, work, iterations, damping, reset, store=write_ranks)
        )
