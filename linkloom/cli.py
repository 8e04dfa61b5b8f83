"""Rank wiki dumps, saved graphs and link tables, and analyse their links."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.flow import DAMPING, ITERATIONS, RESET
from linkloom.plans import corpus, dump_care, saved_graph
from linkloom.plans.restartable import RestartableRanking
from linkloom.runtime.session import build_session
from linkloom.sources.graph_files import FORMATS
from linkloom.sources.tables import SCHEMAS, write_table
from linkloom.sources.text import check_no_path_overlap
from linkloom.streaming.crawl import InlinkCounts, TrendingTargets
from linkloom.streaming.edits import (
    CurrentGraph,
    KeyPageAlerts,
    LinkDeltas,
    RankRefresh,
)
from linkloom.streaming.ingest import DumpIngest
from linkloom.streaming.job import read_table_stream, read_text_stream

LOGGER = logging.getLogger("linkloom")

QUERY_MODULES = (
    "dump",
    "ranking",
    "exchange",
    "reports",
    "variants",
    "crawl",
    "changes",
    "structure",
    "estimates",
    "learning",
)

# Job name -> (job class, source table).
STREAMING_JOBS = {
    "dump-ingest": (DumpIngest, "dump_lines"),
    "inlink-counts": (InlinkCounts, "crawl_links"),
    "trending-targets": (TrendingTargets, "crawl_links"),
    "current-graph": (CurrentGraph, "page_changes"),
    "link-deltas": (LinkDeltas, "page_changes"),
    "rank-refresh": (RankRefresh, "page_changes"),
    "key-page-alerts": (KeyPageAlerts, "page_changes"),
}
JOBS_REQUIRING_DUMP = (LinkDeltas, RankRefresh, KeyPageAlerts)

ARGUMENTS = {
    "inputs": {"help": "the dump: comma-separated files, folders or globs"},
    "graph": {"help": "a saved graph"},
    "table": {"help": "a Parquet table with title, links and optionally start_rank"},
    "done": {"type": int, "help": "the iterations that the saved graph has behind it"},
    "name": {"help": "a function of linkloom.queries"},
    "data_dir": {"help": "the folder that holds the standard tables"},
    "output": {"help": "the folder to write; an existing one is replaced"},
    "job": {"choices": list(STREAMING_JOBS)},
    "inbox": {"help": "the folder in which Parquet files arrive"},
    "store": {"help": "the folder for the job's tables and checkpoint"},
    "--iterations": {
        "type": int,
        "default": ITERATIONS,
        "help": "default: %(default)s",
    },
    "--damping": {"type": float, "default": DAMPING, "help": "default: %(default)s"},
    "--reset": {"type": float, "default": RESET, "help": "default: %(default)s"},
    "--parts": {
        "dest": "single_file",
        "action": "store_false",
        "help": "write several files in one order instead of a single file",
    },
    "--progress-dir": {
        "help": "save every iteration here, and continue from the last one saved"
    },
    "--format": {
        "choices": FORMATS,
        "default": FORMATS[0],
        "help": "of the saved graph",
    },
    "--rejects": {
        "help": "a folder for the rows or lines that the text form cannot take"
    },
    "--dump": {"help": "the Parquet table of dump lines that the edits apply to"},
    "--text": {
        "action": "store_true",
        "help": "dump-ingest only: text files arrive, not Parquet",
    },
    "--interval": {
        "help": "keep running at this pace, e.g. '5 minutes'; default: drain and stop"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files that one batch may take",
    },
}
RANKING_OPTIONS = ("--iterations", "--damping", "--reset")
SAVED_GRAPH_OPTIONS = ("--format", "--rejects")


def find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Look up a built-in query by name."""
    queries = {}
    for module in (
        import_module(f"linkloom.queries.{submodule}") for submodule in QUERY_MODULES
    ):
        for query_name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not query_name.startswith(
                "_"
            ):
                queries[query_name] = function
    if name not in queries:
        raise ValueError(
            f"no query is named {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name]


def _rank(spark: SparkSession, progress_dir: str | None, **options) -> None:
    if progress_dir:
        RestartableRanking(spark, progress_dir=progress_dir, **options).run()
    else:
        corpus.rank_corpus(spark, **options)


def _rank_table(spark: SparkSession, table: str, **options) -> None:
    saved_graph.rank_link_table(spark.read.parquet(table), **options)


def _query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    query = find_query(name)
    check_no_path_overlap(spark.read.text(data_dir, recursiveFileLookup=True), output)
    write_table(query(spark, data_dir), output)


def _stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    store: str,
    dump: str | None,
    text: bool,
    interval: str | None,
    files_per_batch: int | None,
) -> None:
    job_class, table = STREAMING_JOBS[job]
    if not text:
        stream = read_table_stream(spark, inbox, table, files_per_batch)
    elif job_class is DumpIngest:
        stream = read_text_stream(spark, inbox, files_per_batch)
    else:
        raise ValueError(f"{job} cannot read text files")

    if job_class not in JOBS_REQUIRING_DUMP:
        streaming_job = job_class(spark, store)
    elif dump:
        streaming_job = job_class(
            spark, store, spark.read.schema(SCHEMAS["dump_lines"]).parquet(dump)
        )
    else:
        raise ValueError(f"{job} needs --dump")
    streaming_job.start(stream, interval).awaitTermination()


# Command name -> (help text, handler, arguments).
COMMANDS = {
    "rank": (
        "rank a dump and write the sorted ranking",
        _rank,
        ("inputs", "output", *RANKING_OPTIONS, "--parts", "--progress-dir"),
    ),
    "build-graph": (
        "save a dump's link graph with its starting ranks",
        corpus.save_link_graph,
        ("inputs", "output", *SAVED_GRAPH_OPTIONS),
    ),
    "step": (
        "advance a saved graph by one iteration and save it as Parquet",
        saved_graph.step_saved_graph,
        ("graph", "output", *SAVED_GRAPH_OPTIONS, "--damping", "--reset"),
    ),
    "resume": (
        "run a saved graph's remaining iterations and write the sorted ranking",
        saved_graph.resume_saved_ranking,
        ("graph", "done", "output", *SAVED_GRAPH_OPTIONS, *RANKING_OPTIONS, "--parts"),
    ),
    "sort": (
        "write a saved graph's ranks as a sorted ranking",
        saved_graph.sort_saved_ranking,
        ("graph", "output", *SAVED_GRAPH_OPTIONS, "--parts"),
    ),
    "rank-table": (
        "rank a table of pages and link lists",
        _rank_table,
        ("table", "output", *RANKING_OPTIONS),
    ),
    "import-dump": (
        "turn a dump's files into the dump_lines table that queries read",
        dump_care.import_dump,
        ("inputs", "data_dir"),
    ),
    "query": (
        "run a ready-made query and write its result as Parquet",
        _query,
        ("name", "data_dir", "output"),
    ),
    "stream": (
        "run a streaming job, continuing where it stopped",
        _stream,
        (
            "job",
            "inbox",
            "store",
            "--dump",
            "--text",
            "--interval",
            "--files-per-batch",
        ),
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog="linkloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (summary, handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(function=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0 on success, 1 if any stage fails."""
    options = vars(build_parser().parse_args(argv))
    handler = options.pop("function")
    try:
        handler(SparkSession.getActiveSession() or build_session(), **options)
    except Exception:
        LOGGER.exception("the job failed")
        return 1
    return 0
