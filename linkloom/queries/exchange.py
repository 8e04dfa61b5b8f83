"""Queries that read and write graph and ranking files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkloom.functions.numbers import is_finite
from linkloom.functions.slots import normalize_links
from linkloom.queries.inputs import load_table_state
from linkloom.runtime.files import child
from linkloom.runtime.workspace import Workspace, new_shared_path
from linkloom.sources import graph_files, ranking_files
from linkloom.sources.tables import load_table


def read_graph_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each saved graph line's status and parsed fields, quarantining invalid records."""
    records = graph_files.parse_state_lines(load_table(spark, data_dir, "state_lines"))
    graph_files.quarantine_invalid_records(
        records, output or new_shared_path(spark, "unusable-lines")
    )
    return records.drop("value")


def write_graph_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the link table in text format and report each row as written or rejected."""
    output = output or new_shared_path(spark, "text-graph")
    graph_path = child(output, "graph")
    rejected_path = child(output, "rejected")
    state = load_table(spark, data_dir, "page_graph").select(
        "title",
        normalize_links(col("links")).alias("links"),
        col("start_rank").alias("rank"),
    )
    graph_files.write_graph(state, graph_path, "text", rejected_path)
    written = graph_files.split_state_lines(spark.read.text(graph_path)).select(
        "title", lit("written").alias("status"), "rank", "link_text"
    )
    rejected = spark.read.schema(state.schema).parquet(rejected_path)
    rejected = rejected.select("title", lit("rejected").alias("status"))
    return written.unionByName(rejected, allowMissingColumns=True)


def write_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the link table's scored rows as a Parquet graph and read them back."""
    output = output or new_shared_path(spark, "graph")
    graph_files.write_graph(load_table_state(spark, data_dir), output)
    return graph_files.read_graph(spark, output)


def _publish_scores(
    data_dir: str, output: str, single_file: bool, work: Workspace
) -> DataFrame:
    scores = load_table(work.spark, data_dir, "page_graph").withColumnRenamed(
        "start_rank", "rank"
    )
    ranking = scores.filter(
        is_finite(col("rank")) & graph_files.is_title_text_safe(col("title"))
    )
    sortable_ranking = ranking_files.with_sort_tiebreaker(ranking, work)
    ranking_files.write_ranking(sortable_ranking, output, single_file)
    return ranking_files.load_numbered_ranking(output, work)


def write_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the link table's scores to a single sorted file and read it back."""
    output = output or new_shared_path(spark, "ranking")
    with Workspace(spark) as work:
        lines = _publish_scores(data_dir, output, single_file=True, work=work)
        return work.keep(lines.drop("file_name"))


def write_ranking_parts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the link table's scores to globally sorted part files and read them back."""
    output = output or new_shared_path(spark, "ranking")
    with Workspace(spark) as work:
        lines = _publish_scores(data_dir, output, single_file=False, work=work)
        return work.keep(ranking_files.with_file_numbers(lines, work))
