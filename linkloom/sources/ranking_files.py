"""Published rankings: unquoted ``title<TAB>rank`` lines, highest rank first, with no header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    substring_index,
)

from linkloom.operators.rank import ranking_order
from linkloom.runtime import files
from linkloom.runtime.ordering import ROW_COLUMN
from linkloom.runtime.skew import skew_lookup_join
from linkloom.runtime.workspace import Workspace, shuffle_partitions
from linkloom.sources.text import line_writer, raise_if_any_rows, scan_numbered_lines

RANKING_FILE = "part-00000.txt"
# Spark pads part numbers to five digits, so additional files would not sort correctly by name.
MAX_FILES = 100_000
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def with_sort_tiebreaker(ranking: DataFrame, work: Workspace) -> DataFrame:
    """Add a unique row ID, so that a sort can distribute duplicate rows across tasks."""
    return work.save(
        ranking.select("title", "rank", monotonically_increasing_id().alias(ROW_COLUMN))
    )


def write_ranking(ranking: DataFrame, path: str, single_file: bool = True) -> None:
    """Overwrite the folder at ``path`` with the sorted ranking, at full precision.

    The sort runs in parallel and produces one part file per shuffle partition, ordered by file
    name. Extra columns are used only as tiebreakers. With ``single_file``, the file system then
    concatenates the parts. Where that is unsupported (most object stores), one task streams the
    sorted partitions into the file, so prefer multiple files there. A null title or rank, or a line
    break in a title, fails the write before the existing ranking is modified.
    """
    spark = ranking.sparkSession
    title = col("title")
    line = concat(title, lit("\t"), col("rank").cast("string"))
    is_invalid = (
        title.isNull()
        | col("rank").isNull()
        | title.contains("\n")
        | title.contains("\r")
    )
    raise_if_any_rows(ranking.filter(is_invalid), "no ranking line can hold")
    order_by = [
        *ranking_order(),
        *(name for name in ranking.columns if name not in ("title", "rank")),
    ]
    if not single_file:
        n_files = min(max(2, shuffle_partitions(spark)), MAX_FILES)
        parts = ranking.repartitionByRange(n_files, *order_by).sortWithinPartitions(
            *order_by
        )
        line_writer(parts, line).text(path)
    elif files.can_concatenate(spark, path):
        writer = line_writer(ranking.orderBy(*order_by), line, to_be_joined=True)
        writer.option(SUCCESS_OPTION, "false").text(path)
        parts = [
            name for name in files.list_names(spark, path) if name.startswith("part-")
        ]
        parts.sort(key=lambda name: int(name.split("-")[1]))
        files.concatenate(spark, path, parts, files.child(path, RANKING_FILE))
        for name in parts:
            files.delete_owned_path(spark, files.child(path, name))
        files.touch(spark, files.child(path, SUCCESS_MARKER))
    else:
        with Workspace(spark) as work:
            # Without the checkpoint, coalesce(1) would force the sort into a single task too.
            line_writer(work.cut(ranking.orderBy(*order_by)).coalesce(1), line).text(
                path
            )


def parse_ranking_lines(lines: DataFrame) -> DataFrame:
    """Split ``value`` into ``title`` and ``rank`` at the last tab, as titles may contain tabs."""
    rank_text = substring_index("value", "\t", -1)
    title = left("value", length("value") - length(rank_text) - 1)
    return lines.withColumns({"title": title, "rank": rank_text.cast("double")}).drop(
        "value"
    )


def load_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Read a published ranking as ``title`` and ``rank``."""
    return parse_ranking_lines(spark.read.text(path))


def load_numbered_ranking(path: str, work: Workspace) -> DataFrame:
    """Read a ranking with each line's ``position`` across all files and its ``file_name``."""
    lines = parse_ranking_lines(scan_numbered_lines([path], work))
    return lines.select("position", "title", "rank", "file_name")


def with_file_numbers(lines: DataFrame, work: Workspace) -> DataFrame:
    """Replace ``file_name`` with ``file_no``, the file's 1-based index when sorted by name."""
    file_no = row_number().over(Window.orderBy("file_name"))
    file_numbers = work.save(
        lines.select("file_name").distinct().withColumn("file_no", file_no)
    )
    return skew_lookup_join(lines, file_numbers, "file_name").drop("file_name")
