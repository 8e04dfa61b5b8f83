"""Jobs that import, validate and repair a dump before it is ranked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.operators.dump_quality import (
    classify_lines,
    reassemble_split_pages,
    summarize_statuses,
)
from linkloom.runtime.workspace import Workspace
from linkloom.sources.tables import table_path, write_table
from linkloom.sources.text import (
    Paths,
    check_no_path_overlap,
    scan_numbered_lines,
    scan_pages,
    write_lines,
)


def import_dump(spark: SparkSession, inputs: Paths, data_dir: str) -> DataFrame:
    """Load a dump's text files into the ``dump_lines`` table in ``data_dir``."""
    output = table_path(data_dir, "dump_lines")
    check_no_path_overlap(scan_pages(spark, inputs), output)
    with Workspace(spark) as work:
        lines = scan_numbered_lines(inputs, work).withColumnRenamed(
            "position", "line_id"
        )
        return write_table(lines.select("line_id", "file_name", "value"), output)


def validate_dump(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine a copy of lines that ranking would skip or misread; return counts per file."""
    check_no_path_overlap(lines, quarantine_path)
    with Workspace(lines.sparkSession) as work:
        classified = classify_lines(lines, work)
        invalid_lines = classified.filter(col("status") != "ok").select(
            "line_id", "status"
        )
        write_table(lines.join(work.save(invalid_lines), "line_id"), quarantine_path)
        return work.keep(summarize_statuses(classified))


def repair_dump(lines: DataFrame, output: str, incomplete_path: str) -> DataFrame:
    """Write a dump with one page per line, quarantine incomplete pages and return all records."""
    check_no_path_overlap(lines, output, incomplete_path)
    with Workspace(lines.sparkSession) as work:
        records = work.keep(reassemble_split_pages(lines, work))
    write_lines(records.filter("complete"), output)
    write_table(records.filter(~col("complete")), incomplete_path)
    return records
