"""Data quality checks and repairs that prepare a raw dump for ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    nullif,
    octet_length,
    sort_array,
    struct,
    when,
)

from linkloom.functions import markup
from linkloom.runtime.ordering import with_previous
from linkloom.runtime.skew import skew_lookup_join
from linkloom.runtime.workspace import Workspace

VISIBLE_PATTERN = r"[^\x00-\x20]"


def classify_lines(lines: DataFrame, work: Workspace) -> DataFrame:
    """Label each line with the first matching ``status`` and its length in ``n_bytes``.

    The statuses are empty, blank, untitled, no_text, repeated_title and ok. The text is dropped
    before the shuffle that detects duplicate titles.
    """
    line = col("value")
    error_status = (
        when(line.isNull() | (line == ""), "empty")
        .when(~line.rlike(VISIBLE_PATTERN), "blank")
        .when(col("title").isNull(), "untitled")
        .when(~line.rlike(markup.TEXT_PATTERN), "no_text")
    )
    n_bytes = coalesce(octet_length(line), lit(0))
    with_titles = lines.withColumn("title", nullif(markup.page_title(line), lit("")))
    line_metadata = work.save(
        with_titles.withColumns({"flaw": error_status, "n_bytes": n_bytes}).drop(
            "value"
        )
    )
    title_stats = line_metadata.groupBy("title").agg(
        F.min("line_id").alias("first_line_id"), count("title").alias("n_lines")
    )
    joined = skew_lookup_join(
        line_metadata, title_stats.filter(col("n_lines") > 1), "title", "left"
    )
    duplicate_status = when(
        col("line_id") > col("first_line_id"), "repeated_title"
    ).otherwise("ok")
    status = coalesce("flaw", duplicate_status).alias("status")
    return joined.select("line_id", "file_name", status, "n_bytes")


def summarize_statuses(classified: DataFrame) -> DataFrame:
    """Return the line count, total bytes and first line id for each file and status."""
    return classified.groupBy("file_name", "status").agg(
        count("*").alias("n_lines"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("line_id").alias("first_line_id"),
    )


def reassemble_split_pages(lines: DataFrame, work: Workspace) -> DataFrame:
    """Concatenate each page's lines, from opening to closing tag, into one space-joined record.

    A record is not ``complete`` if another opening tag or the end of the file comes first. Lines
    outside any record are dropped. The text of single-line pages is never shuffled, and sorting a
    large file is distributed across tasks.
    """
    lines = lines.select(
        "line_id", "file_name", coalesce("value", lit("")).alias("value")
    )
    line_id, line = col("line_id"), col("value")
    has_open_tag = line.contains(markup.PAGE_OPEN)
    has_close_tag = line.contains(markup.PAGE_CLOSE)
    single_line_pages = lines.filter(has_open_tag & has_close_tag).withColumns(
        {"n_lines": lit(1).cast("long"), "complete": lit(True)}
    )

    # Forward-fill the open record's id (null after a closing tag) from each line with a page tag.
    open_record = when(
        has_open_tag | has_close_tag,
        struct(when(~has_close_tag, line_id).alias("record")),
    )
    fragment = when(~(has_open_tag & has_close_tag), line)
    tagged = lines.withColumns({"leaves_open": open_record, "value": fragment})
    ordered = with_previous(
        tagged, "leaves_open", ["line_id"], work, within=["file_name"]
    )
    record_id = when(has_open_tag, line_id).otherwise(col("previous.record"))
    fragments = ordered.filter(line.isNotNull() & record_id.isNotNull())
    sorted_lines = sort_array(collect_list(struct(line_id, line)))["value"]
    reassembled = fragments.groupBy(record_id.alias("record"), "file_name").agg(
        count("*").alias("n_lines"),
        bool_or(has_close_tag).alias("complete"),
        array_join(sorted_lines, " ").alias("value"),
    )
    return reassembled.withColumnRenamed("record", "line_id").unionByName(
        single_line_pages
    )
