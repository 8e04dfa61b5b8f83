"""Read and write graph state as Parquet or delimited text.

Parquet preserves every title and link slot. The text format has no escaping, so rows that it would
corrupt are rejected on write, and lines that cannot be parsed are reported on read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    btrim,
    col,
    concat,
    exists,
    lit,
    regexp_extract,
    split,
    substring_index,
    when,
)

from linkloom.functions.markup import text_after
from linkloom.functions.numbers import is_finite, is_valid_rank
from linkloom.functions.slots import drop_trailing_empty
from linkloom.runtime.frames import optimization_barrier
from linkloom.sources.tables import write_table
from linkloom.sources.text import (
    Paths,
    check_no_path_overlap,
    raise_if_any_rows,
    scan_pages,
    split_paths,
    write_lines,
)

# Text format: title, tab, rank, RANK_SEPARATOR, then each link slot followed by SLOT_TERMINATOR.
RANK_SEPARATOR = ",,,,,"
SLOT_TERMINATOR = "#####"

RANK_PATTERN = rf"^([0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?){RANK_SEPARATOR}"
UNSAFE_TITLE_PATTERN = r"[\t\r\n]"
UNSAFE_SLOT_PATTERN = rf"[\r\n]|{SLOT_TERMINATOR}|{RANK_SEPARATOR}|#\z"
TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))

FORMATS = ("parquet", "text")
STATE_COLUMNS = ("title", "links", "rank")


def is_title_text_safe(title: Column) -> Column:
    """Return whether a title is non-null, non-empty and free of tabs and line breaks."""
    return title.isNotNull() & (title != "") & ~title.rlike(UNSAFE_TITLE_PATTERN)


def is_row_text_safe() -> Column:
    """Return whether a state row can round-trip through the text format unchanged."""
    has_unsafe_slot = exists(
        "links", lambda slot: slot.isNull() | slot.rlike(UNSAFE_SLOT_PATTERN)
    )
    links_are_safe = col("links").isNotNull() & ~has_unsafe_slot
    return (
        is_title_text_safe(col("title")) & is_valid_rank(col("rank")) & links_are_safe
    )


def _format_state_line() -> Column:
    link_text = array_join(array_append("links", ""), SLOT_TERMINATOR)
    # abs() normalizes -0.0, which the parser rejects, to 0.0.
    return concat(
        "title", lit("\t"), F.abs("rank").cast("string"), lit(RANK_SEPARATOR), link_text
    )


def split_state_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (ok, empty or malformed) and, if ok, ``title``, ``rank`` and ``link_text``."""
    line, rest, title, rank = (col(name) for name in ("value", "rest", "title", "rank"))
    parsed_rank = optimization_barrier(
        regexp_extract(rest, RANK_PATTERN, 1).try_cast("double")
    )
    fields = lines.withColumns(
        {
            "title": substring_index(line, "\t", 1),
            "rest": btrim(text_after(line, "\t"), lit(TRIM_CHARS)),
        }
    ).withColumn("rank", parsed_rank)
    status = (
        when(rest.isNull() | (rest == "") | (title == ""), "empty")
        .when(is_finite(rank), "ok")
        .otherwise("malformed")
    )
    is_valid = col("status") == "ok"
    return fields.withColumn("status", status).select(
        *lines.columns,
        "status",
        when(is_valid, title).alias("title"),
        when(is_valid, rank).alias("rank"),
        when(is_valid, text_after(rest, RANK_SEPARATOR)).alias("link_text"),
    )


def parse_state_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and, for valid lines, ``title``, ``links`` and ``rank``.

    A second rank separator makes the link slots ambiguous, so such a record gets no links.
    """
    link_text = col("link_text")
    slots = drop_trailing_empty(split(link_text, SLOT_TERMINATOR))
    links = when(link_text.contains(RANK_SEPARATOR), array()).otherwise(slots)
    fields = split_state_lines(lines)
    return fields.select(
        *lines.columns, "status", "title", links.alias("links"), "rank"
    )


def quarantine_invalid_records(records: DataFrame, path: str) -> DataFrame:
    """Write invalid records and their parse status to a quarantine table."""
    check_no_path_overlap(records, path)
    return write_table(records.filter(col("status") != "ok").drop(*STATE_COLUMNS), path)


def select_valid_state(records: DataFrame) -> DataFrame:
    """Select the graph state columns from successfully parsed records."""
    return records.filter(col("status") == "ok").select(*STATE_COLUMNS)


def _check_format(format: str) -> None:
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {format!r}")


def read_graph(
    spark: SparkSession,
    paths: Paths,
    format: str = "parquet",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read graph state. Invalid text lines are skipped and saved to ``quarantine_path`` if set."""
    _check_format(format)
    if format == "parquet":
        return spark.read.parquet(*split_paths(paths)).select(*STATE_COLUMNS)
    records = parse_state_lines(scan_pages(spark, paths))
    if quarantine_path:
        quarantine_invalid_records(records, quarantine_path)
    return select_valid_state(records)


def write_graph(
    state: DataFrame,
    path: str,
    format: str = "parquet",
    quarantine_path: str | None = None,
) -> None:
    """Write graph state, overwriting any existing output.

    Rows that the text format would corrupt go to a table at ``quarantine_path``. If it is not set,
    any such row fails the write before the existing output is modified.
    """
    _check_format(format)
    state = state.select(*STATE_COLUMNS)
    if format == "parquet":
        write_table(state, path)
    elif quarantine_path:
        write_table(state.filter(~is_row_text_safe()), quarantine_path)
        write_lines(
            state.filter(is_row_text_safe()).select(
                _format_state_line().alias("value")
            ),
            path,
        )
    else:
        raise_if_any_rows(
            state.filter(~is_row_text_safe()), "the text form would garble"
        )
        write_lines(state.select(_format_state_line().alias("value")), path)
