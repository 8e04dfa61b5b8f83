"""Line-oriented text file readers and writers."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    struct,
    url_decode,
    when,
)

from linkloom.runtime import files
from linkloom.runtime.frames import optimization_barrier
from linkloom.runtime.ordering import (
    BLOCK_COLUMN,
    ROW_COLUMN,
    with_position_from_blocks,
)
from linkloom.runtime.workspace import Workspace

Paths = str | Sequence[str]
BYTE_ORDER_MARK = "\ufeff"
# monotonically_increasing_id() starts each partition at a multiple of this value.
IDS_PER_PARTITION = 2**33


def split_paths(paths: Paths) -> list[str]:
    """Split a comma-separated path list, ignoring commas inside glob braces."""
    if isinstance(paths, str):
        parts, depth = [""], 0
        for character in paths:
            depth = max(0, depth + (character == "{") - (character == "}"))
            if character == "," and depth == 0:
                parts.append("")
            else:
                parts[-1] += character
    else:
        parts = list(paths)
    if not parts or not all(parts):
        raise ValueError(f"empty path in {paths!r}")
    return parts


def source_file_name() -> Column:
    """Return the decoded name of each row's source file, which Spark reports percent-encoded."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def scan_pages(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, directories and globs as ``file_name`` and ``value``, one row per line.

    LF, CRLF and CR are all line terminators, and compression is inferred from the file extension.
    A path that matches nothing raises an error. A leading byte-order mark is stripped.
    """
    lines = spark.read.text(split_paths(paths), recursiveFileLookup=True)
    return lines.select(source_file_name().alias("file_name"), "value")


def scan_numbered_lines(paths: Paths, work: Workspace) -> DataFrame:
    """Read lines like ``scan_pages``, adding a global ``position`` across files in name order.

    Each input split is numbered by its own task, so a large file is still read in parallel.
    """
    lines = work.spark.read.text(split_paths(paths), recursiveFileLookup=True).select(
        source_file_name().alias("file_name"),
        "value",
        struct("_metadata.file_path", "_metadata.file_block_start").alias(BLOCK_COLUMN),
        monotonically_increasing_id().alias(ROW_COLUMN),
    )
    return with_position_from_blocks(work.save(lines))


def line_writer(
    df: DataFrame, line: Column, to_be_joined: bool = False
) -> DataFrameWriter:
    """Return an overwrite-mode writer that produces one text file per partition.

    Readers strip a leading byte-order mark (BOM), so an extra one is prepended if a file's first
    line starts with U+FEFF. With ``to_be_joined``, this applies only to the first file.
    """
    row_index = col(ROW_COLUMN) if to_be_joined else col(ROW_COLUMN) % IDS_PER_PARTITION
    bom = when(
        (row_index == 0) & col("value").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    lines = df.select(optimization_barrier(line).alias("value"))
    lines = lines.withColumn(ROW_COLUMN, monotonically_increasing_id())
    lines_with_bom = lines.select(concat_ws("", bom, "value"))
    return lines_with_bom.write.mode("overwrite").option("maxRecordsPerFile", 0)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``value`` column as unquoted text, overwriting the directory at ``path``."""
    line_writer(lines, col("value")).text(path)


def raise_if_any_rows(invalid_df: DataFrame, reason: str) -> None:
    """Fail with ``reason`` and a ``title`` if any row exists, before output is overwritten."""
    invalid_df.select(raise_error(concat_ws(" ", lit(reason), "title"))).collect()


def check_no_path_overlap(source: DataFrame, *outputs: str | None) -> None:
    """Raise if overwriting an output directory would delete an input file of ``source``."""
    spark = source.sparkSession
    prefixes = tuple(
        files.child(files.qualify_path(spark, path), "") for path in outputs if path
    )
    for uri in map(urlsplit, source.inputFiles()):
        authority = f"//{uri.netloc}" if uri.netloc else ""
        if f"{uri.scheme}:{authority}{unquote(uri.path)}/".startswith(prefixes):
            raise ValueError(f"an output folder would replace the input {uri.geturl()}")
