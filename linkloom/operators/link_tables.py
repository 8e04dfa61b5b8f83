"""Validation and conversion of link tables exported by other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import ArrayType, NumericType, StringType

from linkloom.functions.numbers import is_valid_rank
from linkloom.functions.slots import normalize_links
from linkloom.operators.rank import graph_size
from linkloom.runtime.workspace import Workspace


def validate_link_table(table: DataFrame) -> None:
    """Validate the schema of a link table.

    Raises ``ValueError`` unless ``title`` is a string, ``links`` is an array of strings and
    ``start_rank``, if present, is numeric.
    """
    column_types = {field.name: field.dataType for field in table.schema}
    links_type = column_types.get("links")
    if not isinstance(column_types.get("title"), StringType):
        expected = "a string column 'title'"
    elif not (
        isinstance(links_type, ArrayType)
        and isinstance(links_type.elementType, StringType)
    ):
        expected = "a column 'links' that holds lists of strings"
    elif "start_rank" in column_types and not isinstance(
        column_types["start_rank"], NumericType
    ):
        expected = "numbers in its column 'start_rank'"
    else:
        return
    raise ValueError(
        f"a link table needs {expected}; got {table.schema.simpleString()}"
    )


def link_table_to_graph(table: DataFrame) -> DataFrame:
    """Validate a link table, drop rows with a null or empty title and normalize ``links``."""
    validate_link_table(table)
    return table.filter(col("title") != "").withColumn(
        "links", normalize_links(col("links"))
    )


def scored_state(table: DataFrame) -> DataFrame:
    """Build a rank state from the rows with a valid ``start_rank``."""
    scored = link_table_to_graph(table).filter(is_valid_rank(col("start_rank")))
    return scored.select(
        "title", "links", col("start_rank").cast("double").alias("rank")
    )


def build_initial_state(table: DataFrame, work: Workspace) -> DataFrame:
    """Build the initial rank state from all N rows with a non-empty title.

    Each rank is initialized to ``start_rank`` if it is valid, and to 1 / N otherwise.
    """
    graph = link_table_to_graph(table)
    start_rank = (
        col("start_rank") if "start_rank" in graph.columns else lit(None)
    ).cast("double")
    n_rows, size = (
        table.filter(col("title") != "").agg(count("*"), graph_size()).first()
    )
    rank = (
        when(is_valid_rank(start_rank), start_rank)
        .otherwise(1.0 / max(n_rows, 1))
        .alias("rank")
    )
    return work.note(graph.select("title", "links", rank), size=size)
