"""Order-dependent operations that scale to groups of any size.

A standard window sends each group to one task. Here rows are range-partitioned into *blocks*, so a
large group spans several partitions, and the cross-block window only processes one summary row per
group and block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from linkloom.runtime.workspace import Workspace

BLOCK_COLUMN = "_block"
ROW_COLUMN = "_row"

Order = Sequence[str | Column]


def _preceding_rows_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _range_sort(df: DataFrame, order_by: Order) -> DataFrame:
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def sorted_blocks(df: DataFrame, order_by: Order, work: Workspace) -> DataFrame:
    """Sort into blocks and materialize them, because range boundaries vary between evaluations."""
    id_columns = {
        BLOCK_COLUMN: spark_partition_id(),
        ROW_COLUMN: monotonically_increasing_id(),
    }
    return work.save(_range_sort(df, order_by).withColumns(id_columns))


def with_ordered_id(df: DataFrame, order_by: Order, work: Workspace) -> DataFrame:
    """Add an ``id`` that increases in sort order, with gaps. Cheaper than ``with_position``."""
    return work.save(
        _range_sort(df, order_by).withColumn("id", monotonically_increasing_id())
    )


def with_position_from_blocks(
    blocks: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number, to materialized blocks.

    The input must have a sortable ``BLOCK_COLUMN`` and a ``ROW_COLUMN`` that is consecutive within
    each block.
    """
    keys = [*within, BLOCK_COLUMN]
    sizes = blocks.groupBy(*keys).agg(
        count("*").alias("size"), F.min(ROW_COLUMN).alias("first")
    )
    n_preceding = coalesce(
        F.sum("size").over(_preceding_rows_window(within, BLOCK_COLUMN)), lit(0)
    )
    offsets = sizes.select(*keys, (n_preceding - col("first") + 1).alias("_shift"))
    if not within:
        # Safe to broadcast: one narrow row per block, so no more rows than a stage has tasks.
        offsets = broadcast(offsets)
    numbered = blocks.join(offsets, keys).withColumn(
        "position", col(ROW_COLUMN) + col("_shift")
    )
    return numbered.drop(BLOCK_COLUMN, ROW_COLUMN, "_shift")


def with_position(
    df: DataFrame, order_by: Order, work: Workspace, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number, globally or ``within`` non-null group keys."""
    return with_position_from_blocks(
        sorted_blocks(df, [*within, *order_by], work), within
    )


def with_previous(
    df: DataFrame,
    value_col: str,
    order_by: Order,
    work: Workspace,
    within: Sequence[str],
) -> DataFrame:
    """Add ``previous``, the last non-null ``value_col`` before the row in its group, or null."""
    blocks = sorted_blocks(df, [*within, *order_by], work)
    keys = [*within, BLOCK_COLUMN]
    last_value = max_by(value_col, when(col(value_col).isNotNull(), col(ROW_COLUMN)))
    last_per_block = blocks.groupBy(*keys).agg(last_value.alias("end"))
    fill_value = last("end", ignorenulls=True).over(
        _preceding_rows_window(within, BLOCK_COLUMN)
    )
    fill_df = last_per_block.select(*keys, fill_value.alias("_carried")).filter(
        col("_carried").isNotNull()
    )
    previous_in_block = last(value_col, ignorenulls=True).over(
        _preceding_rows_window(keys, ROW_COLUMN)
    )
    return (
        blocks.join(fill_df, keys, "left")
        .withColumn("previous", coalesce(previous_in_block, "_carried"))
        .drop(BLOCK_COLUMN, ROW_COLUMN, "_carried")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``place``.

    Spark applies the limit before the shuffle too, so a task sends at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)
