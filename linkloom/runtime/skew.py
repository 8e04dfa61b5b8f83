"""Salted joins for data with skewed join keys.

Only hot keys are salted: their rows are distributed over several partitions, and the few matching
rows on the other side are replicated to each. No rows are dropped, and other keys add no overhead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from linkloom.runtime.frames import estimated_bytes
from linkloom.runtime.workspace import Workspace, shuffle_partitions

SALT = "_salt"
# A key with fewer rows than this cannot cause a straggler task.
MIN_HOT_ROWS = 20_000
# Skip hot key detection for tables known to have fewer rows than this.
MIN_SEARCH_ROWS = 300_000
MAX_HOT_KEYS = 10_000
SALTS_PER_PARTITION = 8
SKETCHES_PER_MERGE = 64


def _key_names(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def frequent_values(rows: DataFrame, value: Column, k: int) -> DataFrame:
    """Return approximate counts ``n`` for the most frequent values of a non-null column.

    An extra row with a null ``value`` holds the total row count. Counts are underestimated by at
    most about ``total / k``. Each task builds one sketch, and sketches are merged in bounded
    groups, so no single task has to merge them all.
    """
    top_k = call_function("approx_top_k", value, lit(k), lit(max(1000, 10 * k)))
    total_entry = struct(lit(None).alias("item"), count("*").alias("count"))
    grouped = rows.withColumn(
        "_merge", floor(spark_partition_id() / SKETCHES_PER_MERGE)
    )
    merged = grouped.groupBy("_merge").agg(
        concat(top_k, array(total_entry)).alias("counts")
    )
    counts = merged.select(inline("counts").alias("value", "n"))
    return counts.groupBy("value").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class HotKeySalts:
    """The number of salt buckets for each hot key, indexed by key hash."""

    keys: list[str]
    counts: dict[int, int] = field(default_factory=dict)
    column: str = SALT

    @classmethod
    def find(
        cls, rows: DataFrame, keys: str | Sequence[str], n_rows: int | None = None
    ) -> HotKeySalts:
        """Detect keys that would fill more than half a partition, using a single-pass sketch."""
        keys = _key_names(keys)
        if n_rows is not None and n_rows < MIN_SEARCH_ROWS:
            return cls(keys)
        n_partitions = shuffle_partitions(rows.sparkSession)
        max_keys = min(2 * n_partitions, MAX_HOT_KEYS)
        counts = frequent_values(rows, xxhash64(*keys), max_keys).filter(
            col("n") >= MIN_HOT_ROWS
        )
        top_counts = dict(counts.orderBy(desc("n"), "value").take(max_keys + 1))
        total = top_counts.pop(None, 0)
        n_salts = SALTS_PER_PARTITION * n_partitions
        hot_counts = {key: n for key, n in top_counts.items() if n * max_keys >= total}
        return cls(
            keys, {key: math.ceil(n_salts * n / total) for key, n in hot_counts.items()}
        )

    @property
    def join_keys(self) -> list[str]:
        """The columns to join and partition on."""
        return [*self.keys, self.column] if self.counts else self.keys

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return xxhash64(*self.keys).isin(list(self.counts))

    def _count(self) -> Column:
        key_hash = xxhash64(*self.keys)
        salt_counts = map_from_arrays(
            lit(list(self.counts)), lit(list(self.counts.values()))
        )
        return when(key_hash.isin(list(self.counts)), salt_counts[key_hash]).otherwise(
            1
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row a deterministic salt that is stable across task retries.

        Floating-point columns are not hashed, as a recomputed sum can differ in its low-order bits.
        """
        if not self.counts:
            return rows
        hash_columns = [
            name for name, dtype in rows.dtypes if dtype not in ("float", "double")
        ]
        return rows.withColumn(self.column, pmod(F.hash(*hash_columns), self._count()))

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        if not self.counts:
            return table
        return table.withColumn(
            self.column, explode(sequence(lit(0), self._count() - 1))
        )


def _is_broadcastable(table: DataFrame) -> bool:
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) <= threshold


def skew_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    save_in: Workspace | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. If either side is within the session's
    broadcast threshold, a regular join is used. Otherwise ``rows`` needs an extra scan to detect
    hot keys; pass ``save_in`` to materialize it if it is expensive to recompute. Identical rows get
    the same salt, so aggregate duplicates first.
    """
    if _is_broadcastable(table) or _is_broadcastable(rows):
        return rows.join(table, _key_names(keys), how)
    if save_in and not save_in.owns(rows):
        rows = save_in.save(rows)
    salts = HotKeySalts.find(rows, keys, save_in.count(rows) if save_in else None)
    return salts.deal(rows).join(salts.copy(table), salts.join_keys, how).drop(SALT)


def skew_many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames that may both be skewed.

    Each side needs an extra scan to detect hot keys. A key that is hot on both sides is salted
    independently on each, so its output is distributed as well.
    """
    if _is_broadcastable(left) or _is_broadcastable(right):
        return left.join(right, key)
    left_salts = HotKeySalts.find(left, key)
    right_salts = replace(HotKeySalts.find(right, key), column=f"{SALT}_across")
    join_keys = list(dict.fromkeys(left_salts.join_keys + right_salts.join_keys))
    joined = right_salts.copy(left_salts.deal(left)).join(
        left_salts.copy(right_salts.deal(right)), join_keys
    )
    return joined.drop(left_salts.column, right_salts.column)


class PartitionedJoinSide:
    """The large, static side of an iterative join, partitioned by join key once and cached.

    Create it inside ``Workspace.looping``. Aggregates on the same key are then co-partitioned with
    it, so the cached rows are never shuffled again.
    """

    def __init__(self, rows: DataFrame, salts: HotKeySalts, work: Workspace) -> None:
        self.rows = work.hold(rows)
        self._salts = salts

    @classmethod
    def of_aggregate(
        cls, rows: DataFrame, key: str, work: Workspace
    ) -> PartitionedJoinSide:
        """Wrap the result of a ``groupBy(key)``, which is already partitioned and has no skew."""
        return cls(rows, HotKeySalts([key]), work)

    @classmethod
    def partition(
        cls,
        rows: DataFrame,
        key: str,
        n_rows: int,
        work: Workspace,
        attach: DataFrame | None = None,
    ) -> PartitionedJoinSide:
        """Partition about ``n_rows`` rows by ``key``, joining any per-key columns in ``attach``."""
        rows = work.adopt(rows)
        salts = HotKeySalts.find(rows, key, n_rows)
        rows = salts.deal(rows).repartition(
            shuffle_partitions(rows.sparkSession), *salts.join_keys
        )
        if attach is not None:
            rows = rows.join(salts.copy(attach).hint("shuffle_hash"), salts.join_keys)
        return cls(rows, salts, work)

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the per-key values in ``lookup_df`` to the cached rows."""
        replicated_df = self._salts.copy(lookup_df).hint("shuffle_hash")
        return self.rows.join(replicated_df, self._salts.join_keys, how)
