"""Aggregate expressions for sets stored across multiple rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, bit_xor, lit, xxhash64


def set_fingerprint(member_col: str) -> Column:
    """Compute an order-independent 128-bit fingerprint of a group of distinct members."""
    return array(*(bit_xor(xxhash64(lit(seed), member_col)) for seed in (1, 2)))
