"""Column expressions for numeric scores."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    rint,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def is_valid_rank(value: Column) -> Column:
    """Check that a rank is finite and non-negative."""
    return is_finite(value) & (value >= 0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the ratio is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def uniform_hash(*keys: Column) -> Column:
    """Hash ``keys`` to a pseudorandom value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def rounded_sort_key(score: Column) -> Column:
    """Return a rounded sort key so that scores differing only due to summation order tie."""
    return rint(score * float(2**36))
