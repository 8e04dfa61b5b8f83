"""Column expressions for link arrays. A *slot* is one element of a link array."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    coalesce,
    lit,
    transform,
    try_element_at,
    when,
)


def evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), function)[0]


def drop_trailing_empty(links: Column) -> Column:
    """Drop trailing empty slots. Other empty slots remain and reduce each link's share of rank."""

    def trim_trailing(slots: Column) -> Column:
        non_empty_positions = transform(
            slots, lambda slot, index: when(slot != "", index + 1)
        )
        trimmed = F.slice(slots, 1, coalesce(array_max(non_empty_positions), lit(0)))
        return when(try_element_at(slots, lit(-1)) == "", trimmed).otherwise(slots)

    return evaluate_once(links, trim_trailing)


def normalize_links(links: Column) -> Column:
    """Normalize an external link array so it has no nulls and no trailing empty slots."""
    filled = transform(links, lambda slot: coalesce(slot, lit("")))
    return drop_trailing_empty(coalesce(filled, array()))


def distinct_targets(links: Column) -> Column:
    """Return the distinct non-empty targets in a link array."""
    return array_except(links, array(lit("")))
