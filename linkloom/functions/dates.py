"""UTC date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    unix_seconds,
    weekday,
)

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday that starts the timestamp's week in UTC."""
    day = utc_date(timestamp)
    return date_sub(day, weekday(day))
