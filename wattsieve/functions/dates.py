"""Date expressions and filters that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    floor,
    lit,
    sequence,
    transform,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MAX_LISTED_DATES = 1000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def explode_date_range(first: Column | str, last: Column | str) -> Column:
    """Generate one row per date from ``first`` to ``last``, inclusive."""
    offsets = sequence(lit(0), datediff(last, first))
    return explode(transform(offsets, lambda offset: date_add(first, offset)))


def date_pruning_filter(rows: DataFrame, column: str = "reading_date") -> Column:
    """Build a pushdown predicate matching the dates in ``rows``, so scans can skip other dates.

    Falls back to a min/max range if there are too many dates for an IN list.
    """
    dates_df = rows.select(column).dropna().distinct()
    date_rows = dates_df.select(col(column).cast("string")).take(MAX_LISTED_DATES + 1)
    if not date_rows:
        return lit(False)
    if len(date_rows) > MAX_LISTED_DATES:
        first, last = dates_df.agg(
            F.min(column).cast("string"), F.max(column).cast("string")
        ).first()
        return expr(f"{column} between date'{first}' and date'{last}'")
    literals = ", ".join(f"date'{day}'" for (day,) in date_rows)
    return expr(f"{column} in ({literals})")
