"""Bitmap index of the days on which each meter has a reading.

Windows are row-based, so the readings adjacent to a change may be any number of days away. The
calendar gives their exact dates, so an incremental update reads only those days of the history. It
has one row per meter and 64-day block, with one bit per day. Adding a day is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    col,
    date_from_unix_date,
    desc,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    transform,
    unix_date,
    when,
)

from wattsieve.functions.frames import alias_columns
from wattsieve.functions.skew import without_broadcast

CALENDAR_SCHEMA = "meter_id string, block int, days bigint"


def merge_calendars(rows: DataFrame) -> DataFrame:
    """Merge bitmasks with bitwise OR into one row per meter and block."""
    masks = [bit_or(name).alias(name) for name in rows.columns[2:]]
    return rows.groupBy("meter_id", "block").agg(*masks)


def build_calendar(readings: DataFrame) -> DataFrame:
    """Build the calendar bitmap for the given readings."""
    block_expr = "shiftright(unix_date(reading_date), 6) as block"
    day_mask_expr = "shiftleft(1L, unix_date(reading_date) & 63) as days"
    return merge_calendars(readings.selectExpr("meter_id", block_expr, day_mask_expr))


def _explode_reading_days() -> Column:
    """Explode a block into one row per set bit; ``place`` is the reading's index within its meter."""

    def build_day_struct(bit: Column, index: Column) -> Column:
        day = date_from_unix_date(col("block") * 64 + bit)
        return struct(
            *alias_columns(reading_date=day, place=col("before") + index, bit=bit)
        )

    set_bits = F.filter(
        sequence(lit(0), lit(63)), lambda bit: bit_get("days", bit) == 1
    )
    return inline(transform(set_bits, build_day_struct))


def get_changed_meter_blocks(calendar: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all calendar blocks of the changed meters, with the changes merged in.

    Adds ``changed``, a bitmask of changed days, and ``before``, the reading count of earlier blocks.
    """
    change_blocks = build_calendar(changes).withColumn("changed", col("days"))
    existing_blocks = calendar.join(
        without_broadcast(change_blocks.select("meter_id")), "meter_id", "semi"
    )
    combined = (
        existing_blocks.withColumn("changed", lit(0))
        .union(change_blocks)
        .repartition("meter_id")
    )
    reading_count = bit_count("days")
    prior_count = (
        F.sum(reading_count).over(Window.partitionBy("meter_id").orderBy("block"))
        - reading_count
    )
    return merge_calendars(combined).withColumn("before", prior_count)


def days_around_changes(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return the days within ``max_distance`` readings of a change.

    ``follows_change`` is true for a changed day and the ``max_distance`` readings after it.
    """
    block_window = Window.partitionBy("meter_id").orderBy("block")
    block_start = col("before")
    block_end = block_start + bit_count("days")
    has_change = col("changed") != 0
    gap_before = block_start - F.max(when(has_change, block_end)).over(block_window)
    gap_after = (
        F.min(when(has_change, block_start)).over(block_window.orderBy(desc("block")))
        - block_end
    )
    nearby_blocks = blocks.withColumn(
        "is_near", least(gap_before, gap_after) < max_distance
    ).filter("is_near")

    reading_window = Window.partitionBy("meter_id").orderBy("place")
    index = col("place")
    change_index = when(bit_get("changed", "bit") == 1, index)
    flags = alias_columns(
        follows_change=index - F.max(change_index).over(reading_window) <= max_distance,
        precedes_change=F.min(change_index).over(reading_window.orderBy(index.desc()))
        - index
        <= max_distance,
    )
    days = nearby_blocks.select("*", _explode_reading_days()).select(
        "meter_id", "reading_date", index, *flags
    )
    return days.filter("follows_change or precedes_change").drop("precedes_change")


def days_within(
    blocks: DataFrame, spans: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Expand each meter's date spans into one row per reading, with ``reading_date`` and ``place``."""
    first_block, last_block = (
        shiftright(unix_date(name), 6) for name in (start_col, end_col)
    )
    overlapping = spans.join(blocks, "meter_id").filter(
        col("block").between(first_block, last_block)
    )
    days = overlapping.select(*spans.columns, _explode_reading_days()).drop("bit")
    return days.filter(col("reading_date").between(col(start_col), col(end_col)))
