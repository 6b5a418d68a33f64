"""Validate and deduplicate the raw feed, and upsert its readings into the stored history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, struct, when

from wattsieve.functions.dates import date_pruning_filter, utc_date
from wattsieve.functions.parsing import finite_or_null
from wattsieve.functions.skew import broadcast_if_small
from wattsieve.operators.rolling import rolling_zscore
from wattsieve.settings import RollingSettings
from wattsieve.sources.tables import READING_KEY

ARRIVAL_ORDER = ("received_at", "message_id")


def message_error_conditions() -> dict[str, Column]:
    """Return the conditions that make a message invalid, keyed by error code."""
    kwh = finite_or_null(col("consumption_kwh"))
    return {
        "missing_meter_id": coalesce("meter_id", lit("")) == "",
        "null_date": col("reading_date").isNull(),
        "bad_number": kwh.isNull(),
        "negative_value": kwh < 0,
    }


def first_error_code() -> Column:
    """Return a message's first validation error code, or null if it is valid."""
    return coalesce(
        *[
            when(condition, code)
            for code, condition in message_error_conditions().items()
        ]
    )


def is_late(days: int = 7) -> Column:
    """Check whether a message's UTC arrival date is more than ``days`` after its reading date."""
    return datediff(utc_date("received_at"), "reading_date") > days


def get_valid_messages(feed: DataFrame) -> DataFrame:
    """Return the messages with a meter ID, a date and a finite, non-negative consumption."""
    return feed.filter(first_error_code().isNull())


def get_rejected_messages(feed: DataFrame) -> DataFrame:
    """Return the invalid messages, each with its ``reject_reason``."""
    return feed.withColumn("reject_reason", first_error_code()).dropna(
        subset="reject_reason"
    )


def newest_readings(rows: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Deduplicate by meter and day, keeping the last row according to ``order``.

    Uses an aggregate rather than a window so partial aggregation reduces duplicates before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in (*READING_KEY, *order)]
    latest = rows.groupBy(*READING_KEY).agg(
        F.max(struct(*order, *value_cols)).alias("newest")
    )
    return latest.select(*READING_KEY, "newest.*").select(rows.columns)


def get_latest_readings(feed: DataFrame) -> DataFrame:
    """Return the most recently received valid message for each meter and day."""
    return newest_readings(get_valid_messages(feed))


def upsert_readings(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming consumption values. Other columns are preserved on update and null on insert."""
    updates = incoming.select(*READING_KEY, col("consumption_kwh").alias("new_kwh"))
    merged = history.join(updates, READING_KEY, "full")
    merged_kwh = coalesce("new_kwh", "consumption_kwh")
    return merged.withColumn("consumption_kwh", merged_kwh).drop("new_kwh")


def merge_changes(history: DataFrame, stored_changes: DataFrame) -> DataFrame:
    """Apply ``upsert_readings`` to a long history, pruning unaffected dates from the join."""
    is_affected_date = date_pruning_filter(stored_changes)
    upserted = upsert_readings(history.filter(is_affected_date), stored_changes)
    return history.filter(~is_affected_date).unionByName(upserted)


def mark_changes(merged: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every merged reading with its ``previous_kwh`` and ``change_kind``.

    ``changes`` is materialized and holds the key and ``previous_kwh`` of inserted or updated readings.
    """
    change_kind = when(col("previous_kwh").isNull(), "inserted").otherwise("updated")
    merged = merged.select(*READING_KEY, "consumption_kwh")
    is_affected_date = date_pruning_filter(changes)
    changes = broadcast_if_small(changes.withColumn("change_kind", change_kind))
    marked = merged.filter(is_affected_date).join(changes, READING_KEY, "left")
    marked = marked.unionByName(
        merged.filter(~is_affected_date), allowMissingColumns=True
    )
    is_unchanged = col("change_kind").isNull()
    previous_kwh = when(is_unchanged, col("consumption_kwh")).otherwise(
        col("previous_kwh")
    )
    return marked.withColumn("previous_kwh", previous_kwh).fillna(
        "unchanged", ["change_kind"]
    )


def rescore_affected_days(
    nearby_readings: DataFrame, settings: RollingSettings = RollingSettings()
) -> DataFrame:
    """Recompute rolling scores for changed readings and those whose window contains a change.

    ``nearby_readings`` must cover ``days_around_changes``, with the window size as the maximum distance.
    """
    return (
        rolling_zscore(nearby_readings, settings)
        .filter("follows_change")
        .drop("follows_change", "place")
    )
