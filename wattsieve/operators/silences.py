"""Sessionization of meter messages and detection of silences (inactivity gaps).

A session is a row of ``meter_id``, ``first_seen_at`` and ``last_seen_at`` that spans no silence.
Messages without a meter id are grouped under the empty id so that they still advance the latest
observed time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lead, lit, unix_micros, unix_seconds

from wattsieve.functions.frames import alias_columns
from wattsieve.functions.runs import with_segment_numbers

MICROS_PER_HOUR = 3600 * 10**6


def build_sessions(messages: DataFrame, gap_hours: int) -> DataFrame:
    """Aggregate messages into partial sessions. Any message counts as activity, even if invalid.

    A time bucket of ``gap_hours`` can't contain a silence, so only its first and last arrival
    matter. Map-side aggregation then reduces a burst from one meter before the shuffle.
    """
    time_bucket = floor(unix_seconds("received_at") / (gap_hours * 3600))
    return (
        messages.fillna("", ["meter_id"])
        .groupBy("meter_id", time_bucket.alias("slot"))
        .agg(
            *alias_columns(
                first_seen_at=F.min("received_at"), last_seen_at=F.max("received_at")
            )
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame, gap_hours: int) -> DataFrame:
    """Merge each meter's sessions that overlap or are at most ``gap_hours`` apart.

    Adds ``resumed_at``, the start of the meter's next session, or null for its latest session.
    """
    window = Window.partitionBy("meter_id").orderBy("first_seen_at", "last_seen_at")
    max_prior_end = F.max("last_seen_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("first_seen_at") - unix_micros(max_prior_end)
    # Deduplicate sessions from replayed batches, which would make the ordering ambiguous.
    deduplicated = sessions.repartition("meter_id").distinct()
    return (
        with_segment_numbers(
            deduplicated, window, gap_micros <= gap_hours * MICROS_PER_HOUR, "spell_no"
        )
        .groupBy("meter_id", "spell_no")
        .agg(
            *alias_columns(
                first_seen_at=F.min("first_seen_at"), last_seen_at=F.max("last_seen_at")
            )
        )
        .withColumn("resumed_at", lead("first_seen_at").over(window))
        .drop("spell_no")
    )


def ongoing_silences(latest_sessions: DataFrame, gap_hours: int) -> DataFrame:
    """Return the latest sessions that ended more than ``gap_hours`` before the newest message."""
    last_seen = unix_micros("last_seen_at")
    max_last_seen = latest_sessions.agg(F.max(last_seen)).first()[0]
    is_silent = lit(max_last_seen) - last_seen > gap_hours * MICROS_PER_HOUR
    return latest_sessions.filter(is_silent & (col("meter_id") != ""))


def ended_silences(sessions: DataFrame) -> DataFrame:
    """Return the sessions after which the meter stopped reporting and later resumed."""
    return sessions.filter(col("resumed_at").isNotNull() & (col("meter_id") != ""))
