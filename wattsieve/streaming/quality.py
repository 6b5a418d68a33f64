"""Feed quality monitoring: daily validation error counts and silent meter detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from wattsieve.functions.dates import utc_date
from wattsieve.functions.frames import alias_columns
from wattsieve.operators import silences
from wattsieve.operators.feed import is_late, message_error_conditions
from wattsieve.sources.scratch import materialize
from wattsieve.sources.stages import StageStore
from wattsieve.sources.stored import (
    MAX_DATE_SENTINEL,
    DailyLog,
    DailyTable,
    MonthlyTable,
    StoredTable,
)
from wattsieve.streaming.running import Trigger, read_feed_stream, start

DAILY_COUNTS_SCHEMA = """
    received_day date, messages bigint, missing_meter_ids bigint, null_dates bigint,
    bad_numbers bigint, negative_values bigint, late_messages bigint"""
SILENCES_SCHEMA = "meter_id string, last_seen_at timestamp, resumed_at timestamp"
ACTIVITY_SESSIONS_SCHEMA = (
    f"{SILENCES_SCHEMA}, first_seen_at timestamp, resumed_on date"
)


def daily_counts_table(store: StageStore) -> StoredTable:
    """Return the table of message and error counts, with one row per arrival date."""
    return StoredTable(store.spark, store.path("feed_quality"), DAILY_COUNTS_SCHEMA)


def activity_sessions_table(store: StageStore) -> MonthlyTable:
    """Return the table of activity sessions, partitioned by the month the next session began."""
    return MonthlyTable(
        store.spark,
        store.path("sending_spells"),
        ACTIVITY_SESSIONS_SCHEMA,
        "resumed_on",
    )


def silent_meters_table(store: StageStore) -> StoredTable:
    """Return the table of currently silent meters."""
    return StoredTable(store.spark, store.path("silent_meters"), SILENCES_SCHEMA)


def start_validation_counts(
    messages: DataFrame, store: StageStore, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain daily counts of deduplicated messages and their validation errors.

    Duplicates share an arrival time, so the log is partitioned by arrival date. Each batch reads
    only its own partitions, which avoids holding an unbounded set of IDs in streaming state.
    """
    counts = daily_counts_table(store)
    error_conditions = message_error_conditions()
    flags = {
        "missing_meter_ids": error_conditions["missing_meter_id"],
        "null_dates": error_conditions["null_date"],
        "bad_numbers": error_conditions["bad_number"],
        "negative_values": error_conditions["negative_value"],
        "late_messages": is_late(),
    }
    checked = messages.select(
        "message_id", *alias_columns(received_day=utc_date("received_at"), **flags)
    )
    checked_table = DailyTable(
        store.spark, store.path("checked_messages"), checked.schema, "received_day"
    )
    message_log = DailyLog(checked_table, lambda df: df.distinct())

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        deduplicated = materialize(batch.distinct())
        message_log.append(deduplicated)
        aggregates = alias_columns(
            messages=count("*"), **{name: count_if(name) for name in flags}
        )
        new_counts = materialize(
            message_log.read_days_of(deduplicated)
            .groupBy("received_day")
            .agg(*aggregates)
        )
        counts.replace(
            counts.read()
            .join(new_counts, "received_day", "anti")
            .unionByName(new_counts)
        )

    return start(checked, store, "feed_quality", process_batch, trigger)


def start_silent_meters(
    messages: DataFrame, store: StageStore, trigger: Trigger = None, gap_hours: int = 72
) -> StreamingQuery:
    """Maintain activity sessions and the list of meters silent for more than ``gap_hours``.

    Silence is measured against the latest arrival in the whole feed, so it is detected before the
    meter resumes sending.
    """
    sessions = activity_sessions_table(store)
    silent_meters = silent_meters_table(store)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        new_sessions = silences.build_sessions(batch, gap_hours)

        def merge_new_sessions(existing: DataFrame) -> DataFrame:
            merged = silences.merge_sessions(
                existing.select(new_sessions.columns).union(new_sessions), gap_hours
            )
            resumed_on = coalesce(utc_date("resumed_at"), lit(MAX_DATE_SENTINEL))
            return merged.withColumn("resumed_on", resumed_on)

        # Skip older partitions: a message can't change a silence that ended before it arrived.
        earliest_date = batch.agg(utc_date(F.min("received_at"))).first()[0]
        if earliest_date is not None:
            sessions.rewrite(sessions.parts_from(earliest_date), merge_new_sessions)
            silent_meters.replace(
                silences.ongoing_silences(
                    sessions.read_parts([MAX_DATE_SENTINEL]), gap_hours
                )
            )

    return start(messages, store, "silences", process_batch, trigger)


def stream_validation_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily counts of invalid and late messages from the feed.

    A spike in these counts reveals a faulty sender before its missing readings are noticed. Updates
    and returns ``feed_quality``, with one row per UTC arrival date. A message is late if it arrives
    more than a week after the reading date.
    """
    store = StageStore(spark, output_dir)
    start_validation_counts(read_feed_stream(spark, data_dir), store).awaitTermination()
    return daily_counts_table(store).read()


def stream_silent_meters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect meters that stop sending, before their histories become too sparse to score.

    Returns one row per silence of over 72 hours; ``resumed_at`` is null for ongoing silences.
    Updates ``silent_meters`` (currently silent meters) and ``sending_spells`` (session history).
    """
    store = StageStore(spark, output_dir)
    start_silent_meters(read_feed_stream(spark, data_dir), store).awaitTermination()
    ongoing = silent_meters_table(store).read()
    return (
        silences.ended_silences(activity_sessions_table(store).read())
        .select(ongoing.columns)
        .union(ongoing)
    )
