"""Streaming detection of incidents (deviations from a meter's profile) and the inspection list."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit
from pyspark.sql.streaming import StreamingQuery

from wattsieve.operators.profile_incidents import (
    merge_totals,
    find_deviating_days,
    extend_incidents,
    meter_totals,
    riskiest_meters,
)
from wattsieve.sources.scratch import materialize
from wattsieve.sources.stages import StageStore
from wattsieve.sources.stored import MonthlyTable, StoredTable
from wattsieve.sources.tables import load_table
from wattsieve.streaming.running import Trigger, read_feed_stream, start

INCIDENTS_SCHEMA = """
    meter_id string, start_date date, end_date date, duration_days bigint, max_score double,
    flagged_dates array<date>"""
METER_TOTALS_SCHEMA = """
    meter_id string, num_incidents bigint, total_incident_days bigint, max_score double,
    last_batch bigint"""
INSPECTION_LIST_SCHEMA = """
    inspection_rank bigint, meter_id string, num_incidents bigint, total_incident_days bigint,
    max_score double, score_pct double, risk_score double"""


def incident_table(store: StageStore, name: str = "live_incidents") -> MonthlyTable:
    """Return the table of all incidents, including open ones, partitioned by end month."""
    return MonthlyTable(store.spark, store.path(name), INCIDENTS_SCHEMA, "end_date")


def inspection_list_table(store: StageStore) -> StoredTable:
    """Return the table of the current highest-risk meters."""
    return StoredTable(
        store.spark, store.path("live_inspection_list"), INSPECTION_LIST_SCHEMA
    )


def _merge_flagged_days(
    incidents: MonthlyTable,
    flagged_days: DataFrame,
    gap_days: int,
    before_write: Callable[[DataFrame, DataFrame], None] | None = None,
) -> None:
    """Merge flagged days into the incident table, skipping partitions too old to be affected.

    ``before_write`` receives the affected meters' old and new incidents before the table changes.
    """
    flagged_days = materialize(flagged_days)
    cutoff_date = flagged_days.agg(date_sub(F.min("reading_date"), gap_days)).first()[0]
    if cutoff_date is None:
        return
    partitions = incidents.parts_from(cutoff_date)
    existing = incidents.read_parts(partitions)
    old_incidents = existing.join(flagged_days, "meter_id", "semi")
    new_incidents = extend_incidents(old_incidents, flagged_days, gap_days)
    if before_write:
        before_write(old_incidents, new_incidents := materialize(new_incidents))
    incidents.replace(
        existing.join(flagged_days, "meter_id", "anti").unionByName(new_incidents),
        partitions,
    )


def start_incident_sessions(
    messages: DataFrame,
    profiles: DataFrame,
    store: StageStore,
    trigger: Trigger = None,
    *,
    threshold: float = 3.5,
    gap_days: int = 2,
) -> StreamingQuery:
    """Maintain the incident table. Corrections never clear flags; late data may merge incidents."""
    incidents = incident_table(store)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        _merge_flagged_days(
            incidents, find_deviating_days(batch, profiles, threshold), gap_days
        )

    return start(messages, store, "live_incidents", process_batch, trigger)


def start_inspection_list(
    messages: DataFrame,
    profiles: DataFrame,
    store: StageStore,
    trigger: Trigger = None,
    *,
    threshold: float = 3.5,
    gap_days: int = 2,
    capacity: int = 30,
) -> StreamingQuery:
    """Overwrite the list of highest-risk meters after every batch that flags a day.

    The ranking uses per-meter totals, which each batch updates incrementally. The query maintains
    its own incident table, so it can run alongside ``start_incident_sessions``.
    """
    incidents = incident_table(store, "listed_incidents")
    inspection_list = inspection_list_table(store)
    totals = StoredTable(
        store.spark, store.path("listed_meter_totals"), METER_TOTALS_SCHEMA
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def update_ranking(old_incidents: DataFrame, new_incidents: DataFrame) -> None:
            deltas = meter_totals(old_incidents, -1).union(meter_totals(new_incidents))
            existing = totals.read()
            # Keep the update idempotent: a replayed batch must not be added to the totals twice.
            unapplied = deltas.join(
                existing.filter(col("last_batch") == batch_id), "meter_id", "anti"
            )
            batch_deltas = unapplied.withColumn("last_batch", lit(batch_id))
            totals.replace(merge_totals(existing.union(batch_deltas)))
            inspection_list.replace(riskiest_meters(totals.read(), capacity))

        _merge_flagged_days(
            incidents,
            find_deviating_days(batch, profiles, threshold),
            gap_days,
            update_ranking,
        )

    return start(messages, store, "live_inspection_list", process_batch, trigger)


def stream_incident_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create, extend and merge incidents from the readings available in the feed.

    A day is flagged if a message received within a week deviates from the profile's expected value
    by more than 35% of the meter's base consumption, so even meters with no history can be flagged.
    Flagged days at most two days apart form an incident. Updates ``live_incidents`` and returns one
    row per incident.
    """
    store = StageStore(spark, output_dir)
    profiles = load_table(spark, data_dir, "meter_profiles")
    start_incident_sessions(
        read_feed_stream(spark, data_dir), profiles, store
    ).awaitTermination()
    return incident_table(store).read().drop("flagged_dates")


def stream_inspection_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the list of the 30 highest-risk meters from the feed.

    Incidents are defined as in ``stream_incident_sessions``. A meter's risk is 0.9 times the
    percentile of its maximum score plus 0.1 times ln(1 + flagged days). Updates and returns
    ``live_inspection_list``, so that crews don't have to wait for the next full run.
    """
    store = StageStore(spark, output_dir)
    profiles = load_table(spark, data_dir, "meter_profiles")
    start_inspection_list(
        read_feed_stream(spark, data_dir), profiles, store
    ).awaitTermination()
    return inspection_list_table(store).read()
