"""Streaming ingestion of readings and their derived tables: alerts, stuck meters, regional load.

A query first appends each batch's readings to their daily partitions and records those dates in the
meter calendars. Its batch handlers then read only the dates the batch may have affected and write
only the changes, so the cost of a batch depends on its size, not on how long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from wattsieve.functions.frames import run_concurrently, alias_columns
from wattsieve.functions.runs import series_window
from wattsieve.operators import calendars, feed
from wattsieve.operators.stuck import diff_flatline_runs
from wattsieve.settings import ValidationSettings, RollingSettings
from wattsieve.sources.scratch import materialize
from wattsieve.sources.stages import StageStore
from wattsieve.sources.stored import (
    AppendLog,
    BatchLog,
    DailyLog,
    DailyTable,
    MonthlyTable,
    StoredTable,
)
from wattsieve.sources.tables import READING_KEY, load_table
from wattsieve.streaming.running import Trigger, read_feed_stream, start

READINGS_SCHEMA = """
    meter_id string, reading_date date, consumption_kwh double, message_id bigint,
    received_at timestamp"""
ALERTS_SCHEMA = (
    "meter_id string, reading_date date, consumption_kwh double, anomaly_score double"
)
STUCK_PERIODS_SCHEMA = (
    "meter_id string, run_start date, run_end date, run_length bigint, run_kwh double"
)
REGION_LOAD_SCHEMA = """
    region_id string, reading_date date, reporting_meters bigint, total_kwh double,
    coverage double"""


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's ``readings`` and the target tables they are written to."""

    readings: DataFrame
    current: DailyLog
    calendar: AppendLog

    def blocks(self) -> DataFrame:
        """Return the calendar blocks of the batch's meters, with its dates marked as changed."""
        return calendars.get_changed_meter_blocks(
            self.calendar.table.read(), self.readings
        )

    def nearby(self, blocks: DataFrame, max_offset: int) -> DataFrame:
        """Return each meter's current readings within ``max_offset`` rows of a batch reading."""
        days = materialize(calendars.days_around_changes(blocks, max_offset))
        current_readings = self.current.read_days_of(days, READING_KEY)
        return current_readings.select(*READING_KEY, "consumption_kwh").join(
            days, READING_KEY
        )

    def whole_days(self) -> DataFrame:
        """Return the current readings of all meters for the dates in the batch."""
        return self.current.read_days_of(self.readings)


class InitialMicroBatch(MicroBatch):
    """The first micro-batch. It holds all data so far, so handlers can skip reading it back."""

    def blocks(self) -> DataFrame:
        return calendars.get_changed_meter_blocks(
            calendars.build_calendar(self.readings).limit(0), self.readings
        )

    def nearby(self, blocks: DataFrame, max_offset: int) -> DataFrame:
        position_columns = alias_columns(
            place=row_number().over(series_window()) - 1, follows_change=lit(True)
        )
        return self.readings.select(*READING_KEY, "consumption_kwh", *position_columns)

    def whole_days(self) -> DataFrame:
        return self.readings


# Callback that updates a derived table for each micro-batch.
BatchHandler = Callable[[MicroBatch], None]


def readings_table(store: StageStore, job: str = "ingest") -> DailyLog:
    """Return the table of the latest valid message for each meter and day."""
    table = DailyTable(store.spark, store.path(f"{job}_readings"), READINGS_SCHEMA)
    return DailyLog(table, feed.newest_readings)


def calendar_table(store: StageStore, job: str = "ingest") -> AppendLog:
    """Return the table of dates on which each meter has a reading."""
    table = StoredTable(
        store.spark, store.path(f"{job}_calendar"), calendars.CALENDAR_SCHEMA
    )
    return AppendLog(table, calendars.merge_calendars)


def alert_table(store: StageStore) -> DailyTable:
    """Return the table of readings whose rolling score currently exceeds the threshold."""
    return DailyTable(store.spark, store.path("rolling_alerts"), ALERTS_SCHEMA)


def stuck_table(store: StageStore) -> MonthlyTable:
    """Return the table of long runs of equal readings, partitioned by end month."""
    return MonthlyTable(
        store.spark, store.path("stuck_periods"), STUCK_PERIODS_SCHEMA, "run_end"
    )


def region_load_table(store: StageStore) -> MonthlyTable:
    """Return the table of consumption and reporting coverage, with one row per region and day."""
    return MonthlyTable(
        store.spark, store.path("region_daily_load"), REGION_LOAD_SCHEMA
    )


def make_alerts_handler(
    store: StageStore, settings: RollingSettings = RollingSettings()
) -> BatchHandler:
    """Return a handler that maintains the rolling alerts.

    A late or corrected reading may add, update or retract an alert.
    """
    alerts = alert_table(store)

    def update_alerts(micro_batch: MicroBatch) -> None:
        nearby_readings = micro_batch.nearby(micro_batch.blocks(), settings.reach)
        rescored = materialize(feed.rescore_affected_days(nearby_readings, settings))
        changes = rescored.filter("predicted_anomaly")
        if alerts.exists():
            existing = alerts.read_parts(alerts.parts_of(rescored))
            retractions = rescored.filter("not predicted_anomaly").join(
                existing, READING_KEY, "semi"
            )
            upserts = changes.join(existing, existing.columns, "anti")
            changes = materialize(upserts.unionByName(retractions))
        alerts.upsert(changes, READING_KEY, keep="predicted_anomaly")

    return update_alerts


def make_stuck_meters_handler(
    store: StageStore, min_run: int = ValidationSettings().flatline_run
) -> BatchHandler:
    """Return a handler that maintains runs of ``min_run`` or more equal readings.

    Late readings may merge or split runs.
    """
    periods = stuck_table(store)

    def update_stuck_periods(micro_batch: MicroBatch) -> None:
        blocks = materialize(micro_batch.blocks())
        nearby_readings = materialize(micro_batch.nearby(blocks, min_run))
        earliest_date = nearby_readings.agg(F.min("reading_date")).first()[0]
        if earliest_date is not None:
            existing = periods.read_parts(periods.parts_from(earliest_date))
            changes = materialize(
                diff_flatline_runs(existing, nearby_readings, blocks, min_run)
            )
            periods.upsert(changes, ["meter_id", "run_end"], keep="hold")

    return update_stuck_periods


def make_region_load_handler(store: StageStore, profiles: DataFrame) -> BatchHandler:
    """Return a handler that maintains each region's daily consumption and reporting coverage."""
    totals = region_load_table(store)
    meter_regions = profiles.select("meter_id", "region_id")
    registered_counts = meter_regions.groupBy("region_id").agg(
        count("*").alias("registered")
    )

    def update_region_load(micro_batch: MicroBatch) -> None:
        daily_load = (
            micro_batch.whole_days()
            .join(meter_regions, "meter_id")
            .groupBy("region_id", "reading_date")
            .agg(
                *alias_columns(
                    reporting_meters=count("*"), total_kwh=F.sum("consumption_kwh")
                )
            )
            .join(registered_counts, "region_id")
            .withColumn("coverage", col("reporting_meters") / col("registered"))
        )
        totals.upsert(
            materialize(daily_load.drop("registered")), ["region_id", "reading_date"]
        )

    return update_region_load


def start_ingest(
    messages: DataFrame,
    store: StageStore,
    trigger: Trigger = None,
    *,
    job: str = "ingest",
    followers: Sequence[BatchHandler] = (),
) -> StreamingQuery:
    """Deduplicate readings by meter and day, quarantine invalid messages, and run batch handlers.

    All handlers in ``followers`` share one query and its readings. Queries with different ``job``
    names have their own readings tables and checkpoints, so they start and stop independently.
    """
    readings_log = readings_table(store, job)
    calendar_log = calendar_table(store, job)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rejected = feed.get_rejected_messages(batch)
        quarantine = BatchLog(
            store.spark, store.path(f"{job}_quarantine"), rejected.schema
        )
        new_readings, _ = run_concurrently(
            store.spark,
            lambda: materialize(feed.get_latest_readings(batch)),
            lambda: quarantine.append(rejected, batch_id),
        )
        is_first_batch = not readings_log.table.exists()
        micro_batch = (InitialMicroBatch if is_first_batch else MicroBatch)(
            new_readings, readings_log, calendar_log
        )
        batch_calendar = calendars.build_calendar(new_readings)
        writes = [
            partial(readings_log.append, new_readings),
            partial(calendar_log.append, batch_calendar),
        ]
        handler_calls = [partial(handler, micro_batch) for handler in followers]
        for tasks in (
            [writes + handler_calls] if is_first_batch else [writes, handler_calls]
        ):
            run_concurrently(store.spark, *tasks)

    return start(messages, store, job, process_batch, trigger)


def _process_backlog(
    store: StageStore, data_dir: str, job: str, *followers: BatchHandler
) -> None:
    """Ingest the feed messages in ``data_dir`` that ``job`` has not processed yet."""
    messages = read_feed_stream(store.spark, data_dir)
    start_ingest(messages, store, job=job, followers=followers).awaitTermination()


def stream_ingest_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the readings table from a feed with duplicate, corrected and late messages.

    The latest valid message for each meter and day is kept, however late it arrives. Invalid
    messages go to ``ingest_quarantine``. Updates and returns ``ingest_readings``, with one row per
    meter and day.
    """
    store = StageStore(spark, output_dir)
    _process_backlog(store, data_dir, "ingest")
    return readings_table(store).read()


def stream_rolling_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the table of rolling z-score alerts from the feed.

    Each batch rescores only the days whose window it changed, which may also retract an alert.
    Updates and returns ``rolling_alerts``, with one row per reading that scores above 3.
    """
    store = StageStore(spark, output_dir)
    _process_backlog(store, data_dir, "alerts", make_alerts_handler(store))
    return alert_table(store).read()


def stream_stuck_meters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the table of stuck periods, in which a meter repeats one value, from the feed.

    A period is reported as soon as it reaches 14 equal readings, even if it is still open. Late and
    corrected readings may extend, merge or split periods. Updates and returns ``stuck_periods``.
    """
    store = StageStore(spark, output_dir)
    _process_backlog(store, data_dir, "stuck", make_stuck_meters_handler(store))
    return stuck_table(store).read()


def stream_region_daily_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each region's daily consumption and reporting coverage from the feed.

    A correction replaces the earlier value in the total. Updates and returns ``region_daily_load``,
    in which ``coverage`` is the share of the region's registered meters that reported that day.
    """
    store = StageStore(spark, output_dir)
    profiles = load_table(spark, data_dir, "meter_profiles")
    _process_backlog(
        store, data_dir, "region_load", make_region_load_handler(store, profiles)
    )
    return region_load_table(store).read()
