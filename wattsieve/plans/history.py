"""Jobs that merge new, late-arriving and corrected feed readings into stored results."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, struct

from wattsieve.functions.dates import date_pruning_filter
from wattsieve.functions.frames import run_concurrently
from wattsieve.functions.runs import repartition_by_series
from wattsieve.functions.skew import broadcast_if_small, without_broadcast
from wattsieve.operators import calendars, feed
from wattsieve.operators.quick_ranking import quick_ranking, compare_rankings
from wattsieve.operators.rolling import rolling_zscore
from wattsieve.plans.origins import compute_fingerprint
from wattsieve.settings import RollingSettings, RunSettings
from wattsieve.sources.readings import fingerprint_files
from wattsieve.sources.scratch import materialize, temporary_tables
from wattsieve.sources.stages import StageStore
from wattsieve.sources.stored import MonthlyTable, StoredTable
from wattsieve.sources.tables import READING_KEY, load_readings, load_table, table_path


def ingest_feed(store: StageStore, messages: DataFrame) -> DataFrame:
    """Quarantine invalid messages and return the latest valid reading per meter and day."""
    latest = feed.get_latest_readings(messages).select(*READING_KEY, "consumption_kwh")
    incoming, _ = run_concurrently(
        store.spark,
        lambda: materialize(latest),
        lambda: store.write(
            "quarantined_messages", feed.get_rejected_messages(messages)
        ),
    )
    return incoming


def _origins(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the file fingerprints of the stored readings and the feed, in that order."""
    paths = (
        table_path(data_dir, name) for name in ("consumption_daily", "reading_feed")
    )
    return [compute_fingerprint(fingerprint_files(spark, path)) for path in paths]


def _reinitialize_if_stale(
    table: StoredTable, initial_data: DataFrame, fingerprint: str
) -> None:
    if table.origin() != fingerprint:
        table.start_from(initial_data, fingerprint)


def _apply_revisions(
    store: StageStore,
    table: MonthlyTable,
    name: str,
    feed_hash: str,
    get_revisions: Callable[[], DataFrame],
) -> DataFrame:
    """Upsert the rows from ``get_revisions`` onto the table's initial data and return them.

    Revisions carry a before image in ``before`` (null for inserts) and are saved under ``name``
    before the table is modified. This lets a repeated or resumed run reuse them, and a run with a
    different ``feed_hash`` roll them back first.
    """
    fingerprint = f"{table.origin()} {feed_hash}"
    if not store.is_current(name, fingerprint):
        if store.origin(name).startswith(table.origin()):
            before_columns = [
                f"before.{column}" for column in table.schema.names[len(READING_KEY) :]
            ]
            existed = col("before").isNotNull().alias("existed")
            rollback_rows = store.read(name).select(
                *READING_KEY, *before_columns, existed
            )
            table.upsert(rollback_rows, READING_KEY, keep="existed")
        store.write(name, get_revisions())
        store.record_origin(name, fingerprint)
    table.upsert(store.read(name), READING_KEY)
    return store.read(name)


def _with_before_image(stored: DataFrame) -> DataFrame:
    return stored.withColumn("before", struct(stored.drop(*READING_KEY).columns))


def _get_changed_rows(table: MonthlyTable, incoming: DataFrame) -> DataFrame:
    """Return new or changed incoming readings, joined to the table's remaining columns."""
    stored = table.read_parts(table.parts_of(incoming)).filter(
        date_pruning_filter(incoming)
    )
    stored = without_broadcast(_with_before_image(stored).drop("consumption_kwh"))
    joined = incoming.join(stored, READING_KEY, "left")
    return joined.filter("not consumption_kwh <=> before.consumption_kwh")


def upsert_feed_into_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored copy of the history and report each reading's change type.

    Keeps the latest valid message per meter and day, and writes invalid messages to
    ``quarantined_messages``. Only changed monthly partitions of ``history`` are rewritten, and the
    merge is idempotent and safe to interrupt. The copy is rebuilt if the source readings have
    changed. Returns one row per merged reading: "inserted", "updated" or "unchanged".
    """
    store = StageStore(spark, output_dir)
    history = load_table(spark, data_dir, "consumption_daily")
    table = MonthlyTable(spark, store.path("history"), history.schema)
    history_hash, feed_hash = _origins(spark, data_dir)
    with temporary_tables(spark):
        _, incoming = run_concurrently(
            spark,
            lambda: _reinitialize_if_stale(table, history, history_hash),
            lambda: ingest_feed(store, load_table(spark, data_dir, "reading_feed")),
        )
        revisions = _apply_revisions(
            store,
            table,
            "history_changes",
            feed_hash,
            lambda: _get_changed_rows(table, incoming),
        )
    changes = revisions.select(
        *READING_KEY, col("before.consumption_kwh").alias("previous_kwh")
    )
    return feed.mark_changes(table.read(), changes)


def _rescore_affected_days(
    table: MonthlyTable, calendar: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Recompute rolling scores affected by incoming readings, scanning only nearby months."""
    changes = materialize(_get_changed_rows(table, incoming).select(incoming.columns))
    blocks = calendars.get_changed_meter_blocks(calendar, changes)
    days = materialize(calendars.days_around_changes(blocks, RollingSettings().reach))
    stored = _with_before_image(table.read_parts(table.parts_of(days)))
    days = broadcast_if_small(days)
    stored = stored.join(days, READING_KEY, "semi")
    return feed.rescore_affected_days(
        feed.upsert_readings(stored, changes).join(days, READING_KEY)
    )


def incremental_rolling_rescore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore only the days that the feed affects, and update the stored rolling table.

    A new or corrected reading affects its own score and those of the meter's next 13 readings.
    After the update, ``rolling_by_month`` matches a full recompute; it is rebuilt if the source
    readings have changed. Writes and returns ``rescored_days``. Each row includes its flag from
    before any feed was applied, so reruns return the same rows.
    """
    store = StageStore(spark, output_dir)
    history = load_table(spark, data_dir, "consumption_daily")
    scored, (history_hash, feed_hash) = rolling_zscore(
        repartition_by_series(history)
    ), _origins(spark, data_dir)
    table = MonthlyTable(spark, store.path("rolling_by_month"), scored.schema)
    calendar = StoredTable(
        spark, store.path("history_calendar"), calendars.CALENDAR_SCHEMA
    )
    with temporary_tables(spark):
        *_, incoming = run_concurrently(
            spark,
            lambda: _reinitialize_if_stale(table, scored, history_hash),
            lambda: _reinitialize_if_stale(
                calendar, calendars.build_calendar(history), history_hash
            ),
            lambda: ingest_feed(store, load_table(spark, data_dir, "reading_feed")),
        )
        rescore = partial(_rescore_affected_days, table, calendar.read(), incoming)
        rescored = _apply_revisions(store, table, "rescored_days", feed_hash, rescore)
    previous_flag = col("before.predicted_anomaly").alias("previous_flag")
    return rescored.select(
        *READING_KEY, "anomaly_score", "predicted_anomaly", previous_flag
    )


def refresh_ranking_from_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Refresh the stored ranking from the raw feed and report each meter's rank change.

    The quick ranking is computed before and after merging the feed. Meters with fewer than 30
    readings are written to ``held_back_meters`` instead of blocking the refresh. Writes the new
    ``quick_ranking`` and returns one row per meter in either ranking.
    """
    store = StageStore(spark, output_dir)
    min_readings = settings.gate.min_days
    history = load_readings(spark, data_dir)

    def rank_eligible_meters(readings):
        reading_count = count("*").over(Window.partitionBy("meter_id"))
        with_counts = repartition_by_series(readings).withColumn(
            "readings", reading_count
        )
        eligible = with_counts.filter(col("readings") >= min_readings).drop("readings")
        return quick_ranking(eligible, settings)

    def refresh():
        incoming = ingest_feed(store, load_table(spark, data_dir, "reading_feed"))
        merged = feed.merge_changes(history, incoming)
        counts = merged.groupBy("meter_id").agg(count("*").alias("reading_count"))
        store.write(
            "held_back_meters", counts.filter(col("reading_count") < min_readings)
        )
        return store.write("quick_ranking", rank_eligible_meters(merged))

    return compare_rankings(
        *run_concurrently(spark, lambda: rank_eligible_meters(history), refresh)
    )
