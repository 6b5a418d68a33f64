"""Streaming output is independent of batch boundaries, arrival order, restarts and replays."""

from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import make_edge_case_tables, utc_timestamp
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    configured,
    day,
    collect_sorted,
)
from wattsieve.sources.stages import StageStore
from wattsieve.sources.stored import BatchLog, DailyTable, StoredTable
from wattsieve.sources.tables import SCHEMAS, load_table
from wattsieve.streaming import (
    drop_folder,
    incidents,
    incidents_sql,
    quality,
    quality_sql,
    readings,
    readings_sql,
    running,
)
from wattsieve.streaming.running import read_feed_stream

STREAMS = {
    readings.stream_ingest_readings: readings_sql.CURRENT_READINGS,
    readings.stream_rolling_alerts: readings_sql.ROLLING_ALERTS,
    readings.stream_stuck_meters: readings_sql.STUCK_PERIODS,
    readings.stream_region_daily_load: readings_sql.REGION_DAILY_LOAD,
    quality.stream_validation_counts: quality_sql.DAILY_FAULT_COUNTS,
    quality.stream_silent_meters: quality_sql.SILENCES,
    incidents.stream_incident_sessions: incidents_sql.PROFILE_INCIDENTS,
    incidents.stream_inspection_list: incidents_sql.LIVE_INSPECTION_LIST,
}


class FileFeed:
    """A data directory whose feed gains one Parquet file per delivery."""

    def __init__(self, folder, profiles=(("M", "agri", "R", 10.0, 0.0),)):
        self.data_dir = str(folder / "data")
        self.out = str(folder / "out")
        self.files = folder / "data" / "reading_feed.parquet"
        self.deliveries = 0
        self.files.mkdir(parents=True)
        profiles_table = make_arrow_table(profiles, SCHEMAS["meter_profiles"])
        pq.write_table(profiles_table, folder / "data" / "meter_profiles.parquet")

    def deliver(self, messages):
        self.deliveries += 1
        table = make_arrow_table(messages, SCHEMAS["reading_feed"])
        pq.write_table(table, self.files / f"{self.deliveries}.parquet")

    def send(self, kwh_by_day: dict):
        """Deliver readings for meter M, timestamped after earlier deliveries for the same day."""
        first_id = 1000 * self.deliveries
        hour = self.deliveries
        self.deliver(
            [
                (first_id + n, utc_timestamp(n + 1, hour), "M", day(n), float(kwh))
                for n, kwh in kwh_by_day.items()
            ]
        )

    def run(self, spark, job):
        return job(spark, self.data_dir, self.out)


def inject_failure_after(patch, target_class, method_name):
    """Fail the batch after a successful write, so that it is replayed on restart."""
    original_write = getattr(target_class, method_name)

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError

    patch.setattr(target_class, method_name, write_then_fail)


@contextmanager
def stop_at_the_end(_spark):
    """Stub for ``temporary_tables`` that fails the batch after all its writes complete."""
    yield
    raise InterruptedError


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("order", ["shuffled", "by arrival"])
def test_output_matches_reference_sql_after_each_delivery(spark, tmp_path, job, order):
    tables = make_edge_case_tables()
    messages, feed = tables["reading_feed"], FileFeed(
        tmp_path, tables["meter_profiles"]
    )
    if order == "by arrival":
        messages = sorted(messages, key=lambda message: message[1])
    for batch_index, indices in enumerate(np.array_split(np.arange(len(messages)), 3)):
        feed.deliver([messages[i] for i in indices])
        if batch_index == 1:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                inject_failure_after(patch, StoredTable, "replace")
                inject_failure_after(patch, StoredTable, "append")
                feed.run(spark, job)
        if batch_index == 2 and order == "shuffled":
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                patch.setattr(running, "temporary_tables", stop_at_the_end)
                feed.run(spark, job)
        assert_matches_sql(feed.run(spark, job), STREAMS[job], feed.data_dir)


def test_multi_batch_query_quarantines_each_invalid_message_once(spark, tmp_path):
    feed = FileFeed(tmp_path)
    for kwh_by_day in ({1: 1, 2: -1}, {1: 5}, {1: float("nan"), 3: 3}):
        feed.send(kwh_by_day)
    store = StageStore(spark, feed.out)
    messages = read_feed_stream(spark, feed.data_dir, maxFilesPerTrigger=1)
    query = readings.start_ingest(messages, store)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    current = collect_sorted(
        readings.readings_table(store).read(), "reading_date", "consumption_kwh"
    )
    assert current == [(day(1), 5.0), (day(3), 3.0)]
    quarantine = spark.read.parquet(store.path("ingest_quarantine"))
    assert collect_sorted(quarantine, "reject_reason") == [
        ("bad_number",),
        ("negative_value",),
    ]


def test_handlers_share_one_query_and_clean_up_temporary_tables(
    spark, awkward, tmp_path
):
    store = StageStore(spark, tmp_path)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    handlers = [
        readings.make_alerts_handler(store),
        readings.make_stuck_meters_handler(store),
        readings.make_region_load_handler(
            store, load_table(spark, awkward, "meter_profiles")
        ),
    ]
    tables_before = set(checkpoint_dir.glob("*/table-*"))
    messages = read_feed_stream(spark, awkward)
    readings.start_ingest(messages, store, followers=handlers).awaitTermination()
    assert set(checkpoint_dir.glob("*/table-*")) == tables_before
    for get_table, sql in (
        (readings.alert_table, readings_sql.ROLLING_ALERTS),
        (readings.stuck_table, readings_sql.STUCK_PERIODS),
        (readings.region_load_table, readings_sql.REGION_DAILY_LOAD),
    ):
        assert assert_matches_sql(get_table(store).read(), sql, awkward) > 0


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (readings.stream_rolling_alerts, "rolling_alerts"),
        (readings.stream_stuck_meters, "stuck_periods"),
        (incidents.stream_incident_sessions, "live_incidents"),
        (quality.stream_silent_meters, "sending_spells"),
    ],
)
def test_batch_does_not_rewrite_unaffected_months(spark, tmp_path, job, table):
    feed = FileFeed(tmp_path)
    # January contains a stuck period, a reporting gap and a spike.
    feed.send({**dict.fromkeys(range(1, 16), 10), 25: 50})
    feed.run(spark, job)
    january_glob = f"{table}/*=2024-01-*/*.parquet"
    files_before = set(Path(feed.out).glob(january_glob))
    feed.send({**dict.fromkeys(range(70, 85), 11), 85: 60})
    assert assert_matches_sql(feed.run(spark, job), STREAMS[job], feed.data_dir) == 2
    assert files_before and set(Path(feed.out).glob(january_glob)) == files_before


@pytest.fixture
def opened_days(monkeypatch):
    """Return a function that starts tracking daily partition reads and makes full scans fail."""
    partitions_read = {}
    original_read_parts = DailyTable.read_parts

    def read_and_record(table, days):
        df = original_read_parts(table, days)
        partitions = {Path(file).parent.name for file in df.inputFiles()}
        partitions_read.setdefault(Path(table.path).name, set()).update(partitions)
        return df

    def start_tracking():
        monkeypatch.setattr(DailyTable, "read_parts", read_and_record)
        monkeypatch.setattr(DailyTable, "read", None)
        return partitions_read

    return start_tracking


def test_late_message_and_new_meter_avoid_full_scan_and_rewrite(
    spark, tmp_path, monkeypatch, opened_days
):
    feed = FileFeed(tmp_path)
    store = StageStore(spark, feed.out)

    def ingest_and_list_files():
        handlers = [
            readings.make_alerts_handler(store),
            readings.make_stuck_meters_handler(store),
        ]
        messages = read_feed_stream(spark, feed.data_dir)
        readings.start_ingest(messages, store, followers=handlers).awaitTermination()
        tables = ("ingest_readings", "rolling_alerts")
        return {
            file
            for name in tables
            for file in Path(feed.out).glob(f"{name}/*/*.parquet")
        }

    # A spike in April, then a drop in July after which the meter stays stuck.
    feed.send(
        {n: 50 if n == 92 else 7 if n >= 200 else 10 + n % 2 for n in range(1, 366)}
    )
    files_before = ingest_and_list_files()
    updates = [("M", day(110), 60.0), ("M", day(366), 7.0), ("new", day(366), 1.0)]
    feed.deliver(
        [(9000 + n, utc_timestamp(368), *reading) for n, reading in enumerate(updates)]
    )
    partitions_read = opened_days()
    files_after = ingest_and_list_files()
    monkeypatch.undo()

    assert files_before < files_after
    assert sorted(
        str(file.parent.relative_to(feed.out)) for file in files_after - files_before
    ) == [
        f"ingest_readings/day={day(110)}",
        f"ingest_readings/day={day(366)}",
        f"rolling_alerts/day={day(110)}",
    ]
    assert partitions_read["ingest_readings"] == {
        f"day={day(n)}" for n in [*range(96, 125), *range(352, 367)]
    }
    alerts = readings.alert_table(store).read()
    stuck = readings.stuck_table(store).read()
    assert collect_sorted(alerts, "reading_date") == [
        (day(92),),
        (day(110),),
        (day(200),),
    ]
    assert collect_sorted(stuck) == [("M", day(200), day(366), 167, 7.0)]


def test_validation_counts_read_only_affected_log_partitions(
    spark, tmp_path, opened_days
):
    feed = FileFeed(tmp_path)
    feed.send(dict.fromkeys(range(1, 20), 1))
    feed.run(spark, quality.stream_validation_counts)
    feed.send({5: -1})
    partitions_read = opened_days()
    counts = feed.run(spark, quality.stream_validation_counts)
    assert partitions_read == {"checked_messages": {f"day={day(6)}"}}
    assert_matches_sql(counts, quality_sql.DAILY_FAULT_COUNTS, feed.data_dir)


def test_batch_without_flags_does_not_rewrite_inspection_list(spark, tmp_path):
    feed, file_snapshots = FileFeed(tmp_path), []
    for kwh_by_day in ({1: 30}, {2: 10}):
        feed.send(kwh_by_day)
        assert feed.run(spark, incidents.stream_inspection_list).count() == 1
        file_snapshots.append(set(Path(feed.out).rglob("*.parquet")))
    assert file_snapshots[0] == file_snapshots[1]


def test_compaction_preserves_results(spark, tmp_path):
    feed = FileFeed(tmp_path)
    with configured(spark, {"spark.wattsieve.maxAppends": 1}):
        for kwh_by_day in (
            dict.fromkeys(range(1, 16), 5),
            {3: 6, 16: 5},
            {3: 5, 17: 5},
        ):
            feed.send(kwh_by_day)
            actual = feed.run(spark, readings.stream_stuck_meters)
    assert collect_sorted(actual) == [("M", day(1), day(17), 17, 5.0)]
    assert spark.read.parquet(f"{feed.out}/stuck_readings").count() == 17


def test_correction_retracts_alert_and_stale_window_still_triggers_alert(
    spark, tmp_path
):
    feed = FileFeed(tmp_path)

    def send_and_get_alerts(kwh_by_day):
        feed.send(kwh_by_day)
        return collect_sorted(
            feed.run(spark, readings.stream_rolling_alerts), "reading_date"
        )

    assert send_and_get_alerts(
        {n: 50 if n == 20 else 10 + n % 2 for n in range(1, 21)}
    ) == [(day(20),)]
    assert send_and_get_alerts({20: 10}) == []
    assert send_and_get_alerts({400: 50}) == [(day(400),)]


def test_corrections_split_and_merge_stuck_runs(spark, tmp_path):
    feed = FileFeed(tmp_path)

    def send_and_get_runs(kwh_by_day):
        feed.send(kwh_by_day)
        return collect_sorted(
            feed.run(spark, readings.stream_stuck_meters), "run_start", "run_length"
        )

    assert send_and_get_runs(dict.fromkeys(range(1, 200), 5)) == [(day(1), 199)]
    assert send_and_get_runs({200: 5}) == [(day(1), 200)]
    assert send_and_get_runs({14: 6, 186: 6}) == [(day(15), 171), (day(187), 14)]
    assert send_and_get_runs({14: 5}) == [(day(1), 185), (day(187), 14)]


def test_late_reading_merges_two_incidents(spark, tmp_path):
    feed = FileFeed(tmp_path)

    def send_and_get_incidents(kwh_by_day):
        feed.send(kwh_by_day)
        result = feed.run(spark, incidents.stream_incident_sessions)
        return collect_sorted(result, "start_date", "duration_days")

    assert send_and_get_incidents({1: 30, 5: 30, 8: 30}) == [
        (day(1), 1),
        (day(5), 1),
        (day(8), 1),
    ]
    assert send_and_get_incidents({1: 31, 3: 0, 8: 10}) == [(day(1), 3), (day(8), 1)]


def test_incident_extended_across_month_boundary_is_stored_once(spark, tmp_path):
    feed = FileFeed(tmp_path)
    for kwh_by_day in ({31: 30}, {33: 30}):
        feed.send(kwh_by_day)
        actual = feed.run(spark, incidents.stream_incident_sessions)
    assert collect_sorted(actual, "start_date", "end_date", "duration_days") == [
        (day(31), day(33), 2)
    ]


def test_reporting_gap_is_detected_before_meter_resumes(spark, tmp_path):
    feed = FileFeed(tmp_path)

    def deliver_and_get_gaps(*messages):
        feed.deliver(messages)
        gaps = feed.run(spark, quality.stream_silent_meters)
        return collect_sorted(gaps.selectExpr("meter_id", "resumed_at is null"))

    assert (
        deliver_and_get_gaps(
            (1, utc_timestamp(1), "quiet"), (2, utc_timestamp(1, 72), "other")
        )
        == []
    )
    assert deliver_and_get_gaps((3, utc_timestamp(1, 73), None)) == [("quiet", True)]
    assert deliver_and_get_gaps((4, utc_timestamp(1, 80), "quiet")) == [
        ("quiet", False)
    ]
    assert deliver_and_get_gaps((5, utc_timestamp(1, 40), "quiet")) == []


def test_drop_folder_files_are_loaded_exactly_once(spark, tmp_path):
    folder = tmp_path / "drop"
    output_dir = tmp_path / "out"
    folder.mkdir()
    # The invalid lines are synthetic.
    (folder / "a.csv").write_text(
        'meter_id,date,consumption_kwh\nA,2024-01-01,2\nA,,3\n"A\n'
    )
    drop_folder.load_drop_folder(spark, folder, output_dir)
    (folder / "b.csv").write_text(
        "consumption_kwh,date,meter_id\n4,2024-01-01,B\n4,2024-01-01,B"
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after(patch, BatchLog, "append")
        drop_folder.load_drop_folder(spark, folder, output_dir)
    for _ in range(2):
        totals = collect_sorted(drop_folder.load_drop_folder(spark, folder, output_dir))
        assert [row[1:] for row in totals] == [(1, 1, 1, 2.0), (0, 2, 0, 8.0)]
    quarantine = drop_folder.quarantine_log(StageStore(spark, output_dir)).read()
    assert collect_sorted(quarantine.drop("file_path")) == [
        (3, "A,,3", "null_date"),
        (4, '"A', "malformed"),
    ]
