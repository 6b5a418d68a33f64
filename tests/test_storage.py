"""Test stage tables, in-place table updates, readings file I/O and temporary tables."""

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import csv_files, utc_timestamp
from tests.support import (
    READINGS_SCHEMA,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    configured,
    day,
    make_df,
    make_series,
    collect_sorted,
    write_tables,
)
from wattsieve import errors
from wattsieve.functions import dates
from wattsieve.functions.frames import run_concurrently
from wattsieve.operators.rolling import rolling_zscore
from wattsieve.plans import history, history_sql, intake, intake_sql
from wattsieve.sources.csv_files import parse_lines, read_csv_folder
from wattsieve.sources.files import exists
from wattsieve.sources.readings import read_readings, write_readings
from wattsieve.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    release,
    get_checkpoint_dir,
    temporary_tables,
)
from wattsieve.sources.stages import StageStore
from wattsieve.sources.stored import (
    AppendLog,
    BatchLog,
    DailyLog,
    DailyTable,
    MonthlyTable,
    StoredTable,
)
from wattsieve.sources.tables import READING_KEY, SCHEMAS, load_table


def test_temporary_tables_use_session_checkpoint_dir(spark):
    temp_df = materialize(make_df(spark, make_series("M", [1, 2])))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in temp_df.inputFiles()
    )


def test_temporary_tables_context_deletes_only_its_own_tables(spark):
    df = make_df(spark, make_series("M", [1, 2]))
    existing_df = materialize(df)
    with temporary_tables(spark):
        scoped_dfs = [
            materialize(df),
            *run_concurrently(spark, lambda: materialize(df)),
        ]
        temp_files = [
            file for scoped_df in scoped_dfs for file in scoped_df.inputFiles()
        ]
        assert temp_files and all(exists(spark, file) for file in temp_files)
    assert not any(exists(spark, file) for file in temp_files)
    assert collect_sorted(existing_df) == make_series("M", [1, 2])


def test_release_deletes_only_temporary_tables(spark, tmp_path):
    stage_df = StageStore(spark, tmp_path).write(
        "kept", make_df(spark, make_series("M", [1, 2]))
    )
    temp_df = materialize(stage_df)
    release(stage_df, temp_df, temp_df)
    assert not any(exists(spark, file) for file in temp_df.inputFiles())
    assert collect_sorted(stage_df) == make_series("M", [1, 2])


def test_result_is_readable_after_intermediate_tables_are_deleted(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(materialize(make_df(spark, make_series("M", [1, 2]))))
        return intermediate_dfs[0].filter("consumption_kwh = 1")

    assert collect_sorted(materialize_and_clean_up(spark, build)) == make_series(
        "M", [1]
    )
    assert not any(exists(spark, file) for file in intermediate_dfs[0].inputFiles())


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(errors.NoSharedFolderError):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_stage_store_overwrites_tables_and_reports_missing_stages_and_columns(
    spark, tmp_path
):
    store = StageStore(spark, tmp_path)
    make_df(spark, make_series("partial", [1])).write.parquet(store.path("scores"))
    with pytest.raises(errors.MissingStageError):
        store.read("scores")
    store.write("scores", make_df(spark, make_series("old", [1, 2])))
    store.write("scores", make_df(spark, make_series("new", [3])))
    assert collect_sorted(store.read("scores")) == make_series("new", [3])
    with pytest.raises(errors.MissingColumnsError, match="residual"):
        store.read("scores", ["meter_id", "residual"])


def test_non_table_paths_are_never_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(errors.UnsafeOutputError):
            write_readings(make_df(spark, make_series("M", [1])), target)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("name", ["export.csv", "export.PARQUET"])
def test_export_round_trip_preserves_schema_and_values(spark, awkward, tmp_path, name):
    readings_df = load_table(spark, awkward, "consumption_daily")
    write_readings(readings_df.limit(5), tmp_path / name)
    write_readings(readings_df, tmp_path / name)
    loaded_df = read_readings(spark, tmp_path / name, multi_line=True)
    assert loaded_df.dtypes == readings_df.dtypes
    assert sorted(map(repr, loaded_df.collect())) == sorted(
        map(repr, readings_df.collect())
    )


def test_csv_line_numbers_are_correct_across_input_splits(spark, awkward, tmp_path):
    for file_id, lines in enumerate(csv_files()):
        (tmp_path / str(file_id)).write_bytes("\n".join(lines).encode())
    expected_df = parse_lines(
        load_table(spark, awkward, "csv_lines").filter("file_id < 99")
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        parsed_df = read_csv_folder(spark, tmp_path)
        actual_df = parsed_df.selectExpr(
            "bigint(right(file_path, 1)) as file_id", *parsed_df.columns[1:]
        )
        assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ('"a,""b""",2024-01-01,1', (False, 'a,"b"', day(1), 1.0)),
        ('a"b\\, 2024-01-01 ,-1\r', (False, 'a"b\\', day(1), -1.0)),
        ('"",,', (False, None, None, None)),
        ('"a"b,2024-01-01,1', (True, None, None, None)),
        ('a,2024-01-01,"1', (True, None, None, None)),
        ("a,2024-01-01,1,", (True, None, None, None)),
    ],
)
def test_csv_quoting(spark, line, expected):
    # The malformed lines are synthetic test data.
    rows = [(1, 1, "meter_id,date,consumption_kwh"), (1, 2, line)]
    parsed_df = parse_lines(
        make_df(spark, rows, "file_id long, line_no long, line_text string")
    )
    assert collect_sorted(parsed_df) == [(1, 2, *expected, line)]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = MonthlyTable(spark, tmp_path / "table", READINGS_SCHEMA)
    table.upsert(make_df(spark, make_series("M", [1, 2, 3], [1, 40, 41])), READING_KEY)
    january_files = set((tmp_path / "table" / "month=2024-01-01").iterdir())
    table.upsert(make_df(spark, make_series("M", [9, 4], [40, 70])), READING_KEY)
    table.upsert(make_df(spark, []), READING_KEY)
    assert collect_sorted(table.read()) == make_series(
        "M", [1, 9, 3, 4], [1, 40, 41, 70]
    )
    assert set((tmp_path / "table" / "month=2024-01-01").iterdir()) == january_files
    assert collect_sorted(table.read_parts([date(2024, 3, 1)])) == make_series(
        "M", [4], [70]
    )


@pytest.mark.parametrize("kind", [StoredTable, MonthlyTable])
def test_interrupted_copy_is_recovered_on_next_read(spark, tmp_path, kind):
    table = kind(spark, tmp_path / "table", READINGS_SCHEMA)
    original_copy_in = kind._copy_in
    table.replace(make_df(spark, make_series("M", [1, 2, 3])))

    def fail_after_partial_copy(self, staged_df):
        original_copy_in(self, staged_df.limit(1))
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(kind, "_copy_in", fail_after_partial_copy)
        table.replace(table.read().union(make_df(spark, make_series("N", [4]))))
    reopened = kind(spark, tmp_path / "table", READINGS_SCHEMA)
    assert collect_sorted(reopened.read()) == make_series("M", [1, 2, 3]) + make_series(
        "N", [4]
    )


def test_partition_emptied_by_interrupted_upsert_recovers_and_accepts_new_rows(
    spark, tmp_path
):
    table = MonthlyTable(spark, tmp_path / "table", READINGS_SCHEMA)
    table.replace(make_df(spark, make_series("M", [1, 2], [1, 40])))
    tombstone_df = make_df(
        spark, [("M", day(40), 2.0, False)], f"{READINGS_SCHEMA}, stays boolean"
    )

    def fail_before_copy(*_args):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MonthlyTable, "_copy_in", fail_before_copy)
        table.upsert(tombstone_df, READING_KEY, keep="stays")
    assert collect_sorted(table.read()) == make_series("M", [1])
    table.upsert(make_df(spark, make_series("M", [3], [41])), READING_KEY)
    assert collect_sorted(table.read()) == make_series("M", [1, 3], [1, 41])


@pytest.mark.parametrize(
    ("most_listed", "kept"), [(3, [2, 4, 6]), (2, [2, 3, 4, 5, 6])]
)
def test_date_pruning_filter_falls_back_to_range_above_list_limit(
    spark, monkeypatch, most_listed, kept
):
    monkeypatch.setattr(dates, "MAX_LISTED_DATES", most_listed)
    target_dates_df = make_df(
        spark, [*make_series("M", [0] * 4, [2, 4, 4, 6]), ("M", None, 0.0)]
    )
    actual_df = make_df(spark, make_series("N", range(8))).filter(
        dates.date_pruning_filter(target_dates_df)
    )
    assert collect_sorted(actual_df, "reading_date") == [(day(n),) for n in kept]


def test_batch_replay_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, tmp_path / "log", READINGS_SCHEMA)
    for batch_id, meter_id in [(0, "a"), (1, "b"), (1, "b")]:
        log.append(make_df(spark, make_series(meter_id, [1])), batch_id)
    assert collect_sorted(log.read(), "meter_id") == [("a",), ("b",)]


def test_log_is_compacted_only_where_max_appends_is_exceeded(spark, tmp_path):
    daily_log = DailyLog(
        DailyTable(spark, tmp_path / "daily", READINGS_SCHEMA), lambda df: df.distinct()
    )
    append_log = AppendLog(
        StoredTable(spark, tmp_path / "plain", READINGS_SCHEMA),
        lambda df: df.distinct(),
    )
    batches = [make_series("a", [1, 2]), make_series("a", [1]), make_series("b", [3])]

    def count_stored_rows(name):
        return spark.read.parquet(str(tmp_path / name)).count()

    with configured(spark, {"spark.wattsieve.maxAppends": 2}):
        for batch, expected in zip(batches, [2, 3, 3]):
            second_day_files = set(tmp_path.glob(f"daily/day={day(2)}/*"))
            for log in (daily_log, append_log):
                log.append(make_df(spark, batch))
            assert count_stored_rows("daily") == count_stored_rows("plain") == expected
    assert (
        collect_sorted(daily_log.read())
        == collect_sorted(append_log.read())
        == batches[0] + batches[2]
    )
    assert set(tmp_path.glob(f"daily/day={day(2)}/*")) == second_day_files


def test_load_uploads_is_order_independent_and_idempotent(spark, awkward, tmp_path):
    store = StageStore(spark, tmp_path)
    files_df, rows_df = (
        load_table(spark, awkward, name) for name in ("upload_files", "upload_rows")
    )
    for predicate in (
        "upload_id % 2 = 1",
        "upload_id % 2 = 0",
        "upload_id between 2 and 3",
    ):
        loaded_df = intake.load_uploads(
            store, files_df.filter(predicate), rows_df.filter(predicate)
        )
    assert_matches_sql(
        loaded_df.drop("uploaded_at"), intake_sql.LOADED_READINGS, awkward
    )
    blocked_sql = f"SELECT upload_id, reason FROM ({intake_sql.UPLOAD_VERDICTS}) WHERE reason NOTNULL"
    blocked_df = spark.read.parquet(store.path("blocked_uploads")).select(
        "upload_id", "reason"
    )
    assert_matches_sql(blocked_df, blocked_sql, awkward)


def test_rejected_rows_are_quarantined_with_raw_values(spark, awkward, tmp_path):
    intake.coerce_upload_rows(spark, awkward, tmp_path)
    store = StageStore(spark, tmp_path)
    raw_df = load_table(spark, awkward, "upload_rows")
    rejected_df = raw_df.join(
        store.read("accepted_upload_rows"), ["upload_id", "row_no"], "anti"
    )
    assert (
        assert_same_rows(
            store.read("quarantined_upload_rows").select(raw_df.columns), rejected_df
        )
        > 0
    )


def test_feed_upsert_is_idempotent_and_preserves_other_columns(
    spark, awkward, tmp_path
):
    for _ in range(2):
        merged_df = history.upsert_feed_into_history(spark, awkward, tmp_path)
        assert_matches_sql(merged_df, history_sql.MERGED_HISTORY, awkward)
    expected_sql = f"""
        SELECT meter_id, reading_date, region_id
        FROM ({history_sql.MERGED_HISTORY})
        LEFT JOIN consumption_daily USING (meter_id, reading_date)"""
    stored_df = spark.read.parquet(str(tmp_path / "history"))
    assert_matches_sql(
        stored_df.select(*READING_KEY, "region_id"), expected_sql, awkward
    )


def test_incremental_rescore_matches_full_recompute(spark, awkward, tmp_path):
    original_upsert = MonthlyTable.upsert

    def fail_after_upsert(*args):
        original_upsert(*args)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MonthlyTable, "upsert", fail_after_upsert)
        history.incremental_rolling_rescore(spark, awkward, tmp_path)
    for _ in range(2):
        rescored_df = history.incremental_rolling_rescore(spark, awkward, tmp_path)
        assert assert_matches_sql(rescored_df, history_sql.RESCORED_DAYS, awkward) > 0
    merged_df = history.upsert_feed_into_history(spark, awkward).drop(
        "previous_kwh", "change_kind"
    )
    recomputed_df = rolling_zscore(merged_df)
    stored_df = spark.read.parquet(str(tmp_path / "rolling_by_month"))
    assert_same_rows(stored_df.select(recomputed_df.columns), recomputed_df)


@pytest.mark.parametrize(
    ("job", "sql", "copy"),
    [
        (history.upsert_feed_into_history, history_sql.MERGED_HISTORY, "history"),
        (
            history.incremental_rolling_rescore,
            history_sql.RESCORED_DAYS,
            "rolling_by_month",
        ),
    ],
    ids=["upsert", "rescore"],
)
def test_reused_output_dir_reflects_history_and_feed_changes(
    spark, tmp_path, job, sql, copy
):
    old_history = make_series("A", [10 + n % 3 for n in range(30)]) + make_series(
        "gone", [1], [200]
    )
    new_history = make_series("A", [20 + n % 4 for n in range(30)]) + make_series(
        "B", range(30)
    )
    first_feed = [
        (1, utc_timestamp(70), "A", day(20), 50.0),
        (2, utc_timestamp(70), "A", day(69), 7.0),
    ]
    second_feed = [(3, utc_timestamp(71), "B", day(31), 8.0)]
    for history_rows, messages in (
        (old_history, first_feed),
        (new_history, first_feed),
        (new_history, second_feed),
    ):
        data_dir = str(tmp_path / "data")
        if messages is first_feed:
            write_tables(
                tmp_path / "data", consumption_daily=history_rows, reading_feed=messages
            )
        else:
            feed = make_arrow_table(messages, SCHEMAS["reading_feed"])
            pq.write_table(feed, f"{data_dir}/reading_feed.parquet")
        assert (
            assert_matches_sql(job(spark, data_dir, tmp_path / "out"), sql, data_dir)
            > 0
        )
        stored_df = spark.read.parquet(str(tmp_path / "out" / copy))
        expected_sql = f"SELECT * EXCLUDE (previous_kwh, change_kind) FROM ({history_sql.MERGED_HISTORY})"
        assert_matches_sql(
            stored_df.select(*READING_KEY, "consumption_kwh"), expected_sql, data_dir
        )
