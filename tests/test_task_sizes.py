"""Task count scales with input size, task size stays bounded, and shuffles are minimized."""

import re

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, configured, day, make_series, write_tables
from wattsieve.catalog import JOBS
from wattsieve.functions.runs import series_task_count
from wattsieve.plans.shortcuts import RunResults
from wattsieve.settings import RunSettings, StlSettings
from wattsieve.sources.stages import StageStore
from wattsieve.sources.tables import OPTIONAL_COLUMNS, load_readings

WEEKLY_SETTINGS = RunSettings(stl=StlSettings(period=7))
SMALL_TASK_CONF = {
    "spark.wattsieve.bytesPerTask": 400,
    "spark.sql.shuffle.partitions": 2,
}


@pytest.fixture
def data_dir(spark, tmp_path):
    rows = [
        row
        for meter in range(6)
        for row in make_series(
            f"M{meter}", [10 + n * n * meter % 11 for n in range(60)]
        )
    ]
    upload_rows = [
        (1, n, meter, str(date), str(kwh)) for n, (meter, date, kwh) in enumerate(rows)
    ]
    return write_tables(
        tmp_path / "100% data+",
        consumption_daily=rows,
        upload_rows=upload_rows[:-40],
        reading_feed=[(1, 0, "M1", day(61), 99.0)],
    )


@pytest.fixture
def in_small_tasks(spark, data_dir, monkeypatch, capsys):
    """Run a job with small tasks, assert its output is unchanged, and return its physical plans."""
    original_init = DataFrameWriter.__init__

    def explain_and_init(writer, df):
        df.explain()
        original_init(writer, df)

    def run_job(name, *output_dir):
        expected = JOBS[name](spark, data_dir, settings=WEEKLY_SETTINGS).toArrow()
        monkeypatch.setattr(DataFrameWriter, "__init__", explain_and_init)
        with configured(spark, SMALL_TASK_CONF):
            result = JOBS[name](spark, data_dir, *output_dir, settings=WEEKLY_SETTINGS)
            result.explain()
            assert assert_same_rows(result, expected, 1e-6) > 0
        return capsys.readouterr().out.split("== Physical Plan ==")

    return run_job


def shuffle_partition_counts(plans, marker):
    """Return the partition count of each series-key shuffle in plans containing ``marker``."""
    shuffle_pattern = (
        r"Exchange hashpartitioning\((?:(?:upload_id|meter_id|piece)#\w+, |0, )+(\d+)\)"
    )
    return [
        int(n)
        for plan in plans
        if marker in plan
        for n in re.findall(shuffle_pattern, plan)
    ]


def test_task_count_scales_with_input_size(spark, tmp_path):
    for num_files in (2, 20):
        folder = tmp_path / f"{num_files}% full"
        spark.range(1000 * num_files, numPartitions=num_files).write.parquet(
            str(folder)
        )
        total_bytes = sum(file.stat().st_size for file in folder.glob("part-*"))
        df = spark.read.parquet(str(folder))
        assert series_task_count(df) is None
        with configured(spark, SMALL_TASK_CONF):
            assert total_bytes / 400 <= series_task_count(df) <= total_bytes / 390 + 2


def test_full_run_scores_with_one_shuffle_and_writes_bucketed_stages(
    spark, data_dir, in_small_tasks, tmp_path
):
    plans = in_small_tasks("rank_meters_end_to_end", tmp_path / "out")
    with configured(spark, SMALL_TASK_CONF):
        num_tasks = series_task_count(load_readings(spark, data_dir))
    store = StageStore(spark, tmp_path / "out")
    assert store.bucket_count("stl") == store.bucket_count("rolling") == num_tasks > 2
    assert (
        shuffle_partition_counts(plans, "predicted_anomaly")
        == shuffle_partition_counts(plans, "has_twin")
        == [num_tasks]
    )


def test_flatline_detection_has_bounded_task_size(in_small_tasks):
    (num_tasks,) = shuffle_partition_counts(
        in_small_tasks("longest_flatline_runs"), "run_no"
    )
    assert num_tasks > 2


def test_upload_meter_checks_have_bounded_task_size(in_small_tasks):
    date_check_tasks, *_, run_check_tasks = shuffle_partition_counts(
        in_small_tasks("upload_issue_examples"), "run_no"
    )
    assert date_check_tasks == run_check_tasks > 2


def test_refresh_scores_both_rankings_with_bounded_task_size(in_small_tasks):
    partition_counts = shuffle_partition_counts(
        in_small_tasks("refresh_ranking_from_feed"), "_spread"
    )
    assert len(partition_counts) == 2 and min(partition_counts) > 2


def test_rank_meters_any_history_does_not_materialize_both_scores(in_small_tasks):
    (fit_plan,) = [
        plan
        for plan in in_small_tasks("rank_meters_any_history")
        if "MapInArrow" in plan
    ]
    assert "_lag_1" not in fit_plan


def test_stored_hybrid_table_writes_daily_rows_only_once(
    spark, data_dir, tmp_path, monkeypatch
):
    expected = RunResults(spark, data_dir, None, WEEKLY_SETTINGS).hybrid_days(
        "consumption_kwh", *OPTIONAL_COLUMNS
    )
    original_init = DataFrameWriter.__init__
    written_columns = []

    def record_columns(writer, df):
        written_columns.extend(df.columns)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_columns)
    with configured(spark, SMALL_TASK_CONF):
        assert JOBS["rerank_from_stored_hybrid"](
            spark, data_dir, tmp_path, settings=WEEKLY_SETTINGS
        ).count()
    assert written_columns.count("region_id") == 1
    assert assert_same_rows(StageStore(spark, tmp_path).read("hybrid"), expected) == 360
