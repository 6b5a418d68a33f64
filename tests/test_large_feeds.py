"""Test that feeds over the broadcast row limit never reach the driver, regardless of file size."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import configured, day, make_series, write_tables
from wattsieve.plans import history


@pytest.fixture
def plans_of(spark, tmp_path, monkeypatch, capsys):
    """Provide a job runner that returns the row count and the result and write query plans."""
    original_init = DataFrameWriter.__init__

    def init_with_explain(writer, df):
        df.explain()
        original_init(writer, df)

    def run_job(job):
        messages = [(n, 0, "M", day(n), 99.0) for n in (39, 40, 41)]
        history_rows = make_series("M", range(40))
        data_dir = write_tables(
            tmp_path, consumption_daily=history_rows, reading_feed=messages
        )
        monkeypatch.setattr(DataFrameWriter, "__init__", init_with_explain)
        with configured(spark, {"spark.wattsieve.maxBroadcastRows": 2}):
            result = job(spark, data_dir)
            result.explain()
            return result.count(), capsys.readouterr().out

    return run_job


def test_rescore_does_not_broadcast_tables_over_row_limit(plans_of):
    row_count, plans = plans_of(history.incremental_rolling_rescore)
    assert row_count == 3 and "SortMergeJoin" in plans and "Broadcast" not in plans


def test_upsert_does_not_broadcast_tables_over_row_limit(plans_of):
    row_count, plans = plans_of(history.upsert_feed_into_history)
    assert row_count == 41 and "SortMergeJoin" in plans and "Broadcast" not in plans
