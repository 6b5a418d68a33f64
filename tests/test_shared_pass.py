"""Test that running both detectors in one pass over packed readings matches separate runs."""

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, configured, make_series, write_tables
from wattsieve.catalog import JOBS
from wattsieve.operators.hybrid import score_with_both
from wattsieve.operators.rolling import rolling_zscore
from wattsieve.settings import RollingSettings, RunSettings, StlSettings
from wattsieve.sources.tables import load_readings

COLUMNS = ["meter_id", "reading_date", "anomaly_score", "predicted_anomaly"]


@pytest.mark.parametrize("task_bytes", [3000, 10**9])
@pytest.mark.parametrize(
    "rolling", [RollingSettings(), RollingSettings(30, 2), RollingSettings(2, 1, False)]
)
def test_single_pass_rolling_scores_match_window_implementation(
    spark, tmp_path, capsys, rolling, task_bytes
):
    # The invalid values are synthetic test data.
    values = list(np.random.default_rng(0).lognormal(size=50))
    rows = (
        make_series("plain", values)
        + make_series(None, values)
        + make_series("short", values[:5])
    )
    rows += make_series("flat", [0.1] * 40 + [7]) + make_series(
        "high", np.add(values, 1e3)
    )
    rows += make_series("odd", [*values, None, *values, "nan", *values, "inf", *values])
    rows += [("plain", None, 99.0), (None, None, 99.0)]
    readings_df = load_readings(
        spark, write_tables(tmp_path, consumption_daily=rows[::-1])
    )
    conf = {
        "spark.wattsieve.bytesPerTask": task_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 9,
    }
    with configured(spark, conf):
        scored_df = score_with_both(
            readings_df, RunSettings(rolling=rolling, stl=StlSettings(period=7))
        )
        scored_df.explain()
        expected_df = rolling_zscore(readings_df, rolling).select(COLUMNS)
        assert assert_same_rows(scored_df.select(COLUMNS), expected_df) == len(rows)
    assert "Window" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        "risk_label_training_table",
        "meter_risk_stage",
        "open_incident_worklist",
        "forest_cross_validation",
        "forest_rerank_evaluation",
        "saved_forest_scoring",
    ],
)
def test_risk_feature_jobs_score_packed_readings_in_single_pass(
    spark, tmp_path, monkeypatch, capsys, job
):
    original_init = DataFrameWriter.__init__

    def explain_and_init(writer, df):
        df.explain()
        original_init(writer, df)

    data_dir = write_tables(
        tmp_path, consumption_daily=make_series("M", [1, 2] * 20 + [50])
    )
    monkeypatch.setattr(DataFrameWriter, "__init__", explain_and_init)
    with configured(spark, {"spark.wattsieve.bytesPerTask": 1000}):
        JOBS[job](spark, data_dir)
    plans = capsys.readouterr().out.split("== Physical Plan ==")
    (scoring_plan,) = [plan for plan in plans if "MapInArrow" in plan]
    assert (
        "_parcel" in scoring_plan
        and "Window" not in scoring_plan
        and scoring_plan.count("Exchange") == 1
    )
