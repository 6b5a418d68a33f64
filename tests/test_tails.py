"""Prefiltering low-scoring days does not change the threshold or the candidates."""

import numpy as np
import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import configured, make_df, make_series, collect_sorted, write_tables
from wattsieve.catalog import JOBS
from wattsieve.functions.series import SeriesPipeline
from wattsieve.operators.hybrid import hybrid_flags, prefilter_candidates
from wattsieve.plans.shortcuts import RunResults
from wattsieve.settings import RunSettings, StlSettings

WEEKLY_SETTINGS = RunSettings(stl=StlSettings(period=7))
SCORED_SCHEMA = """
    meter_id string, reading_date date, stl_anomaly_score double, anomaly_score double,
    predicted_anomaly boolean"""
RANDOM_SCORES = np.random.default_rng(0).exponential(size=(12, 400))
# The null, NaN and infinite scores are synthetic.
SCORE_CASES = {
    "even": RANDOM_SCORES,
    "one_strong_meter": RANDOM_SCORES + 50 * (np.arange(12)[:, None] == 3),
    "tied": RANDOM_SCORES.round(),
    "unusable": [[None, "nan", *scores] for scores in RANDOM_SCORES]
    + [["inf"], [None] * 300],
    "none": [[None] * 60],
}


@pytest.mark.parametrize(
    ("case", "quantile"),
    [
        *((case, 0.995) for case in SCORE_CASES),
        *(("one_strong_meter", q) for q in (0, 0.9, 0.97, 1)),
    ],
)
def test_prefilter_preserves_exact_threshold_and_flags(spark, case, quantile):
    rows = [
        row
        for meter, scores in enumerate(SCORE_CASES[case])
        for row in make_series(f"M{meter}", scores)
    ]
    scored_df = make_df(
        spark, [(*row, n / 7, n % 53 == 0) for n, row in enumerate(rows)], SCORED_SCHEMA
    )
    pipeline = SeriesPipeline(
        scored_df.repartitionByRange(6, "meter_id"), is_arranged=True
    )
    filtered_df, excluded_count = prefilter_candidates(pipeline, quantile)
    actual = hybrid_flags(filtered_df, quantile, left_out=excluded_count).filter(
        "hybrid_candidate"
    )
    expected = (
        hybrid_flags(scored_df, quantile)
        .filter("hybrid_candidate")
        .select(actual.columns)
    )
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))
    has_score = "not isnan(stl_anomaly_score) and stl_anomaly_score is not null"
    assert (
        filtered_df.filter(has_score).count() + excluded_count
        == scored_df.filter(has_score).count()
    )


@pytest.fixture
def data_dir(tmp_path):
    rows = [
        row
        for meter, kwh in enumerate(RANDOM_SCORES)
        for row in make_series(f"M{meter}", kwh)
    ]
    return write_tables(tmp_path, consumption_daily=rows)


def test_candidate_days_match_full_hybrid_table(spark, data_dir):
    results = RunResults(spark, data_dir, None, WEEKLY_SETTINGS)
    with configured(spark, {"spark.wattsieve.bytesPerTask": 20_000}):
        assert collect_sorted(results.candidate_days()) == collect_sorted(
            results.hybrid_days().filter("hybrid_candidate")
        )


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
def test_risk_feature_jobs_do_not_materialize_all_readings(
    spark, data_dir, monkeypatch, job
):
    original_write = DataFrameWriter.parquet
    row_counts = []

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(ds.dataset(path).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    JOBS[job](spark, data_dir, settings=WEEKLY_SETTINGS)
    assert 0 < max(row_counts) < RANDOM_SCORES.size / 10
