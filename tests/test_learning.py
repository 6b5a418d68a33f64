"""Tests for the inspection model, the drift model and load shape clustering."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, left, lit

from tests.plain_run import pairwise_auc
from tests.support import (
    day,
    make_df,
    sample_dir,
    saved_report,
    make_series,
    collect_sorted,
)
from wattsieve.operators.drifts import DRIFT_FEATURES, detect_drift_onsets
from wattsieve.operators.inspections import build_inspection_examples
from wattsieve.operators.shapes import cluster_shapes
from wattsieve.plans import learning
from wattsieve.sources.tables import SCHEMAS, load_table


def test_inspection_model_predicts_future_findings(spark, tmp_path):
    scored = learning.inspection_feedback_model(
        spark, sample_dir("sf0.1"), tmp_path
    ).toPandas()
    held_out = scored[scored["split_name"] == "test"]
    auc = pairwise_auc(held_out["confirm_probability"], held_out["confirmed"])
    assert auc > 0.7
    assert saved_report(tmp_path, "inspection_feedback")["roc_auc"] == pytest.approx(
        auc
    )


def test_each_labelled_inspection_is_scored_once(spark, awkward):
    scored = learning.inspection_feedback_model(spark, awkward)
    labelled = load_table(spark, awkward, "field_inspections").dropna(
        subset=["meter_id", "finding"]
    )
    expected = labelled.select("inspection_id", col("finding") != "no_issue").distinct()
    with_probability = scored.where("confirm_probability between 0 and 1")
    assert collect_sorted(
        with_probability, "inspection_id", "confirmed"
    ) == collect_sorted(expected)


def test_features_exclude_readings_on_or_after_inspection_date(spark):
    inspection_df = make_df(
        spark, [(1, "M", day(500), "theft")], SCHEMAS["field_inspections"]
    )
    past_kwh = [10.0] * 409 + [20.0] * 90
    past_only, with_future = (
        build_inspection_examples(
            inspection_df,
            make_df(spark, make_series("M", past_kwh + future_kwh)),
            day(1),
        ).first()
        for future_kwh in ([], [999.0] * 50)
    )
    assert past_only == with_future and (past_only.readings, past_only.year_ratio) == (
        90,
        2.0,
    )


def test_drift_onsets_are_detected_once_without_feature_leakage(spark):
    prefix = [10, 11] * 15 + [18, 19, 18]
    rows = make_series("lasting", prefix + [18] * 7) + make_series(
        "brief", prefix + [10] * 7
    )
    rows += make_series("open", prefix) + make_series(
        "spike", [10] * 30 + [40] + [10] * 9
    )
    onsets = detect_drift_onsets(
        make_df(spark, rows + make_series("zero", [0] * 30 + [5] * 10))
    )
    assert collect_sorted(
        onsets, "meter_id", "start_date", "direction", "continued"
    ) == [
        ("brief", day(31), "up", False),
        ("lasting", day(31), "up", True),
        ("open", day(31), "up", None),
    ]
    assert onsets.select(DRIFT_FEATURES).distinct().count() == 1


def test_drift_model_predicts_continuation_on_temporal_holdout(spark):
    scored = learning.drift_continuation_model(spark, sample_dir("sf0.1")).toPandas()
    train, test = (scored[scored["split_name"] == name] for name in ("train", "test"))
    assert train["outcome_date"].max() < test["noticed_date"].min()
    assert pairwise_auc(test["continue_probability"], test["continued"]) > 0.75


def make_monthly_readings(meter_id, values):
    return [
        (meter_id, date(2024, month, 1), float(kwh))
        for month, kwh in enumerate(values, 1)
    ]


def test_meters_cluster_by_shape_regardless_of_scale(spark):
    rng, rows = np.random.default_rng(4), []
    for peak_quarter in range(4):
        for meter_index in range(5 + peak_quarter):
            shape = 1 + (np.arange(12) // 3 == peak_quarter) + rng.normal(0, 0.05, 12)
            rows += make_monthly_readings(
                f"{peak_quarter}_{meter_index}", 10.0**meter_index * shape
            )
    rows += make_monthly_readings("eleven_months", [1] * 11) + make_monthly_readings(
        "zero", [0] * 12
    )
    clustered = cluster_shapes(make_df(spark, rows))
    sizes = clustered.groupBy(left("meter_id", lit(1)), "cluster_no").count()
    assert collect_sorted(sizes) == [("0", 4, 5), ("1", 3, 6), ("2", 2, 7), ("3", 1, 8)]


@pytest.mark.parametrize("shapes", [1, 2, 4])
def test_cluster_count_is_capped_by_distinct_shape_count(spark, shapes):
    rows = [
        row
        for n in range(30)
        for row in make_monthly_readings(f"flat{n}", [0.1 * (n + 1)] * 12)
    ]
    rows += [
        row
        for n in range(1, shapes)
        for row in make_monthly_readings(f"odd{n}", [1 + n] + [1] * 11)
    ]
    clustered = cluster_shapes(make_df(spark, rows)).toPandas()
    assert set(clustered["cluster_no"]) == set(range(1, shapes + 1))
    assert clustered["centre_distance"].max() < 1e-9


def test_meters_are_assigned_to_nearest_centroid(spark):
    data_dir = sample_dir("sf0.01")
    readings = pd.read_parquet(f"{data_dir}/consumption_daily.parquet")
    months = pd.to_datetime(readings["reading_date"]).dt.month
    monthly_means = (
        readings.groupby(["meter_id", months])["consumption_kwh"].mean().unstack()
    )
    shapes = monthly_means.div(monthly_means.mean(axis=1), axis=0).dropna()
    clustered = learning.load_shape_clusters(spark, data_dir)
    assignments = clustered.toPandas().set_index("meter_id").sort_index()
    assert assignments.index.equals(shapes.index)
    centroids = shapes.groupby(assignments["cluster_no"]).mean().to_numpy()
    distances = np.linalg.norm(shapes.to_numpy()[:, None] - centroids, axis=2)
    assert len(centroids) == 4
    np.testing.assert_allclose(
        assignments["centre_distance"], distances.min(axis=1), atol=1e-9
    )

    def compute_kmeans_cost(seed):
        points = shapes.to_numpy()
        ref_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(100):
            squared_distances = np.square(points[:, None] - ref_centroids).sum(axis=2)
            ref_centroids = (
                shapes.groupby(squared_distances.argmin(axis=1)).mean().to_numpy()
            )
        return squared_distances.min(axis=1).sum()

    assert len(assignments) >= 100
    assert np.square(assignments["centre_distance"]).sum() <= 1.25 * min(
        map(compute_kmeans_cost, range(10))
    )
