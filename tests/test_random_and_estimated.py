"""Test that randomized and approximate jobs meet their target rates and error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    sample_dir,
    saved_report,
    make_series,
    collect_sorted,
)
from wattsieve.operators.profiling import sample_readings
from wattsieve.operators.risk import approximate_meter_risk
from wattsieve.operators.synthetic import inject_anomalies
from wattsieve.plans import health, rankings
from wattsieve.sources.tables import READING_KEY, load_readings

# Anomaly kind -> (readings per event, fraction of events, min factor, max factor).
EXPECTED_EVENTS = {
    "spike": (1, 0.6, 2.5, 4.0),
    "drop": (1, 0.3, 0.1, 0.3),
    "drift": (14, 0.1, 1.5, 2.0),
}


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def stored(data_dir):
    return pd.read_parquet(f"{data_dir}/consumption_daily.parquet")


def assert_injected_as_specified(pdf):
    pdf = pdf.sort_values(READING_KEY, ignore_index=True).reset_index(names="place")
    assert (pdf["consumption_kwh"] == pdf["original_kwh"] * pdf["factor"]).all()
    assert (pdf["generated_anomaly"] == pdf["anomaly_kind"].notna()).all()
    assert (pdf["generated_anomaly"] == (pdf["factor"] != 1)).all()
    assert 0.015 < pdf["generated_anomaly"].mean() < 0.025
    events = pdf.groupby(["anomaly_kind", "meter_id", "factor"], as_index=False)[
        "place"
    ]
    events = events.agg(["size", "min", "max"])
    for kind, (length, fraction, min_factor, max_factor) in EXPECTED_EVENTS.items():
        kind_events = events[events["anomaly_kind"] == kind]
        assert (kind_events["size"] == length).all() and (
            kind_events["max"] - kind_events["min"] == length - 1
        ).all()
        assert kind_events["factor"].between(min_factor, max_factor).all()
        assert len(kind_events) / len(events) == pytest.approx(fraction, abs=0.05)


def test_injection_meets_rates_on_short_series_and_is_order_independent(spark):
    rows = [
        row for n in range(6000) for row in make_series(f"M{n}", [1] * (14 + n % 9))
    ]
    labelled_df = inject_anomalies(make_df(spark, rows))
    assert_injected_as_specified(labelled_df.toPandas())
    assert_same_rows(inject_anomalies(make_df(spark, rows[::-1])), labelled_df)


def test_sample_is_deterministic_and_uniform(spark, data_dir, stored):
    sample_df = health.seeded_row_sample(spark, data_dir)
    reordered_df = load_readings(spark, data_dir).orderBy("consumption_kwh")
    assert collect_sorted(sample_df, *READING_KEY) == collect_sorted(
        sample_readings(reordered_df), *READING_KEY
    )
    sample_pdf = sample_df.toPandas().drop_duplicates().merge(stored)
    assert len(sample_pdf) == 500
    for get_dimension in (
        lambda pdf: pdf["region_id"],
        lambda pdf: pd.to_datetime(pdf["reading_date"]).dt.year,
    ):
        proportions = [
            get_dimension(pdf).value_counts(normalize=True)
            for pdf in (sample_pdf, stored)
        ]
        assert proportions[0].sub(proportions[1], fill_value=0).abs().max() < 0.1


def test_region_sketches_are_within_error_bounds(spark, data_dir, stored):
    regions = stored.fillna({"region_id": "unknown"}).groupby("region_id")
    actual = health.approx_region_profile(spark, data_dir).collect()
    assert len(actual) == regions.ngroups
    for row in actual:
        region_pdf = regions.get_group(row.region_id)
        dates = region_pdf["reading_date"]
        kwh = region_pdf["consumption_kwh"]
        assert (row.row_count, row.date_min, row.date_max) == (
            len(region_pdf),
            dates.min(),
            dates.max(),
        )
        assert row.meter_estimate == pytest.approx(
            region_pdf["meter_id"].nunique(), rel=0.05
        )
        for level, estimate in ((0.5, row.p50_kwh), (0.99, row.p99_kwh)):
            assert kwh.quantile(level - 0.001, "lower") <= estimate
            assert estimate <= kwh.quantile(level + 0.001, "higher")


@pytest.mark.parametrize("meters", [1, 7, 20_000])
def test_approx_percentiles_are_accurate_monotonic_and_preserve_ties(spark, meters):
    rng = np.random.default_rng(meters)
    noise = rng.normal(0, 1e-9, meters)
    incidents_pdf = pd.DataFrame(
        {
            "meter_id": np.arange(meters).astype(str),
            "duration_days": 1,
            "max_rolling_score": rng.uniform(3, 3.5, meters).round(2) + noise,
            "max_stl_score": rng.exponential(size=meters)
            * (rng.random(meters) > 1 / 3),
        }
    )
    risk_pdf = approximate_meter_risk(spark.createDataFrame(incidents_pdf)).toPandas()
    for pct_col, score_col in (
        ("roll_pct", "max_rolling_score"),
        ("stl_pct", "max_stl_score"),
    ):
        scores = risk_pdf[score_col].round(6)
        np.testing.assert_allclose(
            risk_pdf[pct_col], scores.rank(pct=True), rtol=0, atol=1 / 250
        )
        pct_by_score = risk_pdf[pct_col].groupby(scores)
        assert (
            pct_by_score.nunique().max() == 1
            and pct_by_score.first().is_monotonic_increasing
        )


def test_approx_risk_score_matches_exact_within_tolerance(spark, data_dir):
    approx_df = rankings.approx_risk_percentiles(spark, data_dir)
    exact_df = rankings.quick_meter_ranking(spark, data_dir).select(approx_df.columns)
    assert_same_rows(approx_df, exact_df, tolerance=1 / 250)
