"""Unit tests for the rolling detector, hybrid rule, incident clustering and risk score."""

import math

import numpy as np
import pytest

from tests.support import day, make_df, make_series, collect_sorted
from wattsieve.errors import MissingColumnsError
from wattsieve.operators.hybrid import hybrid_flags, join_scores
from wattsieve.operators.incidents import cluster_incidents
from wattsieve.operators.risk import inspection_list, meter_risk, rank_for_inspection
from wattsieve.operators.rolling import rolling_zscore
from wattsieve.settings import RollingSettings

SCORED_SCHEMA = """
    meter_id string, reading_date date, anomaly_score double, predicted_anomaly boolean,
    stl_anomaly_score double"""
HYBRID_SCHEMA = """
    meter_id string, reading_date date, hybrid_candidate boolean, anomaly_score double,
    stl_anomaly_score double"""
INCIDENTS_SCHEMA = "meter_id string, duration_days long, max_rolling_score double, max_stl_score double"


def collect_rolling_scores(spark, values, days=None, **settings):
    scored_df = rolling_zscore(
        make_df(spark, make_series("M", values, days)), RollingSettings(**settings)
    )
    return [
        row[1:]
        for row in collect_sorted(
            scored_df, "reading_date", "anomaly_score", "predicted_anomaly"
        )
    ]


def test_short_and_constant_windows_score_null_and_single_spike_scores_maximum(spark):
    scores = collect_rolling_scores(spark, [0.1] * 15 + [9], days=range(1, 160, 10))
    assert scores == [(None, False)] * 15 + [(pytest.approx(13 / math.sqrt(14)), True)]


def test_window_can_exclude_current_reading(spark):
    scores = collect_rolling_scores(
        spark, [1, 2, 3, 12], window=3, include_current=False
    )
    assert scores == [(None, False)] * 3 + [(pytest.approx(10), True)]


@pytest.mark.parametrize("window", [2, 14, 28, 29, 90])
def test_rolling_zscore_matches_numpy_with_large_offset(spark, window):
    values = 1e5 + np.random.default_rng(window).normal(size=120)
    windows = np.lib.stride_tricks.sliding_window_view(values - 1e5, window)
    expected = np.abs(windows[:, -1] - windows.mean(axis=1)) / windows.std(
        axis=1, ddof=1
    )
    scores = [
        score for score, _ in collect_rolling_scores(spark, values, window=window)
    ]
    assert scores[: window - 1] == [None] * (window - 1)
    np.testing.assert_allclose(scores[window - 1 :], expected, rtol=0, atol=1e-9)


def test_nan_is_never_flagged(spark):
    assert (
        collect_rolling_scores(spark, [1, 2, np.nan, 4], window=2)[2:]
        == [(None, False)] * 2
    )


def test_global_threshold_is_inclusive(spark):
    flags_and_scores = [
        (False, 1.0),
        (None, 2.0),
        (False, 3.0),
        (True, None),
        (None, np.nan),
    ]
    rows = [("M", day(n), None, *pair) for n, pair in enumerate(flags_and_scores)]
    flagged_df = hybrid_flags(make_df(spark, rows, SCORED_SCHEMA), 0.5)
    actual = collect_sorted(
        flagged_df, "reading_date", "stl_global_threshold", "hybrid_candidate"
    )
    assert [row[1:] for row in actual] == [
        (2.0, is_candidate) for is_candidate in (False, True, True, True, False)
    ]


def test_join_scores_keeps_all_rolling_rows_and_replaces_stale_scores(spark):
    rolling_df = make_df(
        spark,
        [("M", d, 0.5, False, 99.0) for d in (day(1), day(2), None)],
        SCORED_SCHEMA,
    )
    stl_df = make_df(
        spark,
        [("M", d, None, None, 7.0) for d in (day(1), day(3), None)],
        SCORED_SCHEMA,
    )
    joined = collect_sorted(
        join_scores(rolling_df, stl_df), "reading_date", "stl_anomaly_score"
    )
    assert joined == [(None, 7.0), (day(1), 7.0), (day(2), None)]


@pytest.mark.parametrize("step", [hybrid_flags, cluster_incidents, meter_risk])
def test_error_lists_missing_columns(spark, step):
    with pytest.raises(MissingColumnsError, match="score"):
        step(make_df(spark, make_series("M", [1])))


@pytest.mark.parametrize(
    ("gap_days", "expected"),
    [
        (0, [(1, 1, 1), (3, 3, 1), (6, 6, 1), (7, 7, 1)]),
        (2, [(1, 3, 2), (6, 7, 2)]),
        (3, [(1, 7, 4)]),
    ],
)
def test_incidents_split_when_gap_is_exceeded_and_count_only_candidate_days(
    spark, gap_days, expected
):
    rows = [
        ("M", day(n), n in (1, 3, 6, 7) or (None if n == 4 else False))
        for n in range(1, 9)
    ]
    incidents_df = cluster_incidents(make_df(spark, rows, HYBRID_SCHEMA), gap_days)
    actual = collect_sorted(incidents_df, "start_date", "end_date", "duration_days")
    assert actual == [(day(start), day(end), days) for start, end, days in expected]


def test_missing_scores_default_to_zero_and_ties_resolve_to_spike(spark):
    scores = {"a": (None, np.nan), "b": (2.0, 2.0), "c": (None, 0.1), "d": (-2.0, -1.0)}
    rows = [(meter, day(1), True, *pair) for meter, pair in scores.items()]
    incidents_df = cluster_incidents(make_df(spark, rows, HYBRID_SCHEMA))
    actual = collect_sorted(
        incidents_df,
        "meter_id",
        "max_rolling_score",
        "max_stl_score",
        "dominant_signal",
    )
    assert actual == [
        ("a", 0.0, 0.0, "spike"),
        ("b", 2.0, 2.0, "spike"),
        ("c", 0.0, 0.1, "drift"),
        ("d", -2.0, -1.0, "drift"),
    ]


def test_risk_score_and_inspection_order(spark):
    rows = [
        ("low", 1, 1.0, 1.0),
        ("b", 1, 3.0, 0.0),
        ("b", 2, 2.0, 8.0),
        ("a", 3, 3.0, 8.0),
    ]
    risk_df = meter_risk(make_df(spark, rows, INCIDENTS_SCHEMA))
    tied_score = pytest.approx(0.9 * 2.5 / 3 + 0.1 * math.log(4))
    assert collect_sorted(
        rank_for_inspection(risk_df), "inspection_rank", "meter_id", "final_risk_score"
    ) == [
        (1, "a", tied_score),
        (2, "b", tied_score),
        (3, "low", pytest.approx(0.3 + 0.1 * math.log(2))),
    ]
    assert collect_sorted(inspection_list(risk_df, 2), "meter_id", "num_incidents") == [
        ("a", 1),
        ("b", 2),
    ]
