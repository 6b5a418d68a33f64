"""Compare STL-based jobs with a brute-force reference, since STL cannot be expressed in SQL."""

import numpy as np
import pandas as pd
import pytest

from tests import plain_run
from tests.awkward_tables import utc_timestamp
from tests.support import (
    simulate_large_cluster,
    assert_same_rows,
    saved_report,
    make_series,
    collect_sorted,
    write_tables,
)
from wattsieve.plans import assessment, full_run, labelling, rankings, upload_ranking
from wattsieve.sources.stages import StageStore

KEY_COLUMNS = ["meter_id", "reading_date"]
FLAG_COLUMNS = {
    "rolling": "predicted_anomaly",
    "stl": "stl_predicted_anomaly",
    "hybrid": "hybrid_candidate",
}


@pytest.fixture(scope="module")
def data_dir(spark, sample, tmp_path_factory):
    """Write the sample readings plus meters covering STL edge cases, and return the directory."""
    readings = pd.read_parquet(f"{sample}/consumption_daily.parquet")
    rows = readings.astype(object).where(readings.notna(), None).to_dict("records")
    noise = np.random.default_rng(3).normal(20, 2, 1460)
    noise[[300, 301, 303, 306, 900]] *= 3
    rows += make_series("just_enough", noise) + make_series("one_short", noise[1:])
    rows += make_series("constant", [4.2] * 1500) + make_series("zero", [0] * 1500)
    profiles = pd.read_parquet(f"{sample}/meter_profiles.parquet").to_dict("records")
    input_dir = tmp_path_factory.mktemp("long_histories")
    return write_tables(input_dir, consumption_daily=rows, meter_profiles=profiles)


@pytest.fixture(scope="module")
def days(data_dir):
    readings = pd.read_parquet(f"{data_dir}/consumption_daily.parquet")
    return plain_run.hybrid_days(plain_run.scored_days(readings))


@pytest.fixture(scope="module")
def incidents(days):
    return plain_run.incidents(days)


@pytest.fixture(scope="module")
def ranking(incidents):
    return plain_run.ranking(incidents)


@pytest.fixture(scope="module")
def training(days, ranking):
    anomaly_days = days[days["generated_anomaly"].eq(True)].groupby("meter_id").size()
    return ranking.merge(
        (anomaly_days >= anomaly_days.quantile(0.8)).rename("label").reset_index()
    )


def assert_matches_reference(result, expected):
    expected = pd.DataFrame(expected)
    assert (
        assert_same_rows(
            result, plain_run.to_arrow_table(expected, result.columns), 1e-6
        )
        > 0
    )


def incident_summary_stats(incidents_pdf):
    return {
        "incident_count": len(incidents_pdf),
        "meter_count": incidents_pdf["meter_id"].nunique(),
        "mean_duration": incidents_pdf["duration_days"].mean(),
        "median_duration": incidents_pdf["duration_days"].median(),
        "max_duration": incidents_pdf["duration_days"].max(),
    }


def test_risk_stage(spark, data_dir, ranking):
    assert_matches_reference(rankings.meter_risk_stage(spark, data_dir), ranking)


def test_end_to_end_ranking(spark, data_dir, ranking):
    assert_matches_reference(full_run.rank_meters_end_to_end(spark, data_dir), ranking)


def test_training_table(spark, data_dir, training):
    assert_matches_reference(
        labelling.risk_label_training_table(spark, data_dir), training
    )


def test_gain_curve(spark, data_dir, training):
    hits = training["label"].cumsum()
    capacity = np.arange(1, len(training) + 1)
    expected = training.assign(
        capacity=capacity,
        hits=hits,
        precision_at_k=hits / capacity,
        recall_at_k=hits / hits.max(),
        lift=hits / capacity / training["label"].mean(),
    )
    assert_matches_reference(
        assessment.inspection_gain_curve(spark, data_dir), expected
    )


def test_case_files(spark, data_dir, incidents, ranking):
    timelines = incidents.groupby("meter_id", as_index=False).agg(
        incident_starts=("start_date", list), incident_signals=("dominant_signal", list)
    )
    cases = ranking.merge(timelines).merge(
        pd.read_parquet(f"{data_dir}/meter_profiles.parquet"), how="left"
    )
    cases["rolling_part"], cases["stl_part"] = (
        0.6 * cases["roll_pct"],
        0.3 * cases["stl_pct"],
    )
    cases["duration_part"] = 0.1 * np.log1p(cases["total_incident_days"])
    assert_matches_reference(rankings.inspection_case_files(spark, data_dir), cases)


def test_gap_sensitivity(spark, data_dir, days):
    expected = [
        {"gap_days": gap, **incident_summary_stats(plain_run.incidents(days, gap))}
        for gap in range(8)
    ]
    assert_matches_reference(
        assessment.incident_gap_sensitivity(spark, data_dir), expected
    )


def test_quantile_sensitivity(spark, data_dir, days):
    expected = []
    for permille in (900, 950, 980, 990, 995, 999):
        hybrid_days = plain_run.hybrid_days(days, permille / 1000)
        flags = hybrid_days["hybrid_candidate"]
        expected.append(
            {
                "quantile_permille": permille,
                "stl_global_threshold": hybrid_days["stl_global_threshold"][0],
                "hybrid_days": flags.sum(),
                "hybrid_meters": hybrid_days["meter_id"][flags].nunique(),
                **plain_run.confusion_metrics(flags, hybrid_days["generated_anomaly"]),
            }
        )
    assert_matches_reference(
        assessment.hybrid_quantile_sensitivity(spark, data_dir), expected
    )


def test_stl_evaluation(spark, data_dir, days):
    labelled = days.dropna(subset="generated_anomaly")
    ordered = labelled.sort_values(
        ["stl_anomaly_score", *KEY_COLUMNS], ascending=[False, True, True]
    )
    expected = plain_run.confusion_metrics(
        days["stl_predicted_anomaly"], days["generated_anomaly"]
    )
    expected |= {
        f"precision_at_{k}": ordered["generated_anomaly"][:k].mean() for k in (100, 500)
    }
    assert_matches_reference(
        assessment.stl_detector_evaluation(spark, data_dir), [expected]
    )


def test_detector_comparison(spark, data_dir, days):
    labelled = days.dropna(subset="generated_anomaly").fillna(
        {"customer_type": "unknown"}
    )
    expected = [
        {
            "detector": detector,
            "customer_type": customer_type,
            **plain_run.confusion_metrics(group[flag_col], group["generated_anomaly"]),
        }
        for customer_type, group in labelled.groupby("customer_type")
        for detector, flag_col in FLAG_COLUMNS.items()
    ]
    assert_matches_reference(assessment.detector_comparison(spark, data_dir), expected)


def test_recall_by_anomaly_kind(spark, data_dir, days):
    kwh = days["consumption_kwh"]
    is_above_mean = kwh > kwh.groupby(days["meter_id"]).transform("mean")
    anomaly_days = days.assign(anomaly_kind=np.where(is_above_mean, "spike", "drop"))
    anomaly_days = anomaly_days[anomaly_days["generated_anomaly"].eq(True)].copy()
    episodes = plain_run.incidents(anomaly_days.assign(hybrid_candidate=True))
    for drift in episodes[episodes["duration_days"] >= 7].itertuples():
        in_date_range = anomaly_days["reading_date"].between(
            drift.start_date, drift.end_date
        )
        anomaly_days.loc[
            in_date_range & (anomaly_days["meter_id"] == drift.meter_id), "anomaly_kind"
        ] = "drift"
    expected = [
        {
            "detector": detector,
            "anomaly_kind": kind,
            "true_days": len(group),
            "flagged_days": group[flag_col].sum(),
            "recall_score": group[flag_col].mean(),
        }
        for kind, group in anomaly_days.groupby("anomaly_kind")
        for detector, flag_col in FLAG_COLUMNS.items()
    ]
    assert len(expected) == 9
    assert_matches_reference(assessment.anomaly_kind_recall(spark, data_dir), expected)


def test_episode_detection(spark, data_dir, days, incidents):
    episodes = plain_run.incidents(
        days.assign(hybrid_candidate=days["generated_anomaly"].eq(True))
    )
    match_counts, delays = [], []
    for episode in episodes.itertuples():
        meter_incidents = incidents[incidents["meter_id"] == episode.meter_id]
        overlapping = meter_incidents[
            (meter_incidents["start_date"] <= episode.end_date)
            & (meter_incidents["end_date"] >= episode.start_date)
        ]
        match_counts.append(len(overlapping))
        delays.append(
            max((overlapping["start_date"].min() - episode.start_date).days, 0)
            if len(overlapping)
            else None
        )
    expected = episodes.assign(
        true_days=episodes["duration_days"],
        matching_incidents=match_counts,
        delay_days=pd.array(delays, dtype="Int64"),
    )
    assert_matches_reference(
        assessment.true_episode_detection(spark, data_dir), expected
    )


@pytest.mark.parametrize("max_group_rows", [100, 200_000])
def test_uploads_are_ranked_independently(spark, tmp_path, max_group_rows):
    rng = np.random.default_rng(6)
    rows = []
    expected = []
    for upload_id, num_meters, num_days in ((1, 9, 80), (2, 4, 60), (3, 4, 29)):
        kwh = rng.normal(20, upload_id, (num_meters, num_days)).round(2)
        kwh *= np.where(rng.random(kwh.shape) < 0.03, 4, 1)
        readings = [
            row
            for meter in range(num_meters)
            for row in make_series(f"M{meter}", kwh[meter])
        ]
        raw_rows = [(meter, str(date), str(value)) for meter, date, value in readings]
        rows += [
            (upload_id, n + 1, *row)
            for n, row in enumerate([*raw_rows, ("M0", None, "999")])
        ]
        if num_days >= 30:
            readings_pdf = pd.DataFrame(
                readings, columns=[*KEY_COLUMNS, "consumption_kwh"]
            )
            flagged = plain_run.hybrid_days(
                plain_run.scored_days(readings_pdf, 7, (7, 15, 9), 30)
            )
            expected.append(
                plain_run.ranking(plain_run.incidents(flagged)).assign(
                    upload_id=upload_id
                )
            )
    files = [
        (n, "same.csv", utc_timestamp(n), ["meter_id", "date", "consumption_kwh"])
        for n in range(1, 5)
    ]
    input_dir = write_tables(tmp_path / "data", upload_files=files, upload_rows=rows)
    with simulate_large_cluster(spark, max_group_rows):
        assert_matches_reference(
            upload_ranking.rank_each_upload(spark, input_dir, tmp_path),
            pd.concat(expected),
        )
    rejected_df = StageStore(spark, tmp_path).read("unranked_uploads")
    assert collect_sorted(rejected_df) == [(3, "same.csv", "insufficient_history")]


def test_worklist_matches_ranking_without_inspections(spark, data_dir, ranking):
    assert_matches_reference(
        rankings.open_incident_worklist(spark, data_dir),
        ranking.assign(last_visit=None),
    )
