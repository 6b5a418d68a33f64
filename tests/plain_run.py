"""Slow, simple pandas reference implementation of the main pipeline, used to verify the jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from tests.plain_stl import reference_stl


def to_arrow_table(df: pd.DataFrame, columns) -> pa.Table:
    return pa.Table.from_pandas(df[list(columns)], preserve_index=False)


def scored_days(
    readings, period=365, windows=(7, 697, 367), min_readings=1460
) -> pd.DataFrame:
    scored_dfs = []
    for _, meter_df in readings.sort_values("reading_date").groupby("meter_id"):
        kwh = meter_df["consumption_kwh"].to_numpy()
        rolling_score, trend, seasonal, residual, stl_score = np.full(
            (5, len(kwh)), np.nan
        )
        for i in range(13, len(kwh)):
            window = kwh[i - 13 : i + 1]
            if window.min() < window.max():
                rolling_score[i] = abs(kwh[i] - window.mean()) / window.std(ddof=1)
        if len(kwh) >= min_readings:
            trend, seasonal, residual = reference_stl(kwh, period, windows)
            abs_deviation = np.abs(residual - np.median(residual))
            if np.median(abs_deviation) >= 1e-9:
                stl_score = 0.6745 * abs_deviation / np.median(abs_deviation)
        scored_dfs.append(
            meter_df.assign(
                anomaly_score=rolling_score,
                predicted_anomaly=rolling_score > 3,
                trend=trend,
                seasonal=seasonal,
                residual=residual,
                stl_anomaly_score=stl_score,
                stl_predicted_anomaly=stl_score > np.quantile(stl_score, 0.98),
            )
        )
    return pd.concat(scored_dfs, ignore_index=True)


def hybrid_days(scored_df: pd.DataFrame, quantile=0.995) -> pd.DataFrame:
    threshold = np.nanquantile(scored_df["stl_anomaly_score"], quantile)
    meets_threshold = scored_df["stl_anomaly_score"] >= threshold
    return scored_df.assign(
        stl_global_threshold=threshold,
        hybrid_candidate=scored_df["predicted_anomaly"] | meets_threshold,
    )


def incidents(hybrid_df: pd.DataFrame, gap_days=2) -> pd.DataFrame:
    candidates_df = hybrid_df[hybrid_df["hybrid_candidate"]]
    gaps = (
        pd.to_datetime(candidates_df["reading_date"])
        .groupby(candidates_df["meter_id"])
        .diff()
        .dt.days
    )
    incidents_df = candidates_df.groupby((~(gaps <= gap_days)).cumsum().to_numpy()).agg(
        meter_id=("meter_id", "first"),
        start_date=("reading_date", "min"),
        end_date=("reading_date", "max"),
        duration_days=("reading_date", "size"),
        max_rolling_score=("anomaly_score", "max"),
        max_stl_score=("stl_anomaly_score", "max"),
    )
    incidents_df = incidents_df.fillna({"max_rolling_score": 0.0, "max_stl_score": 0.0})
    is_drift = incidents_df["max_stl_score"] > incidents_df["max_rolling_score"]
    return incidents_df.assign(dominant_signal=np.where(is_drift, "drift", "spike"))


def ranking(incidents_df: pd.DataFrame) -> pd.DataFrame:
    risk_df = incidents_df.groupby("meter_id", as_index=False).agg(
        num_incidents=("duration_days", "size"),
        total_incident_days=("duration_days", "sum"),
        max_rolling_score=("max_rolling_score", "max"),
        max_stl_score=("max_stl_score", "max"),
    )
    risk_df["roll_pct"] = risk_df["max_rolling_score"].round(6).rank(pct=True)
    risk_df["stl_pct"] = risk_df["max_stl_score"].round(6).rank(pct=True)
    risk_df["final_risk_score"] = (
        0.6 * risk_df["roll_pct"]
        + 0.3 * risk_df["stl_pct"]
        + 0.1 * np.log1p(risk_df["total_incident_days"])
    )
    ranks = risk_df["final_risk_score"].round(9).rank(ascending=False, method="first")
    return risk_df.assign(inspection_rank=ranks.astype(int)).sort_values(
        "inspection_rank"
    )


def confusion_metrics(flag: pd.Series, labels: pd.Series) -> dict:
    has_label = labels.notna()
    flag = flag[has_label]
    labels = labels[has_label].astype(bool)
    tp = (flag & labels).sum()
    fp = (flag & ~labels).sum()
    fn = (~flag & labels).sum()
    return {
        "tn": len(flag) - tp - fp - fn,
        "fp": fp,
        "fn": fn,
        "tp": tp,
        "precision_score": tp / max(tp + fp, 1),
        "recall_score": tp / max(tp + fn, 1),
    }


def pairwise_auc(scores, labels) -> float:
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels, dtype=bool)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)
