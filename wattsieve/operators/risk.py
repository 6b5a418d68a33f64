"""Explainable per-meter risk scoring and inspection ranking."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, log1p, percentile_approx

from wattsieve.functions.frames import alias_columns, require_columns
from wattsieve.functions.ranking import top_n, with_percentile_ranks, with_row_numbers
from wattsieve.settings import RiskWeights
from wattsieve.sources.scratch import materialize

INCIDENT_COLUMNS = ["meter_id", "duration_days", "max_rolling_score", "max_stl_score"]
PERCENTILES = {"roll_pct": "max_rolling_score", "stl_pct": "max_stl_score"}
RISK_FEATURES = [
    "num_incidents",
    "total_incident_days",
    "max_rolling_score",
    "max_stl_score",
    "roll_pct",
    "stl_pct",
    "final_risk_score",
]


def meter_features(incidents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate incident count, total duration and maximum scores per meter."""
    require_columns(incidents, INCIDENT_COLUMNS, "the incident table")
    return incidents.groupBy(*by, "meter_id").agg(
        *alias_columns(
            num_incidents=count("*"),
            total_incident_days=F.sum("duration_days"),
            max_rolling_score=F.max("max_rolling_score"),
            max_stl_score=F.max("max_stl_score"),
        )
    )


def risk_score_terms(weights: RiskWeights = RiskWeights()) -> dict[str, Column]:
    """Return the three weighted terms of the risk score."""
    return {
        "rolling_part": weights.rolling * col("roll_pct"),
        "stl_part": weights.stl * col("stl_pct"),
        "duration_part": weights.duration * log1p("total_incident_days"),
    }


def _with_score(ranked: DataFrame, weights: RiskWeights) -> DataFrame:
    return ranked.withColumn(
        "final_risk_score", sum(risk_score_terms(weights).values())
    )


def meter_risk(
    incidents: DataFrame, weights: RiskWeights = RiskWeights(), by: Sequence[str] = ()
) -> DataFrame:
    """Compute the seven risk features for every meter with an incident.

    The two detectors' scores have different scales, so each meter's maximum scores are converted
    to percentile ranks among the meters with incidents in the same ``by`` group.
    """
    return score_features(materialize(meter_features(incidents, by)), weights, by)


def score_features(
    features: DataFrame, weights: RiskWeights = RiskWeights(), by: Sequence[str] = ()
) -> DataFrame:
    """Add percentile ranks and the risk score to materialized ``meter_features`` output."""
    return _with_score(
        with_percentile_ranks(features, PERCENTILES, "meter_id", by), weights
    )


def _with_estimated_percentile(
    df: DataFrame, output_col: str, value: Column, grid: Sequence[float], row_count: int
) -> DataFrame:
    """Estimate the percentile rank of ``value`` by binary search over evenly spaced quantiles."""
    # Each grid value gets its own bucket so that tied rows get their average rank.
    edges = np.unique([-np.inf, *grid, *np.nextafter(grid, np.inf), np.inf])
    left_ranks, right_ranks = (
        np.searchsorted(grid, edges[:-1], side) for side in ("left", "right")
    )
    percentiles = np.minimum(
        (left_ranks + right_ranks) / (2 * len(grid)) + 0.5 / row_count, 1
    )
    bucketizer = Bucketizer(
        splits=edges.tolist(), inputCol="_value", outputCol="_bucket"
    )
    percentile = get(lit(percentiles), col("_bucket").cast("int")).alias(output_col)
    return bucketizer.transform(df.withColumn("_value", value)).select(
        *df.columns, percentile
    )


def approximate_meter_risk(
    incidents: DataFrame, weights: RiskWeights = RiskWeights(), num_quantiles: int = 250
) -> DataFrame:
    """Approximate ``meter_risk`` with a quantile sketch to avoid sorting the meters.

    The percentile error is below ``1 / num_quantiles``. The estimated percentiles preserve ties
    and never reverse the order of two meters.
    """
    risk = materialize(meter_features(incidents))
    max_scores = {name: F.round(source, 6) for name, source in PERCENTILES.items()}
    levels = lit((np.arange(num_quantiles) + 0.5) / num_quantiles)
    sketches = [
        percentile_approx(value, levels, 20 * num_quantiles)
        for value in max_scores.values()
    ]
    meter_count, *grids = risk.agg(count("*"), *sketches).first()
    for (name, value), grid in zip(max_scores.items(), grids):
        risk = _with_estimated_percentile(
            risk, name, value, grid or [0.0], max(meter_count, 1)
        )
    return _with_score(risk, weights)


def inspection_order(score: str = "final_risk_score") -> list[Column]:
    """Return sort keys: descending score (rounded to ignore float noise), then meter id."""
    return [F.round(score, 9).desc(), col("meter_id")]


def rank_for_inspection(risk: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``inspection_rank``, where 1 is the highest-risk meter."""
    return with_row_numbers(risk, inspection_order(), "inspection_rank", by)


def inspection_list(
    risk: DataFrame, capacity: int, score: str = "final_risk_score"
) -> DataFrame:
    """Return the top ``capacity`` meters by risk with ``inspection_rank``, without a full sort."""
    return top_n(risk, inspection_order(score), capacity, "inspection_rank")
