"""Fast ranking for use between full runs, with the monthly median replacing the expensive STL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year

from wattsieve.functions.quantiles import large_group_quantiles
from wattsieve.functions.robust import TOLERANCE
from wattsieve.functions.skew import broadcast_if_small
from wattsieve.operators.baselines import score_against_monthly_median
from wattsieve.operators.hybrid import ROLLING_COLUMNS, global_threshold, is_candidate
from wattsieve.operators.incidents import cluster_incidents
from wattsieve.operators.risk import (
    approximate_meter_risk,
    meter_features,
    rank_for_inspection,
    score_features,
)
from wattsieve.operators.rolling import rolling_zscore
from wattsieve.settings import RunSettings
from wattsieve.sources.scratch import materialize_and_clean_up, materialize

SEASONAL_COLUMN_RENAMES = {
    "max_stl_score": "max_seasonal_score",
    "stl_pct": "seasonal_pct",
}


def _incidents(
    readings: DataFrame, settings: RunSettings, by: Sequence[str]
) -> DataFrame:
    series_key = [*by, "meter_id"]
    scored = score_against_monthly_median(readings, by=series_key)
    scored = rolling_zscore(scored, settings.rolling, series_key)
    scored = materialize(
        scored.select(
            *by, *ROLLING_COLUMNS, col("seasonal_score").alias("stl_anomaly_score")
        )
    )
    if by:
        quantiles = {"threshold": settings.hybrid_quantile}
        thresholds = materialize(
            large_group_quantiles(scored, by, "stl_anomaly_score", quantiles)
        )
        scored = scored.join(broadcast_if_small(thresholds), list(by), "left")
    else:
        threshold = global_threshold(scored, settings.hybrid_quantile)
        scored = scored.withColumn("threshold", lit(threshold).cast("double"))
    # Readings have few decimals, so scores often equal the threshold up to floating-point error.
    hybrid = scored.withColumn(
        "hybrid_candidate", is_candidate(col("threshold") - TOLERANCE)
    )
    return cluster_incidents(hybrid, settings.gap_days, series_key)


def quick_incidents(
    readings: DataFrame, settings: RunSettings = RunSettings(), by: Sequence[str] = ()
) -> DataFrame:
    """Detect incidents without STL; ``max_stl_score`` holds the seasonal median score."""
    return materialize_and_clean_up(
        readings.sparkSession, lambda: _incidents(readings, settings, by)
    )


def quick_ranking(
    readings: DataFrame, settings: RunSettings = RunSettings(), by: Sequence[str] = ()
) -> DataFrame:
    """Compute risk features and ``inspection_rank`` independently for each ``by`` group."""
    features = materialize_and_clean_up(
        readings.sparkSession,
        lambda: meter_features(_incidents(readings, settings, by), by),
    )
    risk = score_features(features, settings.weights, by)
    return rank_for_inspection(risk, by).withColumnsRenamed(SEASONAL_COLUMN_RENAMES)


def approximate_quick_risk(
    readings: DataFrame, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Compute the ``quick_ranking`` risk features with approximate percentiles and no rank."""
    risk = approximate_meter_risk(quick_incidents(readings, settings), settings.weights)
    return risk.withColumnsRenamed(SEASONAL_COLUMN_RENAMES)


def yearly_rankings(
    readings: DataFrame, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Rank meters within each calendar year and add each meter's previous-year rank."""
    with_year = readings.withColumn("reading_year", year("reading_date"))
    prior_year_window = (
        Window.partitionBy("meter_id").orderBy("reading_year").rangeBetween(-1, -1)
    )
    ranked = quick_ranking(with_year, settings, ["reading_year"])
    return ranked.withColumn(
        "previous_rank", F.max("inspection_rank").over(prior_year_window)
    )


def compare_rankings(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Full-outer-join two rankings by meter, returning both ranks and scores and the rank gain."""

    def select_prefixed(ranking, prefix):
        rank = col("inspection_rank")
        score = col("final_risk_score")
        return ranking.select(
            "meter_id", rank.alias(f"{prefix}_rank"), score.alias(f"{prefix}_score")
        )

    rank_gain = (col("old_rank") - col("new_rank")).alias("places_gained")
    joined = select_prefixed(old_df, "old").join(
        select_prefixed(new_df, "new"), "meter_id", "full"
    )
    return joined.select(
        "meter_id", "old_rank", "new_rank", "old_score", "new_score", rank_gain
    )
