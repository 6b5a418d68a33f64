"""Day-level anomaly candidates: every rolling flag, plus the top STL scores across all meters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    first,
    lit,
    nanvl,
)

from wattsieve.functions.frames import alias_columns, require_columns
from wattsieve.functions.quantiles import exact_quantiles
from wattsieve.functions.series import Readings, SeriesPipeline
from wattsieve.functions.tails import upper_tail
from wattsieve.operators.rolling import rolling_zscore
from wattsieve.operators.stl import stl_residual_detector
from wattsieve.settings import RunSettings
from wattsieve.sources.tables import READING_KEY

ROLLING_COLUMNS = [*READING_KEY, "anomaly_score", "predicted_anomaly"]
STL_COLUMNS = [*READING_KEY, "stl_anomaly_score"]
SCORE_COLUMNS = [*ROLLING_COLUMNS, "stl_anomaly_score"]


def score_with_both(
    readings: Readings,
    settings: RunSettings = RunSettings(),
    by: Sequence[str] = ("meter_id",),
) -> Readings:
    """Run the rolling and STL detectors with a single shuffle and sort, avoiding a join."""
    if not isinstance(readings, SeriesPipeline):
        return score_with_both(SeriesPipeline(readings, by), settings, by).rows()
    scored = rolling_zscore(readings, settings.rolling, by)
    return stl_residual_detector(scored, settings.stl, by)


def prefilter_candidates(
    pipeline: SeriesPipeline, quantile: float = 0.995
) -> tuple[DataFrame, int]:
    """Run both detectors; return potential candidate days and the number of dropped STL scores.

    ``hybrid_flags`` needs that count to compute the exact threshold.
    """
    return upper_tail(
        pipeline, SCORE_COLUMNS, "stl_anomaly_score", quantile, "predicted_anomaly"
    )


def join_scores(rolling: DataFrame, stl: DataFrame) -> DataFrame:
    """Left-join STL scores onto the rolling scores when the detectors ran separately.

    The join is null-safe on the date. Rows with a null ``meter_id`` belong to no series and get
    no STL score.
    """
    require_columns(rolling, ROLLING_COLUMNS, "the rolling table")
    require_columns(stl, STL_COLUMNS, "the STL table")
    scores = stl.select(STL_COLUMNS).filter(col("stl_anomaly_score").isNotNull())
    scores = scores.toDF("_meter", "_date", "stl_anomaly_score")
    join_condition = (col("meter_id") == col("_meter")) & col(
        "reading_date"
    ).eqNullSafe(col("_date"))
    # Use a sort-merge join: both sides have one row per reading, so neither is worth broadcasting.
    joined = rolling.drop("stl_anomaly_score").join(
        scores.hint("merge"), join_condition, "left"
    )
    return joined.drop("_meter", "_date")


def global_threshold(
    stored: DataFrame, quantile: float, *, approximate: bool = False, left_out: int = 0
) -> float | None:
    """Return the given quantile of all STL scores.

    ``approximate`` takes a single scan and has a rank error of 0.01%. If ``left_out`` (the count
    from ``prefilter_candidates``) is nonzero, the quantile is always exact.
    """
    require_columns(stored, ["stl_anomaly_score"], "the scored table")
    if approximate and not left_out:
        # Unlike ``percentile_approx``, this merges per-task sketches with a tree aggregation.
        estimates = stored.approxQuantile("stl_anomaly_score", [quantile], 1e-4)
        return estimates[0] if estimates else None
    return exact_quantiles(stored, "stl_anomaly_score", [quantile], left_out)[0]


def is_candidate(threshold: Column | float | None) -> Column:
    """Return whether a day has a rolling flag or an STL score >= ``threshold``; never null."""
    meets_threshold = nanvl("stl_anomaly_score", lit(None)) >= lit(threshold).cast(
        "double"
    )
    return coalesce(col("predicted_anomaly") | meets_threshold, lit(False))


def flag_candidates(scored: DataFrame, threshold: float | None) -> DataFrame:
    """Add ``stl_global_threshold`` and ``hybrid_candidate`` for a precomputed threshold."""
    require_columns(
        scored, ["predicted_anomaly", "stl_anomaly_score"], "the scored table"
    )
    return scored.withColumns(
        {
            "stl_global_threshold": lit(threshold).cast("double"),
            "hybrid_candidate": is_candidate(threshold),
        }
    )


def hybrid_flags(
    stored: DataFrame,
    quantile: float = 0.995,
    *,
    approximate: bool = False,
    scores: DataFrame | None = None,
    left_out: int = 0,
) -> DataFrame:
    """Compute the global threshold and flag candidates in a materialized table with both scores.

    ``scores`` may hold the same STL scores in a form that is cheaper to scan. ``left_out`` is the
    number of scores dropped by ``prefilter_candidates``, if the table was prefiltered.
    """
    scores = stored if scores is None else scores
    threshold = global_threshold(
        scores, quantile, approximate=approximate, left_out=left_out
    )
    return flag_candidates(stored, threshold)


def candidate_summary(hybrid: DataFrame) -> DataFrame:
    """Return one row counting the candidate days and their distinct meters."""
    return hybrid.filter("hybrid_candidate").agg(
        *alias_columns(hybrid_days=count("*"), hybrid_meters=count_distinct("meter_id"))
    )


def candidates_per_meter(hybrid: DataFrame) -> DataFrame:
    """Count readings, rolling flags and candidates per meter, and include the threshold used."""
    return hybrid.groupBy("meter_id").agg(
        *alias_columns(
            reading_count=count("*"),
            rolling_days=count_if("predicted_anomaly"),
            stl_global_threshold=first("stl_global_threshold"),
            hybrid_days=count_if("hybrid_candidate"),
        )
    )
