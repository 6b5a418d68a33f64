"""Jobs that evaluate detectors and rankings against known anomalies and tune their parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wattsieve.operators import evaluation
from wattsieve.operators.baselines import score_against_monthly_median
from wattsieve.operators.evaluation import TRUTH_COLUMN
from wattsieve.operators.incidents import gap_sensitivity
from wattsieve.operators.inspections import alerts_before_inspections
from wattsieve.operators.rolling import rolling_zscore
from wattsieve.operators.stl import stl_residual_detector
from wattsieve.plans.labelling import risk_label_training_table
from wattsieve.plans.shortcuts import RunResults
from wattsieve.settings import RunSettings
from wattsieve.sources.scratch import materialize
from wattsieve.sources.stages import StageStore
from wattsieve.sources.tables import READING_KEY, load_readings, load_table

DETECTOR_COLUMNS = {
    "rolling": ("predicted_anomaly", "anomaly_score"),
    "stl": ("stl_predicted_anomaly", "stl_anomaly_score"),
}


def _evaluate_detector(detector: str, scored: DataFrame) -> DataFrame:
    predictions = materialize(
        scored.select(*READING_KEY, TRUTH_COLUMN, *DETECTOR_COLUMNS[detector])
    )
    return evaluation.detector_quality(predictions, *DETECTOR_COLUMNS[detector])


def evaluate_stored_detectors(store: StageStore) -> DataFrame:
    """Evaluate both detectors from a run's stage tables, without recomputing scores."""
    rolling_metrics, stl_metrics = (
        evaluation.detector_quality(
            store.read(name, [TRUTH_COLUMN, *columns]), *columns
        ).select(lit(name).alias("detector"), "*")
        for name, columns in DETECTOR_COLUMNS.items()
    )
    return rolling_metrics.union(stl_metrics)


def stl_detector_evaluation(
    spark: SparkSession, data_dir: str, *, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Evaluate the STL detector: confusion matrix, precision, recall and precision at k.

    Returns one row aggregated over all labelled days; unscored days count as not flagged.
    Precision at 100 and 500 shows how reliable the highest-scoring alerts are.
    """
    readings = load_readings(spark, data_dir, TRUTH_COLUMN)
    return _evaluate_detector("stl", stl_residual_detector(readings, settings.stl))


def rolling_detector_evaluation(
    spark: SparkSession, data_dir: str, *, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Evaluate the rolling detector with the same metrics as the STL detector.

    Returns one row aggregated over all labelled days, comparable to ``stl_detector_evaluation``.
    """
    readings = load_readings(spark, data_dir, TRUTH_COLUMN)
    return _evaluate_detector("rolling", rolling_zscore(readings, settings.rolling))


def detector_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Compare the rolling, STL and hybrid detectors for each customer type.

    A detector that works for residential meters may fail on industrial ones. Returns the confusion
    matrix, precision and recall per detector and customer type, over the labelled days.
    """
    required_columns = (TRUTH_COLUMN, "customer_type", "stl_predicted_anomaly")
    run = RunResults(spark, data_dir, output_dir, settings)
    return evaluation.compare_detectors(run.hybrid_days(*required_columns))


def anomaly_kind_recall(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Compute recall for each detector and anomaly kind: spike, drop or drift.

    The hybrid rule assumes that the rolling detector finds abrupt anomalies and STL finds gradual
    ones. This job checks that assumption against the input data.
    """
    required_columns = (TRUTH_COLUMN, "consumption_kwh", "stl_predicted_anomaly")
    run = RunResults(spark, data_dir, output_dir, settings)
    hybrid_days = run.hybrid_days(*required_columns)
    return evaluation.recall_by_kind(hybrid_days, settings.gap_days)


def day_score_roc_auc(
    spark: SparkSession, data_dir: str, *, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Compute the exact ROC AUC of the two low-cost daily anomaly scores.

    The metric is threshold-independent. Returns one row each for the rolling and seasonal median
    scores, over the days that have both a score and a ground truth label.
    """
    readings = load_readings(spark, data_dir, TRUTH_COLUMN)
    scored = rolling_zscore(score_against_monthly_median(readings), settings.rolling)
    scores = {
        "rolling": F.round("anomaly_score", 6),
        "seasonal_median": F.round("seasonal_score", 6),
    }
    return evaluation.compare_scores(scored, scores, TRUTH_COLUMN, "detector")


def rolling_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rolling detector over a grid of window sizes and thresholds.

    Returns precision and recall for windows of 7, 14 and 28 readings and thresholds from 2 to 3.5,
    all computed in a single pass over the readings.
    """
    return evaluation.sweep_rolling(
        load_readings(spark, data_dir, TRUTH_COLUMN)
    ).select(
        "window_rows",
        "threshold_tenths",
        "tp",
        "fp",
        "fn",
        "precision_score",
        "recall_score",
    )


def hybrid_quantile_sensitivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Show how alert volume, precision and recall change with the global STL quantile.

    Returns one row for each of six quantiles from 0.90 to 0.999. Use it to choose a quantile whose
    alert volume fits the inspection capacity.
    """
    run = RunResults(spark, data_dir, output_dir, settings)
    scored = run.scored_days(TRUTH_COLUMN)
    return evaluation.sweep_hybrid_quantile(scored).select(
        "quantile_permille",
        "stl_global_threshold",
        "hybrid_days",
        "hybrid_meters",
        "precision_score",
        "recall_score",
    )


def incident_gap_sensitivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Show how incident counts and durations change with the clustering gap.

    Returns one row for each gap from 0 to 7 days. A gap in a range where the metrics are stable is
    a safe choice.
    """
    run = RunResults(spark, data_dir, output_dir, settings)
    return gap_sensitivity(run.candidate_days())


def true_episode_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Evaluate event-level detection: which true episodes raised an incident, and with what delay.

    A two-week drift only needs to be detected once, which day-level recall doesn't capture. Returns
    one row per episode of true anomaly days, with its overlapping incidents and detection delay.
    """
    readings = load_readings(spark, data_dir, TRUTH_COLUMN)
    run = RunResults(spark, data_dir, output_dir, settings)
    incidents = run.incidents()
    return evaluation.match_episodes(readings, incidents, settings.gap_days)


def inspection_gain_curve(
    spark: SparkSession, data_dir: str, *, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Compute the precision and recall of the rule-based ranking at every inspection capacity.

    Returns one row per number of inspections. ``lift`` is the ratio of high-risk meters found to
    the number expected from random inspections.
    """
    training = risk_label_training_table(spark, data_dir, settings=settings)
    return evaluation.gain_curve(
        training.select("meter_id", "final_risk_score", "label")
    )


def inspection_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each field inspection to its preceding alerts to show which alerts lead to findings.

    Returns one row per inspection: the count and maximum score of the meter's rolling alerts in the
    previous 90 days, and the date of its latest prior alert, with no lookback limit.
    """
    inspections = load_table(spark, data_dir, "field_inspections")
    return alerts_before_inspections(inspections, load_readings(spark, data_dir))
