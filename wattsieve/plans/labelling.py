"""Jobs that generate weak meter labels and prepare them for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattsieve.functions.frames import run_concurrently
from wattsieve.operators import labels
from wattsieve.operators.risk import RISK_FEATURES
from wattsieve.plans import stages
from wattsieve.plans.shortcuts import RunResults
from wattsieve.settings import RunSettings
from wattsieve.sources.stages import StageStore
from wattsieve.sources.tables import load_readings


def _load_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_readings(spark, data_dir, "generated_anomaly")


def store_risk_and_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: RunSettings
) -> StageStore:
    """Write the risk and label tables used to train the re-ranker, reusing completed stages."""
    run = RunResults(spark, data_dir, output_dir, settings)
    run_concurrently(
        spark,
        lambda: run.stage("meter_risk"),
        lambda: stages.run_labels(run.store, _load_ground_truth(spark, data_dir)),
    )
    return run.store


def run_training_table(store: StageStore) -> DataFrame:
    """Join the stored risk and label tables one to one, and report the count of each label."""
    risk = store.read("meter_risk", ["meter_id", *RISK_FEATURES])
    meter_labels = store.read("meter_labels", ["meter_id", "label"])
    training = store.write("training_table", labels.training_table(risk, meter_labels))
    store.report("training_table", {"labels": stages.count_by(training, "label")})
    return training


def chronic_meter_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate weak labels: a meter is high-risk if it is in the top 20% by true anomaly days.

    This captures chronic anomalies rather than isolated ones. Writes and returns ``meter_labels``,
    one row per meter with a true anomaly day; ties at the threshold are also high-risk.
    """
    return stages.run_labels(
        StageStore(spark, output_dir), _load_ground_truth(spark, data_dir)
    )


def any_anomaly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each meter by whether it has any true anomaly, and report the class imbalance.

    Over several years nearly every meter has one, so the re-ranker is trained on the chronic label
    instead. Returns one row per meter; the label is null if the meter has no ground truth.
    """
    return labels.label_any_anomaly(_load_ground_truth(spark, data_dir))


def label_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of true anomaly days per meter, overall and by weak label.

    This shows the separation between the two classes. Returns one row each for "high_risk",
    "low_risk" and "all", with exact quartiles.
    """
    return labels.describe_labels(
        labels.label_chronic_meters(_load_ground_truth(spark, data_dir))
    )


def stratified_meter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled meters into training and test sets, stratified by label.

    The test set is a deterministic sample of exactly 30% of each label's meters, rounded up.
    Splitting by meter prevents data leakage between the sets. Returns one row per labelled meter.
    """
    meter_labels = labels.label_chronic_meters(_load_ground_truth(spark, data_dir))
    return labels.stratified_split(meter_labels.select("meter_id", "label"))


def risk_label_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Join risk features to weak labels to build the re-ranker's training set.

    Writes and returns ``training_table``, one row per meter present in both. Raises
    ``DuplicateMeterError`` if either side has duplicate meters, which would silently bias training.
    """
    return run_training_table(
        store_risk_and_labels(spark, data_dir, output_dir, settings)
    )
