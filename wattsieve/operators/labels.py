"""Derive weak meter labels from ground-truth anomaly days and build training sets from them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    percentile,
    stddev_samp,
    when,
)

from wattsieve.errors import DuplicateMeterError
from wattsieve.functions.draws import uniform
from wattsieve.functions.frames import alias_columns
from wattsieve.functions.ranking import with_running_totals
from wattsieve.functions.skew import join_null_safe
from wattsieve.operators.risk import RISK_FEATURES
from wattsieve.sources.scratch import materialize


def label_any_anomaly(readings: DataFrame) -> DataFrame:
    """Label each meter by whether it has any true anomaly (null if unknown); add class counts."""
    labels = readings.groupBy("meter_id").agg(
        bool_or("generated_anomaly").alias("label")
    )
    # Safe to broadcast: at most three rows (true, false and null).
    class_counts = labels.groupBy("label").agg(count("*").alias("meters_with_label"))
    return join_null_safe(labels, broadcast(class_counts), ["label"])


def label_chronic_meters(
    readings: DataFrame, *, quantile: float = 0.80, include_zero: bool = False
) -> DataFrame:
    """Label a meter true if its count of true anomaly days reaches the ``quantile`` across meters.

    Meters with no anomaly days are excluded unless ``include_zero`` is set.
    """
    included = readings if include_zero else readings.filter("generated_anomaly")
    anomaly_days = count_if("generated_anomaly").alias("true_anomaly_days")
    day_counts = materialize(included.groupBy("meter_id").agg(anomaly_days))
    # Day counts have low cardinality, so the built-in exact percentile needs little memory.
    threshold = day_counts.agg(percentile("true_anomaly_days", quantile)).first()[0]
    labels = day_counts.withColumn("label_threshold", lit(threshold).cast("double"))
    return labels.withColumn(
        "label", col("true_anomaly_days") >= col("label_threshold")
    )


def describe_labels(labels: DataFrame) -> DataFrame:
    """Compute summary statistics of true anomaly days for high-risk, low-risk and all meters."""
    risk_group = when(col("label"), "high_risk").otherwise("low_risk")
    days = col("true_anomaly_days")
    grouped = labels.withColumn("label_group", explode(array(risk_group, lit("all"))))
    return grouped.groupBy("label_group").agg(
        *alias_columns(
            meter_count=count("*"),
            mean_days=avg(days),
            std_days=stddev_samp(days),
            min_days=F.min(days),
            p25_days=percentile(days, 0.25),
            p50_days=percentile(days, 0.50),
            p75_days=percentile(days, 0.75),
            max_days=F.max(days),
        )
    )


def require_one_row_per_meter(df: DataFrame, table_name: str) -> None:
    """Raise ``DuplicateMeterError``, citing ``table_name``, if ``meter_id`` is not unique."""
    duplicates = df.groupBy("meter_id").count().filter("count > 1").take(5)
    if duplicates:
        raise DuplicateMeterError(
            f"{table_name} repeats meters such as {[row.meter_id for row in duplicates]}"
        )


def training_table(risk: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join materialized risk features and labels, one-to-one on ``meter_id``."""
    require_one_row_per_meter(risk, "the risk table")
    require_one_row_per_meter(labels, "the label table")
    features = risk.select("meter_id", *RISK_FEATURES)
    return features.join(labels.select("meter_id", "label"), "meter_id")


def _shuffle_within_label(
    labelled: DataFrame, seed: int, random_stream: str
) -> DataFrame:
    order = [uniform(seed, random_stream, "meter_id"), "meter_id"]
    return with_running_totals(labelled, order, {"drawn": lit(1)}, ["label"])


def stratified_split(
    labelled: DataFrame, *, test_fraction: float = 0.3, seed: int = 42
) -> DataFrame:
    """Add ``split_name``: "test" for exactly ``test_fraction`` of each class, rounded up."""
    test_count = ceil(col("drawn_total") * lit(Decimal(str(test_fraction))))
    split = when(col("drawn") <= test_count, "test").otherwise("train")
    shuffled = _shuffle_within_label(labelled, seed, "split")
    return shuffled.select(*labelled.columns, split.alias("split_name"))


def stratified_folds(
    labelled: DataFrame, *, num_folds: int = 5, seed: int = 42
) -> DataFrame:
    """Add a 1-based ``fold_no``; within each class, fold sizes differ by at most one."""
    fold = ((col("drawn") - 1) % num_folds + 1).cast("int")
    shuffled = _shuffle_within_label(labelled, seed, "fold")
    return shuffled.select(*labelled.columns, fold.alias("fold_no"))
