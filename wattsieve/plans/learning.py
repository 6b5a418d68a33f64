"""Jobs that train models on inspection results, drift outcomes and yearly load shapes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattsieve.operators.drifts import (
    DRIFT_FEATURES,
    detect_drift_onsets,
    split_by_time,
)
from wattsieve.operators.evaluation import roc_auc
from wattsieve.operators.forest import Forest
from wattsieve.operators.inspections import (
    VISIT_FEATURE_DEFAULTS,
    build_inspection_examples,
)
from wattsieve.operators.shapes import cluster_shapes
from wattsieve.settings import ForestSettings
from wattsieve.sources.scratch import materialize
from wattsieve.sources.stages import StageStore
from wattsieve.sources.tables import load_readings, load_table

# These labels are noisy, so larger leaves generalise better and more trees add nothing.
NOISY_LABEL_FOREST_SETTINGS = ForestSettings(trees=100, max_depth=6, min_leaf_rows=10)


def _train_and_score(
    store: StageStore,
    name: str,
    examples: DataFrame,
    *,
    key: Sequence[str],
    features: Sequence[str],
    label: str,
    probability: str,
) -> DataFrame:
    """Fit on the "train" split, write scores for all examples, and report the test ROC AUC."""
    training = examples.filter("split_name = 'train'")
    model = Forest.fit(training, features, label, key, NOISY_LABEL_FOREST_SETTINGS)
    scored = store.write(name, model.score(examples, probability).drop(*features))
    metrics = roc_auc(scored.filter("split_name = 'test'"), probability, label)
    store.report(name, metrics.first().asDict())
    return scored


def inspection_feedback_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Predict from recent reading patterns whether a field inspection will confirm a problem.

    Features use only readings from before each inspection. A random forest is trained on
    inspections before ``test_from``, and its ROC AUC is reported on the rest. Writes and returns
    ``inspection_feedback``, one row per inspection with a meter and a finding.
    """
    inspections = load_table(spark, data_dir, "field_inspections")
    return _train_and_score(
        StageStore(spark, output_dir),
        "inspection_feedback",
        materialize(
            build_inspection_examples(
                inspections, load_readings(spark, data_dir), test_from
            )
        ),
        key=["inspection_id"],
        features=list(VISIT_FEATURE_DEFAULTS),
        label="confirmed",
        probability="confirm_probability",
    )


def drift_continuation_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict, three readings into a consumption drift, whether it will last another week.

    Transient drifts need no inspection. A random forest is trained on earlier drifts, and its ROC
    AUC is reported on the latest quarter. Writes and returns ``drift_continuation``, one row per
    drift; drifts whose outcome is not yet known are marked "open".
    """
    return _train_and_score(
        StageStore(spark, output_dir),
        "drift_continuation",
        split_by_time(materialize(detect_drift_onsets(load_readings(spark, data_dir)))),
        key=["meter_id", "start_date"],
        features=DRIFT_FEATURES,
        label="continued",
        probability="continue_probability",
    )


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster meters by yearly load shape, giving peer groups when customer type is unreliable.

    A load shape is the meter's twelve monthly means divided by their average, so it is
    scale-invariant. Returns one row per meter with a full year of data, with its k-means cluster
    (k=4) and its distance from the cluster centroid.
    """
    return cluster_shapes(load_readings(spark, data_dir))
