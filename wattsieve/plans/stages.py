"""Main pipeline stages. Each writes one table, and all but the first read stored tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, first

from wattsieve.functions.runs import series_task_count, repartition_by_series
from wattsieve.operators import hybrid, incidents, labels, risk
from wattsieve.operators.rolling import rolling_zscore
from wattsieve.operators.stl import DETECTOR_COLUMNS, failed_fits, stl_residual_detector
from wattsieve.session import limit_batches_by_row_count, session_setting
from wattsieve.settings import RunSettings
from wattsieve.sources.buckets import REQUIRE_ALL_CLUSTER_KEYS
from wattsieve.sources.stages import StageStore

log = logging.getLogger(__name__)

ROLLING_RESULT_COLUMNS = ("anomaly_score", "predicted_anomaly")


def count_by(rows: DataFrame, column: str) -> dict:
    """Return the row count per value of a low-cardinality column, such as a label."""
    counts = rows.groupBy(col(column).cast("string")).count().collect()
    return dict(sorted(counts, key=lambda row: -row[1]))


def run_rolling(
    store: StageStore, readings: DataFrame, settings: RunSettings
) -> DataFrame:
    """Write ``rolling``, bucketed by meter: the input columns plus the rolling score and flag."""
    scored_df = rolling_zscore(
        repartition_by_series(readings.drop(*DETECTOR_COLUMNS)), settings.rolling
    )
    return store.write_bucketed(
        "rolling", scored_df, "meter_id", series_task_count(readings)
    )


def run_rolling_after_stl(store: StageStore, settings: RunSettings) -> DataFrame:
    """Run the rolling stage on the stored ``stl`` table, reusing its buckets to avoid a shuffle."""
    readings = store.read("stl").drop(*DETECTOR_COLUMNS)
    num_buckets = store.bucket_count("stl")
    if num_buckets is None:
        return run_rolling(store, readings, settings)
    scored_df = rolling_zscore(readings, settings.rolling)
    return store.write_bucketed("rolling", scored_df, "meter_id", num_buckets)


def run_stl(store: StageStore, readings: DataFrame, settings: RunSettings) -> DataFrame:
    """Write ``stl``, bucketed by meter and with all input columns, and record the failed fits."""
    scored_df = stl_residual_detector(readings, settings.stl).drop(
        *ROLLING_RESULT_COLUMNS
    )
    with limit_batches_by_row_count(store.spark):
        stl_df = store.write_bucketed(
            "stl", scored_df, "meter_id", series_task_count(readings)
        )
    failures = store.write("stl_failed_fits", failed_fits(stl_df))
    store.report("stl", {"meters_not_fitted": count_by(failures, "stl_error")})
    return stl_df


def warn_of_unfitted_meters(store: StageStore, settings: RunSettings) -> int:
    """Return the number of unfitted meters in the stored STL stage, logging a warning if any."""
    unfitted_count = sum(
        store.saved_report("stl").get("meters_not_fitted", {}).values()
    )
    if unfitted_count:
        message = "%d meters got no STL fit, which needs %d readings, so their drifts go unnoticed"
        if settings.stl.needed_readings > settings.stl.period + 1:
            message += (
                "; the steady fit (--stl-fit steady) needs only one cycle and a day"
            )
        log.warning(message, unfitted_count, settings.stl.needed_readings)
    return unfitted_count


def store_hybrid(store: StageStore, hybrid_df: DataFrame) -> DataFrame:
    """Write the flagged readings as ``hybrid`` and report the candidate days and meters."""
    hybrid_df = store.write("hybrid", hybrid_df)
    store.report("hybrid", hybrid.candidate_summary(hybrid_df).first().asDict())
    return hybrid_df


def run_hybrid(store: StageStore, settings: RunSettings) -> DataFrame:
    """Write ``hybrid``: the input columns plus both scores and the candidate flag for each day.

    The scores are joined from the stored ``rolling`` and ``stl`` tables. Bucketed tables are joined
    without a shuffle.
    """
    rolling_df = store.read("rolling", hybrid.ROLLING_COLUMNS)
    stl_df = store.read("stl", hybrid.STL_COLUMNS)
    joined_df = hybrid.join_scores(rolling_df, stl_df)
    threshold = hybrid.global_threshold(stl_df, settings.hybrid_quantile)
    with session_setting(store.spark, REQUIRE_ALL_CLUSTER_KEYS, "false"):
        return store_hybrid(store, hybrid.flag_candidates(joined_df, threshold))


def run_incidents(store: StageStore, settings: RunSettings) -> DataFrame:
    """Write ``incidents`` from the stored candidate days, and report their count and duration."""
    hybrid_df = store.read("hybrid", incidents.HYBRID_COLUMNS)
    incidents_df = store.write(
        "incidents", incidents.cluster_incidents(hybrid_df, settings.gap_days)
    )
    store.report(
        "incidents", incidents.summarise_incidents(incidents_df).first().asDict()
    )
    return incidents_df


def run_meter_risk(store: StageStore, settings: RunSettings) -> DataFrame:
    """Write ``meter_risk``: the features and score of each meter with a stored incident."""
    incidents_df = store.read("incidents", risk.INCIDENT_COLUMNS)
    return store.write("meter_risk", risk.meter_risk(incidents_df, settings.weights))


def run_ranking(store: StageStore) -> DataFrame:
    """Write ``ranking``: each meter's stored risk score and its ``inspection_rank``."""
    risk_df = store.read("meter_risk", ["meter_id", "final_risk_score"])
    return store.write("ranking", risk.rank_for_inspection(risk_df))


def run_labels(store: StageStore, readings: DataFrame) -> DataFrame:
    """Write ``meter_labels`` and report the threshold and the count of each label."""
    labels_df = store.write("meter_labels", labels.label_chronic_meters(readings))
    threshold, positive_count, negative_count = labels_df.agg(
        first("label_threshold"), count_if("label"), count_if(~col("label"))
    ).first()
    store.report(
        "meter_labels",
        {
            "threshold": threshold,
            "labels": {"true": positive_count, "false": negative_count},
        },
    )
    return labels_df


def load_stored_ground_truth(store: StageStore) -> DataFrame:
    """Load the daily ground truth labels from ``hybrid``, falling back to ``rolling``."""
    required_columns = ["meter_id", "generated_anomaly"]
    hybrid_has_labels = store.has("hybrid") and set(required_columns) <= set(
        store.read("hybrid").columns
    )
    return store.read(
        "rolling" if store.has("rolling") and not hybrid_has_labels else "hybrid",
        required_columns,
    )
