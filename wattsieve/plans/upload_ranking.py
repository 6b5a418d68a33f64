"""Run the full pipeline on many uploaded datasets at once, processing each independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattsieve.functions.quantiles import group_quantiles
from wattsieve.functions.skew import join_lookup
from wattsieve.operators import risk, uploads
from wattsieve.operators.hybrid import SCORE_COLUMNS, is_candidate, score_with_both
from wattsieve.operators.incidents import cluster_incidents
from wattsieve.operators.uploads import METER_KEY, UPLOAD_KEY
from wattsieve.settings import RunSettings, StlSettings
from wattsieve.sources.scratch import materialize, temporary_tables
from wattsieve.sources.stages import StageStore
from wattsieve.sources.tables import load_table

# Uploads rarely have enough history for yearly seasonality.
WEEKLY_RUN_SETTINGS = RunSettings(stl=StlSettings(period=7))


def _incidents_by_upload(readings: DataFrame, settings: RunSettings) -> DataFrame:
    scored_df = materialize(
        score_with_both(readings, settings, METER_KEY).select(
            *UPLOAD_KEY, *SCORE_COLUMNS
        )
    )
    quantiles = {"threshold": settings.hybrid_quantile}
    thresholds = materialize(
        group_quantiles(scored_df, UPLOAD_KEY, "stl_anomaly_score", quantiles)
    )
    joined_df = join_lookup(scored_df, thresholds, UPLOAD_KEY, "meter_id", "left")
    hybrid_df = joined_df.withColumn(
        "hybrid_candidate", is_candidate(joined_df["threshold"])
    )
    return cluster_incidents(hybrid_df, settings.gap_days, METER_KEY)


def rank_each_upload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = WEEKLY_RUN_SETTINGS,
) -> DataFrame:
    """Run validation, anomaly detection and risk scoring independently for each upload.

    The STL period defaults to a week. The threshold and percentiles are computed per upload, so no
    ranking depends on another upload's data. Rejected uploads are written to ``unranked_uploads``
    with the reason. Also writes ``upload_incidents``, and writes and returns ``upload_rankings``:
    one row per upload and meter with an incident.
    """
    store = StageStore(spark, output_dir)
    upload_files, upload_rows = (
        load_table(spark, data_dir, name) for name in ("upload_files", "upload_rows")
    )
    with temporary_tables(spark):
        validation_df = materialize(
            uploads.upload_verdicts(upload_files, upload_rows, settings.gate)
        )
        rejected_df = validation_df.filter("not dataset_valid").select(
            *UPLOAD_KEY, "file_name", "reason"
        )
        store.write("unranked_uploads", rejected_df)
        readings = uploads.get_upload_readings(
            validation_df.filter("dataset_valid"), upload_rows
        )
        incidents = _incidents_by_upload(readings.drop("uploaded_at"), settings)
        risk_df = risk.meter_risk(
            store.write("upload_incidents", incidents), settings.weights, UPLOAD_KEY
        )
        return store.write(
            "upload_rankings",
            risk.rank_for_inspection(materialize(risk_df), UPLOAD_KEY),
        )
