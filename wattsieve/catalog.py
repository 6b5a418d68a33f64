"""Registry of all jobs that run on a data directory, indexed by topic and by name.

A job takes ``(spark, data_dir)`` and returns a DataFrame; its docstring says what it does and why.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from wattsieve.plans import (
    assessment,
    detection,
    exports,
    full_run,
    health,
    history,
    intake,
    labelling,
    learning,
    rankings,
    regions,
    reranking,
    upload_ranking,
)
from wattsieve.streaming import incidents, quality, readings

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, tuple[Job, ...]] = {
    "The whole run": (
        full_run.rank_meters_end_to_end,
        full_run.rank_meters_any_history,
        upload_ranking.rank_each_upload,
    ),
    "Checking and loading uploads": (
        intake.validate_uploads,
        intake.strict_schema_check,
        intake.upload_profile,
        intake.upload_preview,
        intake.upload_column_check,
        intake.upload_value_errors,
        intake.upload_duplicate_keys,
        intake.upload_issue_examples,
        intake.coerce_upload_rows,
        intake.load_valid_uploads,
        intake.parse_csv_files,
    ),
    "Health of the stored readings": (
        health.stored_readings_profile,
        health.validate_stored_readings,
        health.meter_history_coverage,
        health.longest_flatline_runs,
        health.unit_scale_check,
        health.calendar_filled_series,
        health.meter_register_reconciliation,
        health.consumption_summary_statistics,
        health.approx_region_profile,
        health.profile_shortfall_months,
        health.example_meter_series,
        health.seeded_row_sample,
    ),
    "Scoring days and finding incidents": (
        detection.rolling_zscore_stage,
        detection.stl_residual_stage,
        detection.hybrid_candidate_stage,
        detection.incident_clustering_stage,
        detection.hybrid_candidate_summary,
        detection.incident_statistics,
        detection.incident_energy_deviation,
        detection.approx_hybrid_threshold,
        detection.stl_decomposition,
        detection.weekly_stl_scores,
        detection.yearly_stl_short_histories,
        detection.seasonal_median_scores,
        detection.prior_days_zscore,
        detection.weather_normalized_scores,
        detection.top_anomalous_days,
    ),
    "Meters of a region together": (
        regions.regional_peer_outliers,
        regions.region_wide_anomaly_days,
        regions.linked_meter_groups,
    ),
    "Rankings and work for crews": (
        rankings.meter_risk_stage,
        rankings.quick_meter_ranking,
        rankings.approx_risk_percentiles,
        rankings.yearly_risk_rank_history,
        rankings.open_incident_worklist,
        rankings.inspection_case_files,
        rankings.regional_inspection_lists,
        rankings.geographic_risk_clusters,
    ),
    "Weak labels and re-ranking": (
        labelling.chronic_meter_labels,
        labelling.any_anomaly_labels,
        labelling.label_summary_statistics,
        labelling.stratified_meter_split,
        labelling.risk_label_training_table,
        reranking.forest_rerank_meters,
        reranking.forest_rerank_evaluation,
        reranking.saved_forest_scoring,
        reranking.rerank_from_stored_hybrid,
        reranking.forest_cross_validation,
        reranking.forest_feature_importance,
    ),
    "Other models": (
        learning.inspection_feedback_model,
        learning.drift_continuation_model,
        learning.load_shape_clusters,
    ),
    "Measuring and tuning": (
        assessment.stl_detector_evaluation,
        assessment.rolling_detector_evaluation,
        assessment.detector_comparison,
        assessment.anomaly_kind_recall,
        assessment.day_score_roc_auc,
        assessment.rolling_parameter_sweep,
        assessment.hybrid_quantile_sensitivity,
        assessment.incident_gap_sensitivity,
        assessment.true_episode_detection,
        assessment.inspection_gain_curve,
        assessment.inspection_alert_history,
    ),
    "Merging the feed in batches": (
        history.upsert_feed_into_history,
        history.incremental_rolling_rescore,
        history.refresh_ranking_from_feed,
    ),
    "Following the feed as a stream": (
        readings.stream_ingest_readings,
        readings.stream_rolling_alerts,
        readings.stream_stuck_meters,
        readings.stream_region_daily_load,
        incidents.stream_incident_sessions,
        incidents.stream_inspection_list,
        quality.stream_validation_counts,
        quality.stream_silent_meters,
    ),
    "Exports and test data": (
        exports.inject_labelled_anomalies,
        exports.expand_profiles_to_days,
        exports.generate_labelled_readings,
        exports.csv_parquet_round_trip,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}
