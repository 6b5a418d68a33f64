"""Entry point for the end-to-end pipeline: validate, detect, cluster, score and rank."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from wattsieve.functions.frames import empty_frame
from wattsieve.operators.validation import ValidationReport, validate_dataset
from wattsieve.plans import stages
from wattsieve.plans.origins import compute_stage_fingerprints
from wattsieve.settings import RunSettings, StlSettings
from wattsieve.sources.files import require_disjoint_paths
from wattsieve.sources.readings import read_raw_for_reuse, cast_readings
from wattsieve.sources.scratch import temporary_tables
from wattsieve.sources.stages import StageStore
from wattsieve.sources.tables import table_path

log = logging.getLogger(__name__)

RANKING_SCHEMA = """
    meter_id string, num_incidents bigint, total_incident_days bigint, max_rolling_score double,
    max_stl_score double, roll_pct double, stl_pct double, final_risk_score double,
    inspection_rank bigint"""
STEADY_RUN_SETTINGS = RunSettings(stl=StlSettings.steady())


@dataclass(frozen=True)
class RunResult:
    """The validation report, the meter ranking (empty if validation failed) and the reused stages.

    ``unfitted_meters`` counts the meters that STL couldn't fit, for which drift goes undetected.
    """

    report: ValidationReport
    ranking: DataFrame
    reused: frozenset[str] = frozenset()
    unfitted_meters: int = 0


def _run_validation(
    store: StageStore,
    raw: DataFrame,
    settings: RunSettings,
    fingerprint: str,
    resume: bool,
) -> ValidationReport:
    saved_report = store.saved_report("validation") if resume else {}
    if saved_report.pop("made_from", None) == fingerprint:
        return ValidationReport(**saved_report)
    report = validate_dataset(raw, settings.gate, settings.date_format)
    store.report("validation", {**asdict(report), "made_from": fingerprint})
    return report


def _run_missing_stages(
    store: StageStore,
    readings: DataFrame,
    settings: RunSettings,
    pending_fingerprints: dict[str, str],
) -> None:
    """Run the stages in ``pending_fingerprints`` in pipeline order, recording each fingerprint."""
    stage_runners = {
        "stl": lambda: stages.run_stl(store, readings, settings),
        "rolling": lambda: stages.run_rolling_after_stl(store, settings),
        "hybrid": lambda: stages.run_hybrid(store, settings),
        "incidents": lambda: stages.run_incidents(store, settings),
        "meter_risk": lambda: stages.run_meter_risk(store, settings),
        "ranking": lambda: stages.run_ranking(store),
    }
    for name in filter(pending_fingerprints.__contains__, stage_runners):
        stage_runners[name]()
        store.record_origin(name, pending_fingerprints[name])


def run_stages(
    store: StageStore,
    input_path: str,
    settings: RunSettings = RunSettings(),
    *,
    resume: bool = False,
) -> RunResult:
    """Run the ``rank_meters`` pipeline on a stage store provided by the caller."""
    spark = store.spark
    fingerprints = compute_stage_fingerprints(spark, input_path, settings)
    for name in (*fingerprints, "stl_failed_fits"):
        require_disjoint_paths(spark, input_path, store.path(name))

    raw = read_raw_for_reuse(spark, input_path, multi_line=settings.multi_line)
    report = _run_validation(
        store, raw, settings, fingerprints.pop("validation"), resume
    )
    if not report.dataset_valid:
        log.warning(
            "%s is blocked, so nothing is scored: %s", input_path, report.reason
        )
        return RunResult(report, empty_frame(spark, StructType.fromDDL(RANKING_SCHEMA)))

    reused_stages = {
        name
        for name, fingerprint in fingerprints.items()
        if resume and store.is_current(name, fingerprint)
    }
    pending_fingerprints = {
        name: fingerprint
        for name, fingerprint in fingerprints.items()
        if name not in reused_stages
    }
    _run_missing_stages(
        store, cast_readings(raw, settings.date_format), settings, pending_fingerprints
    )
    unfitted_count = stages.warn_of_unfitted_meters(store, settings)
    return RunResult(
        report, store.read("ranking"), frozenset(reused_stages), unfitted_count
    )


def rank_meters(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None,
    settings: RunSettings = RunSettings(),
    *,
    resume: bool = False,
) -> RunResult:
    """Rank the meters in a CSV or Parquet file for inspection, writing one table per stage.

    If validation fails, only the validation report is written. With ``resume``, a stage is skipped
    if its table is complete and was built from the same input files and parameters.
    """
    store = StageStore(spark, output_dir)
    with temporary_tables(spark):
        return run_stages(store, input_path, settings, resume=resume)


def load_and_validate(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Read a file as ``rank_meters`` would and save the validation report, without scoring.

    Returns every record with ``dataset_valid``, even if validation fails, so that the data provider
    can see how the file was parsed. Unknown columns are passed through unchanged.
    """
    raw = read_raw_for_reuse(spark, input_path, multi_line=settings.multi_line)
    fingerprint = compute_stage_fingerprints(spark, input_path, settings)["validation"]
    report = _run_validation(
        StageStore(spark, output_dir), raw, settings, fingerprint, resume=False
    )
    records = cast_readings(raw, settings.date_format, keep_unknown=True)
    return records.withColumn("dataset_valid", lit(report.dataset_valid))


def rank_meters_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Validate the stored readings, detect anomalies, cluster incidents and rank the meters.

    Runs ``rank_meters`` on ``consumption_daily``. Returns one row per meter with an incident: its
    risk features and ``inspection_rank``, where 1 is the highest risk. Returns no rows if
    validation fails, because scores on invalid data would be misleading.
    """
    input_path = table_path(data_dir, "consumption_daily")
    return rank_meters(spark, input_path, output_dir, settings).ranking


def rank_meters_any_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = STEADY_RUN_SETTINGS,
) -> DataFrame:
    """Run the full pipeline with the steady yearly STL fit, which suits short and long histories.

    Every meter with more than a year of readings is fitted the same way, so scores are comparable.
    Returns the ranking with each meter's count of STL-scored days and the number of
    ``unfitted_meters`` in the input, which is also reported in a warning.
    """
    store = StageStore(spark, output_dir)
    result = rank_meters(
        spark, table_path(data_dir, "consumption_daily"), store.folder, settings
    )
    scored_day_counts = result.ranking.select("meter_id", lit(0).cast("long"))
    if result.report.dataset_valid:
        scored_day_counts = (
            store.read("stl").groupBy("meter_id").agg(count("stl_anomaly_score"))
        )
    ranking = result.ranking.join(
        scored_day_counts.toDF("meter_id", "stl_scored_days"), "meter_id"
    )
    return ranking.withColumn(
        "unfitted_meters", lit(result.unfitted_meters).cast("long")
    )
