"""Provide main pipeline results to downstream jobs with minimal recomputation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattsieve.functions.runs import repartition_by_series
from wattsieve.functions.series import SeriesPipeline
from wattsieve.operators.hybrid import (
    SCORE_COLUMNS,
    hybrid_flags,
    prefilter_candidates,
    score_with_both,
)
from wattsieve.operators.incidents import cluster_incidents
from wattsieve.operators.risk import meter_risk
from wattsieve.operators.rolling import rolling_zscore
from wattsieve.plans import stages
from wattsieve.plans.origins import compute_stage_fingerprints
from wattsieve.session import limit_batches_by_row_count
from wattsieve.settings import RunSettings
from wattsieve.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    temporary_tables,
)
from wattsieve.sources.stages import StageStore
from wattsieve.sources.tables import (
    OPTIONAL_COLUMNS,
    READING_KEY,
    load_readings,
    load_table,
    table_path,
)


def _with_key_and_score_columns(extra_columns: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*READING_KEY, *extra_columns, *SCORE_COLUMNS]))


class RunResults:
    """Main pipeline results for the readings in a data directory.

    A stage in the output directory is reused if it was built from the same files and parameters.
    Otherwise it is computed from the nearest up-to-date stage, or from the readings with a single
    shuffle and only the required columns. Stages are written only when requested through ``stage``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        settings: RunSettings,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.store = StageStore(spark, output_dir)
        readings_path = table_path(data_dir, "consumption_daily")
        self._origins = (
            compute_stage_fingerprints(spark, readings_path, settings)
            if output_dir
            else {}
        )
        self._recorded: set[str] = set()

    def _is_finished(self, name: str) -> bool:
        if name in self._recorded:
            return True
        return name in self._origins and self.store.is_current(
            name, self._origins[name]
        )

    def scored_days(self, *extra_columns: str) -> DataFrame:
        """Return both detectors' scores for every reading, plus ``extra_columns``."""
        columns = _with_key_and_score_columns(extra_columns)
        if self._is_finished("hybrid") and set(extra_columns) <= set(
            self.store.read("hybrid").columns
        ):
            return self.store.read("hybrid").select(columns)
        if self._is_finished("stl"):
            scored_df = self.store.read("stl")
            scored_df = (
                scored_df
                if self.store.bucket_count("stl")
                else repartition_by_series(scored_df)
            )
            scored_df = rolling_zscore(scored_df, self.settings.rolling)
        else:
            optional_columns = [
                name for name in extra_columns if name in OPTIONAL_COLUMNS
            ]
            readings = load_readings(self.spark, self.data_dir, *optional_columns)
            scored_df = score_with_both(readings, self.settings)
        with limit_batches_by_row_count(self.spark):
            return materialize(scored_df.select(columns))

    def hybrid_days(self, *extra_columns: str) -> DataFrame:
        """Return ``scored_days`` with the ``hybrid_candidate`` flag and its threshold."""
        if self._is_finished("hybrid") and not extra_columns:
            return self.store.read("hybrid")
        return hybrid_flags(
            self.scored_days(*extra_columns), self.settings.hybrid_quantile
        )

    def candidate_days(self) -> DataFrame:
        """Return the candidates in ``hybrid_days``. All days are scored, but few materialized."""
        if self._is_finished("hybrid") or self._is_finished("stl"):
            return self.hybrid_days().filter("hybrid_candidate")
        readings = load_readings(self.spark, self.data_dir)
        quantile = self.settings.hybrid_quantile
        pipeline = score_with_both(SeriesPipeline(readings), self.settings)
        with limit_batches_by_row_count(self.spark):
            prefiltered_df, excluded = prefilter_candidates(pipeline, quantile)
        return hybrid_flags(prefiltered_df, quantile, left_out=excluded).filter(
            "hybrid_candidate"
        )

    def _hybrid_table(self) -> DataFrame:
        """Return ``hybrid_days`` with all input columns, intended for a single read."""
        input_columns = "consumption_kwh", *OPTIONAL_COLUMNS
        if self._is_finished("stl"):
            return self.hybrid_days(*input_columns)
        readings = load_readings(self.spark, self.data_dir, *OPTIONAL_COLUMNS)
        pipeline = score_with_both(SeriesPipeline(readings), self.settings)
        with limit_batches_by_row_count(self.spark):
            scored_df, stl_scores = pipeline.materialize(
                _with_key_and_score_columns(input_columns), "stl_anomaly_score"
            )
        return hybrid_flags(scored_df, self.settings.hybrid_quantile, scores=stl_scores)

    def _incidents(self) -> DataFrame:
        if self._is_finished("incidents"):
            return self.store.read("incidents")
        return cluster_incidents(self.candidate_days(), self.settings.gap_days)

    def incidents(self) -> DataFrame:
        """Return the incidents, materialized for repeated reads."""
        return materialize_and_clean_up(self.spark, self._incidents)

    def stage(self, name: str) -> DataFrame:
        """Return a stage table (up to ``meter_risk``), writing it first if missing or stale."""
        store = self.store
        load_consumption = partial(
            load_table, self.spark, self.data_dir, "consumption_daily"
        )

        def write_rolling():
            if self._is_finished("stl"):
                return stages.run_rolling_after_stl(store, self.settings)
            return stages.run_rolling(store, load_consumption(), self.settings)

        write_stage = {
            "rolling": write_rolling,
            "stl": lambda: stages.run_stl(store, load_consumption(), self.settings),
            "hybrid": lambda: stages.store_hybrid(store, self._hybrid_table()),
            "incidents": lambda: store.write(name, self._incidents()),
            "meter_risk": lambda: store.write(
                name, meter_risk(self._incidents(), self.settings.weights)
            ),
        }[name]
        if not self._is_finished(name):
            with temporary_tables(self.spark):
                write_stage()
            self.record(name)
        return store.read(name)

    def record(self, name: str) -> None:
        """Mark a stored stage as up to date for the current readings and settings."""
        self._recorded.add(name)
        if self._origins:
            self.store.record_origin(name, self._origins[name])
