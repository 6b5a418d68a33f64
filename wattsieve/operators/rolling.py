"""Rolling z-score detectors for consumption spikes and drops."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    nanvl,
    sqrt,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from wattsieve.functions.parcels import find_group_starts
from wattsieve.functions.parsing import finite_or_null
from wattsieve.functions.robust import TOLERANCE
from wattsieve.functions.runs import series_window
from wattsieve.functions.series import Readings, SeriesPipeline
from wattsieve.settings import RollingSettings

# The code generated for longer windows would be too large for the JVM to compile.
MAX_LAGGED_WINDOW = 28


def _z_score(frame: WindowSpec, min_readings: int) -> Column:
    """Return the signed z-score over ``frame``; null for too few readings or zero variance."""
    kwh = col("consumption_kwh")
    score = try_divide(kwh - avg(kwh).over(frame), stddev_samp(kwh).over(frame))
    return when(count(kwh).over(frame) >= min_readings, score)


def _lagged_z_score(lag_cols: Sequence[str]) -> Column:
    """Return the signed z-score over a window of the current reading and ``lag_cols``.

    Summing differences is numerically stable at any magnitude and gives a constant window exactly
    zero variance. The differences are inlined because, as separate columns, any filter on the
    score would make Spark infer a constraint for every subset of them.
    """
    window_size = len(lag_cols) + 1
    diffs = [f"(consumption_kwh - {name})" for name in lag_cols]
    mean = expr(" + ".join(diffs)) / window_size
    sum_squares = expr(" + ".join(f"{diff} * {diff}" for diff in diffs))
    return try_divide(
        mean, sqrt((sum_squares - window_size * mean**2) / (window_size - 1))
    )


def with_rolling_scores(
    readings: DataFrame,
    score_settings: Mapping[str, RollingSettings],
    by: Sequence[str] = ("meter_id",),
) -> DataFrame:
    """Add an absolute rolling z-score column for each entry in ``score_settings``.

    Scores use the sample standard deviation and are null for incomplete or constant windows. Spark
    recomputes a sliding frame for every row, so typical short windows use ``lag`` instead, which
    halves their cost.
    """
    kwh = col("consumption_kwh").cast("double")
    window = series_window(by)
    lags, z_scores = {}, {}
    for name, settings in score_settings.items():
        if settings.include_current and settings.window <= MAX_LAGGED_WINDOW:
            window_lags = {
                f"_lag_{offset}": offset for offset in range(1, settings.window)
            }
            lags.update(window_lags)
            z_scores[name] = _lagged_z_score(list(window_lags))
        else:
            frame_end = 0 if settings.include_current else -1
            frame = window.rowsBetween(frame_end - settings.window + 1, frame_end)
            z_scores[name] = _z_score(frame, settings.window)
    lag_cols = {name: lag(kwh, offset).over(window) for name, offset in lags.items()}
    abs_scores = {
        name: nanvl(F.abs(z_score), lit(None)) for name, z_score in z_scores.items()
    }
    return readings.withColumns(lag_cols).withColumns(abs_scores).drop(*lag_cols)


def _score_sorted_rows(
    table: pa.Table, settings: RollingSettings, by: Sequence[str]
) -> np.ndarray:
    """Score rows sorted by series and date as ``with_rolling_scores`` does, with NaN for null."""
    kwh = table["consumption_kwh"].cast(pa.float64()).to_numpy()
    window_size = settings.window
    padded = np.r_[np.full(settings.reach, np.nan), kwh]
    latest, *lagged = (
        padded[start : start + len(kwh)] for start in reversed(range(window_size))
    )
    sum_diffs, sum_squares = np.zeros((2, len(kwh)))
    with np.errstate(all="ignore"):
        for values in lagged:
            diff = latest - values
            sum_diffs += diff
            sum_squares += diff * diff
        mean = sum_diffs / window_size
        stddev = np.sqrt((sum_squares - window_size * mean**2) / (window_size - 1))
        scores = np.abs((kwh - latest + mean) / stddev)
    starts = find_group_starts(table, by, nulls_match=True)
    position = np.arange(len(kwh)) - np.repeat(starts, np.diff(starts, append=len(kwh)))
    return np.where((position < settings.reach) | (stddev == 0), np.nan, scores)


def _score_batches(
    batches: Iterator[pa.RecordBatch], settings: RollingSettings, by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Append the score and flag to sorted batches, carrying lookback rows between batches."""
    lookback = []
    for batch in batches:
        table = pa.Table.from_batches(
            [*lookback, batch.select([*by, "consumption_kwh"])]
        )
        scores = _score_sorted_rows(table, settings, by)[len(table) - len(batch) :]
        lookback = table[-settings.reach :].to_batches()
        new_cols = pa.array(scores, mask=np.isnan(scores)), pa.array(
            scores > settings.threshold
        )
        names = [*batch.schema.names, "anomaly_score", "predicted_anomaly"]
        yield pa.record_batch([*batch.columns, *new_cols], names)


def rolling_zscore(
    readings: Readings,
    settings: RollingSettings = RollingSettings(),
    by: Sequence[str] = ("meter_id",),
) -> Readings:
    """Add ``anomaly_score`` and ``predicted_anomaly``. Missing days are skipped, not filled.

    A ``SeriesPipeline`` already provides sorted series, so it is scored without a Spark window.
    """
    if isinstance(readings, SeriesPipeline):
        step = partial(_score_batches, settings=settings, by=readings.by)
        return readings.then(step, "anomaly_score double, predicted_anomaly boolean")
    scored = with_rolling_scores(readings, {"anomaly_score": settings}, by)
    is_anomaly = coalesce(col("anomaly_score") > settings.threshold, lit(False))
    return scored.withColumn("predicted_anomaly", is_anomaly)


def score_against_prior_days(
    readings: DataFrame,
    *,
    days: int = 14,
    min_readings: int = 7,
    threshold: float = 3.0,
) -> DataFrame:
    """Add ``baseline_days``, ``signed_score`` and ``direction`` based on prior calendar days.

    The baseline excludes the current reading, so a spike can't mask itself. Readings from before
    a long gap fall outside the window.
    """
    baseline_window = (
        Window.partitionBy("meter_id").orderBy("day_no").rangeBetween(-days, -1)
    )
    scored = readings.withColumn("day_no", unix_date("reading_date")).withColumns(
        {
            "baseline_days": count("consumption_kwh").over(baseline_window),
            "signed_score": _z_score(baseline_window, min_readings),
        }
    )
    score = finite_or_null(col("signed_score"))
    cutoff = threshold + TOLERANCE
    direction = when(score > cutoff, "spike").when(score < -cutoff, "drop")
    return scored.withColumns({"signed_score": score, "direction": direction}).drop(
        "day_no"
    )
