"""Seasonal-trend (STL) detector for gradual drifts that a short rolling window would miss.

Spark shuffles the readings by meter. Each task then streams through its meters a few hundred at a
time, so its memory use doesn't depend on the size of the input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from wattsieve.functions.loess import decompose_stl
from wattsieve.functions.parcels import find_group_starts
from wattsieve.functions.robust import NORMAL_MAD, TOLERANCE
from wattsieve.functions.series import Readings, SeriesPipeline
from wattsieve.settings import StlSettings

ADDED_COLUMNS = """
    trend double, seasonal double, residual double, stl_anomaly_score double,
    stl_predicted_anomaly boolean, stl_error string"""
DETECTOR_COLUMNS = [
    "residual",
    "stl_anomaly_score",
    "stl_predicted_anomaly",
    "stl_error",
]

# Buffering more meters makes the series lengths within each batch more uniform.
ROWS_PER_FIT = 800_000
# Rows smoothed per batch, small enough to fit in the CPU cache.
ROWS_PER_BATCH = 60_000


def _rebatch_by_meter(
    batches: Iterator[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables of about ``ROWS_PER_FIT`` rows at meter boundaries."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while table.num_rows > ROWS_PER_FIT:
            starts = find_group_starts(table, by)
            if starts[-1] < ROWS_PER_FIT:
                break
            split_index = starts[np.searchsorted(starts, ROWS_PER_FIT)]
            yield table[:split_index]
            table = table[split_index:]
        pending = table.to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _fit_failure_reasons(
    table: pa.Table, kwh: np.ndarray, starts: np.ndarray, min_readings: int
) -> pa.Array:
    """Return the first reason each meter can't be fitted, or null if it can be."""
    failures = {
        "no_meter_id": table["meter_id"].is_null().to_numpy()[starts],
        "too_few_readings": np.diff(starts, append=len(kwh)) < min_readings,
        "unusable_values": np.logical_or.reduceat(~np.isfinite(kwh), starts),
    }
    first_reason = np.select(list(failures.values()), list(failures), "")
    return pa.array(first_reason, mask=first_reason == "")


def _batch_by_length(lengths: np.ndarray, can_fit: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of the meters selected by ``can_fit``, in batches of similar length.

    This limits padding, since each series is padded to the longest in its batch.
    """
    remaining = np.flatnonzero(can_fit)[np.argsort(-lengths[can_fit], kind="stable")]
    while remaining.size:
        max_length = lengths[remaining[0]]
        # Matrix multiplication is fastest on multiples of eight series.
        batch = remaining[: 8 * max(ROWS_PER_BATCH // (8 * max_length), 1)]
        batch = batch[2 * lengths[batch] > max_length]
        yield batch
        remaining = remaining[len(batch) :]


def _fit(
    kwh: np.ndarray, lengths: np.ndarray, can_fit: np.ndarray, settings: StlSettings
):
    """Fit trend and seasonal components for meters selected by ``can_fit``; others get NaN."""
    trend, seasonal = np.full((2, len(kwh)), np.nan)
    ends = np.cumsum(lengths)
    for batch in _batch_by_length(lengths, can_fit):
        indices = np.concatenate(
            list(map(np.arange, ends[batch] - lengths[batch], ends[batch]))
        )
        trend[indices], seasonal[indices] = decompose_stl(
            kwh[indices], lengths[batch], settings
        )
    return trend, seasonal


def _median(sorted_values: np.ndarray) -> float:
    lower = sorted_values[(len(sorted_values) - 1) // 2]
    upper = sorted_values[len(sorted_values) // 2]
    return lower if len(sorted_values) % 2 else (lower + upper) / 2


def _scores_and_threshold(residual: np.ndarray, quantile: float):
    """Return one meter's robust z-scores and their ``quantile``, or NaN if the MAD is near zero.

    Scores are monotonic in the absolute deviations, so one sort gives both the median absolute
    deviation (MAD) and the quantile.
    """
    abs_devs = np.abs(residual - _median(np.sort(residual)))
    sorted_devs = np.sort(abs_devs)
    position = (len(abs_devs) - 1) * quantile
    mad = _median(sorted_devs)
    if np.isnan(sorted_devs[-1]) or mad < TOLERANCE:
        return np.nan, np.nan
    lower, upper = (
        NORMAL_MAD * sorted_devs[[math.floor(position), math.ceil(position)]] / mad
    )
    nearest, offset = (
        (lower, position % 1) if position % 1 < 0.5 else (upper, position % 1 - 1)
    )
    return NORMAL_MAD * abs_devs / mad, nearest + (upper - lower) * offset


def _score_meters(
    table: pa.Table, settings: StlSettings, by: Sequence[str]
) -> pa.Table:
    """Append ``ADDED_COLUMNS`` to a sorted table of complete meter series.

    Scoring here, while each meter's residuals are in memory, avoids a second shuffle.
    """
    kwh = table["consumption_kwh"].cast(pa.float64()).to_numpy()
    starts = find_group_starts(table, by)
    lengths = np.diff(starts, append=len(kwh))
    failures = _fit_failure_reasons(table, kwh, starts, settings.needed_readings)
    can_fit = failures.is_null().to_numpy(zero_copy_only=False)

    trend, seasonal = _fit(kwh, lengths, can_fit, settings)
    residual = kwh - trend - seasonal
    score, threshold = np.full((2, len(kwh)), np.nan)
    for rows in map(slice, starts[can_fit], (starts + lengths)[can_fit]):
        score[rows], threshold[rows] = _scores_and_threshold(
            residual[rows], settings.meter_quantile
        )

    new_cols = {
        "trend": trend,
        "seasonal": seasonal,
        "residual": residual,
        "stl_anomaly_score": score,
        "stl_predicted_anomaly": score > threshold,
    }
    for name, values in new_cols.items():
        table = table.append_column(name, pa.array(values, mask=np.isnan(values)))
    meter_indices = np.repeat(np.arange(len(starts)), lengths)
    return table.append_column("stl_error", failures.take(meter_indices))


def stl_decompose(
    readings: Readings,
    settings: StlSettings = StlSettings(),
    by: Sequence[str] = ("meter_id",),
    *,
    is_arranged: bool = False,
) -> Readings:
    """Add ``trend``, ``seasonal`` and all the columns of ``stl_residual_detector``.

    Readings are indexed by position, so missing days shift the seasonal phase; use
    ``fill_calendar`` to prevent that. ``by`` lists the series key columns. ``is_arranged`` skips
    the shuffle and sort, so set it only for rows that come directly from another fit.
    """
    if not isinstance(readings, SeriesPipeline):
        return stl_decompose(SeriesPipeline(readings, by, is_arranged), settings).rows()
    by = readings.by

    def score_partition(batches):
        for table in _rebatch_by_meter(batches, by):
            yield from _score_meters(table, settings, by).to_batches()

    return readings.then(score_partition, ADDED_COLUMNS)


def stl_residual_detector(
    readings: Readings,
    settings: StlSettings = StlSettings(),
    by: Sequence[str] = ("meter_id",),
    *,
    is_arranged: bool = False,
) -> Readings:
    """Add ``residual``, ``stl_anomaly_score``, ``stl_predicted_anomaly`` and ``stl_error``.

    The score is the residual's robust z-score within its meter, and a day is flagged above the
    meter's own score quantile. A meter that can't be fitted keeps its rows, unscored and with the
    reason in ``stl_error``. Every input column passes through the tasks, so select first.
    """
    return stl_decompose(readings, settings, by, is_arranged=is_arranged).drop(
        "trend", "seasonal"
    )


def failed_fits(scored: DataFrame) -> DataFrame:
    """Return one row per meter that couldn't be fitted, with the reason and reading count."""
    failed = scored.filter(col("stl_error").isNotNull())
    return failed.groupBy("meter_id", "stl_error").agg(
        count("*").alias("reading_count")
    )
