"""All tunable parameters of the main pipeline and their defaults."""

from __future__ import annotations

import math
from dataclasses import dataclass


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def _next_odd(number: float) -> int:
    return math.ceil(number) | 1


@dataclass(frozen=True)
class ValidationSettings:
    """Input validation thresholds. Only a short history fails validation; the other checks warn."""

    min_days: int = 30
    max_missing_ratio: float = 0.5
    flatline_run: int = 14
    max_p99_kwh: float = 100_000.0
    min_p50_kwh: float = 0.01
    unit_hint: str = "kWh"

    def __post_init__(self):
        _require(self.min_days >= 1, "min_days must be at least 1")
        _require(
            0 <= self.max_missing_ratio <= 1, "max_missing_ratio must lie from 0 to 1"
        )
        _require(self.flatline_run >= 1, "flatline_run must be at least 1")


@dataclass(frozen=True)
class RollingSettings:
    """Rolling z-score detector settings. ``window`` counts readings, not calendar days.

    A window that includes the current reading bounds the score by ``(window - 1) / sqrt(window)``,
    which is 3.47 by default; a higher threshold requires ``include_current=False``.
    """

    window: int = 14
    threshold: float = 3.0
    include_current: bool = True

    def __post_init__(self):
        _require(self.window >= 2, "window must be at least 2")

    @property
    def reach(self) -> int:
        """The lookback length: the number of preceding readings a score depends on."""
        return self.window - self.include_current


@dataclass(frozen=True)
class StlSettings:
    """Seasonal-trend (STL) detector settings. Unset values are derived from the period.

    By default a meter needs at least four cycles and 30 readings. With fewer, the local linear fits
    of the cycle-subseries overfit, and anomalies no longer appear in the residual.
    Use ``StlSettings.steady()`` for shorter histories.
    """

    period: int = 365
    seasonal_window: int = 7
    trend_window: int | None = None
    low_pass_window: int | None = None
    seasonal_degree: int = 1
    inner_passes: int = 2
    reweightings: int = 15
    min_readings: int | None = None
    meter_quantile: float = 0.98
    season_smoothing: int | None = None

    @classmethod
    def steady(cls, period: int = 365) -> StlSettings:
        """Return settings for any history over one cycle, with scores comparable across histories.

        The seasonal component has no slope across cycles and is smoothed over a quarter cycle. Each
        day's fit thus uses neighbouring days as well as the few other years, avoiding overfitting.
        """
        smoothing_window = max(3, _next_odd(period // 4))
        overrides = {
            "seasonal_degree": 0,
            "reweightings": 0,
            "season_smoothing": smoothing_window,
        }
        return cls(period, min_readings=period + 1, **overrides)

    def __post_init__(self):
        _require(self.period >= 2, "period must be at least 2")
        _require(self.seasonal_window >= 3, "windows must be odd and at least 3")
        windows = (*self.windows, self.season_smoothing or 3)
        _require(
            all(w >= 3 and w % 2 for w in windows), "windows must be odd and at least 3"
        )
        _require(self.seasonal_degree in (0, 1), "seasonal_degree must be 0 or 1")
        _require(self.inner_passes >= 1, "inner_passes must be at least 1")
        _require(self.reweightings >= 0, "reweightings must not be negative")
        _require(
            self.needed_readings >= self.period, "min_readings must cover one period"
        )
        _require(0 <= self.meter_quantile <= 1, "meter_quantile must lie from 0 to 1")

    @property
    def windows(self) -> tuple[int, int, int]:
        """The seasonal, trend and low-pass windows, defaulting to the STL paper's heuristics."""
        trend = self.trend_window or _next_odd(
            1.5 * self.period / (1 - 1.5 / self.seasonal_window)
        )
        return (
            self.seasonal_window,
            trend,
            self.low_pass_window or _next_odd(self.period + 1),
        )

    @property
    def needed_readings(self) -> int:
        """The minimum number of readings required to decompose a meter's series."""
        return (
            max(4 * self.period, 30) if self.min_readings is None else self.min_readings
        )


@dataclass(frozen=True)
class RiskWeights:
    """Weights of the rolling percentile, the STL percentile and the log of the incident days."""

    rolling: float = 0.6
    stl: float = 0.3
    duration: float = 0.1


@dataclass(frozen=True)
class RunSettings:
    """Settings for the full pipeline, from ingestion to ranking.

    ``date_format`` is a Spark datetime pattern. ``multi_line`` allows line breaks in quoted CSV
    fields, but limits parallelism to one task per file.
    """

    gate: ValidationSettings = ValidationSettings()
    rolling: RollingSettings = RollingSettings()
    stl: StlSettings = StlSettings()
    hybrid_quantile: float = 0.995
    gap_days: int = 2
    weights: RiskWeights = RiskWeights()
    date_format: str | None = None
    multi_line: bool = False

    def __post_init__(self):
        _require(0 <= self.hybrid_quantile <= 1, "hybrid_quantile must lie from 0 to 1")
        _require(self.gap_days >= 0, "gap_days must not be negative")


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a binary random forest classifier with balanced class weights."""

    trees: int = 300
    max_depth: int = 6
    min_leaf_rows: int = 5
    seed: int = 42
