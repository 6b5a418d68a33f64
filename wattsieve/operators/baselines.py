"""Lightweight detectors that score readings against monthly, weather and regional peer baselines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    median,
    month,
    percentile,
    regr_slope,
    try_divide,
    when,
)

from wattsieve.functions.parsing import finite_or_null
from wattsieve.functions.robust import (
    TOLERANCE,
    robust_z,
    with_group_mad,
    with_robust_score,
)
from wattsieve.functions.runs import repartition_by_series
from wattsieve.sources.scratch import materialize


def score_against_monthly_median(
    readings: DataFrame,
    *,
    meter_quantile: float = 0.98,
    by: Sequence[str] = ("meter_id",),
) -> DataFrame:
    """Add ``residual``, ``seasonal_score`` and ``is_flagged`` as a lightweight alternative to STL.

    The seasonal baseline is the meter's median for the calendar month across all years, so no long
    history is needed. The score is the residual's robust z-score within the meter. A day is flagged
    if its score exceeds the ``meter_quantile`` of the meter's scores.
    """
    kwh = col("consumption_kwh")
    abs_residual = F.abs("residual")
    meter_window = Window.partitionBy(*by)
    month_window = Window.partitionBy(*by, month("reading_date"))
    # Residuals have median 0 within each month, and therefore within each meter. One pass over
    # the absolute residuals thus yields both the MAD and the flag threshold.
    percentiles = percentile(abs_residual, [0.5, meter_quantile]).over(meter_window)
    mad = col("_spread")[0]
    threshold = col("_spread")[1]
    margin = col("seasonal_score") - robust_z(threshold, mad)
    return (
        # Repartition by meter first so the monthly and per-meter windows share one exchange.
        repartition_by_series(readings, by)
        .withColumn("residual", kwh - median(kwh).over(month_window))
        .withColumn("_spread", percentiles)
        .withColumn("seasonal_score", robust_z(abs_residual, mad))
        .withColumn("is_flagged", coalesce(margin > TOLERANCE, lit(False)))
        .drop("_spread")
    )


def score_against_weather(readings: DataFrame, *, min_readings: int = 30) -> DataFrame:
    """Regress each meter's consumption on temperature by least squares and score the residuals.

    Returns the readings that have a temperature, adding ``kwh_per_degree``, ``expected_kwh`` and
    ``weather_score``. These are null for meters with fewer than ``min_readings`` such readings or
    with a constant temperature.
    """
    kwh = col("consumption_kwh")
    temperature = col("temperature_c")
    meter_window = Window.partitionBy("meter_id")
    has_min_readings = count(kwh).over(meter_window) >= min_readings
    regression_cols = {
        "kwh_per_degree": when(
            has_min_readings, regr_slope(kwh, temperature).over(meter_window)
        ),
        "mean_kwh": avg(kwh).over(meter_window),
        "warmer": temperature - avg(temperature).over(meter_window),
    }
    fitted = (
        readings.filter(finite_or_null(temperature).isNotNull())
        .withColumns(regression_cols)
        .withColumn(
            "expected_kwh", col("mean_kwh") + col("kwh_per_degree") * col("warmer")
        )
        .withColumn("unexplained", kwh - col("expected_kwh"))
    )
    scored = with_robust_score(fitted, "unexplained", "weather_score")
    return scored.drop("mean_kwh", "warmer", "unexplained")


def find_peer_outliers(
    readings: DataFrame, *, min_peers: int = 5, threshold: float = 3.5
) -> DataFrame:
    """Return the readings that are outliers for their region and day.

    Consumption is normalized by each meter's median. Peers share weather and outages, so any
    remaining deviation is specific to the meter.
    """
    median_kwh = median("consumption_kwh").over(Window.partitionBy("meter_id"))
    normalized = readings.select(
        "meter_id",
        "reading_date",
        "region_id",
        try_divide("consumption_kwh", median_kwh).alias("relative_use"),
    )
    normalized = materialize(normalized.dropna(subset=["region_id", "relative_use"]))
    scored = with_group_mad(
        normalized, ["region_id", "reading_date"], "relative_use"
    ).select(
        *normalized.columns,
        col("group_size").alias("peer_count"),
        col("median").alias("peer_median"),
        robust_z(col("relative_use") - col("median"), col("mad")).alias("peer_score"),
    )
    return scored.filter(
        (col("peer_count") >= min_peers) & (F.abs("peer_score") > threshold)
    )
