"""Build training examples for predicting whether a new consumption drift will persist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lag,
    lead,
    lit,
    percentile,
    sort_array,
    stddev_samp,
    unix_date,
    weekday,
    when,
)

from wattsieve.functions.frames import alias_columns
from wattsieve.functions.runs import series_window

DRIFT_FEATURES = [
    "onset_ratio",
    "weakest_ratio",
    "latest_ratio",
    "onset_spread",
    "onset_score",
    "baseline_variation",
    "ratio_before",
    "weekday",
]


def detect_drift_onsets(
    readings: DataFrame,
    *,
    baseline: int = 28,
    onset: int = 3,
    horizon: int = 7,
    shift: float = 1.3,
) -> DataFrame:
    """Return one row per drift at its earliest detection date, with point-in-time features.

    A drift starts when ``onset`` consecutive readings are all above ``shift`` times the mean of the
    preceding ``baseline`` readings, or all below that mean divided by ``shift``. The ``continued``
    label is true if the median of the next ``horizon`` readings is still beyond the same threshold.
    It is null until those readings exist; ``outcome_date`` is the date of the last one.
    """
    kwh = col("consumption_kwh")
    meter_window = series_window()
    baseline_window = meter_window.rowsBetween(1 - onset - baseline, -onset)
    onset_window = meter_window.rowsBetween(1 - onset, 0)
    baseline_kwh = col("baseline_kwh")
    onset_min = col("lowest")
    onset_max = col("highest")
    with_stats = readings.withColumns(
        {
            "baseline_kwh": when(
                count(kwh).over(baseline_window) == baseline,
                avg(kwh).over(baseline_window),
            ),
            "baseline_sd": stddev_samp(kwh).over(baseline_window),
            "onset_kwh": avg(kwh).over(onset_window),
            "lowest": F.min(kwh).over(onset_window),
            "highest": F.max(kwh).over(onset_window),
            "kwh_before": lag(kwh, onset).over(meter_window),
            "start_date": lag("reading_date", onset - 1).over(meter_window),
            "outcome_date": lead("reading_date", horizon).over(meter_window),
            "following": array(
                *[
                    lead(kwh, offset).over(meter_window)
                    for offset in range(1, horizon + 1)
                ]
            ),
        }
    )
    raw_direction = when(onset_min > baseline_kwh * shift, "up").when(
        onset_max < baseline_kwh / shift, "down"
    )
    # Skip unstable baselines whose standard deviation is at least their mean, e.g. idle meters.
    direction = when(baseline_kwh > col("baseline_sd"), raw_direction)
    is_new = ~lag("direction").over(meter_window).eqNullSafe(col("direction"))
    onsets = with_stats.withColumn("direction", direction).withColumn("is_new", is_new)

    is_upward = col("direction") == "up"
    horizon_values = sort_array("following")
    median_kwh = (horizon_values[(horizon - 1) // 2] + horizon_values[horizon // 2]) / 2
    continued = when(is_upward, median_kwh > baseline_kwh * shift).otherwise(
        median_kwh < baseline_kwh / shift
    )
    return onsets.filter(col("direction").isNotNull() & col("is_new")).select(
        "meter_id",
        "start_date",
        "direction",
        "baseline_kwh",
        "outcome_date",
        *alias_columns(
            noticed_date=col("reading_date"),
            continued=when(col("outcome_date").isNotNull(), continued),
            onset_ratio=col("onset_kwh") / baseline_kwh,
            weakest_ratio=when(is_upward, onset_min).otherwise(onset_max)
            / baseline_kwh,
            latest_ratio=kwh / baseline_kwh,
            onset_spread=(onset_max - onset_min) / baseline_kwh,
            onset_score=F.abs(col("onset_kwh") - baseline_kwh)
            / (col("baseline_sd") + 0.01 * baseline_kwh),
            baseline_variation=col("baseline_sd") / baseline_kwh,
            ratio_before=col("kwh_before") / baseline_kwh,
            weekday=weekday("reading_date"),
        ),
    )


def split_by_time(drifts: DataFrame, test_share: float = 0.25) -> DataFrame:
    """Add ``split_name``, holding out the latest drifts as the test set.

    To prevent leakage, "train" contains only drifts whose outcome predates the first "test" drift's
    detection. Drifts that span the cutoff are "unused", and those without an outcome are "open".
    """
    # Dates have low cardinality, so the built-in exact percentile uses little memory.
    cutoff = drifts.agg(percentile(unix_date("noticed_date"), 1 - test_share)).first()[
        0
    ]
    split = (
        when(col("continued").isNull(), "open")
        .when(unix_date("noticed_date") >= lit(cutoff), "test")
        .when(unix_date("outcome_date") < lit(cutoff), "train")
        .otherwise("unused")
    )
    return drifts.withColumn("split_name", split)
