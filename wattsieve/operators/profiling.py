"""Data profiling and quality checks for stored readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    exists,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lead,
    lit,
    percentile,
    percentile_approx,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from wattsieve.functions.draws import uniform
from wattsieve.functions.frames import alias_columns, true_condition_names, merge_by_key
from wattsieve.functions.quantiles import exact_quantiles, large_group_quantiles
from wattsieve.functions.ranking import top_n_per_group
from wattsieve.functions.runs import find_flat_runs, series_window
from wattsieve.operators.validation import (
    SCALE_QUANTILES,
    coverage_aggregates,
    history_issue_conditions,
)
from wattsieve.settings import ValidationSettings
from wattsieve.sources.tables import READING_KEY


def profile_dataset(readings: DataFrame) -> DataFrame:
    """Return one row with row and meter counts, date range, and whether ground truth is present."""
    return readings.agg(
        *alias_columns(
            row_count=count("*"),
            meter_count=count_distinct("meter_id"),
            date_min=F.min("reading_date"),
            date_max=F.max("reading_date"),
            has_generated_anomaly=lit("generated_anomaly" in readings.columns),
        )
    )


def history_coverage(
    readings: DataFrame, settings: ValidationSettings = ValidationSettings()
) -> DataFrame:
    """Report each meter's history length and completeness, and flag validation issues."""
    issues = history_issue_conditions(settings)
    coverage = readings.groupBy("meter_id").agg(*alias_columns(**coverage_aggregates()))
    return coverage.withColumns(
        {
            "is_short": issues["insufficient_history"],
            "is_sparse": issues["sparse_meters"],
        }
    )


def find_longest_flatlines(
    readings: DataFrame, settings: ValidationSettings = ValidationSettings()
) -> DataFrame:
    """Return each meter's longest run of equal readings, breaking ties by earliest start."""
    order = [desc("run_length"), "run_start"]
    longest_runs = top_n_per_group(
        find_flat_runs(readings), ["meter_id"], order, 1
    ).drop("place")
    return longest_runs.withColumn(
        "is_flatline", col("run_length") >= settings.flatline_run
    )


def check_unit_scale(
    materialized_df: DataFrame, settings: ValidationSettings = ValidationSettings()
) -> DataFrame:
    """Report the per-meter and overall median and 99th percentile to detect unit errors."""
    probabilities = list(SCALE_QUANTILES.values())
    overall_quantiles = exact_quantiles(
        materialized_df, "consumption_kwh", probabilities
    )
    meter_quantiles = percentile("consumption_kwh", probabilities)
    return materialized_df.groupBy("meter_id").agg(
        *alias_columns(
            p50_kwh=meter_quantiles[0],
            p99_kwh=meter_quantiles[1],
            too_high=meter_quantiles[1] > settings.max_p99_kwh,
            too_low=meter_quantiles[0] < settings.min_p50_kwh,
            overall_p50_kwh=lit(overall_quantiles[0]).cast("double"),
            overall_p99_kwh=lit(overall_quantiles[1]).cast("double"),
        )
    )


def describe_consumption(
    materialized_df: DataFrame, by: Sequence[str] = ("customer_type",)
) -> DataFrame:
    """Compute counts and the mean, stddev, min, max and exact quartiles of consumption by group."""
    kwh = "consumption_kwh"
    counts = alias_columns(row_count=count("*"), meter_count=count_distinct("meter_id"))
    stats = alias_columns(
        mean_kwh=avg(kwh),
        std_kwh=stddev_samp(kwh),
        min_kwh=F.min(kwh),
        max_kwh=F.max(kwh),
    )
    basic_stats = materialized_df.groupBy(*by).agg(*counts, *stats)
    quartiles = {"p25_kwh": 0.25, "p50_kwh": 0.50, "p75_kwh": 0.75}
    summary = merge_by_key(
        [basic_stats, large_group_quantiles(materialized_df, by, kwh, quartiles)], by
    )
    return summary.select(*basic_stats.columns[:-1], *quartiles, "max_kwh")


def sketch_regions(readings: DataFrame) -> DataFrame:
    """Profile each region in one pass with fixed-size sketches; null regions become "unknown".

    The meter count is typically within 1%, and quantiles have a rank error of at most 0.05%.
    """
    quantiles = percentile_approx(
        "consumption_kwh", list(SCALE_QUANTILES.values()), 2000
    )
    return (
        readings.fillna("unknown", ["region_id"])
        .groupBy("region_id")
        .agg(
            *alias_columns(
                row_count=count("*"),
                date_min=F.min("reading_date"),
                date_max=F.max("reading_date"),
                meter_estimate=hll_sketch_estimate(
                    hll_sketch_agg(xxhash64("meter_id"), 14)
                ),
                p50_kwh=quantiles[0],
                p99_kwh=quantiles[1],
            )
        )
    )


def fill_calendar(readings: DataFrame) -> DataFrame:
    """Resample each meter to daily rows from first to last reading, interpolating gaps linearly."""
    meter_window = series_window()
    kwh = col("consumption_kwh")
    offset = col("offset")
    step = col("days_to_next")
    days_to_next = coalesce(
        datediff(lead("reading_date").over(meter_window), "reading_date"), lit(1)
    )
    intervals = readings.withColumns(
        {"days_to_next": days_to_next, "next_kwh": lead(kwh).over(meter_window)}
    )
    interpolated = kwh + (col("next_kwh") - kwh) * offset / step
    return intervals.withColumn("offset", explode(sequence(lit(0), step - 1))).select(
        "meter_id",
        *alias_columns(
            reading_date=date_add("reading_date", offset),
            consumption_kwh=when(offset > 0, interpolated).otherwise(kwh),
            is_filled=offset > 0,
            gap_length=when(offset > 0, step - 1).otherwise(0).cast("long"),
        ),
    )


def reconcile_register(
    profiles: DataFrame, readings: DataFrame, feed: DataFrame
) -> DataFrame:
    """Reconcile the register, stored readings and feed, with one row per meter in any source."""
    customer_types = sort_array(collect_set("customer_type"))
    sources = [
        profiles.select(
            "meter_id",
            col("customer_type").alias("declared"),
            lit(True).alias("listed"),
        ),
        readings.groupBy("meter_id").agg(
            *alias_columns(days=count("*"), types=customer_types)
        ),
        feed.groupBy("meter_id").agg(count_distinct("message_id").alias("messages")),
    ]
    has_conflict = exists("types", lambda stored_type: stored_type != col("declared"))
    return (
        merge_by_key(sources, ["meter_id"])
        .dropna(subset="meter_id")
        .select(
            "meter_id",
            *alias_columns(
                is_registered=col("listed").isNotNull(),
                stored_days=coalesce("days", lit(0)),
                feed_messages=coalesce("messages", lit(0)),
                stored_types=coalesce("types", array()),
                type_conflict=has_conflict.eqNullSafe(True),
            ),
        )
    )


def example_series(
    materialized_df: DataFrame,
    customer_types: Sequence[str] = ("residential", "commercial"),
) -> DataFrame:
    """Return all readings for the first meter of each given type and the most anomalous meter."""
    per_meter = materialized_df.groupBy("meter_id").agg(
        count_if("generated_anomaly").alias("true_days"),
        *[
            bool_or(col("customer_type") == type_name).alias(type_name)
            for type_name in customer_types
        ],
    )
    meter = col("meter_id")
    most_anomalous = F.min(when(col("true_days") > 0, struct(-col("true_days"), meter)))
    first_by_type = {
        type_name: F.min(when(col(type_name), meter)) for type_name in customer_types
    }
    example_ids = per_meter.agg(
        *alias_columns(**first_by_type, most_anomalous=most_anomalous["meter_id"])
    ).first()
    roles = true_condition_names(
        {
            role: meter == lit(meter_id)
            for role, meter_id in example_ids.asDict().items()
        }
    )
    series = materialized_df.filter(
        meter.isin([meter_id for meter_id in example_ids if meter_id is not None])
    )
    return series.select(explode(roles).alias("example_role"), "*")


def sample_readings(
    materialized_df: DataFrame, size: int = 500, seed: int = 42
) -> DataFrame:
    """Sample reproducibly without replacement by taking the rows with the smallest random keys."""
    random_key = uniform(seed, "sample", *READING_KEY)
    # Filter out large keys during the scan. The probability of too few rows is below 1e-40.
    candidates = materialized_df.filter(
        random_key * materialized_df.count() < 4 * size + 100
    )
    return candidates.orderBy(random_key, *READING_KEY).limit(size)
