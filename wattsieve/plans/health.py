"""Jobs that profile the stored readings and check their data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattsieve.operators import profiling
from wattsieve.operators.synthetic import monthly_shortfall
from wattsieve.operators.validation import build_dataset_report, flatten_reports
from wattsieve.settings import RunSettings
from wattsieve.sources.readings import read_raw_readings
from wattsieve.sources.tables import load_readings, load_table, table_path


def stored_readings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored readings in one row: row and meter counts, date range and label presence.

    Scans two columns once, as a quick check that a load delivered the expected data.
    """
    return profiling.profile_dataset(
        spark.read.parquet(table_path(data_dir, "consumption_daily"))
    )


def validate_stored_readings(
    spark: SparkSession, data_dir: str, *, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Validate all stored readings as a single dataset, without scoring them.

    Returns one row with the verdict, warnings and summary. This is a cheap way to check whether a
    full run would pass validation.
    """
    raw = read_raw_readings(spark, table_path(data_dir, "consumption_daily"))
    return flatten_reports(build_dataset_report(raw, settings.gate))


def meter_history_coverage(
    spark: SparkSession, data_dir: str, *, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Measure the length and completeness of each meter's stored history.

    Returns one row per meter. ``is_short`` (under 30 dates) flags meters that would fail
    validation, and ``is_sparse`` (over half the days missing) those with less reliable scores.
    """
    return profiling.history_coverage(load_readings(spark, data_dir), settings.gate)


def longest_flatline_runs(
    spark: SparkSession, data_dir: str, *, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Find each meter's longest run of identical readings, which can indicate a stuck meter.

    Returns one row per meter, breaking ties by earliest run. Missing days don't end a run, and
    ``is_flatline`` is set for runs of 14 or more readings.
    """
    return profiling.find_longest_flatlines(
        load_readings(spark, data_dir), settings.gate
    ).select("meter_id", "run_length", "run_start", "run_end", "run_kwh", "is_flatline")


def unit_scale_check(
    spark: SparkSession, data_dir: str, *, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Detect readings in the wrong unit using per-meter and dataset-wide quantiles.

    A single meter reporting Wh barely affects the dataset-wide quantiles used in validation.
    Returns one row per meter: ``too_high`` if its 99th percentile is above 100,000 and ``too_low``
    if its median is below 0.01.
    """
    return profiling.check_unit_scale(load_readings(spark, data_dir), settings.gate)


def calendar_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each meter's missing days so that gaps don't shift the seasonal phase.

    Returns one row per meter and day from its first reading to its last. Missing days are linearly
    interpolated and marked with ``is_filled`` and the gap length.
    """
    return profiling.fill_calendar(load_readings(spark, data_dir))


def meter_register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown meters, meters without data and customer types that don't match the register.

    Returns one row per meter id in the register, stored readings or feed, with its stored days,
    feed messages and the customer types found in its readings.
    """
    table_names = ("meter_profiles", "consumption_daily", "reading_feed")
    return profiling.reconcile_register(
        *[load_table(spark, data_dir, name) for name in table_names]
    )


def consumption_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily consumption statistics for each customer type, including exact quartiles.

    Returns one row per raw customer type value, including null, so that inconsistent spellings
    appear as separate groups.
    """
    return profiling.describe_consumption(
        load_readings(spark, data_dir, "customer_type")
    )


def approx_region_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a very large dataset cheaply with approximate meter counts and quantiles per region.

    Uses a single scan with fixed-size sketches. Returns one row per region; row counts and dates
    are exact.
    """
    return profiling.sketch_regions(load_readings(spark, data_dir, "region_id"))


def profile_shortfall_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metered and declared energy by month to detect sustained under-metering.

    Day-level detectors quickly adapt to a lower level, while the register's baseline is fixed.
    Returns one row per meter and month; ``metered_share`` covers only the days with a reading.
    """
    profiles = load_table(spark, data_dir, "meter_profiles")
    return monthly_shortfall(load_readings(spark, data_dir), profiles)


def example_meter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the full time series of a residential, a commercial and the most anomalous meter.

    Intended for plotting during exploratory analysis. Returns one row per role and reading; each
    customer type is represented by its smallest meter id.
    """
    readings = load_readings(spark, data_dir, "generated_anomaly", "customer_type")
    return profiling.example_series(readings).drop("customer_type")


def seeded_row_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 500 readings for spot checks.

    Sampling is uniform and deterministic: the same rows give the same sample regardless of storage
    order.
    """
    return profiling.sample_readings(
        load_readings(spark, data_dir, "region_id", "customer_type")
    )
