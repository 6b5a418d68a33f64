"""Gaps-and-islands helpers for finding runs of consecutive rows in a time series.

A series has at most one row per date, so window partition size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, first, lag, when

from wattsieve.session import SHUFFLE_PARTITIONS
from wattsieve.sources.files import estimate_input_bytes


def series_task_count(df: DataFrame) -> int | None:
    """Return the number of tasks needed to sort ``df``, or None if one task is enough.

    A reading is about 40x larger during a sort than in Parquet, so partitions sized by compressed
    bytes would spill. The result is rounded up to a multiple of the session's shuffle partitions.
    """
    conf = df.sparkSession.conf
    min_tasks = -(
        -estimate_input_bytes(df)
        // int(conf.get("spark.wattsieve.bytesPerTask", "4194304"))
    )
    shuffle_partitions = int(conf.get(SHUFFLE_PARTITIONS))
    return (
        -(-min_tasks // shuffle_partitions) * shuffle_partitions
        if min_tasks > 1
        else None
    )


def repartition_by_series(
    df: DataFrame, by: Sequence[str] = ("meter_id",)
) -> DataFrame:
    """Repartition by series key, scaling the partition count to keep partition size bounded.

    Spark skips the shuffle if an earlier step already produced the same partitioning.
    """
    num_tasks = series_task_count(df)
    return df.repartition(num_tasks, *by) if num_tasks else df.repartition(*by)


def series_window(by: Sequence[str] = ("meter_id",)) -> WindowSpec:
    """Return a window per series (per meter by default), ordered by date with nulls last."""
    return Window.partitionBy(*by).orderBy(col("reading_date").asc_nulls_last())


def with_segment_numbers(
    df: DataFrame, window: WindowSpec, continues_segment: Column, output_col: str
) -> DataFrame:
    """Add a segment number that increments wherever ``continues_segment`` is false or null."""
    flagged_df = df.withColumn(output_col, when(continues_segment, 0).otherwise(1))
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return flagged_df.withColumn(output_col, F.sum(output_col).over(running_window))


def with_chain_numbers(
    df: DataFrame, max_gap_days: Column | int, by: Sequence[str] = ("meter_id",)
) -> DataFrame:
    """Add ``chain_no``, which increments when adjacent dates are over ``max_gap_days`` apart."""
    window = series_window(by)
    gap_days = datediff("reading_date", lag("reading_date").over(window))
    return with_segment_numbers(df, window, gap_days <= max_gap_days, "chain_no")


def with_run_numbers(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``run_no``, which increments when consumption changes. A null always starts a new run."""
    is_unchanged = col("consumption_kwh") == lag("consumption_kwh").over(window)
    return with_segment_numbers(df, window, is_unchanged, "run_no")


def find_flat_runs(readings_df: DataFrame) -> DataFrame:
    """Return one row per meter and run of constant consumption. Date gaps do not end a run."""
    return summarise_runs(
        with_run_numbers(repartition_by_series(readings_df), series_window())
    )


def summarise_runs(numbered_df: DataFrame) -> DataFrame:
    """Return the date range, length and consumption value for each meter and ``run_no``."""
    runs = numbered_df.groupBy("meter_id", "run_no")
    return runs.agg(
        F.min("reading_date").alias("run_start"),
        F.max("reading_date").alias("run_end"),
        count("*").alias("run_length"),
        first("consumption_kwh").alias("run_kwh"),
    ).drop("run_no")
