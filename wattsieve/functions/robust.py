"""Robust z-scores: distance from the median in units of the median absolute deviation (MAD)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, median, when

from wattsieve.functions.frames import merge_by_key
from wattsieve.functions.quantiles import large_group_quantiles
from wattsieve.functions.skew import (
    broadcast_if_small,
    join_null_safe,
    split_large_groups,
)
from wattsieve.sources.scratch import materialize

# MAD of the standard normal distribution. Scaling by it makes the score comparable to a z-score.
NORMAL_MAD = 0.6745
# Floating-point tolerance: a smaller MAD counts as zero, and a smaller difference counts as a tie.
TOLERANCE = 1e-9


def robust_z(deviation: Column, mad: Column) -> Column:
    """Convert a deviation from the median to a robust z-score; null if the MAD is near zero."""
    return when(mad >= TOLERANCE, NORMAL_MAD * deviation / mad)


def with_series_mad(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Add ``group_size``, ``median`` and ``mad`` for groups known to be small, such as a meter."""
    window = Window.partitionBy(*by)
    df = df.withColumns(
        {
            "group_size": count(column).over(window),
            "median": median(column).over(window),
        }
    )
    return df.withColumn("mad", median(F.abs(col(column) - col("median"))).over(window))


def with_group_mad(
    materialized_df: DataFrame, by: Sequence[str], column: str
) -> DataFrame:
    """Add ``group_size``, ``median`` and ``mad`` for groups of any size."""
    small_df, large_df = split_large_groups(materialized_df, by)
    result_df = with_series_mad(small_df, by, column)
    if large_df is None:
        return result_df

    def join_group_stats(df, stats_df):
        return join_null_safe(df, broadcast_if_small(materialize(stats_df)), by, "left")

    sizes_df = large_df.groupBy(*by).agg(count(column).alias("group_size"))
    medians_df = large_group_quantiles(large_df, by, column, {"median": 0.5})
    large_df = join_group_stats(large_df, merge_by_key([sizes_df, medians_df], by))
    deviations_df = large_df.withColumn("_distance", F.abs(col(column) - col("median")))
    mads_df = large_group_quantiles(deviations_df, by, "_distance", {"mad": 0.5})
    return result_df.unionByName(join_group_stats(large_df, mads_df))


def with_robust_score(
    df: DataFrame, column: str, output_col: str, by: Sequence[str] = ("meter_id",)
) -> DataFrame:
    """Add the absolute robust z-score of ``column`` within each series."""
    score = F.abs(robust_z(col(column) - col("median"), col("mad")))
    return with_series_mad(df, by, column).select(*df.columns, score.alias(output_col))
