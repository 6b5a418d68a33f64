"""Exact, linearly interpolated quantiles for data of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module builds a
histogram instead, and refines only the bins that contain a target rank until each of them holds
one distinct value. Each pass scans one column with map-side aggregation. Two passes are typical,
and doubles never need more than five.

The input is read once per pass, so it should be materialized. Nulls and NaN are ignored.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnan,
    lit,
    log2,
    percentile,
    rint,
    signum,
    when,
)

from wattsieve.functions.frames import alias_columns
from wattsieve.functions.skew import (
    broadcast_if_small,
    join_null_safe,
    split_large_groups,
)
from wattsieve.sources.scratch import materialize

# Log-scale bins (bands) per power of two in the first pass. This gives a few thousand bins on real
# data, and 270,000 if the values span the full range of doubles.
BANDS_PER_DOUBLING = 64
# Maximum number of sub-bins that a bin is split into in later passes.
PARTS = 16_384


def _values(rows: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    value = col(column).cast("double")
    return rows.filter(value.isNotNull() & ~isnan(value)).select(
        *by, value.alias("_value")
    )


def _band() -> Column:
    biased_exponent = log2(F.abs("_value")) + 1075
    band = signum("_value") * rint(biased_exponent * BANDS_PER_DOUBLING)
    return coalesce(band, lit(0.0))


def _part(low: Column, high: Column, size: Column) -> Column:
    value = col("_value")
    return when(size <= PARTS, value).otherwise(
        rint((value - low) / (high - low) * PARTS)
    )


def _count_bins(values: DataFrame, *bin_keys: Column | str) -> DataFrame:
    return values.groupBy(*bin_keys).agg(
        *alias_columns(_low=F.min("_value"), _high=F.max("_value"), _size=count("*"))
    )


def _histogram(values: DataFrame, *bin_keys: Column) -> list[tuple]:
    bins_df = _count_bins(values, *bin_keys).select("_low", "_high", "_size")
    return [tuple(row) for row in bins_df.collect()]


def _initial_bins(values: DataFrame, left_out: int) -> list[tuple]:
    underflow_bins = [(-math.inf, -math.inf, left_out)] if left_out else []
    return sorted(underflow_bins + _histogram(values, _band()))


def quantile_lower_bound(
    rows: DataFrame, column: str, level: float, left_out: int = 0
) -> float:
    """Compute, in one scan, a close lower bound on both values used to interpolate a quantile."""
    bins = _initial_bins(_values(rows, column), left_out)
    cum_counts = list(accumulate(size for _, _, size in bins))
    return (
        bins[bisect_right(cum_counts, math.floor((cum_counts[-1] - 1) * level))][0]
        if bins
        else -math.inf
    )


def exact_quantiles(
    rows: DataFrame, column: str, levels: Sequence[float], left_out: int = 0
) -> list[float | None]:
    """Compute a column's quantiles (each None if it has no values), collecting only histograms.

    ``left_out`` is the number of omitted values, all of which must be below the values that
    determine the quantiles.
    """
    values = _values(rows, column)
    bins = _initial_bins(values, left_out)
    if not bins:
        return [None] * len(levels)
    positions = [(sum(size for _, _, size in bins) - 1) * level for level in levels]
    ranks = {round_fn(pos) for pos in positions for round_fn in (math.floor, math.ceil)}
    while True:
        cum_counts = list(accumulate(size for _, _, size in bins))
        bin_by_rank = {rank: bins[bisect_right(cum_counts, rank)] for rank in ranks}
        unresolved = {
            (low, high, size) for low, high, size in bin_by_rank.values() if low < high
        }
        if not unresolved:
            break
        in_bin = {b: col("_value").between(b[0], b[1]) for b in unresolved}
        parent_bin = coalesce(*[when(in_bin[b], b[0]) for b in unresolved])
        sub_bin = coalesce(*[when(in_bin[b], _part(*map(lit, b))) for b in unresolved])
        refined = _histogram(
            values.filter(reduce(or_, in_bin.values())), parent_bin, sub_bin
        )
        bins = sorted([b for b in bins if b not in unresolved] + refined)

    def interpolate(pos):
        lower = bin_by_rank[math.floor(pos)][0]
        upper = bin_by_rank[math.ceil(pos)][0]
        return (
            lower
            if lower == upper
            else lower + (upper - lower) * (pos - math.floor(pos))
        )

    return [interpolate(pos) for pos in positions]


def _percentiles(
    rows: DataFrame,
    by: Sequence[str],
    levels: Mapping[str, float],
    value: str,
    weight: Column,
) -> DataFrame:
    percentiles = percentile(value, list(levels.values()), weight)
    agg_df = rows.groupBy(*by).agg(percentiles.alias("_found"))
    return agg_df.select(
        *by, *[col("_found")[i].alias(name) for i, name in enumerate(levels)]
    )


def _mark_unresolved_bins(
    bins_df: DataFrame, by: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Flag bins that contain a target rank and more than one distinct value."""
    window = Window.partitionBy(*by)
    bins_df = bins_df.withColumns(
        {
            "_end": F.sum("_size").over(window.orderBy("_low")),
            "_all": F.sum("_size").over(window),
        }
    )
    positions = [(col("_all") - 1) * level for level in levels]
    contains_rank = [
        (ceil(pos) >= col("_end") - col("_size")) & (floor(pos) < col("_end"))
        for pos in positions
    ]
    is_unresolved = reduce(or_, contains_rank) & (col("_low") < col("_high"))
    return bins_df.withColumn("_mixed", is_unresolved).drop("_end", "_all")


def large_group_quantiles(
    rows: DataFrame, by: Sequence[str], column: str, levels: Mapping[str, float]
) -> DataFrame:
    """Return one row per group and one column per quantile level; no task holds a whole group."""
    values = _values(rows, column, by).withColumn("_band", _band())
    bins_df = _count_bins(values, *by, "_band")
    max_bin_size = math.inf
    while max_bin_size > PARTS:
        bins_df = materialize(_mark_unresolved_bins(bins_df, by, list(levels.values())))
        unresolved_df = bins_df.filter("_mixed")
        num_unresolved, max_bin_size = unresolved_df.agg(
            count("*"), F.max("_size")
        ).first()
        if not num_unresolved:
            break
        in_bin_df = join_null_safe(
            values, broadcast_if_small(unresolved_df, num_unresolved), [*by, "_band"]
        )
        low = col("_low")
        high = col("_high")
        size = col("_size")
        in_bin_df = in_bin_df.filter(col("_value").between(low, high))
        refined_df = _count_bins(
            in_bin_df,
            *by,
            "_band",
            *alias_columns(_cell=low, _part=_part(low, high, size)),
        )
        resolved_df = bins_df.filter(~col("_mixed")).drop("_mixed")
        bins_df = resolved_df.unionByName(refined_df.drop("_cell", "_part"))
    # Bins without a target rank contribute only their counts, so any value can represent them.
    return _percentiles(bins_df, by, levels, "_low", col("_size"))


def group_quantiles(
    rows: DataFrame, by: Sequence[str], column: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles for groups of any size. Null keys are grouped like any other key."""
    small_df, large_df = split_large_groups(_values(rows, column, by), by)
    result_df = _percentiles(small_df, by, levels, "_value", lit(1))
    if large_df is None:
        return result_df
    return result_df.unionByName(large_group_quantiles(large_df, by, "_value", levels))
