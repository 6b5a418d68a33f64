"""Distributed ranks and running totals for data too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
)

from wattsieve.functions.frames import alias_columns
from wattsieve.functions.skew import join_lookup
from wattsieve.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def _with_global_offsets(
    df: DataFrame, sums_df: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Add offsets and totals as literals; ungrouped data has only one sum per shuffle partition."""
    sum_rows = sums_df.collect()
    partition_ids = np.array([row["_range"] for row in sum_rows], dtype=int)
    for name in names:
        sums = np.zeros(partition_ids.max(initial=0) + 1, dtype=np.int64)
        sums[partition_ids] = [row[name] for row in sum_rows]
        offset = get(lit(sums.cumsum() - sums), "_range")
        total = lit(sums.sum())
        df = df.withColumns({f"_{name}_before": offset, f"{name}_total": total})
    return df


def _with_group_offsets(
    df: DataFrame, sums_df: DataFrame, names: Sequence[str], by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy("_range")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = sums_df.select(
        *by,
        "_range",
        *[
            (F.sum(name).over(window) - col(name)).alias(f"_{name}_before")
            for name in names
        ],
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in names],
    )
    return df.join(offsets_df, [*by, "_range"])


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    counts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each count's running sum as ``<name>`` and its group total as ``<name>_total``.

    Rows are range-partitioned in ``order_by`` order. Each partition is summed separately and offset
    by the preceding partitions' sums, so no group has to fit in one task. ``order_by`` must be
    unique within a group, and the counts and ``by`` columns must be non-null.
    """
    # Range boundaries are sampled, so materialize the partition assignment before using it twice.
    ranged_df = df.repartitionByRange(*by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranged_df = materialize(ranged_df)
    names = list(counts)
    sums_df = ranged_df.groupBy(*by, "_range").agg(
        *[F.sum(counts[name]).alias(name) for name in names]
    )
    if by:
        ranged_df = _with_group_offsets(ranged_df, sums_df, names, by)
    else:
        ranged_df = _with_global_offsets(ranged_df, sums_df, names)

    window = Window.partitionBy(*by, "_range").orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    running_sums = {
        name: col(f"_{name}_before") + F.sum(counts[name]).over(running_window)
        for name in names
    }
    return ranged_df.select(
        *df.columns,
        *alias_columns(**running_sums),
        *[f"{name}_total" for name in names],
    )


def with_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``order_by``."""
    return with_running_totals(df, order_by, {output_col: lit(1)}, by).drop(
        f"{output_col}_total"
    )


def with_percentile_ranks(
    df: DataFrame,
    columns: Mapping[str, str],
    id_col: str,
    by: Sequence[str] = (),
    decimals: int = 6,
) -> DataFrame:
    """Add a percentile rank (ascending rank / row count) for each ``{output: source}`` column pair.

    Values that tie after rounding to ``decimals`` get their average rank, and nulls are excluded.
    Only distinct values and their counts are sorted, so a heavily repeated value costs one row.
    ``df`` is read several times, so it should be materialized.
    """
    values = {
        name: F.round(col(source).cast("double"), decimals)
        for name, source in columns.items()
    }
    unpivoted_df = df.unpivot(
        list(by), alias_columns(**values), "_ranked", "_value"
    ).dropna(subset="_value")
    counts_df = unpivoted_df.groupBy(*by, "_ranked", "_value").agg(
        count("*").alias("_tied")
    )
    cumulative_df = with_running_totals(
        counts_df, ["_value"], {"_last": col("_tied")}, [*by, "_ranked"]
    )
    percentile = (col("_last") - (col("_tied") - 1) / 2) / col("_last_total")

    ranked_df = df
    join_keys = [*by, "_value"]
    row_count = df.count()
    for name, value in values.items():
        lookup_df = cumulative_df.filter(col("_ranked") == name).select(
            *join_keys, percentile.alias(name)
        )
        ranked_df = ranked_df.withColumn("_value", value)
        ranked_df = join_lookup(
            ranked_df, lookup_df, join_keys, id_col, "left", row_count
        )
    return ranked_df.select(*df.columns, *columns)


def top_n(
    df: DataFrame, order_by: SortOrder, n: int, output_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, ranked from 1. Each task emits at most ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(
        output_col, row_number().over(Window.orderBy(*order_by)).cast("long")
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so each task shuffles
    at most ``n`` rows even for a skewed group.
    """
    ranked_df = df.withColumn(
        output_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked_df.filter(col(output_col) <= n).withColumn(
        output_col, col(output_col).cast("long")
    )


def smallest_values(
    df: DataFrame, by: Sequence[str], column: str, n: int, output_col: str
) -> DataFrame:
    """Return one row per group with an ascending array of its ``n`` smallest values."""
    smallest_df = top_n_per_group(df.select(*by, column), by, [column], n)
    return smallest_df.groupBy(*by).agg(
        sort_array(collect_list(column)).alias(output_col)
    )
