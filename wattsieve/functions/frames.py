"""Helpers for building, validating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    explode,
    first,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from wattsieve.errors import MissingColumnsError


def require_columns(df: DataFrame, required: Sequence[str], table_name: str) -> None:
    """Raise ``MissingColumnsError`` naming ``table_name`` if any required column is missing."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return array_compact(
        array(*[when(cond, name) for name, cond in conditions.items()])
    )


def single_row_frame(spark: SparkSession, **columns: Column) -> DataFrame:
    """Create a single-row DataFrame from constant expressions."""
    return spark.range(1, numPartitions=1).select(*alias_columns(**columns))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    null_columns = {field.name: lit(None).cast(field.dataType) for field in schema}
    return single_row_frame(spark, **null_columns).limit(0)


def frame_from_values(spark: SparkSession, name: str, values: Sequence) -> DataFrame:
    """Create one row per value in a short list, so reports can include cases with no data."""
    return single_row_frame(spark, **{name: explode(lit(list(values)))})


def aggregate_cases(df: DataFrame, cases: Sequence[Sequence[Column]]) -> DataFrame:
    """Compute each case's aggregates over all of ``df`` in one pass; return one row per case."""
    case_structs = array(*[struct(*case) for case in cases]).alias("cases")
    return df.agg(case_structs).select(inline("cases"))


def merge_by_key(dfs: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames that each have at most one row per key into one row per key.

    Equivalent to a null-safe full outer join, but needs only one shuffle. ``by`` may be empty.
    """
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    value_columns = [name for name in union_df.columns if name not in by]
    return union_df.groupBy(*by).agg(
        *[first(name, True).alias(name) for name in value_columns]
    )


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently to use idle cores, and return their results in order."""
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
