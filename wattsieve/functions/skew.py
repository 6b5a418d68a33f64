"""Join and partitioning helpers for skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    floor,
    lit,
    pmod,
    xxhash64,
)

from wattsieve.functions.frames import alias_columns
from wattsieve.sources.scratch import materialize

NUM_SALTS = 1024


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should hold."""
    return int(spark.conf.get("spark.wattsieve.maxGroupRows", "200000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get("spark.wattsieve.maxBroadcastRows", "500000"))


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Hint a broadcast join if a narrow, materialized table is small enough, else a merge join."""
    row_count = df.count() if row_count is None else row_count
    is_small = row_count <= max_broadcast_rows(df.sparkSession)
    return broadcast(df) if is_small else without_broadcast(df)


def without_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent an automatic broadcast.

    Spark decides to broadcast by file size, and millions of sorted keys compress to only a few MB.
    """
    return rows.hint("merge")


def repartition_for_compute(rows: DataFrame, *keys: str, share: float = 1) -> DataFrame:
    """Repartition compute-heavy rows with an explicit partition count to prevent AQE coalescing."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(math.ceil(share * shuffle_partitions), *keys)


def block_index(row_number_col: str, rows_per_block: int = 100_000) -> Column:
    """Map a per-key row number to a block index. Small keys have a single block."""
    return floor(col(row_number_col) / rows_per_block)


def compute_salt(*id_cols: str) -> Column:
    """Hash the columns that identify a row within its key to a salt in ``[0, NUM_SALTS)``."""
    return pmod(xxhash64(*id_cols), lit(NUM_SALTS))


def join_in_blocks(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    block: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using ``block`` as the salt.

    Each lookup row is replicated only to the blocks present for its key. ``rows`` is read twice.
    """
    rows = rows.withColumn("_block", block)
    replicated_df = rows.select(*keys, "_block").distinct().join(lookup_df, list(keys))
    return rows.join(replicated_df, [*keys, "_block"], how).drop("_block")


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str = "inner",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join a lookup table with one row per key: broadcast it if small, else salt by ``id_col``.

    ``lookup_rows`` is its row count or an upper bound. If omitted, ``lookup_df`` is counted, so it
    should be materialized.
    """
    lookup_rows = lookup_df.count() if lookup_rows is None else lookup_rows
    if lookup_rows <= max_broadcast_rows(rows.sparkSession):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return join_in_blocks(rows, lookup_df, keys, compute_salt(id_col), how)


def with_group_totals(
    rows: DataFrame, by: Sequence[str], id_col: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row with a salted join, avoiding the skew of a window."""
    rows = rows.withColumn("_salt", compute_salt(id_col))
    agg_df = rows.groupBy(*by).agg(
        *alias_columns(**aggregates, _salts=collect_set("_salt"))
    )
    replicated_df = agg_df.select(*by, *aggregates, explode("_salts").alias("_salt"))
    return rows.join(replicated_df, [*by, "_salt"]).drop("_salt")


def join_null_safe(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, so null keys match each other as they do in ``groupBy``."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = reduce(
        and_, [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def split_large_groups(
    rows: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups that fit in one task and larger ones (None if there are none)."""
    large_keys_df = (
        rows.groupBy(*by)
        .count()
        .filter(col("count") > max_group_rows(rows.sparkSession))
    )
    if large_keys_df.isEmpty():
        return rows, None
    large_keys_df = broadcast_if_small(materialize(large_keys_df.drop("count")))
    return join_null_safe(rows, large_keys_df, by, "anti"), join_null_safe(
        rows, large_keys_df, by, "semi"
    )
