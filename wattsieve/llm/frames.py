"""DataFrame helpers for the text operators: materialization, joins and derived columns."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wattsieve.functions.frames import alias_columns
from wattsieve.session import SHUFFLE_PARTITIONS, session_setting
from wattsieve.sources.scratch import materialize

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MIN_ROWS_PER_SALT = 64


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and have Spark clean up its shuffle files."""
    with session_setting(df.sparkSession, SHUFFLE_CLEANUP, "true"):
        return materialize(df)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


class _SelfContainedPickle:
    """Wrapper that unpickles to its value, even on executors without this package installed."""

    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast an object of bounded size to every executor."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct, evaluated once per row, into columns, replacing any with the same names."""
    field_names = {name.lower() for name in df.select(struct).schema[0].dataType.names}
    other_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*other_cols, inline(array(struct)))


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but Spark won't re-evaluate the expression for each downstream use."""
    return with_struct_fields(df, F.struct(value.alias(name)))


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    id_col: str,
    counts_df: DataFrame | None = None,
) -> DataFrame:
    """Inner-join ``df`` to ``lookup_df`` (one row per key), salting hot keys to mitigate skew.

    A key is hot if it has more than a quarter of the average row count per shuffle partition, so
    the broadcast list of hot keys has at most four entries per partition. The salt is derived from
    ``id_col``. ``counts_df`` optionally supplies a precomputed ``n_rows`` for each key.
    """
    counts_df = (
        df.groupBy(key).agg(count("*").alias("n_rows"))
        if counts_df is None
        else counts_df
    )
    total_rows, max_key_rows = counts_df.agg(F.sum("n_rows"), F.max("n_rows")).first()
    rows_per_salt = max(
        MIN_ROWS_PER_SALT, (total_rows or 0) / (4 * shuffle_partitions(df.sparkSession))
    )
    if (max_key_rows or 0) <= rows_per_salt:
        return df.join(lookup_df, key)
    n_salts = ceil(col("n_rows") / rows_per_salt).alias("_salts")
    hot_keys_df = broadcast(
        counts_df.filter(col("n_rows") > rows_per_salt).select(key, n_salts)
    )
    n_salts = coalesce("_salts", lit(1))
    df = df.join(hot_keys_df, key, "left").withColumn(
        "_salt", pmod(xxhash64(id_col), n_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left")
    replicated_df = replicated_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"])
        .drop("_salt")
    )


def with_key_totals(
    df: DataFrame,
    key: str,
    id_col: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add ``n_rows`` and other per-key aggregates to each row, using a salted join to avoid skew.

    Only rows whose key's aggregates satisfy ``having`` are returned. ``df`` is read twice.
    """
    totals_df = df.groupBy(key).agg(*alias_columns(n_rows=count("*"), **aggregates))
    totals_df = store(totals_df if having is None else totals_df.filter(having))
    return join_salted(df, totals_df, key, id_col, totals_df)


def null_safe_key(*columns: Column | str) -> Column:
    """Build a null-safe join key, so that nulls compare equal as they do in ``groupBy``."""
    key_cols = [
        col(column) if isinstance(column, str) else column for column in columns
    ]
    return F.struct(*[column.alias(f"part{i}") for i, column in enumerate(key_cols)])
