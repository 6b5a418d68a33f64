"""Helpers for building small test inputs and comparing Spark results with expected tables."""

from __future__ import annotations

import json
import os
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattsieve.sources.tables import SCHEMAS

READINGS_SCHEMA = "meter_id string, reading_date date, consumption_kwh double"


def sample_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(number: int) -> date:
    """Convert a day number to a date, where day 1 is 1 January 2024."""
    return date(2023, 12, 31) + timedelta(days=int(number))


def make_series(meter_id, values, days=None) -> list[tuple]:
    """Build reading rows for one meter, on consecutive days unless ``days`` is given."""
    days = range(1, len(values) + 1) if days is None else days
    return [
        (meter_id, day(d), None if v is None else float(v))
        for d, v in zip(days, values)
    ]


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling omitted columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema: str = READINGS_SCHEMA) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(folder: Path, **tables) -> str:
    """Write every source table to ``folder`` as Parquet; tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def saved_report(folder, name: str) -> dict:
    return json.loads((Path(folder) / "reports" / f"{name}.json").read_text())


@contextmanager
def configured(spark, settings: dict):
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def simulate_large_cluster(spark, max_group_rows: int = 20):
    """Force small inputs through the code paths used for large data.

    Disables broadcasts and partition coalescing, and lowers the large-group threshold.
    """
    return configured(
        spark,
        {
            "spark.wattsieve.maxGroupRows": max_group_rows,
            "spark.wattsieve.maxBroadcastRows": 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
    return connection


def _normalize_for_comparison(table: pa.Table) -> pd.DataFrame:
    """Cast non-float columns to strings, then sort rows by the string columns before the floats."""
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            columns[name] = column.to_numpy()
            assert (
                np.isnan(columns[name]).sum() == column.null_count
            ), f"{name} holds NaN"
        elif pa.types.is_nested(column.type):
            columns[name] = pd.array(
                [repr(value) for value in column.to_pylist()], dtype=object
            )
        else:
            values = (
                column.cast(pa.int64())
                if pa.types.is_timestamp(column.type)
                else column
            )
            columns[name] = values.cast(pa.string()).fill_null("<null>").to_numpy()
    df = pd.DataFrame(columns)
    sort_columns = sorted(df.columns, key=lambda name: df[name].dtype.kind == "f")
    return df.sort_values(sort_columns, ignore_index=True)


def assert_same_rows(
    actual: DataFrame, expected: pa.Table | DataFrame, tolerance=1e-9
) -> int:
    """Assert that columns and rows match, ignoring row order, and return the row count."""
    actual_df = _normalize_for_comparison(actual.toArrow())
    expected_df = _normalize_for_comparison(
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    )
    assert list(actual_df.columns) == list(expected_df.columns)
    assert len(actual_df) == len(
        expected_df
    ), f"{len(actual_df)} rows, expected {len(expected_df)}"
    for name in actual_df.columns:
        if actual_df[name].dtype.kind == "f":
            matches = np.isclose(
                actual_df[name],
                expected_df[name],
                rtol=1e-9,
                atol=tolerance,
                equal_nan=True,
            )
        else:
            matches = actual_df[name] == expected_df[name]
        assert matches.all(), (
            f"{name} differs in {(~matches).sum()} rows:\n{actual_df[~matches].head(3).to_string()}"
            f"\nexpected:\n{expected_df[~matches].head(3).to_string()}"
        )
    return len(actual_df)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> int:
    with connect_duckdb(data_dir) as connection:
        return assert_same_rows(actual, connection.sql(sql).to_arrow_table())
