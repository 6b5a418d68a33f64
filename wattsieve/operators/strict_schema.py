"""Row-level validation against the strict, published schema for generated readings."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, size

from wattsieve.functions.parsing import (
    finite_or_null,
    parse_date,
    parse_flag,
    parse_number,
)
from wattsieve.operators.validation import extra_columns, missing_columns
from wattsieve.sources.tables import OPTIONAL_COLUMNS, REQUIRED_COLUMNS

# Required columns and allowed values of the strict schema.
STRICT_COLUMNS = (*REQUIRED_COLUMNS, "customer_type", "region_id", "data_source")
CUSTOMER_TYPES = ("residential", "commercial", "industrial", "agri")
DATA_SOURCE = "synthetic"


def _required_cell_rules(date: Column, kwh: Column) -> dict[str, Column]:
    """Return the condition each required column must satisfy, keyed by violation name."""
    return {
        "bad_meter_id": col("meter_id") != "",
        "bad_region_id": col("region_id") != "",
        "bad_date": date.isNotNull(),
        "bad_consumption": kwh >= 0,
        "bad_customer_type": col("customer_type").isin(*CUSTOMER_TYPES),
        "bad_data_source": col("data_source") == DATA_SOURCE,
    }


def _violation_counts(rules: dict[str, Column]) -> list[Column]:
    return [
        count_if(~is_valid.eqNullSafe(True)).alias(name)
        for name, is_valid in rules.items()
    ]


def upload_violations(upload_files: DataFrame, upload_rows: DataFrame) -> DataFrame:
    """Return one row per upload with ``header_ok``, violation counts by rule and ``conforms``."""

    def is_null_or_parsable(parser, name):
        return col(name).isNull() | parser(col(name)).isNotNull()

    rules = {
        **_required_cell_rules(
            parse_date(col("date_text")), parse_number(col("kwh_text"))
        ),
        "bad_temperature": is_null_or_parsable(parse_number, "temperature_text"),
        "bad_flags": is_null_or_parsable(parse_flag, "holiday_text")
        & is_null_or_parsable(parse_flag, "anomaly_text"),
    }
    header_ok = size(missing_columns(STRICT_COLUMNS)) + size(extra_columns()) == 0
    headers = upload_files.select("upload_id", header_ok.alias("header_ok"))
    counts = upload_rows.groupBy("upload_id").agg(*_violation_counts(rules))
    conforms = reduce(and_, [col(name) == 0 for name in rules], col("header_ok"))
    results = headers.join(counts, "upload_id", "left").fillna(0, list(rules))
    return results.withColumn("conforms", conforms)


def schema_violations(readings: DataFrame) -> dict:
    """How typed readings break the strict schema: wrong columns, or else row counts by rule."""
    header = {"date" if name == "reading_date" else name for name in readings.columns}
    results = {
        "missing_columns": sorted(set(STRICT_COLUMNS) - header),
        "unknown_columns": sorted(header - {*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS}),
    }
    if not results["missing_columns"]:
        rules = _required_cell_rules(
            col("reading_date"), finite_or_null(col("consumption_kwh"))
        )
        results.update(readings.agg(*_violation_counts(rules)).first().asDict())
    return {rule: violations for rule, violations in results.items() if violations}
