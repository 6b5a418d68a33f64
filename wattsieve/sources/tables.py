"""Schemas and loaders for the source tables, and the supported columns of reading files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Header names of a reading file. In tables, the date column is named ``reading_date``.
REQUIRED_COLUMNS = ("meter_id", "date", "consumption_kwh")
OPTIONAL_COLUMNS = (
    "region_id",
    "customer_type",
    "temperature_c",
    "is_holiday",
    "data_source",
    "generated_anomaly",
)

READING_KEY = ["meter_id", "reading_date"]

SCHEMAS = {
    "consumption_daily": """
        meter_id string, reading_date date, consumption_kwh double, region_id string,
        customer_type string, temperature_c double, is_holiday boolean, data_source string,
        generated_anomaly boolean""",
    "meter_profiles": """
        meter_id string, customer_type string, region_id string, base_consumption double,
        seasonality_strength double""",
    "reading_feed": """
        message_id bigint, received_at timestamp, meter_id string, reading_date date,
        consumption_kwh double""",
    "upload_files": """
        upload_id bigint, file_name string, uploaded_at timestamp, column_names array<string>""",
    "upload_rows": """
        upload_id bigint, row_no bigint, meter_id string, date_text string, kwh_text string,
        region_id string, customer_type string, data_source string, temperature_text string,
        holiday_text string, anomaly_text string, extra_cells array<string>""",
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    "field_inspections": """
        inspection_id bigint, meter_id string, inspected_on date, finding string,
        crew_notes string""",
    "meter_locations": "location_id bigint, meter_id string, latitude double, longitude double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a Parquet file or directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_readings(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Load the meter ID, date and consumption of the daily readings, plus any ``extra_columns``."""
    readings = load_table(spark, data_dir, "consumption_daily")
    return readings.select(*READING_KEY, "consumption_kwh", *extra_columns)
