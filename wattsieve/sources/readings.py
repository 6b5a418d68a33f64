"""Read and write meter readings in CSV or Parquet format."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    nanvl,
    timestamp_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wattsieve.functions.dates import utc_date
from wattsieve.functions.frames import run_concurrently
from wattsieve.functions.parsing import (
    finite_or_null,
    parse_date,
    parse_flag,
    parse_number,
)
from wattsieve.sources.files import (
    is_file,
    resolve_hadoop_path,
    read_text,
    safe_overwrite_writer,
    write_text,
)
from wattsieve.sources.scratch import materialize

# Standard CSV: quotes are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Non-finite literals in CSV exports. They are preserved for temperature but nulled for consumption.
NON_FINITE_VALUES = ("NaN", "Infinity", "-Infinity")
# Holds the raw text of a CSV line that doesn't match its header; null for all other rows.
CORRUPT_RECORD_COLUMN = "_malformed_line"
# Sidecar file in an export directory that records whether any field contains a line break.
FORMAT_METADATA_FILE = "_format.json"


def infer_file_format(path: str) -> str:
    """Infer Parquet from a ``.parquet`` suffix (case-insensitive), and CSV otherwise."""
    return "parquet" if str(path).rstrip("/").lower().endswith(".parquet") else "csv"


def _normalize_date_column_name(df: DataFrame) -> DataFrame:
    return df if "date" in df.columns else df.withColumnRenamed("reading_date", "date")


def _read_raw_csv(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Read all columns as strings, capturing malformed lines in ``CORRUPT_RECORD_COLUMN``.

    Spark would otherwise drop extra fields silently and read an unquoted "12,5" as 12.
    """
    reader = spark.read.options(
        **CSV_OPTIONS,
        # Use a null marker that never occurs in text, so an empty field is null but "" is not.
        nullValue="\0",
        enforceSchema=False,
        multiLine=multi_line,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        columnPruning=False,
    )
    header_df = reader.csv(path)
    if "consumption_kwh" not in header_df.columns:
        return header_df
    raw_df = reader.csv(
        path, StructType(list(header_df.schema)).add(CORRUPT_RECORD_COLUMN, "string")
    )
    kwh = when(col(CORRUPT_RECORD_COLUMN).isNull(), col("consumption_kwh"))
    return raw_df.withColumn("consumption_kwh", kwh)


def _was_written_multi_line(spark: SparkSession, path: str) -> bool:
    metadata_json = (
        None
        if is_file(spark, path)
        else read_text(spark, f"{path}/{FORMAT_METADATA_FILE}")
    )
    return json.loads(metadata_json or "{}").get("multi_line", False)


def read_raw_readings(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> DataFrame:
    """Read a file or directory of readings without casting, for header and value validation.

    CSV columns are read as strings with no schema inference, and all files must share one header.
    ``multi_line`` allows line breaks in quoted fields but limits parallelism to one task per file.
    It is enabled automatically for ``write_readings`` exports that need it.
    """
    if infer_file_format(path) == "parquet":
        return _normalize_date_column_name(spark.read.parquet(str(path)))
    multi_line = multi_line or _was_written_multi_line(spark, path)
    return _normalize_date_column_name(_read_raw_csv(spark, str(path), multi_line))


def read_raw_for_reuse(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> DataFrame:
    """Like ``read_raw_readings``, but materialize CSV so validation and detection parse it once."""
    raw_df = read_raw_readings(spark, path, multi_line=multi_line)
    return (
        materialize(raw_df)
        if infer_file_format(path) == "csv" and raw_df.columns
        else raw_df
    )


def as_date(name: str, data_type: DataType, date_format: str | None = None) -> Column:
    """Convert a column of strings, timestamps or pandas epoch nanoseconds to dates."""
    is_integer = isinstance(data_type, IntegralType)
    if isinstance(data_type, StringType) or (is_integer and date_format):
        return parse_date(col(name).cast("string"), date_format)
    if is_integer:
        return utc_date(timestamp_micros(expr(f"`{name}` div 1000")))
    return (
        utc_date(name)
        if isinstance(data_type, TimestampType)
        else col(name).try_cast("date")
    )


def typed_columns(
    raw_df: DataFrame, date_format: str | None = None
) -> dict[str, Column]:
    """Build a cast expression for each column of the reading schema; invalid values become null."""
    column_types = {field.name: field.dataType for field in raw_df.schema}

    def column_or_null(name):
        return col(name) if name in column_types else lit(None).cast("string")

    def is_string(name):
        return isinstance(column_types.get(name, StringType()), StringType)

    def to_double(name):
        if not is_string(name):
            return column_or_null(name).try_cast("double")
        non_finite = when(
            column_or_null(name).isin(*NON_FINITE_VALUES),
            column_or_null(name).try_cast("double"),
        )
        return coalesce(parse_number(column_or_null(name)), non_finite)

    def to_boolean(name):
        return (
            parse_flag(column_or_null(name))
            if is_string(name)
            else column_or_null(name).try_cast("boolean")
        )

    has_date = "date" in column_types
    date = (
        as_date("date", column_types["date"], date_format)
        if has_date
        else lit(None).cast("date")
    )
    kwh = column_or_null("consumption_kwh")
    kwh = (
        parse_number(kwh)
        if is_string("consumption_kwh")
        else finite_or_null(kwh.try_cast("double"))
    )
    return {
        "meter_id": column_or_null("meter_id").cast("string"),
        "reading_date": date,
        "consumption_kwh": kwh,
        "region_id": column_or_null("region_id").cast("string"),
        "customer_type": column_or_null("customer_type").cast("string"),
        "temperature_c": to_double("temperature_c"),
        "is_holiday": to_boolean("is_holiday"),
        "data_source": column_or_null("data_source").cast("string"),
        "generated_anomaly": to_boolean("generated_anomaly"),
    }


def cast_readings(
    raw_df: DataFrame, date_format: str | None = None, *, keep_unknown: bool = False
) -> DataFrame:
    """Cast to the reading schema, null-filling missing columns and optionally keeping extras."""
    schema_columns = typed_columns(raw_df, date_format)
    unknown_names = (
        raw_df.drop("date", CORRUPT_RECORD_COLUMN, *schema_columns).columns
        if keep_unknown
        else []
    )
    passthrough_columns = [
        "`" + name.replace("`", "``") + "`" for name in unknown_names
    ]
    return raw_df.select(
        *[column.alias(name) for name, column in schema_columns.items()],
        *passthrough_columns,
    )


def read_readings(
    spark: SparkSession,
    path: str,
    *,
    date_format: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV or Parquet, chosen by suffix, into the declared reading schema."""
    return cast_readings(
        read_raw_readings(spark, path, multi_line=multi_line), date_format
    )


def read_external_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table written by another tool, such as scores from pandas, as a stage table.

    Renames ``date`` to ``reading_date``, casts dates and meter IDs, and replaces NaN with null.
    """

    def normalize_column(field: StructField) -> Column:
        if field.name.endswith("_date"):
            return as_date(field.name, field.dataType)
        column = col(f"`{field.name}`")
        if isinstance(field.dataType, (FloatType, DoubleType)):
            return nanvl(column.cast("double"), lit(None))
        return column.cast("string") if field.name == "meter_id" else column

    df = spark.read.parquet(str(path)).withColumnRenamed("date", "reading_date")
    return df.select([normalize_column(field).alias(field.name) for field in df.schema])


def _contains_line_breaks(df: DataFrame) -> bool:
    string_columns = [
        df[index] for index, (_, dtype) in enumerate(df.dtypes) if dtype == "string"
    ]
    concatenated = concat_ws("", *string_columns)
    return not df.where(
        concatenated.contains("\n") | concatenated.contains("\r")
    ).isEmpty()


def write_readings(
    readings: DataFrame, path: str, compression: str | None = None
) -> None:
    """Export readings as Parquet or as CSV with a header, overwriting any previous export.

    ``compression`` is a Spark codec name that overrides the format's default.
    """
    writer = safe_overwrite_writer(_normalize_date_column_name(readings), path).format(
        infer_file_format(path)
    )
    if compression:
        writer = writer.option("compression", compression)
    if infer_file_format(path) == "parquet":
        writer.save()
        return
    save = writer.options(**CSV_OPTIONS, dateFormat="yyyy-MM-dd").save
    spark = readings.sparkSession
    _, multi_line = run_concurrently(
        spark, save, lambda: _contains_line_breaks(readings)
    )
    write_text(
        spark, f"{path}/{FORMAT_METADATA_FILE}", json.dumps({"multi_line": multi_line})
    )


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Fingerprint the files at ``path`` by name, size and modification time, without opening them."""
    if is_file(spark, path):
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        status = file_system.getFileStatus(hadoop_path)
        return str(
            (hadoop_path.toString(), status.getLen(), status.getModificationTime())
        )
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return str(files.agg(count("*"), F.sum("length"), digest).first())
