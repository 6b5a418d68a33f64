"""Regex-based line parser for CSV reading files with differing headers.

Spark's CSV reader applies one header to all files and repairs broken quoting silently. This module
parses each line against its own file's header and flags malformed lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    count,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from wattsieve.functions.frames import alias_columns
from wattsieve.functions.parsing import parse_date, parse_number
from wattsieve.functions.skew import block_index, broadcast_if_small, join_in_blocks
from wattsieve.sources.scratch import materialize
from wattsieve.sources.tables import REQUIRED_COLUMNS

# Matches one field and its trailing comma, anchored to the end of the previous match. Possessive
# quantifiers prevent backtracking and stack overflows on long fields.
CSV_FIELD_PATTERN = r'\G(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|),'


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add raw ``fields`` (with quotes and commas) and ``well_formed``, true if they span the line."""
    terminated_line = concat("text", lit(","))
    lines = lines.withColumn(
        "fields", regexp_extract_all(terminated_line, lit(CSV_FIELD_PATTERN), 0)
    )
    matched_bytes = octet_length(array_join("fields", ""))
    return lines.withColumn("well_formed", matched_bytes == octet_length("text") + 1)


def _unquote_field(field: Column) -> Column:
    inside_quotes = field.substr(lit(2), length(field) - 3)
    unquoted = replace(inside_quotes, lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(
        left(field, length(field) - 1)
    )


def _extract_headers(lines: DataFrame, file_column: str) -> DataFrame:
    header_lines = lines.filter(col("line_no") == 1)
    header_lines = _with_fields(
        header_lines.withColumn("text", regexp_replace("text", "\\A\ufeff", ""))
    )
    column_names = transform("fields", _unquote_field)
    positions = {
        f"{name}_at": array_position(column_names, name).cast("int")
        for name in REQUIRED_COLUMNS
    }
    field_count = when(col("well_formed"), size("fields"))
    header_columns = alias_columns(
        header_text=col("text"), header_fields=field_count, **positions
    )
    return header_lines.select(file_column, *header_columns)


def parse_lines(lines: DataFrame, file_column: str = "file_id") -> DataFrame:
    """Parse ``(file, line_no, line_text)`` into typed readings; line 1 is each file's header.

    Empty lines and repeated headers are dropped. A line is malformed if its quoting is broken,
    its field count differs from the header's, or its file has no valid header. Missing, empty or
    unparseable values become null. ``line_text`` is retained for the quarantine table.
    """
    lines = lines.withColumn("text", regexp_replace("line_text", r"\r\z", ""))
    body = lines.filter((col("line_no") > 1) & ~col("line_text").isin("", "\r"))
    headers = _extract_headers(lines, file_column)
    body = join_in_blocks(body, headers, [file_column], block_index("line_no"), "left")
    body = _with_fields(body.filter(~col("text").eqNullSafe(col("header_text"))))
    matches_header = col("well_formed") & size("fields").eqNullSafe(
        col("header_fields")
    )
    body = body.withColumn("is_malformed", ~matches_header)

    def extract_field(name):
        position = col(f"{name}_at")
        return when(~col("is_malformed"), _unquote_field(get("fields", position - 1)))

    return body.withColumns(
        {name: extract_field(name) for name in REQUIRED_COLUMNS}
    ).select(
        file_column,
        "line_no",
        "is_malformed",
        nullif("meter_id", lit("")).alias("meter_id"),
        parse_date(col("date")).alias("reading_date"),
        parse_number(col("consumption_kwh")).alias("consumption_kwh"),
        "line_text",
    )


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read all files in a directory as lines, each with its file path and input split offset."""
    text_df = reader.options(lineSep="\n", recursiveFileLookup=True).text(str(folder))
    return text_df.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add per-file line numbers to ``read_lines`` output without shuffling a file to one partition.

    Lines within a split are read in order, so row counts are enough to compute each split's offset.
    """
    lines = materialize(lines.withColumn("read_order", monotonically_increasing_id()))
    splits = lines.groupBy("file_path", "split_start").agg(
        F.min("read_order").alias("first_read"), count("*").alias("size")
    )
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    first_line_no = F.sum("size").over(file_window) - col("size") + 1
    offsets = splits.select(
        "file_path", "split_start", (first_line_no - col("first_read")).alias("shift")
    )
    return lines.join(
        broadcast_if_small(materialize(offsets)), ["file_path", "split_start"]
    ).select(
        "file_path", (col("read_order") + col("shift")).alias("line_no"), "line_text"
    )


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every file in a directory using its own header; see ``parse_lines``."""
    return parse_lines(add_line_numbers(read_lines(spark.read, folder)), "file_path")
