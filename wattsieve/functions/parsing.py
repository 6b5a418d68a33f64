"""Strict parsers for string columns. Invalid input yields null instead of a guess or an error.

Spark's casts are too lenient for validation: they accept ``2024`` as a date and ``1d`` as 1.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, trim, try_to_timestamp, when

ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark sorts NaN and +inf above all finite values."""
    return when(F.abs(value) < float("inf"), value)


def parse_date(text: Column, date_format: str | None = None) -> Column:
    """Parse a valid date in ``date_format`` (default YYYY-MM-DD), ignoring surrounding spaces."""
    text = trim(text)
    if date_format:
        return try_to_timestamp(text, lit(date_format)).cast("date")
    return when(text.rlike(ISO_DATE), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal number with optional sign, exponent and surrounding spaces."""
    text = trim(text)
    return when(text.rlike(DECIMAL), finite_or_null(text.try_cast("double")))


def parse_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean."""
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))
