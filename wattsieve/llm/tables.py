"""Text table schemas, table loading and deterministic fold assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wattsieve.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored. The columns in ``SCHEMAS`` are expected; extra ones are allowed."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, n_folds: int, id_col: str = "doc_id") -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` equals ``fold``; false for null."""
    return (crc32(col(id_col).cast("string").cast("binary")) % n_folds).eqNullSafe(fold)
