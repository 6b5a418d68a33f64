"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, make_df
from wattsieve.llm.tables import SCHEMAS

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pe", "ta", "ri", "so", "wa", "he"],
    "bb": ["sch", "ung", "ei", "ber", "tz", "ü", "ach", "en", "ver", "keit"],
    "cc": ["ни", "ко", "ст", "ра", "вы", "же", "ль", "до", "пу", "мя"],
}
# Edge cases for word, letter and line detection. The last text is longer than one slice.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "Word",
    "ÉCOLE école İstanbul \u212a K",
    "no\u00a0break\u2028here\x85either\x1c\x00nul",
    "😀 𝒳 e\u0301 12345",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "123 456 !!!",
    " ".join(f"long{index % 70_000}é" for index in range(110_000)),
]
CONFLICTING_COLUMNS = (
    *(
        "id",
        "key",
        "score",
        "Rejected",
        "spans",
        "scans",
        "size",
        "turns",
        "clean",
        "first",
    ),
    *("version", "n_rows", "_salt", "kept", "contaminated", "secrets", "a.b`c"),
)


def generate_text(seed: int, n_words: int = 120, language: str = "aa") -> str:
    rng = np.random.default_rng([seed, n_words])
    syllables = rng.choice(SYLLABLES[language], (n_words, 4))
    return " ".join(
        "".join(row[:size]) for row, size in zip(syllables, rng.integers(2, 5, n_words))
    )


def documents(spark, texts) -> DataFrame:
    """Build a documents DataFrame from an ID-to-text dict, or from a list using indexes as IDs."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(spark, list(rows), SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("own").alias(name) for name in CONFLICTING_COLUMNS])


def write_corpus(folder: Path, **tables) -> str:
    """Write every text table to ``folder`` as Parquet. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def run_sql(sql: str, data_dir: str, **extra_tables):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds
