"""Build a training mix from raw documents in five stages, each persisted as Parquet.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory containing the ``documents`` and ``benchmark`` tables. Unused columns
pass through unchanged regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wattsieve.llm.decontamination import drop_contaminated
from wattsieve.llm.frames import unused_column_name, with_computed
from wattsieve.llm.language_id import drop_unidentified, fit_language_identifier
from wattsieve.llm.mixing import plan_mix, cyclic_weights
from wattsieve.llm.near_duplicates import drop_near_duplicates
from wattsieve.llm.queries import SOURCE_WEIGHTS
from wattsieve.llm.secret_scan import redacted
from wattsieve.llm.stage_tables import store_stage
from wattsieve.llm.tables import load_text_table
from wattsieve.session import build_session
from wattsieve.sources.scratch import new_scratch_path
from wattsieve.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop documents in unknown languages.

    Also drops null texts and texts with no letters. A missing or incorrect label alone does not
    cause a document to be dropped.
    """
    return drop_unidentified(docs, fit_language_identifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle overlap, keeping the lowest ID.

    Rows with the same ID are reduced to one. Texts with no words and rows with a null ID are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents where at least 5% of the words overlap the benchmark. Null texts are kept."""
    return drop_contaminated(docs, load_text_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars`` for the modified texts."""
    redacted_col = unused_column_name(docs, "clean")
    n_chars = when(col(redacted_col) != col("text"), length(redacted_col)).otherwise(
        col("n_chars")
    )
    redacted_df = with_computed(docs, redacted_col, redacted("text"))
    return redacted_df.withColumns(
        {"n_chars": n_chars, "text": col(redacted_col)}
    ).drop(redacted_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to their weights, adding ``epoch`` and ``mix_position``.

    Null is treated as a separate source. Texts with no words are excluded.
    """
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)).mix(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the persisted training mix.

    Each stage writes to ``output_dir/<stage name>``, which must not already exist unless ``resume``
    is set. With ``resume``, completed stages whose input files are unchanged are skipped.
    ``output_dir`` defaults to a shared scratch path that lasts for the application's lifetime.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs_path, benchmark_path = (
        table_path(sf_dir, name) for name in ("documents", "benchmark")
    )
    for name, stage in STAGES:
        build_stage = partial(stage, spark, spark.read.parquet(docs_path), sf_dir)
        docs_path = store_stage(
            spark,
            f"{output_dir}/{name}",
            build_stage,
            [docs_path, benchmark_path],
            resume,
        )
    return spark.read.parquet(docs_path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and log each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with the documents and benchmark tables"
    )
    parser.add_argument("output_dir", help="the folder for one table per stage")
    parser.add_argument(
        "--resume", action="store_true", help="reuse finished, unchanged stages"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wattsieve").setLevel(logging.INFO)
    run(build_session(), args.data_dir, args.output_dir, args.resume)


if __name__ == "__main__":
    main()
