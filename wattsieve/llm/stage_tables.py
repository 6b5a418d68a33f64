"""Checkpoint pipeline stage outputs so that an interrupted run can resume.

A table is complete once its metadata file exists. That file is written after the data and records
the input fingerprint. Outputs are never overwritten: a recomputed stage gets a new directory.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from wattsieve.plans.origins import compute_fingerprint
from wattsieve.sources import files
from wattsieve.sources.readings import fingerprint_files
from wattsieve.sources.scratch import temporary_tables

log = logging.getLogger(__name__)

STAGE_METADATA_FILE = "_stage.json"


def read_stage_metadata(spark: SparkSession, table_path: str) -> dict:
    """Return a table's ``made_from`` and ``rows``, or ``{}`` if metadata is missing or partial."""
    try:
        return json.loads(
            files.read_text(spark, f"{table_path}/{STAGE_METADATA_FILE}") or "{}"
        )
    except json.JSONDecodeError:
        return {}


def store_stage(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    input_paths: Sequence[str],
    resume: bool = False,
) -> str:
    """Write the DataFrame ``build`` derives from ``input_paths`` as Parquet and return its path.

    Without ``resume``, ``path`` must not exist. With it, a complete table built from the same
    input files is reused. Incomplete and stale tables are left in place, and the new table is
    written to the next free path: ``path-2``, ``path-3`` and so on.
    """
    fingerprint = compute_fingerprint(
        *[fingerprint_files(spark, input_path) for input_path in input_paths]
    )
    table_path = path
    fallback_paths = (f"{path}-{attempt}" for attempt in count(2))
    while resume and files.exists(spark, table_path):
        if read_stage_metadata(spark, table_path).get("made_from") == fingerprint:
            log.info("%s: finished earlier", table_path)
            return table_path
        table_path = next(fallback_paths)
    with temporary_tables(spark):
        build().write.parquet(table_path)
    row_count = spark.read.parquet(table_path).count()
    files.write_text(
        spark,
        f"{table_path}/{STAGE_METADATA_FILE}",
        json.dumps({"made_from": fingerprint, "rows": row_count}),
    )
    log.info("%s: %d rows", table_path, row_count)
    return table_path
