"""Scratch storage for intermediate results that survives executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wattsieve.errors import NoSharedFolderError
from wattsieve.sources.files import resolve_hadoop_path

_application_folders: dict[str, str] = {}
_lock = threading.Lock()
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_table_paths: ContextVar[list[str] | None] = ContextVar(
    "tables_of_block", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; the machine's temporary folder then stands in.
    """
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise NoSharedFolderError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{Path(tempfile.gettempdir()).as_posix()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    with _lock:
        if checkpoint_dir not in _application_folders:
            app_dir = f"{checkpoint_dir}/wattsieve-{uuid.uuid4().hex}"
            file_system, hadoop_path = resolve_hadoop_path(spark, app_dir)
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
            _application_folders[checkpoint_dir] = app_dir
    return f"{_application_folders[checkpoint_dir]}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates the lineage of results that are reused. Unlike a cache, it survives executor
    loss, and downstream steps get column pruning, filter pushdown and accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, "table")
    if (scoped_paths := _scoped_table_paths.get()) is not None:
        scoped_paths.append(path)
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def _delete_scratch_table(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def release(*tables: DataFrame) -> None:
    """Delete the scratch tables backing ``materialize`` results that won't be read again.

    Other DataFrames are ignored, so only this application's scratch tables can be deleted.
    """
    for table in tables:
        if (path := _table_paths.pop(table, None)) is not None:
            _delete_scratch_table(table.sparkSession, path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Track the tables that ``materialize`` creates in this context and delete only those on exit.

    Without this, a long-running stream would accumulate scratch tables from every micro-batch.
    """
    scoped_paths: list[str] = []
    token = _scoped_table_paths.set(scoped_paths)
    try:
        yield scoped_paths
    finally:
        _scoped_table_paths.reset(token)
        for path in scoped_paths:
            _delete_scratch_table(spark, path)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    with temporary_tables(spark) as intermediate_paths:
        result = build()
        if _table_paths.get(result) not in intermediate_paths:
            result = materialize(result)
        intermediate_paths.remove(_table_paths[result])
    if (outer_scope_paths := _scoped_table_paths.get()) is not None:
        outer_scope_paths.append(_table_paths[result])
    return result
