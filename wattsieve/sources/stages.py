"""Pipeline output storage: one Parquet table per stage, plus small JSON reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattsieve.errors import MissingStageError
from wattsieve.functions.frames import require_columns
from wattsieve.session import SHUFFLE_PARTITIONS
from wattsieve.sources import buckets, files
from wattsieve.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

MANIFEST_FILE = "_stage.json"


class StageStore:
    """Stores stage tables under ``folder``, or in scratch storage if none is given.

    A table is committed only once its manifest exists, which is written after the data. The
    manifest also records an input fingerprint, so a restarted run knows which tables to reuse.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of the named table or file."""
        return f"{self.folder}/{name}"

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or overwrite the named table with ``rows`` and read it back."""
        writer = files.safe_overwrite_writer(rows, self.path(name)).format("parquet")
        writer = writer.options(**files.COMPACT_PARQUET_OPTIONS)
        (writer.partitionBy(*partition_by) if partition_by else writer).save()
        self._write_manifest(name, {"schema": rows.schema.jsonValue()})
        return self._load(name, rows.schema)

    def write_bucketed(
        self, name: str, rows: DataFrame, key: str, num_buckets: int | None = None
    ) -> DataFrame:
        """Like ``write``, for rows just shuffled by ``key``. Readers inherit that partitioning.

        ``num_buckets`` is their partition count and defaults to the session's shuffle partitions.
        """
        bucket_spec = {
            "key": key,
            "count": num_buckets or int(self.spark.conf.get(SHUFFLE_PARTITIONS)),
        }
        buckets.write(rows, self.path(name), **bucket_spec)
        self._write_manifest(
            name, {"schema": rows.schema.jsonValue(), "buckets": bucket_spec}
        )
        return self._load(name, rows.schema)

    def record_origin(self, name: str, fingerprint: str) -> None:
        """Record a committed table's input fingerprint so that a later run can reuse the table."""
        self._write_manifest(name, {**self._manifest(name), "made_from": fingerprint})

    def read(self, name: str, required: Sequence[str] = ()) -> DataFrame:
        """Read a committed table, raising if it is missing or lacks a ``required`` column."""
        manifest = self._manifest(name)
        if not manifest:
            raise MissingStageError(
                f"no finished {name} table in {self.folder}; run it first"
            )
        schema = StructType.fromJson(manifest["schema"])
        if "buckets" in manifest:
            df = buckets.read(
                self.spark, self.path(name), schema, **manifest["buckets"]
            )
        else:
            df = self._load(name, schema)
        require_columns(df, required, f"the {name} table")
        return df

    def has(self, name: str) -> bool:
        """Return whether the named table has been committed."""
        return bool(self._manifest(name))

    def bucket_count(self, name: str) -> int | None:
        """Return a committed table's bucket count, or None if it isn't bucketed."""
        return self._manifest(name).get("buckets", {}).get("count")

    def origin(self, name: str) -> str:
        """Return a committed table's input fingerprint, or an empty string if unknown."""
        return self._manifest(name).get("made_from", "")

    def is_current(self, name: str, fingerprint: str) -> bool:
        """Return whether the table is committed and was built from the same input and parameters."""
        return self.origin(name) == fingerprint

    def report(self, name: str, metrics: dict) -> None:
        """Log ``metrics`` and save them to ``reports/<name>.json``."""
        log.info("%s: %s", name, metrics)
        text = json.dumps(metrics, indent=2, default=str)
        files.write_text(self.spark, self.path(f"reports/{name}.json"), text)

    def saved_report(self, name: str) -> dict:
        """Return the metrics saved by ``report``, or an empty dict if there is no such report."""
        return self._read_json(f"reports/{name}.json")

    def _load(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(self.path(name)).select(schema.names)
        )

    def _write_manifest(self, name: str, manifest: dict) -> None:
        files.write_text(
            self.spark, self.path(f"{name}/{MANIFEST_FILE}"), json.dumps(manifest)
        )

    def _manifest(self, name: str) -> dict:
        return self._read_json(f"{name}/{MANIFEST_FILE}")

    def _read_json(self, name: str) -> dict:
        """Read a JSON file, returning ``{}`` if it is missing or truncated by an interrupted write."""
        try:
            return json.loads(files.read_text(self.spark, self.path(name)) or "{}")
        except json.JSONDecodeError:
            return {}
