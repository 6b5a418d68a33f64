"""Plain Parquet tables with in-place updates and crash recovery.

Only a table's single writer may use these classes, because even a read completes an interrupted
update. Other applications read the table directory as plain Parquet; for an ``AppendLog`` they
will also see superseded rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import StructType

from wattsieve.functions.dates import date_pruning_filter
from wattsieve.functions.frames import empty_frame
from wattsieve.functions.skew import broadcast_if_small, without_broadcast
from wattsieve.sources import files

SETTLED, PUBLISHING = "settled", "publishing"
# End date for open-ended records, which puts them in a partition after all real months.
MAX_DATE_SENTINEL = date.max


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


class StoredTable:
    """A table that can be safely overwritten with data derived from its current contents.

    New rows are written in full to a sibling staging directory before being copied into the
    table. If that copy is interrupted, the next access completes it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = str(path)
        self.schema = _as_struct(schema)
        self._staging = f"{self.path}.staging"
        self._staged_rows = f"{self._staging}/rows"
        self._state = f"{self._staging}/state"
        self._origin = f"{self._staging}/origin"

    def exists(self) -> bool:
        """Return whether the table was ever written, completing any interrupted publish first."""
        state = files.read_text(self.spark, self._state)
        if state not in (None, SETTLED):
            self._publish()
        return state is not None

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it was never written."""
        if not self.exists():
            return empty_frame(self.spark, self.schema)
        return self._load(self.path).select(self.schema.names)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        rows = self._arrange(rows.select(self.schema.names))
        if self.exists():
            self._write(rows, self._staged_rows)
            files.write_text(self.spark, self._state, PUBLISHING)
            self._publish()
        else:
            self._write(rows, self.path)
            files.write_text(self.spark, self._state, SETTLED)

    def origin(self) -> str | None:
        """Return the origin of the initial load, or None if ``start_from`` hasn't completed."""
        return files.read_text(self.spark, self._origin) or None

    def start_from(self, rows: DataFrame, origin: str) -> None:
        """Reinitialize the table with ``rows``, which must not derive from it, and record ``origin``."""
        files.write_text(self.spark, self._origin, "")
        self._write(self._arrange(rows.select(self.schema.names)), self.path)
        files.write_text(self.spark, self._state, SETTLED)
        files.write_text(self.spark, self._origin, origin)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files. Not atomic: a crash may leave a partial write."""
        if self.exists():
            self._add(self._arrange(rows.select(self.schema.names)))
        else:
            self.replace(rows)

    def _publish(self) -> None:
        # Nothing is staged if a crash truncated the state file during the initial write.
        if files.exists(self.spark, self._staged_rows):
            self._copy_in(self._load(self._staged_rows))
        files.write_text(self.spark, self._state, SETTLED)

    def _load(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return rows

    def _write(self, rows: DataFrame, path: str) -> None:
        files.safe_overwrite_writer(rows, path).format("parquet").save()

    def _add(self, rows: DataFrame) -> None:
        rows.write.parquet(self.path, "append")

    def _copy_in(self, staged_df: DataFrame) -> None:
        self._write(staged_df, self.path)


class DatePartitionedTable(StoredTable):
    """A stored table partitioned by the day or month of ``date_column``, as set by ``unit``.

    Writes overwrite only the affected partitions, and partition reads skip all other partition
    directories, so their cost is largely independent of the length of the history.
    """

    unit: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        date_column: str = "reading_date",
    ):
        super().__init__(spark, path, schema)
        self._date_column = date_column
        self._part = (
            col(date_column) if self.unit == "day" else trunc(date_column, self.unit)
        )
        self._staged_parts = f"{self._staging}/{self.unit}s"

    def folder_of(self, day: date) -> str:
        """Return the directory of the partition containing ``day``."""
        return f"{self.path}/{self.unit}={self._part_of(day)}"

    def read_parts(self, days: Sequence[date]) -> DataFrame:
        """Read the partitions that contain any of ``days``."""
        partitions = {self._part_of(day) for day in days}.intersection(
            self.parts_from(date.min)
        )
        if not partitions:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self.folder_of, sorted(partitions))
        )

    def parts_of(self, rows: DataFrame) -> list[date]:
        """Return the distinct partition values of ``rows``."""
        return [
            partition for (partition,) in rows.select(self._part).distinct().collect()
        ]

    def parts_from(self, day: date) -> list[date]:
        """List the existing partitions from the one containing ``day`` onward."""
        partitions = self._parts_in(self.path) if self.exists() else []
        return [
            partition for partition in partitions if partition >= self._part_of(day)
        ]

    def replace(self, rows: DataFrame, parts: Sequence[date] = ()) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others listed in ``parts``."""
        if self.exists():
            files.write_text(self.spark, self._staged_parts, " ".join(map(str, parts)))
        super().replace(rows)

    def rewrite(
        self, parts: Sequence[date], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite ``parts`` with ``transform(existing rows)``, which may add new partitions."""
        self.replace(transform(self.read_parts(parts)), parts)

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the dates affected by ``changes`` with ``merge_fn(existing rows, changes)``.

        Other dates in the same partitions are copied without passing through ``merge_fn``.
        ``changes`` is read more than once, so it should be materialized.
        """
        if not self.exists():
            self.replace(merge_fn(self.read(), changes))
            return
        if partitions := self.parts_of(changes):
            existing_df = self.read_parts(partitions)
            is_affected = date_pruning_filter(changes, self._date_column)
            merged_df = merge_fn(existing_df.filter(is_affected), changes)
            self.replace(
                existing_df.filter(~is_affected).unionByName(merged_df), partitions
            )

    def upsert(
        self, rows: DataFrame, key_columns: Sequence[str], keep: str | None = None
    ) -> None:
        """Upsert ``rows`` on ``key_columns``, which must include the date column.

        If ``keep`` names a column of ``rows``, rows where it is false are treated as deletes.
        """

        def apply_changes(existing_df: DataFrame, changes: DataFrame) -> DataFrame:
            upserts_df = changes.filter(keep) if keep else changes
            unchanged_df = existing_df.join(
                without_broadcast(changes), list(key_columns), "anti"
            )
            return unchanged_df.unionByName(upserts_df.select(existing_df.columns))

        self.merge(rows, apply_changes)

    def _part_of(self, day: date) -> date:
        return day if self.unit == "day" else day.replace(day=1)

    def _parts_in(self, path: str) -> list[date]:
        split_names = (
            name.partition("=") for name in files.list_names(self.spark, path)
        )
        return [
            date.fromisoformat(value)
            for key, _, value in split_names
            if key == self.unit
        ]

    def _load(self, path: str) -> DataFrame:
        partitioned_schema = StructType(list(self.schema)).add(self.unit, "date")
        return self.spark.read.schema(partitioned_schema).parquet(path)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        # Rebalancing splits a large partition across tasks and writes a small one as a single file.
        return rows.withColumn(self.unit, self._part).hint("rebalance", self.unit)

    def _write(self, rows: DataFrame, path: str) -> None:
        files.safe_overwrite_writer(rows, path).format("parquet").partitionBy(
            self.unit
        ).save()

    def _add(self, rows: DataFrame) -> None:
        rows.write.parquet(self.path, "append", self.unit)

    def _copy_in(self, staged_df: DataFrame) -> None:
        writer = staged_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self.unit).parquet(self.path)
        # Dynamic overwrite skips partitions with no remaining rows, so truncate those explicitly.
        target_partitions = map(
            date.fromisoformat, files.read_text(self.spark, self._staged_parts).split()
        )
        for partition in set(target_partitions) - set(
            self._parts_in(self._staged_rows)
        ):
            if files.exists(self.spark, self.folder_of(partition)):
                super()._write(
                    empty_frame(self.spark, self.schema), self.folder_of(partition)
                )


class MonthlyTable(DatePartitionedTable):
    """A table partitioned by month, for small or rarely updated results."""

    unit = "month"


class DailyTable(DatePartitionedTable):
    """A table partitioned by day, for data updated by every micro-batch."""

    unit = "day"


class AppendLog:
    """An append-only, merge-on-read table whose write cost is proportional to the batch size.

    ``resolve`` reduces stored rows to the current records and must be unaffected by duplicates,
    which makes replayed or partially written batches safe. A directory with more than
    ``spark.wattsieve.maxAppends`` batches is compacted to its resolved rows.
    """

    def __init__(self, table: StoredTable, resolve: Callable[[DataFrame], DataFrame]):
        self.table, self._resolve = table, resolve

    def read(self) -> DataFrame:
        """Read the log and resolve it to the current records."""
        return self._resolve(self.table.read())

    def append(self, rows: DataFrame) -> None:
        """Append one batch and compact the table if it is fragmented."""
        self.table.append(rows)
        if self._is_fragmented(self.table.path):
            self.table.replace(self.read())

    def _is_fragmented(self, folder: str) -> bool:
        # Files are named part-<task>-<write UUID>; the first eight hex digits identify the write.
        names = files.list_names(self.table.spark, folder)
        write_ids = {name.split("-")[2] for name in names if name.startswith("part-")}
        return len(write_ids) > int(
            self.table.spark.conf.get("spark.wattsieve.maxAppends", "32")
        )


class DailyLog(AppendLog):
    """An append log backed by a ``DailyTable``, read and compacted per partition."""

    def read_days_of(
        self, rows: DataFrame, key_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Read current records for the dates in materialized ``rows``, optionally only their keys."""
        existing_df = self.table.read_parts(self.table.parts_of(rows))
        if key_columns:
            existing_df = existing_df.join(
                broadcast_if_small(rows.select(*key_columns)), list(key_columns), "semi"
            )
        return self._resolve(existing_df)

    def append(self, rows: DataFrame) -> None:
        """Append one batch and compact fragmented partitions. ``rows`` is read twice."""
        existing_days = set(self.table.parts_from(date.min))
        self.table.append(rows)
        updated_days = (
            existing_days.intersection(self.table.parts_of(rows))
            if existing_days
            else ()
        )
        fragmented_days = [
            day
            for day in updated_days
            if self._is_fragmented(self.table.folder_of(day))
        ]
        if fragmented_days:
            self.table.rewrite(fragmented_days, self._resolve)


class BatchLog:
    """An append-only table with one partition per micro-batch, which makes replays idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = str(path)
        self.schema = _as_struct(schema)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch, overwriting its partition on replay."""
        partition_path = f"{self.path}/batch_id={batch_id}"
        files.safe_overwrite_writer(
            rows.select(self.schema.names), partition_path
        ).format("parquet").save()

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not files.exists(self.spark, self.path):
            return empty_frame(self.spark, self.schema)
        partitioned_schema = StructType(list(self.schema)).add("batch_id", "long")
        return (
            self.spark.read.schema(partitioned_schema)
            .parquet(self.path)
            .select(self.schema.names)
        )
