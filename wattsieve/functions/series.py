"""Vectorized transformations of sorted time series, fused into one shuffle and one pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from operator import methodcaller
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, explode
from pyspark.sql.types import ArrayType, StructField, StructType

from wattsieve.functions import parcels
from wattsieve.functions.runs import repartition_by_series
from wattsieve.sources.scratch import materialize

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class SeriesPipeline:
    """A pipeline of Arrow steps applied to readings partitioned by series and sorted by date.

    ``by`` lists the series key columns. ``is_arranged`` skips the shuffle and sort, so set it only
    if the input is already partitioned and sorted this way.
    """

    readings: DataFrame
    by: Sequence[str] = ("meter_id",)
    is_arranged: bool = False
    steps: tuple[Step, ...] = ()
    added: tuple[StructField, ...] = ()

    def then(self, step: Step, added_ddl: str) -> SeriesPipeline:
        """Add a step that appends the ``added_ddl`` columns, replacing same-named input columns."""
        fields = StructType.fromDDL(added_ddl)
        readings = self.readings.drop(*fields.names)
        steps = (*self.steps, step)
        return replace(
            self, readings=readings, steps=steps, added=(*self.added, *fields)
        )

    def drop(self, *names: str) -> SeriesPipeline:
        """Drop columns added by earlier steps."""
        step = partial(map, methodcaller("drop_columns", list(names)))
        remaining_fields = tuple(
            field for field in self.added if field.name not in names
        )
        return replace(self, steps=(*self.steps, step), added=remaining_fields)

    def rows(self) -> DataFrame:
        """Return the readings with the columns added by all steps."""
        return self._run(self.schema())

    def ending_in(self, step: Step, schema: StructType) -> DataFrame:
        """Apply the pipeline followed by a final ``step`` whose output has the given ``schema``."""
        return replace(self, steps=(*self.steps, step))._run(schema)

    def materialize(
        self, columns: Sequence[str], separate_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Run once into scratch storage; return DataFrames of ``columns`` and of ``separate_col``.

        Rows are stored as packed payloads, which is faster for data that is read back only once.
        ``separate_col`` is stored outside the payloads, so it can be scanned without unpacking.
        """
        schema = self.schema()
        packed_cols = [name for name in columns if name != separate_col]

        def pack_batches(batches):
            for batch in filter(len, batches):
                payload = pa.array([parcels.pack(pa.table(batch.select(packed_cols)))])
                values = pa.ListArray.from_arrays([0, len(batch)], batch[separate_col])
                yield pa.record_batch([payload, values], ["parcel", separate_col])

        def unpack_batches(batches):
            for batch in batches:
                for payload, value_list in zip(*batch.columns):
                    table = parcels.unpack(payload).append_column(
                        separate_col, value_list.values
                    )
                    yield from table.select(columns).to_batches()

        packed_schema = (
            StructType()
            .add("parcel", "binary")
            .add(separate_col, ArrayType(schema[separate_col].dataType))
        )
        packed_df = materialize(self.ending_in(pack_batches, packed_schema))
        unpacked_df = packed_df.mapInArrow(
            unpack_batches, StructType([schema[name] for name in columns])
        )
        return unpacked_df, packed_df.select(explode(separate_col).alias(separate_col))

    def schema(self) -> StructType:
        """Return the output schema of ``rows()``."""
        return StructType([*self.readings.schema, *self.added])

    def _run(self, schema: StructType) -> DataFrame:
        input_df, steps = self._arranged()

        def run_steps(batches):
            for step in steps:
                batches = step(batches)
            return batches

        return input_df.mapInArrow(run_steps, schema)

    def _arranged(self) -> tuple[DataFrame, Sequence[Step]]:
        """Return the partitioned input and the steps to run, including any unpack step."""
        if self.is_arranged:
            return self.readings, self.steps
        num_tasks = parcels.packed_task_count(self.readings)
        if num_tasks and num_tasks <= parcels.MAX_PARCEL_TASKS:
            unpack_step = partial(parcels.open_parcels, by=self.by)
            return parcels.repartition_packed(self.readings, self.by, num_tasks), (
                unpack_step,
                *self.steps,
            )
        sort_cols = *self.by, asc_nulls_last("reading_date")
        return (
            repartition_by_series(self.readings, self.by).sortWithinPartitions(
                *sort_cols
            ),
            self.steps,
        )


# A detector that receives a pipeline appends itself as a step and returns the extended pipeline.
Readings = TypeVar("Readings", DataFrame, SeriesPipeline)
