"""Packed shuffle for time series: many readings are serialized into one binary payload (parcel).

Spark serializes each shuffled row separately, at several times its Parquet size. To avoid that
overhead, each task packs its input a million rows at a time and Spark shuffles the payloads.
Input order affects only the compression ratio.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import and_, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, pmod, when

from wattsieve.functions.runs import series_task_count
from wattsieve.sources.buckets import is_bucketed

ROWS_PER_PACK = 1_000_000
ROWS_PER_BATCH = 20_000
# Number of sub-partitions per task. A task holds only one of them in memory at a time.
PARTS_PER_TASK = 4
# Above this task count, payloads may hold too few rows to offset the serialization overhead.
MAX_PARCEL_TASKS = 2_500
# Sub-partition for null keys. The date range doesn't bound their rows, so they are packed per day.
NULL_KEY = -1
# Length of the payload header, which stores the uncompressed size.
SIZE_BYTES = 8


def find_group_starts(
    table: pa.Table, keys: Sequence[str], nulls_match: bool = False
) -> np.ndarray:
    """Return the start index of each run of equal keys. Nulls are equal only if ``nulls_match``."""
    is_start = np.arange(len(table)) == 0
    for key in keys:
        current = table[key][1:]
        previous = table[key][:-1]
        null_fallback = (
            pc.or_(current.is_valid(), previous.is_valid()) if nulls_match else True
        )
        is_start[1:] |= pc.coalesce(
            pc.not_equal(current, previous), null_fallback
        ).to_numpy()
    return np.flatnonzero(is_start)


def packed_task_count(df: DataFrame) -> int | None:
    """Return ``series_task_count``, or None for bucketed input, which may not need a shuffle."""
    num_tasks = series_task_count(df)
    return num_tasks if num_tasks and not is_bucketed(df) else None


def _shift_dates(dates: pa.Array, days_per_row: int) -> pa.Array:
    """Shift dates by row index times ``days_per_row``; -1 makes consecutive dates equal."""
    offsets = np.arange(0, days_per_row * len(dates), days_per_row, dtype=np.int32)
    offsets = pa.Array.from_buffers(
        pa.int32(), len(offsets), [None, pa.py_buffer(offsets)]
    )
    return pc.add(dates.view(pa.int32()), offsets).view(pa.date32())


def _dictionary_encode(column: pa.Array) -> pa.Array:
    if column.type == pa.date32():
        return _shift_dates(column, -1)
    return column.dictionary_encode() if column.type == pa.string() else column


def _dictionary_decode(column: pa.Array) -> pa.Array:
    if column.type == pa.date32():
        return _shift_dates(column, 1)
    return column.dictionary_decode() if pa.types.is_dictionary(column.type) else column


def pack(table: pa.Table) -> bytes:
    """Serialize and compress a table, encoding repeated strings and consecutive dates compactly.

    Uses one-shot compression, since stream setup takes longer than compressing a small payload.
    """
    columns = [
        c.chunk(0) if c.num_chunks == 1 else c.combine_chunks() for c in table.columns
    ]
    batch = pa.RecordBatch.from_arrays(
        list(map(_dictionary_encode, columns)), table.schema.names
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    buffer = sink.getvalue()
    return len(buffer).to_bytes(SIZE_BYTES, "little") + pa.compress(
        buffer, "zstd", asbytes=True
    )


def unpack(payload: pa.Scalar) -> pa.Table:
    """Deserialize a payload created by ``pack``."""
    buffer = payload.as_buffer()
    size = int.from_bytes(buffer[:SIZE_BYTES], "little")
    batch = pa.ipc.open_stream(
        pa.decompress(buffer[SIZE_BYTES:], size, "zstd")
    ).read_next_batch()
    return pa.Table.from_arrays(
        list(map(_dictionary_decode, batch.columns)), batch.schema.names
    )


def rebatch(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Combine batches into tables of approximately ``target_rows`` rows."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            table = pa.Table.from_batches(pending).combine_chunks()
            pending = []
            row_count = 0
            yield table
    if row_count:
        yield pa.Table.from_batches(pending).combine_chunks()


def _sort_by_series_and_date(table: pa.Table, by: Sequence[str]) -> pa.Table:
    """Group rows by series and sort each series by date, with null dates last.

    Keys are encoded once per run of equal values, and already sorted input is not copied.
    """
    starts = find_group_starts(table, by)
    series_ids = 0
    for key in by:
        codes = table[key].take(starts).combine_chunks().dictionary_encode().indices
        series_ids = series_ids * len(starts) + codes.to_numpy().astype(np.int64)
        series_ids = np.unique(series_ids, return_inverse=True)[1]
    dates = table["reading_date"]
    date_ordinals = dates if dates.type == pa.date32() else pc.rank(dates)
    sort_keys = np.repeat(series_ids << 32, np.diff(starts, append=len(table)))
    sort_keys += (
        date_ordinals.cast(pa.int32()).fill_null(np.iinfo(np.int32).max).to_numpy()
    )
    is_sorted = (sort_keys[1:] >= sort_keys[:-1]).all()
    return table if is_sorted else table.take(sort_keys.argsort(kind="stable"))


def repartition_packed(df: DataFrame, by: Sequence[str], num_tasks: int) -> DataFrame:
    """Pack rows and partition them as ``repartition`` would. Unpack with ``open_parcels``."""
    routing_cols = ["_part", *by, "reading_date"]

    def pack_groups(table, group_cols):
        table = table.sort_by([(name, "ascending") for name in group_cols])
        starts = find_group_starts(table, group_cols, nulls_match=True)
        bounds = zip(starts, [*starts[1:], len(table)])
        data = table.drop_columns("_part")
        payloads = pa.array(
            [pack(data[start:end]) for start, end in bounds], pa.binary()
        )
        # All rows in a payload hash to the same partition, so the first row's key can route it.
        return (
            table.select(routing_cols)
            .take(starts)
            .append_column("_parcel", payloads)
            .to_batches()
        )

    def pack_partition(batches):
        for table in rebatch(batches, ROWS_PER_PACK):
            has_null_key = pc.equal(table["_part"], NULL_KEY)
            if pc.any(has_null_key).as_py():
                yield from pack_groups(table.filter(has_null_key), routing_cols)
                table = table.filter(pc.invert(has_null_key))
            yield from pack_groups(table, ["_part"])

    has_key = reduce(and_, [col(key).isNotNull() for key in by])
    part_id = when(
        has_key, pmod(F.hash(*by), lit(num_tasks * PARTS_PER_TASK))
    ).otherwise(NULL_KEY)
    tagged_df = df.withColumn("_part", part_id)
    schema = tagged_df.select(*routing_cols, lit(b"").alias("_parcel")).schema
    packed_df = tagged_df.mapInArrow(pack_partition, schema).repartition(num_tasks, *by)
    return packed_df.sortWithinPartitions(*map(asc_nulls_last, routing_cols))


def open_parcels(
    batches: Iterator[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Unpack one partition of ``repartition_packed`` output, ordered by series and date."""
    entries = (
        entry
        for batch in batches
        for entry in zip(batch["_part"].tolist(), batch["_parcel"])
    )
    for part_id, group in groupby(entries, itemgetter(0)):
        tables = (unpack(payload) for _, payload in group)
        if part_id != NULL_KEY:
            tables = [
                _sort_by_series_and_date(pa.concat_tables(tables).combine_chunks(), by)
            ]
        for table in tables:
            yield from table.to_batches(ROWS_PER_BATCH)
