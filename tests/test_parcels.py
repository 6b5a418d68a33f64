"""Test that packed shuffles move few rows and return the same data as regular shuffles."""

import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from tests.support import (
    READINGS_SCHEMA,
    make_arrow_table,
    configured,
    day,
    make_df,
    make_series,
)
from wattsieve.functions import parcels
from wattsieve.functions.runs import series_task_count
from wattsieve.functions.series import SeriesPipeline
from wattsieve.sources.stages import StageStore

SMALL_TASK_CONF = {
    "spark.wattsieve.bytesPerTask": 1500,
    "spark.sql.shuffle.partitions": 2,
}


@pytest.fixture
def readings(spark, tmp_path):
    """Synthetic series with gaps, duplicate dates and invalid values, shuffled across two files."""
    rows = [
        row
        for n in range(20)
        for row in make_series(f"M{n}", [k * n % 7 for k in range(40)])
    ]
    rows += (
        make_series("gaps", range(30), range(1, 90, 3))
        + make_series("twice", [1, 2, 3]) * 2
    )
    rows += make_series("odd", [1, None, "nan", "inf", -0.0]) + make_series(
        None, range(35)
    )
    rows += [("M1", None, 5.0), (None, None, None), ("", date.max, 1.0)]
    rows = [(*row, None if row[2] == 3 else "süd") for row in rows]
    random.Random(0).shuffle(rows)
    for file_index in (0, 1):
        table = make_arrow_table(
            rows[file_index::2], f"{READINGS_SCHEMA}, region_id string"
        )
        pq.write_table(table, tmp_path / f"{file_index}.parquet")
    return spark.read.parquet(str(tmp_path))


def collect_with_partition_id(df):
    return [repr(row) for row in df.withColumn("task", spark_partition_id()).collect()]


def test_packed_shuffle_matches_repartition_and_sort(spark, readings):
    date_order = asc_nulls_last("reading_date")
    with configured(spark, SMALL_TASK_CONF):
        num_tasks = series_task_count(readings)
        actual = collect_with_partition_id(SeriesPipeline(readings).rows())
    expected = collect_with_partition_id(
        readings.repartition(num_tasks, "meter_id").sortWithinPartitions(date_order)
    )

    def get_meter_key(row):
        return row.partition(",")[0]

    assert sorted(actual, key=get_meter_key) == sorted(expected, key=get_meter_key)
    key_changes = sum(
        get_meter_key(prev) != get_meter_key(curr)
        for prev, curr in zip(actual, actual[1:])
    )
    assert key_changes == len(set(map(get_meter_key, actual))) - 1
    packed_df = parcels.repartition_packed(
        readings.dropna(subset="meter_id"), ["meter_id"], num_tasks
    )
    assert (
        packed_df.count() <= 2 * num_tasks * parcels.PARTS_PER_TASK < len(actual) / 10
    )


def test_large_bucketed_readings_are_not_shuffled(spark, readings, tmp_path, capsys):
    store = StageStore(spark, tmp_path / "out")
    store.write_bucketed("days", readings.repartition(4, "meter_id"), "meter_id", 4)
    with configured(spark, {"spark.wattsieve.bytesPerTask": 4000}):
        assert series_task_count(store.read("days")) == 4
        SeriesPipeline(store.read("days")).rows().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_stage_tables_compress_repeated_dates(spark, tmp_path):
    df = make_df(
        spark, [(f"M{n}", day(k), 1.0) for n in range(100) for k in range(1827)]
    )
    store = StageStore(spark, tmp_path)
    store.write("plain", df.coalesce(1))
    store.write_bucketed("bucketed", df.coalesce(1), "meter_id", 1)
    for name in ("plain", "bucketed"):
        assert (
            sum(file.stat().st_size for file in (tmp_path / name).glob("part-*"))
            < 60_000
        )


def test_sort_is_skipped_for_presorted_series(spark):
    rows = [*make_series("B", range(9)), ("B", None, 1.0), *make_series("A", range(9))]
    table = make_arrow_table(rows, READINGS_SCHEMA)
    assert parcels._sort_by_series_and_date(table, ["meter_id"]) is table


@pytest.mark.parametrize("kind", [pa.date32(), pa.timestamp("us")])
def test_sorts_series_by_composite_key_and_date(spark, kind):
    dates = [date.min, date(1969, 12, 31), day(1), day(1), date.max, None]
    rows = [(upload, meter, d) for upload in (1, 2) for meter in "AB" for d in dates]
    rows = [
        (*row, n)
        for n, row in enumerate([rows[0], *random.Random(0).sample(rows, len(rows))])
    ]
    table = make_arrow_table(
        rows, "upload_id bigint, meter_id string, reading_date date, n bigint"
    )
    table = table.set_column(2, "reading_date", table["reading_date"].cast(kind))
    expected = table.sort_by([(name, "ascending") for name in table.column_names])
    assert (
        parcels._sort_by_series_and_date(table, ["upload_id", "meter_id"]) == expected
    )


def test_pack_unpack_round_trips_without_compressed_output_stream(spark, monkeypatch):
    monkeypatch.delattr(pa, "CompressedOutputStream")
    rows = [*make_series("M", [1] * 2000), (None, None, None), ("süd", date.min, 2.0)]
    table = make_arrow_table(rows, READINGS_SCHEMA)
    for subset in (
        table,
        table[1995:],
        table[:0],
        pa.concat_tables([table[1990:], table[:5]]),
    ):
        payload = parcels.pack(subset)
        assert parcels.unpack(pa.scalar(payload)) == subset and len(payload) < 1000
