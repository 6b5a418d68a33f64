"""Test batched STL decomposition and the Spark detector built on it."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.plain_stl import reference_stl
from tests.support import (
    assert_same_rows,
    configured,
    day,
    make_df,
    make_series,
    collect_sorted,
)
from wattsieve.functions import loess
from wattsieve.functions.kernel_sums import Workspace
from wattsieve.functions.loess import decompose_stl
from wattsieve.operators import stl
from wattsieve.operators.stl import failed_fits, stl_decompose, stl_residual_detector
from wattsieve.settings import StlSettings
from wattsieve.sources.scratch import materialize

WEEKLY_SETTINGS = StlSettings(period=7)


def make_seasonal_series(length, period, seed=0):
    rng = np.random.default_rng(seed)
    time = np.arange(length)
    return (
        20
        + time / 500
        + 4 * np.sin(2 * np.pi * time / period)
        + rng.normal(size=length)
    )


def decompose(batch, settings):
    lengths = np.array([len(values) for values in batch])
    components = decompose_stl(np.concatenate(batch), lengths, settings)
    return np.split(np.array(components), np.cumsum(lengths)[:-1], axis=1)


def assert_matches_reference_stl(batch, settings):
    for values, actual in zip(batch, decompose(batch, settings)):
        expected = reference_stl(
            values, settings.period, settings.windows, settings.reweightings
        )
        np.testing.assert_allclose(actual, expected[:2], rtol=0, atol=1e-7)


def test_default_windows_are_derived_from_period():
    assert StlSettings().windows == (7, 697, 367)
    assert WEEKLY_SETTINGS.windows == (7, 15, 9)
    assert (StlSettings().needed_readings, WEEKLY_SETTINGS.needed_readings) == (
        1460,
        30,
    )


@pytest.mark.parametrize(
    "wrong", [{"period": 1}, {"trend_window": 8}, {"min_readings": 100}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        StlSettings(**wrong)


@pytest.mark.parametrize(
    ("period", "lengths"),
    [
        (7, [43, 49, 50, 57, 400, 2000]),
        (30, [150, 211, 700]),
        (90, [451, 640, 641]),
        (365, [1500]),
    ],
)
def test_variable_length_batch_matches_reference(period, lengths):
    batch = [make_seasonal_series(length, period, seed=length) for length in lengths]
    for values in batch:
        values[11::97] *= 3
    assert_matches_reference_stl(batch, StlSettings(period=period))


@pytest.mark.parametrize("period", [2, 7, 70])
def test_series_near_window_length_match_reference(period):
    settings = StlSettings(period=period, reweightings=0)
    lengths = {
        max(period, window + offset)
        for window in settings.windows
        for offset in (-1, 0, 1, 2)
    }
    assert_matches_reference_stl(
        [make_seasonal_series(n, period, seed=n) for n in sorted(lengths)], settings
    )


@pytest.mark.parametrize("trend_window", [15, 129])
def test_zero_weight_segment_matches_reference(trend_window):
    values = make_seasonal_series(1200, 7)
    values[500:800] += np.random.default_rng(1).normal(0, 1e4, 300)
    assert_matches_reference_stl(
        [values], StlSettings(period=7, trend_window=trend_window, reweightings=2)
    )


def test_extreme_values_do_not_affect_other_series_in_batch():
    values = make_seasonal_series(1500, 365)
    settings = StlSettings()
    (standalone,) = decompose([values], settings)
    _, batched = decompose(
        [1e100 * make_seasonal_series(1800, 365, seed=5), values], settings
    )
    np.testing.assert_allclose(batched, standalone, rtol=0, atol=1e-9)


def test_detector_flags_exactly_the_injected_anomalies(spark):
    values = make_seasonal_series(201, 7)
    anomaly_indices = [30, 77, 120, 181]
    values[anomaly_indices] *= [3, 0.2, 3, 0.2]
    scored_df = stl_residual_detector(
        make_df(spark, make_series("M", values)[::-1]), WEEKLY_SETTINGS
    )
    flagged = collect_sorted(scored_df.filter("stl_predicted_anomaly"), "reading_date")
    assert flagged == [(day(i + 1),) for i in anomaly_indices]


def test_failed_fits_preserve_rows_and_do_not_affect_other_meters(spark):
    valid_values = make_seasonal_series(60, 7)
    rows = (
        make_series("good", valid_values)
        + make_series("short", valid_values[:29])
        + make_series(None, valid_values)
    )
    for meter_id, value in (
        ("null", None),
        ("nan", np.nan),
        ("infinite", np.inf),
        ("vast", 1e300),
    ):
        rows += make_series(meter_id, [*valid_values[:-1], value])
    scored_df = stl_residual_detector(make_df(spark, rows), WEEKLY_SETTINGS)
    assert collect_sorted(failed_fits(scored_df)) == [
        (None, "no_meter_id", 60),
        ("infinite", "unusable_values", 60),
        ("nan", "unusable_values", 60),
        ("null", "unusable_values", 60),
        ("short", "too_few_readings", 29),
    ]
    fitted_df = scored_df.filter("residual is not null or stl_predicted_anomaly")
    assert collect_sorted(fitted_df.groupBy("meter_id").count()) == [
        ("good", 60),
        ("vast", 60),
    ]


@pytest.mark.parametrize("factor", [2.0**1000, 2.0**-1000])
def test_decomposition_preserves_precision_at_extreme_scales(factor):
    values = make_seasonal_series(200, 7)
    (unscaled,), (scaled,) = decompose([values], WEEKLY_SETTINGS), decompose(
        [values * factor], WEEKLY_SETTINGS
    )
    np.testing.assert_allclose(scaled / factor, unscaled, rtol=0, atol=1e-15)


def test_meters_spanning_arrow_batches_are_not_split(spark):
    batch = [
        make_seasonal_series(length, 7, seed=length)
        for length in [60_000, *range(900, 1000)]
    ]
    rows = [
        row for i, values in enumerate(batch) for row in make_series(f"M{i}", values)
    ]
    settings = StlSettings(period=7, reweightings=1)
    conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 777,
        "spark.sql.shuffle.partitions": 1,
    }
    with configured(spark, conf):
        actual_df = stl_decompose(make_df(spark, rows), settings).select(
            "meter_id", "reading_date", "trend"
        )
        trends = np.concatenate(
            [decompose([values], settings)[0][0] for values in batch]
        )
        expected = [(*row[:2], trend) for row, trend in zip(rows, trends)]
        schema = "meter_id string, reading_date date, trend double"
        assert_same_rows(actual_df, make_df(spark, expected, schema))


def test_floating_point_noise_is_not_scored(spark):
    rows = [
        row
        for n in (660, 700, 729)
        for row in make_series(f"M{n}", make_seasonal_series(n, 365, seed=n))
    ]
    scored_df = stl_residual_detector(
        make_df(spark, rows), StlSettings(min_readings=366)
    )
    assert scored_df.filter(
        "stl_anomaly_score is not null or stl_predicted_anomaly"
    ).isEmpty()


@pytest.mark.parametrize("half", [1, 3, 45, 64, 183, 348, 401])
@pytest.mark.parametrize("slide", [True, False])
def test_tricube_sums_match_reference_and_are_zero_for_zero_weights(half, slide):
    values = np.random.default_rng(half).random((5 * half + 9, 3))
    values[: 3 * half, 0] = 0
    points = np.arange(half, len(values) - half) if slide else np.arange(half)
    distance = np.arange(len(values)) - points[:, None]
    radius = half if slide else 2 * half - points[:, None]
    tricube = (1 - np.minimum(np.abs(distance) / radius, 1) ** 3) ** 3
    actual = loess._tricube_sums(half, 3, slide)(values, len(points))
    for power, sums in enumerate(actual):
        expected = (tricube * distance**power) @ values
        np.testing.assert_allclose(
            sums, expected, rtol=0, atol=1e-13 * half ** (power + 1)
        )
    assert ((actual[0] == 0) == (tricube @ values == 0)).all()


def test_each_eligible_meter_is_in_one_batch_of_similar_lengths():
    lengths = np.random.default_rng(0).integers(30, 9000, 500)
    batches = list(stl._batch_by_length(lengths, lengths > 100))
    assert sorted(np.concatenate(batches)) == list(np.flatnonzero(lengths > 100))
    assert all(lengths[batch].max() < 2 * lengths[batch].min() for batch in batches)


def test_rebatching_splits_partition_at_meter_boundaries():
    meter_ids = np.repeat(
        np.arange(1001), [stl.ROWS_PER_FIT + 5, *[stl.ROWS_PER_FIT // 401] * 1000]
    )
    batches = pa.table({"meter_id": meter_ids}).to_batches(7777)
    chunks = [
        table["meter_id"].to_numpy()
        for table in stl._rebatch_by_meter(batches, ["meter_id"])
    ]
    assert len(chunks) == 4 and (np.concatenate(chunks) == meter_ids).all()
    assert all(prev[-1] != curr[0] for prev, curr in zip(chunks, chunks[1:]))


def test_tricube_sums_have_low_memory_overhead_on_long_series():
    values = np.ones((29_000, 32))
    compute_sums = loess._tricube_sums(348, 2, True)
    tracemalloc.start()
    actual = compute_sums(values, len(values) - 2 * 348)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 1.5 * actual.nbytes
    np.testing.assert_allclose(actual[0], actual[0, 0, 0], rtol=1e-13)


@pytest.mark.parametrize(
    ("period", "rows"), [(2, 3), (7, 48), (7, 60_001), (365, 1827)]
)
def test_cycle_averages_match_triple_moving_average_after_extreme_value(period, rows):
    cycles = expected = np.random.default_rng(period).random((rows + 2 * period, 3))
    cycles[0, 0] = 1e30
    for window in (period, period, 3):
        expected = np.lib.stride_tricks.sliding_window_view(
            expected, window, axis=0
        ).mean(axis=2)
    actual = loess._cycle_averages(cycles, period, rows, Workspace()).reshape(-1, 3)[
        :rows
    ]
    np.testing.assert_allclose(actual[:, 1:], expected[:, 1:], rtol=0, atol=1e-13)
    tail = slice(loess.ROWS_PER_AVERAGING, None)
    np.testing.assert_allclose(actual[tail], expected[tail], rtol=0, atol=1e-13)


def test_repeated_smoothing_reuses_buffers():
    lengths = np.arange(1796, 1828)
    values, weights = np.random.default_rng(0).random((2, lengths.max() * len(lengths)))
    smoother = loess.LoessSmoother(lengths, 697, Workspace())
    smoother.weigh(weights)
    first_result = smoother(values).copy()
    tracemalloc.start()
    smoother.weigh(weights)
    second_result = smoother(values)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < values.nbytes / 10 and (second_result == first_result).all()


@pytest.mark.parametrize("quantile", [0, 0.5, 0.98, 1])
def test_single_sort_scores_and_threshold_match_numpy(quantile):
    for length in range(30, 400):
        residual = np.random.default_rng(length).normal(size=length).round(2)
        abs_deviation = np.abs(residual - np.median(residual))
        expected = 0.6745 * abs_deviation / np.median(abs_deviation)
        scores, threshold = stl._scores_and_threshold(residual, quantile)
        assert (scores == expected).all() and threshold == np.quantile(
            expected, quantile
        )
    assert np.isnan(stl._scores_and_threshold(np.r_[np.zeros(30), 5], quantile)).all()


@pytest.fixture
def multiplied(monkeypatch):
    """Record the number of series values passed to each np.matmul call."""
    original_matmul, sizes = np.matmul, []

    def spy_matmul(kernels, values, **kwargs):
        sizes.append(values.size)
        return original_matmul(kernels, values, **kwargs)

    monkeypatch.setattr(np, "matmul", spy_matmul)
    return sizes


@pytest.mark.parametrize("period", [365, 730])
def test_cycle_averages_do_not_read_two_cycles_per_block(multiplied, period):
    cycles = np.ones((7 * period, 8))
    actual = loess._cycle_averages(cycles, period, 5 * period, Workspace())
    np.testing.assert_allclose(actual[: 5 * period * 8], 1, rtol=1e-15)
    assert sum(multiplied) < 3 * cycles.size


def test_uniform_weights_are_summed_once_per_batch(multiplied):
    loess.LoessSmoother(np.array([1827]), 697, Workspace())
    single_series_cost = sum(multiplied)
    multiplied.clear()
    loess.LoessSmoother(np.arange(1796, 1828), 697, Workspace())
    assert sum(multiplied) == single_series_cost


@pytest.mark.parametrize("rows", [1, 2, 40, 41])
def test_medians_of_variable_length_series_are_exact(rows):
    lengths = np.arange(1, rows + 1)
    values = np.random.default_rng(rows).normal(size=(rows, rows))
    padding_indices = np.flatnonzero(np.arange(rows)[:, None] >= lengths)
    abs_values, medians = loess._abs_values_and_medians(
        values.ravel(), padding_indices, lengths, Workspace()
    )
    assert list(medians) == [np.median(np.abs(values[:n, n - 1])) for n in lengths]
    assert list(np.flatnonzero(abs_values == np.inf)) == list(padding_indices)
