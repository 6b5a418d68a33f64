"""Test distributed quantiles against NumPy on edge-case distributions."""

import numpy as np
import pandas as pd
import pytest

from tests.support import simulate_large_cluster, make_df, collect_sorted
from wattsieve.functions import quantiles
from wattsieve.functions.quantiles import exact_quantiles, group_quantiles
from wattsieve.functions.robust import with_group_mad

LEVELS = [0, 0.25, 0.5, 0.8, 0.995, 1]
RANDOM = np.random.default_rng(11)
SAMPLES = {
    "one value": np.array([3.5]),
    "two values": np.array([1.0, 2.0]),
    "all equal": np.full(50, 7.25),
    "signs and zeros": np.r_[RANDOM.normal(size=500), np.zeros(200), -np.zeros(200)],
    "one value holds a third": np.r_[
        RANDOM.uniform(4.99, 5.01, 2000), np.full(1000, 5.0)
    ],
    "all magnitudes": RANDOM.choice([-1, 1], 900)
    * 10.0 ** RANDOM.uniform(-320, 300, 900),
    "neighbouring doubles": np.r_[1 + np.arange(3000) * 2.0**-52, 1.001],
}


@pytest.fixture(params=[16, quantiles.PARTS], ids=["many passes", "few passes"])
def parts(request, monkeypatch):
    monkeypatch.setattr(quantiles, "PARTS", request.param)


@pytest.mark.parametrize("name", SAMPLES)
def test_exact_quantiles_match_numpy(spark, parts, name):
    df = make_df(spark, [(value,) for value in SAMPLES[name]], "x double")
    actual = exact_quantiles(df, "x", LEVELS)
    np.testing.assert_allclose(actual, np.quantile(SAMPLES[name], LEVELS), rtol=4e-16)


def test_nulls_and_nan_are_skipped(spark):
    df = make_df(spark, [(None,), (np.nan,), (1.0,), (3.0,)], "x double")
    assert exact_quantiles(df, "x", [0.5, 1]) == [2.0, 3.0]
    assert exact_quantiles(df.where("x is null"), "x", [0.5]) == [None]


def test_group_quantiles_match_numpy_for_mixed_group_sizes(spark, parts):
    samples = {**SAMPLES, None: RANDOM.exponential(size=400)}
    rows = [
        (name, x) for name, values in samples.items() for x in [*values, None, np.nan]
    ]
    levels = {f"q{i}": level for i, level in enumerate(LEVELS)}
    with simulate_large_cluster(spark):
        actual = collect_sorted(
            group_quantiles(
                make_df(spark, rows, "g string, x double"), ["g"], "x", levels
            )
        )
    assert len(actual) == len(samples)
    for name, *values in actual:
        np.testing.assert_allclose(
            values, np.quantile(samples[name], LEVELS), rtol=1e-15
        )


def test_median_and_mad_of_small_and_large_groups(spark):
    groups = ["hot"] * 300 + ["cold"] * 6 + ["single"]
    pdf = pd.DataFrame({"g": groups, "x": RANDOM.normal(size=len(groups))})
    with simulate_large_cluster(spark):
        actual_pdf = with_group_mad(spark.createDataFrame(pdf), ["g"], "x").toPandas()
    assert sorted(actual_pdf["x"]) == sorted(pdf["x"])
    for _, group in actual_pdf.groupby("g"):
        median = group["x"].median()
        expected = [len(group), median, (group["x"] - median).abs().median()]
        assert np.allclose(group[["group_size", "median", "mad"]], expected, rtol=1e-12)
