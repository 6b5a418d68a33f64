"""Test the overlap join and connected components against a brute-force pairwise reference."""

from itertools import combinations

import numpy as np
import pytest

from tests.support import simulate_large_cluster, day, make_df, collect_sorted
from wattsieve.functions.components import connected_components
from wattsieve.operators import coincidence
from wattsieve.operators.coincidence import find_linked_groups

FLAGS_SCHEMA = (
    "meter_id string, region_id string, reading_date date, predicted_anomaly boolean"
)


def reference_components(edges) -> dict:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def assert_groups_match_reference(spark, flagged: dict[str, set], **options):
    min_shared = options.get("min_shared", 6)
    links = [
        (a, b)
        for a, b in combinations(flagged, 2)
        if len(flagged[a] & flagged[b]) >= min_shared
    ]
    expected = [
        (meter, min(group), len(group), sum(meter in link for link in links))
        for meter, group in reference_components(links).items()
    ]
    rows = [
        (meter, region, day(d), True)
        for meter, days in flagged.items()
        for region, d in days
    ]
    rows += [(meter, None, day(-d), True) for meter in flagged for d in range(1, 8)]
    rows += [(meter, "R", day(-d), False) for meter in flagged for d in range(8, 15)]
    actual_df = find_linked_groups(make_df(spark, rows, FLAGS_SCHEMA), **options)
    assert expected and collect_sorted(actual_df) == sorted(expected)


def make_region_days(days, region="R") -> set:
    return {(region, int(d)) for d in days}


def test_connected_components_handles_long_chain_and_skewed_star(spark):
    nodes = [f"n{i:03}" for i in np.random.default_rng(2).permutation(400)]
    edges = list(zip(nodes[:199], nodes[1:200])) + [
        (nodes[200], leaf) for leaf in nodes[201:390]
    ]
    edges += [(nodes[398], nodes[399]), (nodes[399], nodes[398])]
    actual_df = connected_components(
        make_df(spark, [*edges, ("loop", "loop")], "a string, b string")
    )
    assert collect_sorted(actual_df) == sorted(
        (node, min(component))
        for node, component in reference_components(edges).items()
    )


def test_links_require_six_shared_region_days_and_group_transitively(spark):
    flagged = {
        f"chain{n}": make_region_days(range(6 * n, 6 * n + 12)) for n in range(5)
    }
    flagged |= {
        "five_days": make_region_days(range(5)),
        "elsewhere": make_region_days(range(12), "r"),
        "moved": make_region_days(range(100, 103))
        | make_region_days(range(103, 106), "r"),
        "moved_too": make_region_days(range(99, 103))
        | make_region_days(range(103, 107), "r"),
    }
    assert_groups_match_reference(spark, flagged)


@pytest.mark.parametrize("region_wide_days", [0, 4, 8, 13])
def test_splitting_or_tiling_oversized_blocks_preserves_result(spark, region_wide_days):
    rng = np.random.default_rng(region_wide_days)
    flagged = {
        f"M{i:03}": make_region_days(rng.choice(45, 9, replace=False))
        | make_region_days(50 + np.flatnonzero(rng.random(region_wide_days) < 0.9))
        for i in range(150)
    }
    flagged |= {f"copy{i}": flagged["M000"] for i in range(70)}
    with simulate_large_cluster(spark):
        assert_groups_match_reference(spark, flagged, tile_size=8)


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_respects_custom_min_shared(spark, min_shared):
    rng = np.random.default_rng(min_shared)
    flagged = {
        f"M{n}": make_region_days(rng.choice(40, 4, replace=False)) for n in range(120)
    }
    assert_groups_match_reference(spark, flagged, min_shared=min_shared, tile_size=2)


def test_comparisons_scale_linearly_with_meters_despite_region_wide_days(
    spark, monkeypatch
):
    original_settle_blocks = coincidence._settle_blocks
    comparisons = []

    def spy_settle_blocks(blocks_df, *args):
        comparisons.append(blocks_df.groupBy().sum("size").first()[0])
        return original_settle_blocks(blocks_df, *args)

    monkeypatch.setattr(coincidence, "_settle_blocks", spy_settle_blocks)
    rng = np.random.default_rng(8)
    for num_meters in (1000, 4000):
        # Eight outages each affect 85% of meters, and each group of 20 meters shares two more days.
        flags = np.c_[
            rng.random((num_meters, 8)) < 0.85,
            np.eye(num_meters // 20).repeat(20, 0).repeat(2, 1),
        ]
        rows = [(f"M{meter:04}", "R", day(d), True) for meter, d in np.argwhere(flags)]
        link_counts = (flags @ flags.T >= 6).sum(axis=1) - (flags.sum(axis=1) >= 6)
        actual = collect_sorted(
            find_linked_groups(make_df(spark, rows, FLAGS_SCHEMA)),
            "meter_id",
            "direct_links",
        )
        assert actual == [
            (f"M{meter:04}", link_counts[meter])
            for meter in np.flatnonzero(link_counts)
        ]
    # An all-pairs comparison would scale quadratically, giving a ratio of 16.
    assert comparisons[1] / comparisons[0] == pytest.approx(4, rel=0.05)
