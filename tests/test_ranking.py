"""Test that ranks, running totals and salted joins match a single window or unsalted join."""

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, count, desc, lit

from tests.support import simulate_large_cluster, make_df, collect_sorted
from wattsieve.functions import ranking, skew


def make_skewed_rows(num_rows=900):
    """Build a pandas DataFrame where a third of rows share one score and most share one group."""
    rng = np.random.default_rng(5)
    return pd.DataFrame(
        {
            "id": np.arange(num_rows),
            "g": rng.choice(["hot", "a", "b"], num_rows, p=[0.8, 0.19, 0.01]),
            "score": np.where(
                rng.random(num_rows) < 1 / 3, 0, rng.normal(size=num_rows).round(2)
            ),
            "amount": rng.integers(0, 5, num_rows),
        }
    )


def test_running_totals_across_range_partitions(spark):
    pdf = make_skewed_rows()
    amounts = {"place": lit(1), "so_far": col("amount")}
    with simulate_large_cluster(spark):
        totals_df = ranking.with_running_totals(
            spark.createDataFrame(pdf), [desc("score"), "id"], amounts, ["g"]
        )
        actual_pdf = totals_df.toPandas().set_index("id").sort_index()
    grouped = pdf.sort_values(["score", "id"], ascending=[False, True]).groupby("g")[
        "amount"
    ]
    assert (
        actual_pdf["place"].tolist() == (grouped.cumcount() + 1).sort_index().tolist()
    )
    assert actual_pdf["so_far"].tolist() == grouped.cumsum().sort_index().tolist()
    assert (
        actual_pdf["so_far_total"].tolist()
        == grouped.transform("sum").sort_index().tolist()
    )


def test_ties_get_average_rank(spark):
    df = make_df(
        spark,
        [(1, 1.0), (2, 2.0), (3, 2.0000001), (4, 3.0), (5, None)],
        "id int, x double",
    )
    ranked_df = ranking.with_percentile_ranks(df, {"pct": "x"}, "id")
    assert collect_sorted(ranked_df, "id", "pct") == [
        (1, 0.25),
        (2, 0.625),
        (3, 0.625),
        (4, 1.0),
        (5, None),
    ]


def test_percentile_ranks_with_skewed_values(spark):
    pdf = make_skewed_rows()
    columns = {"score_pct": "score", "amount_pct": "amount"}
    with simulate_large_cluster(spark):
        ranked_df = ranking.with_percentile_ranks(
            spark.createDataFrame(pdf), columns, "id", ["g"]
        )
        actual_pdf = ranked_df.toPandas().sort_values("id")
    for pct_col, source_col in columns.items():
        np.testing.assert_allclose(
            actual_pdf[pct_col], pdf.groupby("g")[source_col].rank(pct=True)
        )


def test_top_rows_overall_and_per_group(spark):
    df = make_df(
        spark, [("a", 3), ("a", 1), ("a", 2), ("b", 9), (None, 4)], "g string, x int"
    )
    assert collect_sorted(ranking.top_n(df, [desc("x")], 2), "place", "x") == [
        (1, 9),
        (2, 4),
    ]
    smallest_df = ranking.smallest_values(df, ["g"], "x", 2, "first")
    assert collect_sorted(smallest_df) == [(None, [4]), ("a", [1, 2]), ("b", [9])]


def test_salted_joins_do_not_drop_or_duplicate_rows(spark):
    df = spark.createDataFrame(make_skewed_rows())
    lookup_df = make_df(
        spark, [("hot", 1), ("a", 2), ("unused", 3)], "g string, value int"
    )
    with simulate_large_cluster(spark):
        for how in ("inner", "left", "semi", "anti"):
            salted_df = skew.join_in_blocks(
                df, lookup_df, ["g"], skew.compute_salt("id"), how
            )
            assert collect_sorted(salted_df) == collect_sorted(
                df.join(lookup_df, "g", how)
            )
        totals_df = skew.with_group_totals(df, ["g"], "id", count=count("*"))
        assert collect_sorted(totals_df) == collect_sorted(
            df.join(df.groupBy("g").count(), "g")
        )
