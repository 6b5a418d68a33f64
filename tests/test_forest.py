"""Tests for train/test splits, ranking metrics and random forest performance on held-out meters."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import udf

from tests.plain_run import pairwise_auc
from tests.support import (
    simulate_large_cluster,
    configured,
    make_df,
    sample_dir,
    saved_report,
    collect_sorted,
)
from wattsieve.errors import MissingStageError, DuplicateMeterError
from wattsieve.operators import labels
from wattsieve.operators.evaluation import roc_auc
from wattsieve.operators.forest import (
    Forest,
    permutation_importance,
    rerank,
    score_out_of_fold,
)
from wattsieve.plans import labelling, reranking
from wattsieve.settings import ForestSettings
from wattsieve.sources.scratch import materialize
from wattsieve.sources.stages import StageStore
from wattsieve.sources.tables import load_table

FEATURES = ["signal", "noise"]
SMALL_FOREST = ForestSettings(trees=15)


def make_synthetic_meters(count=600, seed=0):
    """Generate meters with 20% positive labels and ``signal`` as the only informative feature."""
    rng = np.random.default_rng(seed)
    label = np.arange(count) % 5 == 0
    return pd.DataFrame(
        {
            "meter_id": [f"M{seed}_{n:04}" for n in range(count)],
            "label": label,
            "signal": rng.normal(2.5 * label),
            "noise": rng.normal(size=count),
        }
    )


@pytest.fixture(scope="module")
def meters(spark):
    return spark.createDataFrame(make_synthetic_meters())


@pytest.fixture(scope="module")
def held_out(spark):
    return spark.createDataFrame(make_synthetic_meters(seed=1))


@pytest.fixture(scope="module")
def forest(meters):
    return Forest.fit(meters, FEATURES, settings=SMALL_FOREST)


def assert_ranked_by_probability(ranked):
    ordered = ranked.sort_values(
        ["risk_probability", "meter_id"], ascending=[False, True]
    )
    assert ordered["ml_rank"].tolist() == list(range(1, len(ranked) + 1))
    assert ranked["risk_probability"].between(0, 1).all()


def test_roc_auc_matches_pairwise_auc_with_ties(spark):
    meters_pdf = make_synthetic_meters().round({"signal": 0})
    with simulate_large_cluster(spark):
        result = roc_auc(spark.createDataFrame(meters_pdf), "signal", "label").first()
    assert tuple(result) == (
        120,
        480,
        pytest.approx(pairwise_auc(meters_pdf["signal"], meters_pdf["label"])),
    )


def test_roc_auc_is_null_for_single_class(meters):
    assert tuple(roc_auc(meters.where("label"), "signal", "label").first()) == (
        120,
        0,
        None,
    )


@pytest.mark.parametrize(
    ("count", "test_sizes"), [(2, [1, 1]), (50, [12, 3]), (601, [144, 37])]
)
def test_stratified_split_holds_out_30_percent_per_class(spark, count, test_sizes):
    split = labels.stratified_split(
        spark.createDataFrame(make_synthetic_meters(count))
    ).toPandas()
    assert len(split) == count
    assert (
        split[split["split_name"] == "test"].groupby("label").size().tolist()
        == test_sizes
    )


def test_split_depends_on_seed_but_not_row_or_id_order(meters):
    def get_test_ids(df, seed):
        split = labels.stratified_split(df, seed=seed)
        return collect_sorted(split.where("split_name = 'test'"), "meter_id")

    test_ids = get_test_ids(meters, 42)
    assert (
        test_ids
        == get_test_ids(meters.orderBy("noise"), 42)
        != get_test_ids(meters, 43)
    )
    assert np.mean([meter_id < "M0_0300" for (meter_id,) in test_ids]) == pytest.approx(
        0.5, abs=0.1
    )


def test_split_job_covers_all_labelled_meters(spark, awkward):
    split = labelling.stratified_meter_split(spark, awkward)
    labelled = labelling.chronic_meter_labels(spark, awkward)
    assert collect_sorted(split, "meter_id", "label") == collect_sorted(
        labelled, "meter_id", "label"
    )


def test_include_zero_labels_meters_without_anomaly_days(spark, awkward):
    readings = load_table(spark, awkward, "consumption_daily")
    labelled = labels.label_chronic_meters(readings, include_zero=True).toPandas()
    assert len(labelled) == readings.select("meter_id").distinct().count()
    threshold = labelled["true_anomaly_days"].quantile(0.8)
    assert labelled["label_threshold"][0] == pytest.approx(threshold)


def test_training_table_rejects_duplicate_meters(meters):
    with_duplicate = meters.union(meters.limit(1))
    with pytest.raises(DuplicateMeterError, match="risk table"):
        labels.training_table(with_duplicate, meters)
    with pytest.raises(DuplicateMeterError, match="label table"):
        labels.training_table(meters, with_duplicate)


def test_forest_generalises_with_balanced_class_weights(forest, held_out):
    scored = forest.score(held_out).toPandas()
    assert pairwise_auc(scored["risk_probability"], scored["label"]) > 0.9
    assert scored.groupby("label")["risk_probability"].mean().mean() == pytest.approx(
        0.5, abs=0.06
    )


def test_forest_fit_is_independent_of_row_order(forest, meters, held_out):
    refitted = Forest.fit(
        meters.repartition(7, "noise"), FEATURES, settings=SMALL_FOREST
    )
    assert collect_sorted(refitted.score(held_out)) == collect_sorted(
        forest.score(held_out)
    )


def test_forest_save_and_load_preserves_scores(
    spark, forest, meters, held_out, tmp_path
):
    with pytest.raises(MissingStageError):
        Forest.load(spark, tmp_path)
    single_class_model = Forest.fit(meters.where("label"), FEATURES)
    assert collect_sorted(
        single_class_model.score(held_out).select("risk_probability").distinct()
    ) == [(0.5,)]
    for model in (forest, single_class_model):
        model.save(spark, tmp_path)
        loaded = Forest.load(spark, tmp_path)
        assert loaded.features == tuple(FEATURES)
        assert collect_sorted(loaded.score(held_out)) == collect_sorted(
            model.score(held_out)
        )


def test_out_of_fold_auc_is_chance_level_on_noise(spark, meters):
    folds_pdf = labels.stratified_folds(meters).toPandas()
    assert set(folds_pdf.groupby(["label", "fold_no"]).size()) == {96, 24}
    overfit_settings = ForestSettings(trees=15, max_depth=10, min_leaf_rows=1)
    folds_df = spark.createDataFrame(folds_pdf)
    scored = score_out_of_fold(
        folds_df, ["noise"], settings=overfit_settings
    ).toPandas()
    assert len(scored) == len(folds_pdf)
    assert pairwise_auc(scored["risk_probability"], scored["label"]) == pytest.approx(
        0.5, abs=0.1
    )


def test_permutation_importance_identifies_informative_feature(forest, held_out):
    importances = (
        permutation_importance(forest, held_out).toPandas().set_index("feature_name")
    )
    scored = forest.score(held_out).toPandas()
    assert np.allclose(
        importances["base_auc"],
        pairwise_auc(scored["risk_probability"], scored["label"]),
    )
    assert (
        importances["importance"]["signal"] > 0.3
        and abs(importances["importance"]["noise"]) < 0.03
    )


def test_permutation_importance_is_null_for_single_class(spark, forest):
    df = make_df(
        spark,
        [("a", True, 1.0, 1.0)],
        "meter_id string, label boolean, signal double, noise double",
    )
    assert collect_sorted(permutation_importance(forest, df), "importance") == [
        (None,),
        (None,),
    ]


def test_rerank_job_ranks_labelled_meters_and_reports_counts(spark, tmp_path):
    ranked = reranking.forest_rerank_meters(
        spark, sample_dir("sf0.01"), tmp_path
    ).toPandas()
    assert_ranked_by_probability(ranked)
    assert (
        saved_report(tmp_path, "split") == ranked["split_name"].value_counts().to_dict()
    )
    assert (
        saved_report(tmp_path, "training_table")["labels"]["true"]
        == ranked["label"].sum()
    )


@pytest.fixture(scope="module")
def large_run(tmp_path_factory):
    """Return the largest sample's path and a shared output directory so jobs can reuse stages."""
    return sample_dir("sf0.1"), tmp_path_factory.mktemp("large_run")


def test_pipeline_completes_from_stored_hybrid_table(spark, large_run):
    result = (
        reranking.rerank_from_stored_hybrid(spark, *large_run)
        .toPandas()
        .set_index("meter_id")
    )
    readings = pd.read_parquet(f"{large_run[0]}/consumption_daily.parquet")
    store = StageStore(spark, large_run[1])
    assert set(readings.columns) < set(store.read("hybrid").columns) and not store.has(
        "stl"
    )
    anomaly_days = (
        readings["generated_anomaly"].eq(True).groupby(readings["meter_id"]).sum()
    )
    result = result.loc[anomaly_days.index]
    assert result["true_anomaly_days"].equals(anomaly_days)
    np.testing.assert_allclose(
        result["total_kwh"], readings.groupby("meter_id")["consumption_kwh"].sum()
    )
    is_chronic = anomaly_days[anomaly_days > 0] >= anomaly_days[
        anomaly_days > 0
    ].quantile(0.8)
    assert result["label"].dropna().astype(bool).equals(is_chronic)
    assert (
        result["split_name"]
        .notna()
        .equals(result[["label", "ml_rank"]].notna().all(axis=1))
    )
    assert_ranked_by_probability(result.dropna(subset="final_risk_score").reset_index())
    test = result[result["split_name"] == "test"]
    assert (
        len(test) >= 200
        and pairwise_auc(test["risk_probability"], test["label"]) >= 0.75
    )


@pytest.mark.parametrize(
    "job", [reranking.saved_forest_scoring, reranking.forest_cross_validation]
)
def test_forest_identifies_chronic_meters(spark, large_run, job):
    labelled = job(spark, *large_run).dropna(subset="label").toPandas()
    assert len(labelled) >= 600
    assert pairwise_auc(labelled["risk_probability"], labelled["label"]) >= 0.75


def test_forest_outperforms_rule_baseline_on_held_out_meters(spark, large_run):
    metrics = reranking.forest_rerank_evaluation(spark, *large_run)
    metrics = metrics.toPandas().set_index("ranker")
    test_scores = StageStore(spark, large_run[1]).read("test_scores").toPandas()
    for ranker, score_col in (
        ("forest", "risk_probability"),
        ("rule", "final_risk_score"),
    ):
        hits = test_scores.sort_values(
            [score_col, "meter_id"], ascending=[False, True]
        )["label"]
        auc = pairwise_auc(test_scores[score_col], test_scores["label"])
        expected = [
            len(hits),
            hits.sum(),
            auc,
            *[hits[:k].mean() for k in (10, 20, 30)],
        ]
        assert metrics.loc[ranker].tolist() == pytest.approx(expected)
    assert metrics["roc_auc"]["forest"] > max(0.75, metrics["roc_auc"]["rule"])


def test_saved_forest_also_ranks_unlabelled_meters(spark, awkward, tmp_path):
    ranked = reranking.saved_forest_scoring(spark, awkward, tmp_path).toPandas()
    assert_ranked_by_probability(ranked)
    assert len(ranked) == StageStore(spark, tmp_path).read("meter_risk").count()
    assert ranked["label"].isna().any()


def test_cross_validation_reports_auc_per_fold(spark, tmp_path):
    scored = reranking.forest_cross_validation(
        spark, sample_dir("sf0.01"), tmp_path
    ).toPandas()
    expected = {
        str(fold): pairwise_auc(group["risk_probability"], group["label"])
        for fold, group in scored.groupby("fold_no")
    }
    assert saved_report(tmp_path, "cross_validation")[
        "roc_auc_by_fold"
    ] == pytest.approx(expected)


def test_incident_days_has_highest_feature_importance(spark, large_run):
    importances = reranking.forest_feature_importance(spark, *large_run).toPandas()
    assert len(importances) == 7 and importances["base_auc"].min() > 0.75
    assert (
        importances["feature_name"][importances["importance"].idxmax()]
        == "total_incident_days"
    )


def test_scoring_repartitions_single_partition_input(spark, forest, held_out):
    scored = forest.score(held_out.coalesce(1))
    assert (
        scored.rdd.getNumPartitions()
        == int(spark.conf.get("spark.sql.shuffle.partitions"))
        > 1
    )


def test_rerank_computes_each_probability_once(spark, held_out):
    calls = spark.sparkContext.accumulator(0)

    @udf("double")
    def probability(signal):
        calls.add(1)
        return abs(signal) % 1

    ranked = rerank(
        held_out.withColumn("risk_probability", probability("signal"))
    ).toPandas()
    assert_ranked_by_probability(ranked)
    assert calls.value == len(ranked) == 600


def test_out_of_fold_scoring_divides_shuffle_partitions_across_folds(spark, meters):
    folds_df = materialize(labels.stratified_folds(meters))
    with configured(spark, {"spark.sql.shuffle.partitions": 10}):
        scored = materialize(
            score_out_of_fold(folds_df, FEATURES, settings=SMALL_FOREST)
        )
    assert len(scored.inputFiles()) == 10
    assert collect_sorted(scored.select(folds_df.columns)) == collect_sorted(folds_df)
