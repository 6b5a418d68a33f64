"""Jobs that train a random forest on the risk features, re-rank meters with it, and evaluate it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from wattsieve.functions.frames import run_concurrently, alias_columns
from wattsieve.operators.evaluation import TRUTH_COLUMN, roc_auc
from wattsieve.operators.forest import (
    Forest,
    compare_rankers,
    permutation_importance,
    rerank,
    score_out_of_fold,
)
from wattsieve.operators.incidents import HYBRID_COLUMNS
from wattsieve.operators.labels import stratified_folds, stratified_split
from wattsieve.operators.risk import RISK_FEATURES
from wattsieve.plans.labelling import run_training_table, store_risk_and_labels
from wattsieve.plans.shortcuts import RunResults
from wattsieve.plans.stages import count_by, run_incidents, run_labels, run_meter_risk
from wattsieve.settings import ForestSettings, RunSettings
from wattsieve.sources.scratch import materialize, temporary_tables
from wattsieve.sources.stages import StageStore

IS_TEST = "split_name = 'test'"
IS_TRAIN = "split_name = 'train'"


def _split_and_train(
    store: StageStore, settings: ForestSettings
) -> tuple[DataFrame, Forest]:
    meters = materialize(
        stratified_split(run_training_table(store), seed=settings.seed)
    )
    store.report("split", count_by(meters, "split_name"))
    return meters, Forest.fit(meters.filter(IS_TRAIN), RISK_FEATURES, settings=settings)


def run_rerank(
    store: StageStore, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train on 70% of the stored labelled meters, then re-rank all of them and write the result."""
    meters, model = _split_and_train(store, settings)
    scored_df = model.score(meters).select(
        "meter_id", "label", "final_risk_score", "split_name", "risk_probability"
    )
    return store.write("reranked", rerank(scored_df))


def run_ranker_comparison(store: StageStore, scored_df: DataFrame) -> DataFrame:
    """Write the model and rule-based scores for the test set, and compare the two rankers on it."""
    rankers = {"forest": "risk_probability", "rule": "final_risk_score"}
    test_df = scored_df.filter(IS_TEST).select("meter_id", "label", *rankers.values())
    return compare_rankers(store.write("test_scores", test_df), rankers)


def train_and_save(
    store: StageStore, settings: ForestSettings = ForestSettings()
) -> str:
    """Train on all labelled meters, save the model with its feature list, and return its path."""
    model = Forest.fit(run_training_table(store), RISK_FEATURES, settings=settings)
    model.save(store.spark, store.path("forest_model"))
    return store.path("forest_model")


def run_priority_list(store: StageStore, model_path: str) -> DataFrame:
    """Rank every meter in the stored risk table with a saved model; no labels are required."""
    scored_df = Forest.load(store.spark, model_path).score(store.read("meter_risk"))
    ranked_df = rerank(
        scored_df.select("meter_id", "final_risk_score", "risk_probability")
    )
    return store.write("priority_list", ranked_df)


def run_from_hybrid(
    store: StageStore, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Run the downstream stages from only the stored ``hybrid`` table, and summarise each meter.

    Writes incidents, risk, labels and ``priority_list``. Test meters are excluded from training.
    """
    hybrid_df = store.read(
        "hybrid", [*HYBRID_COLUMNS, "consumption_kwh", "generated_anomaly"]
    )
    with temporary_tables(store.spark):
        run_incidents(store, settings)
        run_concurrently(
            store.spark,
            lambda: run_meter_risk(store, settings),
            lambda: run_labels(store, hybrid_df),
        )
        meters, model = _split_and_train(store, ForestSettings())
        scored_df = model.score(store.read("meter_risk"))
        scored_df = scored_df.select("meter_id", "final_risk_score", "risk_probability")
        ranked_df = rerank(scored_df).join(
            meters.select("meter_id", "split_name"), "meter_id", "left"
        )
        ranked_df = store.write("priority_list", ranked_df)

    agg_exprs = {
        "total_kwh": F.sum("consumption_kwh"),
        "true_anomaly_days": count_if(TRUTH_COLUMN),
    }
    labels = store.read("meter_labels").select("meter_id", "label")
    result_columns = (
        "label",
        "final_risk_score",
        "split_name",
        "risk_probability",
        "ml_rank",
    )
    meters = (
        hybrid_df.groupBy("meter_id")
        .agg(*alias_columns(**agg_exprs))
        .join(labels, "meter_id", "left")
    )
    return meters.join(ranked_df, "meter_id", "left").select(
        "meter_id", *agg_exprs, *result_columns
    )


def forest_rerank_meters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Re-rank the labelled meters with a random forest trained on risk features and weak labels.

    The model is trained on 70% of the meters, using the rule-based ranker's seven features. Writes
    and returns ``reranked``: each meter's split, ``risk_probability`` and ``ml_rank``.
    """
    return run_rerank(store_risk_and_labels(spark, data_dir, output_dir, settings))


def forest_rerank_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Compare the random forest and rule-based scores on held-out meters by ROC AUC and precision.

    Precision at 10, 20 and 30 measures the benefit to crews with limited capacity.
    Returns one row per ranker and writes the underlying ``test_scores``.
    """
    store = store_risk_and_labels(spark, data_dir, output_dir, settings)
    meters, model = _split_and_train(store, ForestSettings())
    return run_ranker_comparison(store, model.score(meters))


def saved_forest_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Train and save the re-ranker, then load it to rank both labelled and unlabelled meters.

    The model is trained on all labelled meters and saved as ``forest_model``, so later runs can
    use it without labels. Writes and returns ``priority_list``, one row per meter with an
    incident.
    """
    store = store_risk_and_labels(spark, data_dir, output_dir, settings)
    ranked_df = run_priority_list(store, train_and_save(store))
    return ranked_df.join(store.read("meter_labels"), "meter_id", "left").select(
        "meter_id", "final_risk_score", "label", "risk_probability", "ml_rank"
    )


def rerank_from_stored_hybrid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Write the hybrid table, then build the random forest's priority list from that table only.

    Detectors run only to build the hybrid table, and are skipped if it is already in the output
    directory. Returns one row per meter with its total consumption and true anomaly days, plus its
    label, split, rule-based score and model rank where available.
    """
    results = RunResults(spark, data_dir, output_dir, settings)
    results.stage("hybrid")
    return run_from_hybrid(results.store, settings)


def forest_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Compute out-of-fold scores for all labelled meters and report each fold's AUC.

    Five stratified folds give a more stable estimate than a single split. Writes and returns
    ``fold_scores``, one row per labelled meter.
    """
    store = store_risk_and_labels(spark, data_dir, output_dir, settings)
    folds_df = materialize(stratified_folds(run_training_table(store)))
    scored_df = score_out_of_fold(folds_df, RISK_FEATURES)
    scored_df = store.write("fold_scores", scored_df.drop(*RISK_FEATURES))
    auc_by_fold = roc_auc(scored_df, "risk_probability", "label", ["fold_no"]).select(
        "fold_no", "roc_auc"
    )
    store.report(
        "cross_validation", {"roc_auc_by_fold": dict(sorted(auc_by_fold.collect()))}
    )
    return scored_df


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Compute the re-ranker's permutation importance for each risk feature on the test set.

    Returns one row per feature. ``importance`` is the mean drop in ROC AUC over five permutations
    of that feature's values among the test meters.
    """
    store = store_risk_and_labels(spark, data_dir, output_dir, settings)
    meters, model = _split_and_train(store, ForestSettings())
    return permutation_importance(model, meters.filter(IS_TEST))
