"""A class-balanced MLlib random forest, with utilities to evaluate its ranking."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from wattsieve.errors import MissingStageError
from wattsieve.functions.draws import uniform
from wattsieve.functions.frames import (
    aggregate_cases,
    run_concurrently,
    alias_columns,
    require_columns,
    merge_by_key,
)
from wattsieve.functions.mllib import ForestEstimator, ForestModel, training_layout
from wattsieve.functions.ranking import with_row_numbers
from wattsieve.functions.skew import repartition_for_compute
from wattsieve.operators.evaluation import compare_scores, precision_at, roc_auc
from wattsieve.settings import ForestSettings
from wattsieve.sources import files
from wattsieve.sources.scratch import materialize


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the feature vector. Casting to float prevents splits on floating-point noise."""
    require_columns(df, features, "the model's input")
    float_columns = {f"_{name}": col(name).cast("float") for name in features}
    assembler = VectorAssembler(inputCols=list(float_columns), outputCol="_features")
    return assembler.transform(df.withColumns(float_columns))


@dataclass(frozen=True)
class Forest:
    """A fitted random forest and the features it expects.

    ``trees`` is None if the training data lacked either class; all rows then score 0.5.
    """

    features: tuple[str, ...]
    trees: ForestModel | None

    @classmethod
    def fit(
        cls,
        materialized_df: DataFrame,
        features: Sequence[str],
        label: str = "label",
        key: Sequence[str] = ("meter_id",),
        settings: ForestSettings = ForestSettings(),
    ) -> Forest:
        """Train on rows with a non-null boolean ``label``; ``key`` uniquely identifies a row."""
        positives, negatives = materialized_df.agg(
            count_if(label), count_if(~col(label))
        ).first()
        if not (positives and negatives):
            return cls(tuple(features), None)
        total = positives + negatives
        weight = total / (
            2 * when(col(label), float(positives)).otherwise(float(negatives))
        )
        examples = materialized_df.filter(col(label).isNotNull()).select(
            *key,
            *features,
            *alias_columns(_label=col(label).cast("double"), _weight=weight),
        )
        estimator = ForestEstimator(
            featuresCol="_features",
            labelCol="_label",
            weightCol="_weight",
            probabilityCol="_probability",
            rawPredictionCol="",
            predictionCol="",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            seed=settings.seed,
        )
        with training_layout(examples, key, total) as train_df:
            return cls(
                tuple(features), estimator.fit(_with_feature_vector(train_df, features))
            )

    def score(
        self,
        df: DataFrame,
        output_column: str = "risk_probability",
        *,
        share: float = 1,
    ) -> DataFrame:
        """Add the positive-class probability, using a ``share`` of the shuffle partitions."""
        if self.trees is None:
            return df.withColumn(output_column, lit(0.5))
        scored = self.trees.transform(
            _with_feature_vector(
                repartition_for_compute(df, share=share), self.features
            )
        )
        return scored.select(
            *df.columns, vector_to_array(col("_probability"))[1].alias(output_column)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model. Metadata is written last, so a partial save cannot be loaded."""
        files.write_text(spark, f"{path}/model.json", "")
        if self.trees is not None:
            self.trees.write().overwrite().save(f"{path}/trees")
        metadata = {"features": self.features, "has_trees": self.trees is not None}
        files.write_text(spark, f"{path}/model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load a saved model, or raise ``MissingStageError`` if it is missing or incomplete."""
        metadata = json.loads(files.read_text(spark, f"{path}/model.json") or "{}")
        if not metadata:
            raise MissingStageError(f"no finished model at {path}")
        trees = ForestModel.load(f"{path}/trees") if metadata["has_trees"] else None
        return cls(tuple(metadata["features"]), trees)


def rerank(scored: DataFrame) -> DataFrame:
    """Add ``ml_rank``, starting at 1 for the highest ``risk_probability``."""
    # Ranking scans its input twice, so materialize it to avoid repeating inference.
    return with_row_numbers(
        materialize(scored), [desc("risk_probability"), "meter_id"], "ml_rank"
    )


def compare_rankers(
    materialized_df: DataFrame,
    scores: Mapping[str, str],
    capacities: Sequence[int] = (10, 20, 30),
) -> DataFrame:
    """Return ROC AUC and precision at each inspection capacity per ``{ranker: score column}``."""
    columns = {ranker: col(score) for ranker, score in scores.items()}
    auc_df = compare_scores(materialized_df, columns, "label", "ranker")
    positives = col("positives")
    negatives = col("negatives")
    counts = alias_columns(test_meters=positives + negatives, test_positives=positives)
    metric_dfs = [auc_df.select("ranker", *counts, "roc_auc")]
    for ranker, score in columns.items():
        precisions = precision_at(
            materialized_df, [score.desc(), "meter_id"], "label", capacities
        )
        metric_dfs.append(precisions.withColumn("ranker", lit(ranker)))
    return merge_by_key(metric_dfs, ["ranker"])


def score_out_of_fold(
    materialized_df: DataFrame,
    features: Sequence[str],
    num_folds: int = 5,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score each ``fold_no`` with a forest trained on the other folds only."""

    def score_fold(fold):
        is_held_out = col("fold_no") == fold
        forest = Forest.fit(
            materialized_df.filter(~is_held_out), features, settings=settings
        )
        # Every task deserializes the whole model, so split the task budget across the folds.
        return forest.score(materialized_df.filter(is_held_out), share=1 / num_folds)

    fold_jobs = [partial(score_fold, fold) for fold in range(1, num_folds + 1)]
    return reduce(
        DataFrame.unionByName,
        run_concurrently(materialized_df.sparkSession, *fold_jobs),
    )


def _shuffled_copies(
    df: DataFrame, features: list[str], num_repeats: int, seed: int
) -> DataFrame:
    """Replicate the rows per repeat (``deal``) and ``feature_name``, permuting that feature."""
    # Each repeat uses two random orderings. A row in the first takes its replacement value
    # from the row at the same position in the second.
    replicated = df.withColumn(
        "deal", explode(sequence(lit(0), lit(2 * num_repeats - 1)))
    )
    order = [uniform(seed, "shuffle", "deal", "meter_id"), "meter_id"]
    numbered = materialize(with_row_numbers(replicated, order, "place", ["deal"]))
    replacements = numbered.filter(col("deal") >= num_repeats).select(
        (col("deal") - num_repeats).alias("deal"),
        "place",
        struct(*features).alias("donor"),
    )
    permuted_columns = {
        name: when(col("feature_name") == name, col("donor")[name]).otherwise(col(name))
        for name in features
    }
    return (
        numbered.join(replacements, ["deal", "place"])
        .withColumn("feature_name", explode(lit(features)))
        .withColumns(permuted_columns)
        .drop("place", "donor")
    )


def permutation_importance(
    forest: Forest, test_df: DataFrame, *, num_repeats: int = 5, seed: int = 42
) -> DataFrame:
    """Compute the mean drop in ROC AUC when each feature is permuted across held-out meters."""
    features = list(forest.features)
    test_df = test_df.select("meter_id", "label", *features)
    baseline = test_df.withColumns({"deal": lit(0), "feature_name": lit("")})
    trials = baseline.unionByName(
        _shuffled_copies(test_df, features, num_repeats, seed)
    )
    scored = materialize(forest.score(trials).drop("meter_id", *features))
    auc_df = roc_auc(scored, "risk_probability", "label", ["feature_name", "deal"])

    def mean_auc(name):
        return avg(when(col("feature_name") == name, col("roc_auc")))

    cases = [
        alias_columns(
            feature_name=lit(name), base_auc=mean_auc(""), shuffled_auc=mean_auc(name)
        )
        for name in features
    ]
    auc_drop = col("base_auc") - col("shuffled_auc")
    return aggregate_cases(auc_df, cases).withColumn("importance", auc_drop)
