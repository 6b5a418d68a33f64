"""K-means clustering of meters into peer groups by yearly load shape."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from wattsieve.functions.frames import run_concurrently, alias_columns
from wattsieve.functions.mllib import training_layout
from wattsieve.functions.ranking import top_n
from wattsieve.sources.scratch import materialize

MONTHS = 12


def _array_sum(values):
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def compute_yearly_shapes(readings: DataFrame) -> DataFrame:
    """Normalize each meter's twelve monthly means by their average.

    Meters with a missing month or a non-positive average are dropped.
    """
    month = F.month("reading_date")
    monthly_means = [
        avg(when(month == i + 1, col("consumption_kwh"))) for i in range(MONTHS)
    ]
    meters = readings.groupBy("meter_id").agg(array(*monthly_means).alias("means"))
    meters = meters.withColumn("average", _array_sum("means") / MONTHS).filter(
        "average > 0"
    )
    # Round so that floating-point summation order can't make equal shapes differ.
    shape = transform("means", lambda mean: F.round(mean / col("average"), 12))
    return meters.select("meter_id", shape.alias("shape"))


def _fit_best_k_means(
    features: DataFrame, k: int, num_starts: int, seed: int
) -> KMeansModel:
    """Return the k-means model with the most non-empty clusters, then the lowest training cost.

    Several seeds are tried because a single initialization may converge to a poor local optimum.
    """

    def fit(seed_offset):
        return KMeans(k=k, seed=seed + seed_offset, maxIter=200, tol=1e-5).fit(features)

    def selection_key(model):
        return (
            -sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    models = run_concurrently(
        features.sparkSession, *[partial(fit, i) for i in range(num_starts)]
    )
    return min(models, key=selection_key)


def cluster_shapes(
    readings: DataFrame, *, clusters: int = 4, starts: int = 6, seed: int = 42
) -> DataFrame:
    """Return each meter's ``cluster_no`` (1 is the largest) and its distance to the centroid."""
    shapes = materialize(compute_yearly_shapes(readings))
    meter_count = shapes.count()
    if meter_count:
        features = shapes.withColumn("features", array_to_vector("shape"))
        with training_layout(
            features.drop("shape"), ["meter_id"], meter_count
        ) as training_data:
            assigned = _fit_best_k_means(
                training_data, clusters, starts, seed
            ).transform(features)
    else:
        assigned = shapes.withColumn("prediction", lit(0))

    centroid = array(*[avg(col("shape")[month]) for month in range(MONTHS)])
    centroids = assigned.groupBy("prediction").agg(
        *alias_columns(centre=centroid, size=count("*"))
    )
    centroids = top_n(centroids, [desc("size"), "prediction"], clusters)
    squared_diffs = zip_with("shape", "centre", lambda x, mean: (x - mean) * (x - mean))
    return assigned.join(broadcast(centroids), "prediction").select(
        "meter_id",
        *alias_columns(
            cluster_no=col("place").cast("int"),
            centre_distance=sqrt(_array_sum(squared_diffs)),
        ),
    )
