"""MLlib helpers: deterministic partitioning of training data and a faster random forest wrapper."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

ROWS_PER_TRAINING_TASK = 20_000
MAX_TRAINING_TASKS = 20_000


@contextmanager
def training_layout(
    rows: DataFrame, key: Sequence[str], row_count: int
) -> Iterator[DataFrame]:
    """Yield ``rows`` partitioned and sorted by ``key``, cached for the duration of the context.

    MLlib samples by row position, so this makes the model independent of the input order and
    partitioning. Partitions lost with an executor are recomputed identically.
    """
    num_partitions = min(row_count // ROWS_PER_TRAINING_TASK + 1, MAX_TRAINING_TASKS)
    training_df = (
        rows.repartition(num_partitions, *key).sortWithinPartitions(*key).persist()
    )
    try:
        yield training_df
    finally:
        training_df.unpersist()


class ForestModel(RandomForestClassificationModel):
    """Random forest model that creates Python wrappers for its trees lazily.

    PySpark 4.1 discovers a model's params by reading every attribute that is not a plain
    property. That wraps every tree, which for 300 trees takes longer than fitting a small model.
    """

    @property
    def trees(self):
        """The individual decision trees."""
        return super().trees

    @classmethod
    def load(cls, path: str) -> ForestModel:
        """Load a saved model as this class; the inherited reader would return the base class."""
        model = cls(RandomForestClassificationModel.read()._jread.load(path))
        model._transfer_params_from_java()
        return model


class ForestEstimator(RandomForestClassifier):
    """Random forest classifier whose ``fit`` returns a ``ForestModel``."""

    def _create_model(self, java_model) -> ForestModel:
        return ForestModel(java_model)
