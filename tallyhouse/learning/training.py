"""Training data preparation for Spark ML estimators."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

_ROWS_PER_TASK = 250_000


def build_training_set(
    df: DataFrame, row_count: int, key_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Repartition and sort the rows deterministically, then assemble the `features` vector.

    A seeded estimator is reproducible only for a given partitioning and row order, and the
    partitioning chosen by adaptive query execution varies with the cluster. Pinning both ensures
    that every run fits the same model.
    """
    repartitioned = df.repartition(
        row_count // _ROWS_PER_TASK + 1, *key_cols
    ).sortWithinPartitions(*key_cols)
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(repartitioned)
