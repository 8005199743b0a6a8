"""Store segmentation into performance tiers."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, col, hypot, lit, struct

from tallyhouse.learning.training import build_training_set
from tallyhouse.storage.scratch import checkpointed

_FEATURES = ("total_revenue", "total_volume_liters")


def segment_stores(store_mart: DataFrame, tiers: int = 3, seed: int = 42) -> DataFrame:
    """Cluster stores using k-means on unscaled lifetime revenue and volume, filling nulls with 0.

    Clusters are labeled '0', '1', ... in ascending order of centroid revenue. There are fewer than
    `tiers` clusters only if there are fewer than `tiers` distinct points.
    """
    store_features = checkpointed(store_mart.select("store_id", *_FEATURES).fillna(0.0))
    centers = [[0.0, 0.0]]
    if store_count := store_features.count():
        # Use extra initialization steps, because one very large store can dominate sampling in the first.
        # The row solver, unlike the block solver, handles fewer distinct points than clusters.
        estimator = KMeans(k=tiers, seed=seed, initSteps=5, maxIter=300, solver="row")
        model = estimator.fit(
            build_training_set(store_features, store_count, ["store_id"], _FEATURES)
        )
        centers = sorted(center.tolist() for center in model.clusterCenters())
    candidates = (
        struct(
            hypot(
                col("total_revenue") - revenue, col("total_volume_liters") - volume
            ).alias("distance"),
            lit(str(cluster_id)).alias("cluster"),
            lit(revenue).alias("center_revenue"),
            lit(volume).alias("center_volume"),
        )
        for cluster_id, (revenue, volume) in enumerate(centers)
    )
    assignments = store_features.withColumn("nearest", array_min(array(*candidates)))
    return assignments.select(*store_features.columns, "nearest.*").drop("distance")
