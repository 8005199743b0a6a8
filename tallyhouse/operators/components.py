"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is polylogarithmic in the length of the longest path, and the edge count never grows.
Each step is a per-node minimum followed by a join, so high-degree nodes are pre-aggregated and
their neighbors are never collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.storage.scratch import checkpointed, materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Root nodes have no row of their own.

    `pairs_df` has two columns, the endpoints of an undirected edge.
    """
    edges_df = pairs_df.select(
        greatest(*pairs_df.columns).alias("node"),
        least(*pairs_df.columns).alias("root"),
    )
    edges_df = checkpointed(edges_df.filter("node != root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpointed(_small_star(_large_star(edges_df)))
    return edges_df


def _find_min_neighbors(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to its smallest neighbor."""
    min_neighbors_df = materialize(
        _find_min_neighbors(edges_df).withColumnRenamed("node", "root")
    )
    joined_df = skew_aware_join(edges_df, min_neighbors_df, ["root"], "left")
    return joined_df.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined_df = edges_df.join(_find_min_neighbors(edges_df), "node")
    return joined_df.select(
        new_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("node", "root")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees_df.filter("side = 0 and degree > 1").isEmpty()
