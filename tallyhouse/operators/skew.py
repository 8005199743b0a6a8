"""A join that handles arbitrary key skew, with or without adaptive query execution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from tallyhouse.operators.lookups import is_small
from tallyhouse.storage.scratch import checkpointed

# Broadcast row limit: small files of numeric data can hold many rows and grow much larger as a hash table.
MOST_BROADCAST_ROWS = 100_000
# A key with more rows than this is hot, and is split into salt buckets of roughly this size.
SHARE_ROWS = 20_000
# Salt buckets grow as needed to keep the number of hot keys within this limit, which bounds their broadcast.
MAX_HOT_KEYS = 100_000


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join to a materialized lookup (inner, left, semi or anti), spreading hot keys across tasks.

    A small lookup is broadcast. Otherwise each hot key, including null, is salted by source
    partition ID, and the matching lookup rows are replicated for each salt value.
    Pass `counts`, a DataFrame of the keys and their row `count`, to skip the scan for hot keys.
    """
    keys = list(keys)
    if is_small(lookup_df) and lookup_df.count() <= MOST_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), keys, how)
    counts = df.groupBy(keys).count() if counts is None else counts
    hot_keys_df = checkpointed(
        counts.filter(col("count") > SHARE_ROWS).select(
            struct(keys).alias("_busy"), "count"
        )
    )
    if not (hot_row_count := hot_keys_df.agg(F.sum("count")).first()[0]):
        return df.join(lookup_df, keys, how)
    salt_count = ceil(col("count") / max(SHARE_ROWS, hot_row_count / MAX_HOT_KEYS))
    salt_counts_df = broadcast(
        hot_keys_df.select("_busy", salt_count.alias("_shares")).filter("_shares > 1")
    )

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        joined_df = side_df.join(salt_counts_df, struct(keys) == col("_busy"), "left")
        return joined_df.withColumn("_shares", coalesce("_shares", lit(1))).drop(
            "_busy"
        )

    salted_df = with_salt_count(df).withColumn(
        "_share", spark_partition_id() % col("_shares")
    )
    exploded_df = with_salt_count(lookup_df).withColumn(
        "_share", explode(sequence(lit(0), col("_shares") - 1))
    )
    return (
        salted_df.drop("_shares")
        .join(exploded_df.drop("_shares"), [*keys, "_share"], how)
        .drop("_share")
    )
