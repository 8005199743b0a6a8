"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, first, struct

from tallyhouse.operators.spread import get_key_distribution


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark plans a filter on row number 1 as a window group limit on both sides of the shuffle.
    Each map task emits one row per key, so even a heavily skewed key does not overload a reducer.
    Unlike `max_by` over a struct, this still lets Spark prune unused columns from the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def keep_latest(
    df: DataFrame, keys: Sequence[str], newest_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by `newest_by` descending with nulls last."""
    return keep_first(df, keys, [desc_nulls_last(column) for column in newest_by])


def keep_latest_in_ranges(
    df: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str],
    partition_by: Sequence[str],
) -> DataFrame:
    """Deduplicate like `keep_latest`, with the result range-partitioned and sorted by `partition_by` and `keys`.

    Full rows are shuffled only once and can then be written without another shuffle. Because a key
    may span several table partitions, a separate shuffle of just the key, ordering and partition
    columns finds the partitions that hold only its stale rows. Each of those gets a tombstone,
    which outranks the stale rows during deduplication and is then filtered out.
    """
    df, num_tasks, hot_df = get_key_distribution(df, keys)
    partition = struct(*partition_by)
    latest_window = Window.partitionBy(*keys).orderBy(
        *map(desc_nulls_last, newest_by), *partition_by
    )
    tombstones_df = (
        df.select(*keys, *newest_by, *partition_by)
        .repartition(num_tasks, *keys)
        .select(
            *keys,
            *partition_by,
            (partition != first(partition).over(latest_window)).alias("_has_left")
        )
        .filter("_has_left")
    )
    if hot_df is not None:
        df = df.unionByName(keep_latest(hot_df, keys, newest_by))
    ranged_df = df.unionByName(
        tombstones_df, allowMissingColumns=True
    ).repartitionByRange(num_tasks, *partition_by, *keys)
    latest_df = keep_latest(
        ranged_df, [*partition_by, *keys], ["_has_left", *newest_by]
    )
    return latest_df.filter("_has_left is null").drop("_has_left")
