"""Per-key processing with a bounded row count per task, independent of the session's shuffle partition count."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

# Sorting this many invoice lines takes about 200 MB.
MOST_ROWS_PER_TASK = 400_000
# Add tasks for idle cores only if each task would get about this many rows.
MIN_ROWS_PER_TASK = 10_000
# A hash bucket is hot if it exceeds the mean bucket size by more than this many rows.
BUSY_ROWS = 50_000
_NUM_BUCKETS = 4096


class KeyDistribution(NamedTuple):
    """The non-skewed rows (`quiet`), the number of `tasks` they need, and the hot-key rows (`busy`), if any."""

    quiet: DataFrame
    tasks: int
    busy: DataFrame | None


def get_key_distribution(df: DataFrame, keys: Sequence[str]) -> KeyDistribution:
    """Detect hot keys and choose a task count, scanning the keys once to count rows in a fixed set of hash buckets.

    All rows for a key, including null, stay on the same side of the split. Keys in a hot key's bucket also count as hot.
    """
    bucket = pmod(xxhash64(*keys), lit(_NUM_BUCKETS))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    skew_threshold = sum(bucket_counts.values()) / _NUM_BUCKETS + BUSY_ROWS
    hot_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > skew_threshold
    ]
    cold_row_count = sum(
        count for count in bucket_counts.values() if count <= skew_threshold
    )
    usable_cores = min(
        df.sparkSession.sparkContext.defaultParallelism,
        cold_row_count // MIN_ROWS_PER_TASK,
    )
    num_tasks = max(1, usable_cores, math.ceil(cold_row_count / MOST_ROWS_PER_TASK))
    if not hot_buckets:
        return KeyDistribution(df, num_tasks, None)
    return KeyDistribution(
        df.filter(~bucket.isin(hot_buckets)),
        num_tasks,
        df.filter(bucket.isin(hot_buckets)),
    )


def reduce_by_key(
    df: DataFrame, keys: Sequence[str], reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a per-key reduction to data in which most keys have only one or two rows.

    Map-side aggregation saves little on such data and makes each task hold its entire input split
    in memory, so rows are repartitioned first. Only hot keys are combined before the shuffle.
    """
    cold_df, num_tasks, hot_df = get_key_distribution(df, keys)
    reduced_df = reduce_fn(cold_df.repartition(num_tasks, *keys))
    return reduced_df if hot_df is None else reduced_df.unionByName(reduce_fn(hot_df))
