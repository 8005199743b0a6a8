"""Batch sequences by length, using bucket boundaries that minimize padding.

Every sequence is padded to the upper bound of its bucket. The bounds come from dynamic programming
over the length histogram, which has one row per length and is therefore safe to collect.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    least,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import sizes_to_bounds
from tallyhouse.llm.frames import stored
from tallyhouse.llm.tokens import tokenize_documents
from tallyhouse.operators.lookups import broadcast_if_small

# Buckets are salted into groups of about this many sequences for row numbering, to avoid task skew.
LANE_ROWS = 20_000


def pack_documents(
    documents: DataFrame,
    vocabulary: dict[bytes, int],
    max_length: int = 4096,
    num_buckets: int = 16,
    max_batch_tokens: int = 65_536,
) -> DataFrame:
    """Tokenize the texts, each with an end token, and batch them as sequences of at most `max_length`.

    A longer text is split into several sequences rather than truncated. A null or empty text gives
    just the end token. Other columns are ignored. See `pack_sequences` for the output.
    """
    return pack_sequences(
        tokenize_documents(documents, vocabulary, max_length),
        num_buckets,
        max_batch_tokens,
    )


def pack_sequences(
    sequences: DataFrame, num_buckets: int, max_batch_tokens: int
) -> DataFrame:
    """Batch rows of `doc_id`, `token_start`, `n_tokens` and `token_ids`, shuffling the tokens only once.

    Adds `padded_length`, and a `bucket`, `batch_id` and `slot` within the batch that are each
    contiguous from 0. A batch holds as many padded sequences of one bucket as fit in
    `max_batch_tokens`, so only a bucket's last batch can be partial.

    Sequences are assigned in a deterministic hash order. Null ids are packed like any other, and
    duplicate rows each get a slot. Rows without tokens are dropped; empty input gives empty output.
    """
    input_columns = ("doc_id", "token_start", "n_tokens", "token_ids")
    helper_columns = {"draw": xxhash64(*input_columns), "origin": spark_partition_id()}
    sequences = stored(
        sequences.select(*input_columns)
        .withColumns(helper_columns)
        .filter("n_tokens > 0")
    )
    capped_length = least("n_tokens", lit(max_batch_tokens + 1))
    histogram = dict(sequences.groupBy(capped_length).count().collect()) or {1: 0}
    if num_buckets < 1 or max(histogram) > max_batch_tokens:
        raise ValueError(
            "There must be a bucket, and a batch must have room for the longest sequence"
        )
    bounds = find_optimal_bucket_bounds(histogram, num_buckets)
    bucket_sizes = np.bincount(
        np.searchsorted(bounds, list(histogram)), list(histogram.values())
    ).astype(np.int64)
    batch_sizes = max_batch_tokens // np.array(bounds)
    num_partitions = int(
        sequences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def lookup_by_bucket(values: np.ndarray | list[int]) -> Column:
        return lit([int(value) for value in values]).cast("array<long>")[col("bucket")]

    bucket = sum((col("n_tokens") > bound).cast("int") for bound in bounds)
    numbered = _with_sequence_numbers(
        sequences.withColumn("bucket", bucket),
        lookup_by_bucket(np.maximum(bucket_sizes // LANE_ROWS, num_partitions)),
    )
    first_batch_id = lookup_by_bucket(sizes_to_bounds(-(-bucket_sizes // batch_sizes)))
    return numbered.select(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        lookup_by_bucket(bounds).alias("padded_length"),
        (first_batch_id + floor(col("number") / lookup_by_bucket(batch_sizes))).alias(
            "batch_id"
        ),
        (col("number") % lookup_by_bucket(batch_sizes)).alias("slot"),
        "token_ids",
    )


def find_optimal_bucket_bounds(
    histogram: dict[int, int], num_buckets: int
) -> list[int]:
    """Return the upper bounds of at most `num_buckets` buckets that minimize padding for a length histogram."""
    lengths = np.array(sorted(histogram))
    cumulative_counts = sizes_to_bounds([histogram[length] for length in lengths])
    num_buckets = min(num_buckets, len(lengths))

    # At [k, end]: the minimum padded tokens for the first `end` lengths in k buckets, and where the last bucket starts.
    cost = np.full((num_buckets + 1, len(lengths) + 1), np.inf)
    backpointers = np.zeros(cost.shape, np.int64)
    cost[0, 0] = 0
    for end, bound in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :end] + bound * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        cost[1:, end], backpointers[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)

    bounds, end = [], len(lengths)
    for k in range(num_buckets, 0, -1):
        bounds.append(int(lengths[end - 1]))
        end = backpointers[k, end]
    return bounds[::-1]


def _with_sequence_numbers(sequences: DataFrame, num_salts: Column) -> DataFrame:
    """Add each sequence's zero-based `number` within its bucket.

    A row with more than `LANE_ROWS` copies is a hot key and gets its own salt (`lane`) per source partition.
    """
    hot_keys = stored(
        sequences.groupBy("draw")
        .agg((count("*") > LANE_ROWS).alias("crowded"))
        .filter("crowded")
    )
    salt = struct(
        pmod("draw", num_salts), when(col("crowded"), struct("draw", "origin"))
    )
    salted = sequences.join(broadcast_if_small(hot_keys), "draw", "left").withColumn(
        "lane", salt
    )
    offset = (
        F.sum("count").over(Window.partitionBy("bucket").orderBy("lane")) - col("count")
    ).alias("earlier")
    offsets = stored(
        salted.groupBy("bucket", "lane").count().select("bucket", "lane", offset)
    )
    local_index = (
        row_number().over(Window.partitionBy("bucket", "lane").orderBy("draw")) - 1
    )
    return salted.join(offsets, ["bucket", "lane"]).withColumn(
        "number", col("earlier") + local_index
    )
