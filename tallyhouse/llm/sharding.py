"""Split documents into shards of nearly equal byte size using sample sort.

Records are ordered by a hash of their text, which randomizes the corpus and makes duplicates
adjacent. Splitters from a size-weighted sample partition that order into ranges small enough for
one task, and oversized ranges are resampled and split again. The exact range sizes then give each
record's global byte offset, which determines its shard.
"""

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.frames import select_id_and_text, stored, pack_row
from tallyhouse.operators.lookups import broadcast_if_small

RECORD_OVERHEAD_BYTES = 16
# Duplicate texts stay in one shard if their total size is within both this fraction of a shard and this byte limit.
WHOLE_GROUP_SHARE = 0.02
WHOLE_GROUP_BYTES = 64 * 2**20

_SAMPLES_PER_RANGE = 16
_RANGES_PER_TASK = 4
# Soft limit: ranges over twice the target size are split, so refinement leaves a small multiple of this number.
_MAX_RANGES = 200_000


def record_size(text: Column | str) -> Column:
    """Return the text's size in UTF-8 bytes (0 for null) plus the per-record overhead."""
    return zeroifnull(octet_length(text)).cast("long") + RECORD_OVERHEAD_BYTES


def shard_documents(documents: DataFrame, num_shards: int) -> DataFrame:
    """Add a zero-based `shard` and a consecutive `slot` within it to each row, shuffling the texts once.

    A shard's byte size differs from the mean by at most the largest record or `WHOLE_GROUP_SHARE`
    of a shard. The result is independent of both the sampling and the input partitioning.

    Null texts count as empty, null ids sort first among equal texts, and duplicate rows each get
    their own slot. Shards can be empty next to a record larger than a shard, or if there are too few
    rows. Existing `shard` and `slot` columns are replaced, and empty input yields empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    records = select_id_and_text(
        documents, pack_row(documents.drop("shard", "slot"))
    ).select(
        "row",
        "doc_id",
        record_size("text").alias("size"),
        xxhash64(coalesce("text", lit(""))).alias("text_hash"),
    )
    metadata = stored(records.drop("row"))
    total_bytes, max_record_bytes = (
        value or 1 for value in metadata.agg(F.sum("size"), F.max("size")).first()
    )
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    max_group_bytes = max(
        max_record_bytes,
        min(WHOLE_GROUP_SHARE * total_bytes / num_shards, WHOLE_GROUP_BYTES),
    )
    range_bytes = max(
        max_group_bytes,
        total_bytes
        / min(_RANGES_PER_TASK * max(num_shards, num_partitions), _MAX_RANGES),
    )

    with_sort_key = _make_sort_key_transform(records, metadata, max_group_bytes)
    splitters, ranges = _plan_ranges(with_sort_key(metadata), range_bytes)

    def with_shard(df: DataFrame) -> DataFrame:
        return _assign_shards(
            _with_range(with_sort_key(df), splitters), ranges, total_bytes, num_shards
        )

    shard_starts = stored(
        with_shard(metadata)
        .groupBy("shard")
        .agg(F.min("position").alias("first_position"))
    )
    slot = (col("position") - col("first_position")).alias("slot")
    return (
        with_shard(records)
        .join(broadcast(shard_starts), "shard")
        .select("row.*", "shard", slot)
    )


def write_shards(documents: DataFrame, num_shards: int, folder: str) -> None:
    """Shard the documents and write them as Parquet to a new folder, partitioned by shard with files sorted by slot."""
    shard_documents(documents, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(folder)


def _make_sort_key_transform(
    records: DataFrame, metadata: DataFrame, max_group_bytes: float
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds the same sort `key` to the records and to their metadata.

    Duplicate texts share a key unless their group exceeds `max_group_bytes` and must be splittable.
    Rows in those groups get ids that are materialized once, since recomputing them is nondeterministic.
    """
    group_sizes = metadata.groupBy("text_hash").agg(F.sum("size").alias("size"))
    oversized_groups = broadcast_if_small(
        stored(group_sizes.filter(col("size") > max_group_bytes))
    )

    def build_key(doc_id: Column, row_id: Column) -> Column:
        return struct(
            "text_hash",
            doc_id.cast("long").alias("doc_id"),
            row_id.cast("long").alias("number"),
        )

    splittable = records.join(oversized_groups, "text_hash", "left_semi")
    splittable = stored(
        splittable.withColumn(
            "key", build_key(col("doc_id"), monotonically_increasing_id())
        )
    )

    def with_sort_key(df: DataFrame) -> DataFrame:
        unsplit = df.join(oversized_groups, "text_hash", "left_anti").withColumn(
            "key", build_key(lit(None), lit(None))
        )
        return unsplit.union(splittable.select(*unsplit.columns))

    return with_sort_key


def _plan_ranges(records: DataFrame, range_bytes: float) -> tuple[DataFrame, DataFrame]:
    """Split ranges until none is oversized, then return the splitters and the size of each range."""
    records_to_split = records.withColumn("range", lit(0))
    splitters = records.select("key").limit(0)
    for attempt in itertools.count():
        splitters = stored(
            splitters.union(_sample_splitters(records_to_split, range_bytes, attempt))
        )
        ranged_records = _with_range(records, splitters)
        ranges = stored(
            ranged_records.groupBy("range").agg(
                F.sum("size").alias("bytes"), count("*").alias("rows")
            )
        )
        oversized_ranges = ranges.filter(col("bytes") > 2 * range_bytes)
        if oversized_ranges.isEmpty():
            return splitters, ranges
        records_to_split = ranged_records.join(
            broadcast(oversized_ranges), "range", "left_semi"
        )


def _sample_splitters(records: DataFrame, range_bytes: float, seed: int) -> DataFrame:
    """Return the keys at which a range's estimated cumulative size crosses each multiple of `range_bytes`.

    Records are sampled with probability proportional to size, and weighted by size divided by that
    probability. The sample has about `_SAMPLES_PER_RANGE` keys per range regardless of corpus size.
    """
    bytes_per_sample = range_bytes / _SAMPLES_PER_RANGE
    uniform_draw = pmod(xxhash64("key", "doc_id", lit(seed)), 2**53) / 2**53
    sample = records.filter(uniform_draw * bytes_per_sample < col("size")).groupBy(
        "range", "key"
    )
    sample = sample.agg(F.sum(greatest("size", lit(bytes_per_sample))).alias("weight"))
    range_window = Window.partitionBy("range").orderBy("key")
    midpoint = F.sum("weight").over(range_window) - col("weight") / 2
    quantiles = sample.withColumn("quantile", floor(midpoint / range_bytes))
    is_boundary = col("quantile") > lag("quantile").over(range_window)
    return (
        quantiles.select("key", is_boundary.alias("opens"))
        .filter("opens")
        .select("key")
    )


def _with_range(records: DataFrame, splitters: DataFrame) -> DataFrame:
    """Add `range`, the number of splitters at or below each key, using a binary search unrolled into projections."""
    bounds = splitters.agg(sort_array(collect_list("key"))).scalar()
    ranged_records = records.withColumn("range", lit(0))
    for level in reversed(range(splitters.count().bit_length())):
        candidate = col("range") + 2**level
        should_advance = get(bounds, candidate - 1) <= col("key")
        ranged_records = ranged_records.withColumn(
            "range", when(should_advance, candidate).otherwise(col("range"))
        )
    return ranged_records


def _assign_shards(
    ranged_records: DataFrame, ranges: DataFrame, total_bytes: int, num_shards: int
) -> DataFrame:
    """Add each record's global `position` and the `shard` that contains the midpoint of its key's byte range."""

    def sum_preceding(col_name: str) -> Column:
        return (F.sum(col_name).over(Window.orderBy("range")) - col(col_name)).alias(
            f"{col_name}_before"
        )

    offsets = ranges.select("range", sum_preceding("bytes"), sum_preceding("rows"))
    range_window = Window.partitionBy("range")
    cumulative_bytes = F.sum("size").over(range_window.orderBy("key"))
    key_bytes = F.sum("size").over(Window.partitionBy("range", "key"))
    midpoint = col("bytes_before") + col("through_key") - key_bytes / 2
    position = col("rows_before") + row_number().over(
        range_window.orderBy("key", "doc_id")
    )
    shard = least(floor(midpoint * num_shards / total_bytes), lit(num_shards - 1)).cast(
        "int"
    )
    return (
        ranged_records.join(broadcast(offsets), "range")
        .withColumns({"through_key": cumulative_bytes, "position": position})
        .withColumn("shard", shard)
    )
