"""Test that shards are complete, balanced, contiguously indexed and independent of input partitioning."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import coalesce, crc32, lit

from tallyhouse.llm import sharding
from tallyhouse.llm.queries import document_shards
from tallyhouse.llm.sharding import (
    WHOLE_GROUP_SHARE,
    record_size,
    shard_documents,
    write_shards,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_texts,
    generate_text,
    read_sample_rows,
    sort_rows,
)
from tests.support import data_folder


def assign_shards(df, num_shards):
    digest_cols = record_size("text").alias("size"), crc32(
        coalesce("text", lit(""))
    ).alias("text_crc32")
    return shard_documents(df, num_shards).select(
        "doc_id", *digest_cols, "shard", "slot"
    )


def assert_well_sharded(assignments, texts, num_shards):
    encoded_texts = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded_texts
    ]
    assert sort_rows(
        (row.doc_id, row.size, row.text_crc32) for row in assignments
    ) == sort_rows(expected)

    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean_size = shard_sizes.total() / num_shards
    tolerance = max(WHOLE_GROUP_SHARE * mean_size, *(row.size for row in assignments))
    assert all(
        abs(shard_sizes[shard] - mean_size) <= tolerance for shard in range(num_shards)
    )


def test_sample_is_split_into_forty_balanced_shards(spark):
    assignments = document_shards(spark, data_folder("sf0.01")).collect()
    assert_well_sharded(
        assignments, read_sample_rows("documents", "doc_id", "text", size="sf0.01"), 40
    )
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}


def test_splits_only_large_groups_regardless_of_sampling(spark, monkeypatch):
    hot_text = generate_text(20, "hot")
    texts = [
        (doc_id, hot_text if doc_id % 3 == 0 else generate_text(20, doc_id // 3))
        for doc_id in range(1500)
    ]
    assignments = assign_shards(make_documents_df(spark, texts), 8).collect()
    assert_well_sharded(assignments, texts, 8)
    shards_per_text = Counter(
        crc for crc, _ in {(row.text_crc32, row.shard) for row in assignments}
    )
    assert shards_per_text.pop(zlib.crc32(hot_text.encode())) >= 3
    assert set(shards_per_text.values()) == {1}

    # A sample this small produces oversized ranges, which must be split again.
    monkeypatch.setattr(sharding, "_SAMPLES_PER_RANGE", 1)
    assert sort_rows(
        assign_shards(make_documents_df(spark, texts[::-1]).repartition(5), 8)
    ) == sort_rows(assignments)


def test_edge_case_and_duplicate_rows_get_unique_slots(spark):
    texts = edge_case_texts() + [(5, generate_text(500, "again"))] * 200
    assert_well_sharded(
        assign_shards(make_documents_df(spark, texts, clashing=True), 4).collect(),
        texts,
        4,
    )


def test_write_shards_preserves_all_rows_and_columns(spark, tmp_path):
    df = make_documents_df(spark, edge_case_texts(), clashing=True)
    write_shards(df.withColumn("slot", lit("replaced")), 2, f"{tmp_path}/shards")
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    assert sort_rows(
        spark.read.parquet(f"{tmp_path}/shards").drop("shard", "slot")
    ) == sort_rows(df)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 3).isEmpty()
