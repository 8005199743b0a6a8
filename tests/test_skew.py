"""Tests for the skew-aware join, which splits hot keys, against a regular join."""

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallyhouse.operators import lookups, skew
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.storage.scratch import materialize
from tests.support import assert_same_table, collect_sorted, spark_settings

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "31",
}
JOIN_KEYS = ["key", "kind"]


@pytest.fixture(autouse=True)
def scaled_down(spark, monkeypatch):
    monkeypatch.setattr(lookups, "SMALL_FILE_BYTES", 0)
    monkeypatch.setattr(skew, "SHARE_ROWS", 100)
    with spark_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(6000, numPartitions=20).selectExpr("id", key_expr, "'a' AS kind")


@pytest.fixture(scope="module")
def lookup(spark):
    return materialize(
        spark.range(3000).selectExpr("id % 2000 AS key", "'a' AS kind", "id AS value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_regular_join(rows, lookup, how):
    assert_same_table(
        skew_aware_join(rows, lookup, JOIN_KEYS, how), rows.join(lookup, JOIN_KEYS, how)
    )


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_hot_and_null_keys_are_spread_across_partitions(rows, lookup, how):
    partition_counts_df = (
        skew_aware_join(rows, lookup, JOIN_KEYS, how)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(collect_sorted(partition_counts_df, "count")) < (600,)


@pytest.mark.parametrize("most_rows, shuffled", [(3000, False), (2999, True)])
def test_small_file_is_broadcast_only_within_row_limit(
    rows, lookup, monkeypatch, capsys, most_rows, shuffled
):
    monkeypatch.setattr(lookups, "SMALL_FILE_BYTES", 2**20)
    monkeypatch.setattr(skew, "MOST_BROADCAST_ROWS", most_rows)
    skew_aware_join(rows, lookup, JOIN_KEYS).explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == shuffled


@pytest.mark.parametrize("claimed", [1, 1000])
def test_inaccurate_key_counts_do_not_affect_result(rows, lookup, claimed):
    key_counts_df = lookup.filter("value BETWEEN 1 AND 9").withColumn(
        "count", lit(claimed)
    )
    assert_same_table(
        skew_aware_join(rows, lookup, JOIN_KEYS, counts=key_counts_df),
        rows.join(lookup, JOIN_KEYS),
    )
