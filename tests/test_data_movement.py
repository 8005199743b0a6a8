"""Tests for full-row shuffle counts, partition sizes and write volume."""

import random
import re
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit, spark_partition_id, when

from tallyhouse.catalog import QUERIES
from tallyhouse.models import marts
from tallyhouse.models.layout import Warehouse
from tallyhouse.models.views import Views
from tallyhouse.operators import spread
from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.latest import keep_latest, keep_latest_in_ranges
from tallyhouse.plans.incremental import (
    merge_changed_loads,
    merge_new_loads,
    stage_all_loads,
)
from tallyhouse.plans.ingest import bootstrap_raw_table
from tallyhouse.plans.raw_zone import RawZone
from tallyhouse.plans.warehouse import Sources, incremental_run
from tallyhouse.quality.checks import find_duplicate_keys
from tallyhouse.storage import merge, splits
from tallyhouse.storage.table import Table
from tests.support import (
    assert_same_table,
    make_raw_row,
    make_raw_df,
    collect_sorted,
    spark_settings,
)

MOVED_LINE = [
    make_raw_row("a", "2024-01-05"),
    make_raw_row("a", "2024-02-05", load=2),
    make_raw_row("b", "2024-01-06"),
]


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every write, keyed by table name."""
    plans_by_table = defaultdict(list)
    original_save = DataFrameWriter.save

    def record_plan_and_save(writer, path):
        plans_by_table[path.split("/")[-2]].append(get_executed_plan(writer._df))
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", record_plan_and_save)
    return plans_by_table


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(spread, "MOST_ROWS_PER_TASK", 100)
    monkeypatch.setattr(spread, "BUSY_ROWS", 50)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    "stage",
    [
        stage_all_loads,
        merge_changed_loads,
        lambda staging, _, raw_df: merge_new_loads(staging, raw_df),
    ],
)
def test_staging_does_not_shuffle_between_deduplication_and_write(
    spark, tmp_path, plans, stage
):
    warehouse = Warehouse(spark, tmp_path)
    stage(warehouse.staging, warehouse.load_sizes, make_raw_df(spark, MOVED_LINE))
    (plan,) = plans["stg_sales"]
    assert "Exchange" not in plan.partition("WindowGroupLimit")[0]
    months = collect_sorted(warehouse.staging.read(), "invoice_id", "sales_month")
    assert months == [("a", date(2024, 2, 1)), ("b", date(2024, 1, 1))]


def test_keep_latest_in_ranges_handles_partition_changes_null_keys_and_hot_keys(
    spark, small_tasks
):
    rng = random.Random(3)
    keys = [
        *(str(rng.randrange(600)) for _ in range(900)),
        *["busy"] * 300,
        *[None] * 5,
    ]
    rows = [
        (key, rng.choice((1, 2, None)), rng.choice((1, 2, None)), row_id)
        for row_id, key in enumerate(keys)
    ]
    df = create_local_df(
        spark, rows + rows[::7], "key string, month int, load int, row int"
    )
    latest_df = keep_latest_in_ranges(df, ["key"], ["load", "row"], ["month"])
    assert_same_table(latest_df, keep_latest(df, ["key"], ["load", "row"]))
    assert max_partition_rows(latest_df) <= 100
    assert set(
        collect_sorted(spread.get_key_distribution(df, ["key"]).busy, "key")
    ) == {("busy",)}


def test_upsert_shuffles_only_partitions_whose_keys_cannot_be_broadcast(
    spark, tmp_path, plans, monkeypatch
):
    monkeypatch.setattr(merge, "BROADCAST_BYTES", 250)
    existing_df = spark.range(50).selectExpr("id key", "id div 10 month", "1 load")
    is_changed = expr("key % 10 < 2 or key > 42")
    table = Table(spark, f"{tmp_path}/lines", partition_by=["month"]).overwrite(
        existing_df
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert merge.upsert(
            table, existing_df.filter(is_changed).withColumn("load", lit(2)), ["key"]
        ) == (0, 17)
    assert re.findall(r"\w+Join", "".join(plans["lines"])) == [
        "BroadcastHashJoin"
    ] * 2 + ["SortMergeJoin"]
    assert_same_table(
        table.read(), existing_df.withColumn("load", when(is_changed, 2).otherwise(1))
    )


def test_lookback_merges_do_not_shuffle_full_rows(spark, tmp_path, empty_folder, plans):
    warehouse = Warehouse(spark, tmp_path)
    mappings = Views(spark, empty_folder).mappings
    for rows in (MOVED_LINE[:1], MOVED_LINE[:2]):
        incremental_run(warehouse, Sources(make_raw_df(spark, rows), mappings))
    for name in ("geography_refined", "sales_core", "sales_standardized"):
        assert len(plans[name]) == 3 and "REBALANCE" not in "".join(plans[name])
        assert collect_sorted(
            warehouse.tables[name].read(), "invoice_id", "sales_month"
        ) == [("a", date(2024, 2, 1))]


def test_finds_duplicate_lines_without_shuffling_the_fact_table(spark):
    placeholder_cols = dict.fromkeys(
        ("sales_month", *marts.CATEGORY_SERIES_KEYS, marts.VENDOR, "county"), lit("x")
    )
    fact_df = create_local_df(
        spark,
        zip(("a", "a", "b", None, None), range(5)),
        "invoice_id string, store_id int",
    )
    duplicates_df = marts.find_duplicate_lines(fact_df.withColumns(placeholder_cols))
    assert "hashpartitioning" not in get_executed_plan(duplicates_df)
    assert collect_sorted(duplicates_df, "invoice_id", "store_id", "rows") == [
        ("a", 0, 2),
        ("a", 1, 2),
        (None, 3, 2),
        (None, 4, 2),
    ]


def test_duplicate_keys_are_counted_in_bounded_partitions(spark, small_tasks):
    df = spark.range(1500).selectExpr(
        "if(id < 1200, string(id div 2), 'busy') key", "id % 3 load"
    )
    duplicates_df = find_duplicate_keys(
        df, ["key"], count_distinct("load").alias("loads")
    )
    assert collect_sorted(duplicates_df) == sorted(
        [("key", "busy", 300, 3), *(("key", str(key), 2, 2) for key in range(600))]
    )
    assert max_partition_rows(duplicates_df) <= 100


def test_bootstrap_does_not_shuffle_between_deduplication_and_write(
    spark, tmp_path, plans
):
    raw_zone = RawZone(spark, str(tmp_path))
    bootstrap_raw_table(
        raw_zone, make_raw_df(spark, [*MOVED_LINE, make_raw_row("b", "?", load=2)])
    )
    (plan,) = plans["sales_raw"]
    assert "Exchange" not in plan.partition("WindowGroupLimit")[0]
    assert collect_sorted(
        raw_zone.lines.read(), "invoice_line_no", "year", "month"
    ) == [("a", 2024, 2), ("b", None, None)]


def test_store_mart_shuffles_totals_by_store_only(spark, awkward_folder, monkeypatch):
    monkeypatch.setattr(marts, "checkpointed", lambda df: df)
    views = Views(spark, awkward_folder)
    shuffles = re.findall(
        r"Exchange hashpartitioning\(store_id.*",
        get_executed_plan(marts.store_mart(views.fact, views.stores)),
    )
    assert shuffles and marts.VENDOR not in "".join(shuffles)


@pytest.mark.parametrize(
    ("options", "codec"), [({}, "zstd"), ({"compression": "snappy"}, "snappy")]
)
def test_tables_use_zstd_compression_unless_overridden(spark, tmp_path, options, codec):
    stored_df = (
        Table(spark, str(tmp_path), options=options).overwrite(spark.range(3)).read()
    )
    assert {file.split(".")[-2] for file in stored_df.inputFiles()} == {codec}
    assert collect_sorted(stored_df) == [(0,), (1,), (2,)]


def test_derived_table_is_sorted_in_small_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(splits, "SORTED_SPLIT_BYTES", 2**20)
    source = Table(spark, f"{tmp_path}/source").overwrite(
        spark.range(400, numPartitions=4), shuffle=False
    )
    derived = Table(spark, f"{tmp_path}/derived", cluster_by=["id"])
    with spark_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1g",
            "spark.sql.files.openCostInBytes": "1m",
        },
    ):
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        try:
            merge.Derivation(derived, source, lambda df: df).rebuild()
        finally:
            spark.conf.unset("spark.sql.files.minPartitionNum")
    assert len(derived.read().inputFiles()) == 4
    assert_same_table(derived.read(), source.read())


@pytest.mark.parametrize(
    ("own", "within"), [("1g", splits.SORTED_SPLIT_BYTES), ("1k", 1024)]
)
def test_split_size_never_increases_and_is_restored_by_outermost_context(
    spark, own, within
):
    with spark_settings(spark, {splits.MAX_PARTITION_BYTES_CONF: own}):
        with pytest.raises(InterruptedError), splits.sortable_splits(spark):
            with splits.sortable_splits(spark):
                pass
            assert spark.conf.get(splits.MAX_PARTITION_BYTES_CONF) == str(within)
            raise InterruptedError
        assert spark.conf.get(splits.MAX_PARTITION_BYTES_CONF) == own


@pytest.mark.parametrize("busy_loads", [1, 200])
def test_raw_rows_are_deduplicated_in_bounded_partitions(
    spark, tmp_path, small_tasks, busy_loads
):
    rows = [make_raw_row(str(key), load=load) for key in range(600) for load in (1, 2)]
    rows += [make_raw_row("busy", load=load) for load in range(busy_loads)] * 2
    make_raw_df(spark, rows).write.parquet(f"{tmp_path}/sales_raw.parquet")
    latest_df = QUERIES["raw_dedupe_latest"](spark, str(tmp_path))
    expected = [
        (f"busy/{busy_loads - 1}", busy_loads),
        *((f"{key}/2", 2) for key in range(600)),
    ]
    partition_counts = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", get_executed_plan(latest_df)
    )
    assert len(partition_counts) == 2 and min(map(int, partition_counts)) >= 12
    assert collect_sorted(latest_df, "_dlt_id", "delivery_count") == sorted(expected)
