"""Tests for the physical plan properties that large-scale runs depend on."""

import re
from datetime import UTC, date, datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, input_file_name, lit, when

from tallyhouse.catalog import QUERIES
from tallyhouse.insights.slices import filter_slice
from tallyhouse.models import marts
from tallyhouse.models.layout import Warehouse
from tallyhouse.models.views import Views
from tallyhouse.operators import lookups
from tallyhouse.operators.versions import join_as_of
from tallyhouse.plans.incremental import in_lookback
from tallyhouse.sources.inputs import filter_by_load_time
from tallyhouse.sources.pages import parse_page_records
from tests.support import assert_same_table, collect_sorted, spark_settings

# Lower the thresholds so that a few megabytes behave like a large partition on a cluster.
SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
}


@pytest.fixture
def skewed_lines(spark):
    """Return invoice lines, half of which share the same store and date."""
    return spark.range(100_000).selectExpr(
        "md5(string(id)) invoice_id",
        "if(id % 2 = 0, 0, id % 1000) store_id",
        "if(id % 2 = 0, date '2024-06-01', add_months(date '2024-01-01', int(id % 5))) sales_month",
    )


@pytest.fixture
def views(spark, awkward_folder):
    return Views(spark, awkward_folder)


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df) -> str:
        with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_deduplication_applies_partial_group_limit_before_single_shuffle(
    views, plan_of
):
    after_shuffle, before_shuffle = plan_of(views.core).split(
        "Exchange hashpartitioning(invoice_id"
    )
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert "Exchange" not in after_shuffle + before_shuffle


def test_skewed_month_is_written_by_multiple_tasks(spark, skewed_lines):
    with spark_settings(spark, SCALED_DOWN_CONF):
        staging_table = Warehouse.in_scratch(spark).staging.overwrite(skewed_lines)
    assert len(staging_table.read({"sales_month=2024-06-01"}).inputFiles()) > 1


def test_as_of_join_splits_skewed_store_month_partition(spark, skewed_lines, plan_of):
    versions_df = spark.range(1000).selectExpr(
        "id store_id",
        "timestamp '2024-01-01 00:00:00Z' valid_from",
        "timestamp(null) valid_to",
    )
    with spark_settings(spark, SCALED_DOWN_CONF):
        joined_df = join_as_of(skewed_lines, versions_df, "store_id", "sales_month", [])
        assert joined_df.toArrow()["matched"].to_pylist() == [True] * 100_000
    assert "skew=true" in plan_of(joined_df)


def test_report_scan_prunes_unused_columns(spark, awkward_folder, plan_of):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        plan_of(QUERIES["daily_revenue_trend"](spark, awkward_folder)),
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "invoice_line_no",
        "date",
        "sale_dollars",
        "_dlt_load_id",
        "_dlt_id",
    ]


def test_unused_lookups_are_not_joined(views, plan_of):
    assert "Join" not in plan_of(views.fact.select("store_id", "revenue"))


def test_lookups_are_broadcast_only_below_size_threshold(
    spark, awkward_folder, plan_of, monkeypatch
):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_df = Views(spark, awkward_folder).fact
        monkeypatch.setattr(lookups, "SMALL_FILE_BYTES", 0)
        shuffled_df = Views(spark, awkward_folder).fact
        assert plan_of(broadcast_df).count("BroadcastHashJoin") == 2
        assert "Broadcast" not in plan_of(shuffled_df)
        assert_same_table(shuffled_df, broadcast_df)


def test_lookup_size_check_handles_special_characters_in_path(spark, tmp_path, plan_of):
    folder = str(tmp_path / "all 100%")
    spark.range(3).write.parquet(folder)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in plan_of(
            spark.range(9).join(
                lookups.broadcast_if_small(spark.read.parquet(folder)), "id"
            )
        )


def test_page_bodies_are_parsed_once(views, plan_of):
    assert (
        plan_of(
            parse_page_records(views.inputs.read("source_pages")).filter("is_accepted")
        ).count("from_json")
        == 1
    )


def test_load_time_filter_is_pushed_down_to_scan(views, plan_of):
    new_loads_df = filter_by_load_time(
        views.raw, datetime(2025, 1, 1, tzinfo=UTC), None
    )
    assert "GreaterThanOrEqual(_dlt_load_id,1735689600)" in plan_of(new_loads_df)


def test_lookback_and_dashboard_filters_prune_fact_table_scan(spark, views, plan_of):
    fact_df = Warehouse.in_scratch(spark).fact.overwrite(views.fact).read()
    start_date = date(2024, 5, 20)
    for filtered_df in (
        fact_df.filter(in_lookback(start_date)),
        filter_slice(fact_df, date_from=start_date),
    ):
        assert re.search(
            r"PartitionFilters: \[[^]]*sales_month#\d+ >= 2024-05-01",
            plan_of(filtered_df),
        )
    assert "EqualTo(vendor_name_standardized,Acme)" in plan_of(
        filter_slice(fact_df, vendors=["Acme"])
    )


@pytest.mark.parametrize("name", ["slice_totals", "sales_asof_store", "vendor_pareto"])
def test_range_and_fuzzy_matching_use_equi_joins(spark, awkward_folder, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", plan_of(QUERIES[name](spark, awkward_folder))
    )


def test_skewed_fact_month_is_range_partitioned_by_vendor(spark, skewed_lines):
    vendor_col = format_string(
        "%03d", when(col("store_id") == 0, 500).otherwise(col("store_id"))
    )
    lines_df = skewed_lines.withColumns(
        {marts.VENDOR: vendor_col, "category_group": lit("A"), "county": lit("B")}
    )
    with spark_settings(spark, SCALED_DOWN_CONF):
        fact_table = Warehouse.in_scratch(spark).fact.overwrite(
            lines_df.withColumn("sales_month", lit(date(2024, 6, 1)))
        )
    file_stats_df = (
        fact_table.read()
        .groupBy(input_file_name().alias("file"))
        .agg(F.min(marts.VENDOR), F.max(marts.VENDOR))
    )
    vendor_ranges = collect_sorted(file_stats_df.drop("file"))
    assert all(
        previous[1] <= current[0] for previous, current in pairwise(vendor_ranges)
    )
    assert (
        sum(
            min_vendor <= "500" <= max_vendor
            for min_vendor, max_vendor in vendor_ranges
        )
        > 2
    )


def test_slice_totals_joins_on_composite_key_when_broadcast_is_disabled(
    spark, awkward_folder, plan_of, monkeypatch
):
    broadcast_df = QUERIES["slice_totals"](spark, awkward_folder)
    monkeypatch.setattr(lookups, "SMALL_FILE_BYTES", 0)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_df = QUERIES["slice_totals"](spark, awkward_folder)
        plan = plan_of(shuffled_df)
        assert_same_table(shuffled_df, broadcast_df)
    assert "SortMergeJoin [cell#" in plan and not re.search("Broadcast|Generate", plan)
    assert (
        f"cell:struct<sales_month:date,{marts.CATEGORY}:string,{marts.VENDOR}:string>"
        in plan
    )


def test_store_mart_distinct_counts_avoid_expand(views, plan_of, monkeypatch):
    monkeypatch.setattr(marts, "checkpointed", lambda df: df)
    plan = plan_of(
        marts.store_mart(
            views.fact, views.stores, marts.find_duplicate_lines(views.fact)
        )
    )
    assert "collect_set" in plan and "Expand" not in plan
