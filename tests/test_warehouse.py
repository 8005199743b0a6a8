"""Tests for full and incremental warehouse builds, failure recovery and data quality checks."""

from datetime import UTC, date, datetime
from itertools import pairwise
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from tallyhouse.catalog import QUERIES
from tallyhouse.expected import build_expected_sql
from tallyhouse.models.layout import Warehouse
from tallyhouse.models.mappings import Mappings
from tallyhouse.models.marts import VENDOR
from tallyhouse.models.staging import build_staged_lines
from tallyhouse.models.views import Views
from tallyhouse.operators.frames import create_local_df
from tallyhouse.plans.dashboard import refresh_extracts
from tallyhouse.plans.incremental import merge_changed_loads, merge_new_loads
from tallyhouse.plans.raw_zone import RawZone
from tallyhouse.plans.source_to_gold import run_source_to_gold
from tallyhouse.plans.store_history import snapshot_stores
from tallyhouse.plans.warehouse import (
    Sources,
    catch_up_run,
    full_refresh,
    incremental_run,
    apply_mapping_changes,
)
from tallyhouse.quality.suite import null_key_report, run_data_tests
from tallyhouse.reports import REPORTS, build_report
from tallyhouse.sources.inputs import filter_by_load_time
from tallyhouse.sources.schemas import (
    CATEGORY_MAPPING_SCHEMA,
    SOURCE_PAGES_SCHEMA,
    VENDOR_MAPPING_SCHEMA,
)
from tests.support import (
    assert_same_table,
    data_folder,
    make_raw_row,
    make_raw_df,
    collect_sorted,
    run_sql,
    stopped_at_commit,
)

START_OF_2025 = datetime(2025, 1, 1, tzinfo=UTC)

# Gold table -> query that builds it from scratch.
GOLD_QUERIES = {
    "fct_sales": "fct_sales",
    "dim_store": "dim_store",
    "category_monthly": "category_monthly_mart",
    "vendor_monthly": "vendor_monthly_mart",
    "county_monthly": "county_monthly_mart",
    "store_performance": "store_performance_mart",
}


def build_sources(
    spark, input_dir: str, loaded_before: datetime | None = None
) -> Sources:
    views = Views(spark, input_dir)
    return Sources(
        filter_by_load_time(views.raw, None, loaded_before),
        views.mappings,
        views.inputs.read("store_snapshots"),
    )


def assert_fully_refreshed(warehouse: Warehouse, input_dir: str) -> None:
    for table, query in GOLD_QUERIES.items():
        assert_same_table(
            warehouse.tables[table].read(),
            run_sql(build_expected_sql(QUERIES[query]), input_dir),
        )


@pytest.fixture(scope="module")
def built(spark):
    warehouse = Warehouse.in_scratch(spark)
    full_refresh(warehouse, build_sources(spark, data_folder("sf0.001")))
    return warehouse


def test_materialized_gold_tables_match_reference_sql(built):
    assert_fully_refreshed(built, data_folder("sf0.001"))


@pytest.mark.parametrize(
    "name",
    [name for name in REPORTS if name in QUERIES and build_expected_sql(QUERIES[name])],
)
def test_reports_from_materialized_tables_match_reference_sql(built, name):
    assert_same_table(
        build_report(built, name),
        run_sql(build_expected_sql(QUERIES[name]), data_folder("sf0.001")),
    )


def test_forecasts_start_after_latest_sales_data(built):
    forecast_months = {
        month
        for (month,) in collect_sorted(
            build_report(built, "category_revenue_outlook"), "sales_month"
        )
    }
    last_month = built.fact.read().agg(F.max("sales_month")).first()[0]
    assert (
        len(forecast_months) == 6
        and 28 <= (min(forecast_months) - last_month).days <= 31
    )

    predictions = collect_sorted(
        build_report(built, "store_churn_outlook"),
        "inactivity_days",
        "churn_probability",
    )
    (min_inactivity_days, low_risk), (_, high_risk) = predictions[0], predictions[-1]
    assert min_inactivity_days == 1 and low_risk < high_risk


def test_fact_files_are_sorted_by_vendor(built):
    for file in built.fact.read().inputFiles():
        vendors = (
            pq.ParquetFile(urlparse(file).path)
            .read([VENDOR])[VENDOR]
            .drop_null()
            .to_pylist()
        )
        assert all(previous <= current for previous, current in pairwise(vendors))


def test_staging_merge_recovers_from_failed_commit_without_data_loss(spark, tmp_path):
    first_load = [make_raw_row("a"), make_raw_row("b", "2024-01-05")]
    second_load = [make_raw_row("a", "2024-04-01", load=2)]
    merge_new_loads(Warehouse(spark, tmp_path).staging, make_raw_df(spark, first_load))
    with stopped_at_commit("stg_sales"):
        merge_new_loads(
            Warehouse(spark, tmp_path).staging,
            make_raw_df(spark, first_load + second_load),
        )

    staging = Warehouse(spark, tmp_path).staging
    staging_before = staging.contents
    assert merge_new_loads(staging, make_raw_df(spark, first_load + second_load)) == (
        1,
        0,
        1,
    )
    assert collect_sorted(staging.read(), "invoice_id", "sales_month") == [
        ("a", date(2024, 4, 1)),
        ("b", date(2024, 1, 1)),
    ]
    assert staging.contents.partitions_unlike(staging_before) == {
        "sales_month=2024-03-01",
        "sales_month=2024-04-01",
    }


def test_lookback_covers_ten_days_and_counts_multi_item_line_once(
    spark, tmp_path, empty_folder
):
    warehouse = Warehouse(spark, tmp_path, partition_by="day")
    mappings = Views(spark, empty_folder).mappings
    first_load = [make_raw_row("latest", "2024-03-20", itemno="x")]
    second_load = [
        make_raw_row("too late", "2024-03-09", load=2),
        make_raw_row("in time", "2024-03-10", load=2),
        make_raw_row("latest", "2024-03-20", load=2, itemno="y"),
    ]
    for rows in (first_load, first_load + second_load):
        incremental_run(warehouse, Sources(make_raw_df(spark, rows), mappings))
    expected = [("in time", None), ("latest", "x"), ("latest", "y")]
    assert collect_sorted(warehouse.fact.read(), "invoice_id", "item_id") == expected
    assert collect_sorted(warehouse.geography.read(), "invoice_id") == [
        ("in time",),
        ("latest",),
    ]
    assert collect_sorted(warehouse.category_mart.read(), "transaction_count") == [(2,)]
    assert collect_sorted(warehouse.county_mart.read(), "transaction_count") == [(2,)]


def test_incremental_run_recovers_from_failures_and_catch_up_fixes_drift(
    spark, tmp_path, awkward_folder
):
    incremental_run(
        Warehouse(spark, tmp_path), build_sources(spark, awkward_folder, START_OF_2025)
    )
    for table in ("sales_core", "sales_standardized", "fct_sales"):
        with stopped_at_commit(table):
            incremental_run(
                Warehouse(spark, tmp_path), build_sources(spark, awkward_folder)
            )
    warehouse = Warehouse(spark, tmp_path)
    incremental_run(warehouse, build_sources(spark, awkward_folder))
    expected = run_sql(
        build_expected_sql(QUERIES["warehouse_incremental_run"]), awkward_folder
    )
    monthly_counts = collect_sorted(
        warehouse.fact.read().groupBy("sales_month").count()
    )
    assert monthly_counts == collect_sorted(expected, "sales_month", "fact_rows")
    assert monthly_counts != collect_sorted(
        warehouse.staging.read().groupBy("sales_month").count()
    )

    catch_up_run(warehouse, build_sources(spark, awkward_folder))
    assert_fully_refreshed(warehouse, awkward_folder)


def test_new_mapping_entry_restates_only_affected_months(spark, tmp_path):
    rows = [
        make_raw_row("a", "2024-01-05", vendor_name="Old Mill"),
        make_raw_row("b", "2024-02-05", vendor_name="Other"),
    ]
    warehouse = Warehouse(spark, tmp_path)
    category_mapping_df = create_local_df(spark, [], CATEGORY_MAPPING_SCHEMA)
    for entries in ([], [("old mill", "Mill", None)]):
        fact_before = warehouse.fact.contents
        mappings = Mappings(
            create_local_df(spark, entries, VENDOR_MAPPING_SCHEMA), category_mapping_df
        )
        catch_up_run(warehouse, Sources(make_raw_df(spark, rows), mappings))
    assert collect_sorted(warehouse.fact.read(), "invoice_id", VENDOR) == [
        ("a", "Mill"),
        ("b", "OTHER"),
    ]
    assert warehouse.fact.contents.partitions_unlike(fact_before) == {
        "sales_month=2024-01-01"
    }


def test_full_refresh_retry_overwrites_tables_and_preserves_store_history(
    spark, tmp_path, empty_folder
):
    def run_full_refresh(row: dict, year: int) -> None:
        mappings = Views(spark, empty_folder).mappings
        run_time = datetime(year, 1, 1, tzinfo=UTC)
        full_refresh(
            Warehouse(spark, tmp_path),
            Sources(make_raw_df(spark, [row]), mappings, run_time=run_time),
        )

    run_full_refresh(make_raw_row("old", "2023-05-01", store="1", name="Before"), 2024)
    with stopped_at_commit("fct_sales"):
        run_full_refresh(make_raw_row("new", store="1", name="After"), 2025)
    run_full_refresh(make_raw_row("new", store="1", name="After"), 2025)

    warehouse = Warehouse(spark, tmp_path)
    assert collect_sorted(warehouse.fact.read(), "invoice_id") == [("new",)]
    assert collect_sorted(warehouse.dim_store.read(), "store_name", "is_current") == [
        ("AFTER", True),
        ("BEFORE", False),
    ]


def test_closed_versions_are_immutable_and_repeated_snapshot_adds_no_version(
    spark, tmp_path
):
    def take_snapshot(city: str, year: int) -> Warehouse:
        warehouse = Warehouse(spark, tmp_path)
        raw_df = make_raw_df(spark, [make_raw_row("a", store="1", city=city)])
        snapshot_stores(
            warehouse, build_staged_lines(raw_df), datetime(year, 1, 1, tzinfo=UTC)
        )
        return warehouse

    take_snapshot("Ash", 2023)
    closed_files = set(
        take_snapshot("Elm", 2024).store_history.read({"is_current=false"}).inputFiles()
    )
    with stopped_at_commit("dim_store"):
        take_snapshot("Ash", 2025)
    warehouse = take_snapshot("Fir", 2025)

    versions = collect_sorted(
        warehouse.dim_store.read(), "valid_from", "city", "store_sk"
    )
    assert [(valid_from.year, city) for valid_from, city, _ in versions] == [
        (2023, "ASH"),
        (2024, "ELM"),
        (2025, "ASH"),
    ]
    assert len({store_sk for _, _, store_sk in versions}) == 3
    assert closed_files and closed_files < set(
        warehouse.store_history.read().inputFiles()
    )


def test_data_tests_detect_each_type_of_corruption(spark, built, tmp_path):
    corrupted = Warehouse(spark, tmp_path)
    raw_df = Views(spark, data_folder("sf0.001")).raw
    county = built.county_mart.read().agg(F.max("county")).first()[0]
    corruptions = {
        "stg_sales": lambda df: df.union(df.limit(1)),
        "category_monthly": lambda df: df.withColumn(
            "total_revenue", col("total_revenue") + 0.02
        ),
        "vendor_monthly": lambda df: df.withColumn(
            "total_revenue", col("total_revenue") + 0.01
        ),
        "county_monthly": lambda df: df.filter(col("county") != county),
        "store_performance": lambda df: df.filter("store_id != '1000'").withColumn(
            "churn_status", lit("?")
        ),
    }
    for name in ("sales_core", "fct_sales", "dim_store", *corruptions):
        df = built.tables[name].read()
        corrupted.tables[name].overwrite(
            corruptions[name](df) if name in corruptions else df
        )

    failures = run_data_tests(corrupted, raw_df)
    category_df = built.category_mart.read().dropna(
        subset=["category_name_standardized", "total_revenue"]
    )
    assert failures["staging_unique"] == 2
    assert failures["mart_reconciliation"] == category_df.count()
    assert (
        failures["mart_grid"]
        == built.fact.read().agg(count_distinct("sales_month")).first()[0]
    )
    assert failures["store_coverage"] == 1
    assert (
        failures["churn_logic"]
        == corrupted.store_mart.read().filter("inactivity_days is not null").count()
        > 0
    )
    assert (
        dict(collect_sorted(corrupted.test_results.read(), "test_name", "failures"))
        == failures
    )


def test_category_mart_with_missing_row_fails_reconciliation(spark, built, tmp_path):
    corrupted = Warehouse(spark, built.root)
    temp_warehouse = Warehouse(spark, tmp_path)
    category_df = built.category_mart.read().dropna(subset="category_name_standardized")
    corrupted.category_mart = temp_warehouse.category_mart.overwrite(
        spark.createDataFrame(category_df.toArrow().slice(1))
    )
    corrupted.test_results = temp_warehouse.test_results
    assert run_data_tests(corrupted, make_raw_df(spark, []))["mart_reconciliation"] == 1


def test_null_keys_are_counted_before_deduplication(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    raw_df = make_raw_df(
        spark, [make_raw_row(None), make_raw_row(None, load=2), make_raw_row("")]
    )
    merge_new_loads(warehouse.staging, raw_df)
    warehouse.core.overwrite(warehouse.staging.read())
    pages_df = create_local_df(
        spark,
        [(1, 1, None, 1, None, 200, '[{},{"invoice_line_no":""}]')],
        SOURCE_PAGES_SCHEMA,
    )
    assert collect_sorted(null_key_report(warehouse, raw_df, pages_df)) == [
        ("core", "invoice_id", 2, 1, False),
        ("raw", "invoice_line_no", 3, 2, False),
        ("source", "invoice_line_no", 2, 1, False),
        ("staging", "_dlt_id", 2, 0, True),
        ("staging", "invoice_id", 2, 1, False),
    ]


def test_merge_without_new_data_does_not_read_staging(spark, built):
    raw_df = Views(spark, data_folder("sf0.001")).raw
    with patch.object(built.staging, "load", side_effect=AssertionError):
        assert merge_new_loads(built.staging, raw_df) == (0, 0, 0)
        assert merge_changed_loads(built.staging, built.load_sizes, raw_df) == (0, 0, 0)


def test_catch_up_ingests_partial_and_out_of_order_loads(spark, tmp_path, empty_folder):
    warehouse = Warehouse(spark, tmp_path)
    mappings = Views(spark, empty_folder).mappings
    initial_rows = [make_raw_row("a", load=2, sale_dollars="2")]
    late_rows = [
        make_raw_row("b", load=2),
        make_raw_row("c", "2024-01-05"),
        make_raw_row("a", "2024-02-05", sale_dollars="1"),
    ]
    for rows in (initial_rows, initial_rows + late_rows):
        catch_up_run(warehouse, Sources(make_raw_df(spark, rows), mappings))
    assert collect_sorted(warehouse.fact.read(), "invoice_id", "revenue") == [
        ("a", 2),
        ("b", None),
        ("c", None),
    ]


def test_retried_or_repeated_restatement_rewrites_only_affected_month(
    spark, tmp_path, empty_folder
):
    vendor_by_date = {
        "2024-01-05": "Old Mill",
        "2024-01-06": "MILL",
        "2024-02-05": "Other",
    }
    raw_df = make_raw_df(
        spark,
        [
            make_raw_row(day, day, vendor_name=name, sale_dollars="5")
            for day, name in vendor_by_date.items()
        ],
    )
    empty_mappings = Views(spark, empty_folder).mappings
    incremental_run(Warehouse(spark, tmp_path), Sources(raw_df, empty_mappings))
    updated_mappings = Mappings(
        create_local_df(spark, [("old mill", "MILL", None)], VENDOR_MAPPING_SCHEMA),
        empty_mappings.categories,
    )
    with stopped_at_commit("fct_sales"):
        apply_mapping_changes(Warehouse(spark, tmp_path), updated_mappings)

    warehouse = Warehouse(spark, tmp_path)
    fact_before = warehouse.fact.contents
    assert collect_sorted(apply_mapping_changes(warehouse, updated_mappings)) == [
        ("vendor", date(2024, 1, 1), "OLD MILL", "MILL", 1, 5, 10)
    ]
    assert collect_sorted(apply_mapping_changes(warehouse, updated_mappings)) == []
    assert warehouse.fact.contents.partitions_unlike(fact_before) == {
        "sales_month=2024-01-01"
    }
    assert collect_sorted(
        warehouse.vendor_mart.read().filter("total_revenue > 0"),
        VENDOR,
        "total_revenue",
    ) == [("MILL", 10), ("OTHER", 5)]


def test_restarted_pipeline_matches_baseline_and_refresh_overwrites_extracts(
    spark, tmp_path, awkward_folder
):
    views = Views(spark, awkward_folder)

    def run_pipeline(name: str) -> Warehouse:
        raw_zone = RawZone(spark, f"{tmp_path}/{name}/raw")
        warehouse = Warehouse(spark, f"{tmp_path}/{name}/warehouse")
        pages_df = views.inputs.read("source_pages")
        counts_df = views.inputs.read("source_counts")
        run_source_to_gold(
            raw_zone, warehouse, pages_df, counts_df, views.mappings, START_OF_2025
        )
        return warehouse

    with stopped_at_commit("fct_sales"):
        run_pipeline("stopped")
    restarted = run_pipeline("stopped")
    baseline = run_pipeline("undisturbed")
    for table in GOLD_QUERIES:
        assert_same_table(restarted.tables[table].read(), baseline.tables[table].read())

    refresh_extracts(restarted)
    restarted.fact.overwrite(restarted.fact.read().limit(1))
    refresh_extracts(restarted)
    assert restarted.extracts["fact"].read().count() == 1 < baseline.fact.read().count()
    assert (
        restarted.extracts["store"].read().count() == baseline.store_mart.read().count()
    )
