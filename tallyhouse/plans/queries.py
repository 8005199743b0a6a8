"""Entry points that run each job on the input tables in `data_dir`, writing to a new shared scratch path.

The raw table records each row's load time, so multi-run jobs are replayed: a run at a past
timestamp reads only the rows loaded before it, and the final run reads all rows.
"""

import uuid
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, lit

from tallyhouse.functions.measures import exact_sum, total
from tallyhouse.models.layout import Warehouse
from tallyhouse.models.mappings import Mappings
from tallyhouse.models.silver import build_core_lines, with_sales_month
from tallyhouse.models.staging import build_staged_lines
from tallyhouse.models.views import Views
from tallyhouse.operators.frames import create_local_df, union_all
from tallyhouse.plans import bronze, dashboard, incremental, ingest
from tallyhouse.plans.counts import update_count_report
from tallyhouse.plans.cursors import CursorExtract
from tallyhouse.plans.raw_zone import (
    MONTH_PARTITION_COLUMNS,
    RawZone,
    partition_month_start,
)
from tallyhouse.plans.source_to_gold import summarize_monthly_market, run_source_to_gold
from tallyhouse.plans.store_history import snapshot_stores
from tallyhouse.plans.warehouse import (
    Sources,
    build_marts,
    catch_up_run,
    full_refresh,
    incremental_run,
    load_seeds,
    apply_mapping_changes,
)
from tallyhouse.quality.lateness import DRIFT_COLUMNS, find_drifted_lines
from tallyhouse.quality.suite import null_key_report
from tallyhouse.sources import schemas
from tallyhouse.sources.inputs import Inputs, filter_by_load_time
from tallyhouse.sources.seeds import read_seed_file, write_seed_file
from tallyhouse.storage.scratch import checkpointed, new_scratch_path, materialize

START_OF_2024 = datetime(2024, 1, 1, tzinfo=UTC)
START_OF_2025 = datetime(2025, 1, 1, tzinfo=UTC)
START_OF_2026 = datetime(2026, 1, 1, tzinfo=UTC)


def ingest_source_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pages into the raw table and return the latest record per line with its source response ID."""
    zone = RawZone.in_scratch(spark)
    ingest.load_pages(zone, Inputs(spark, data_dir).read("source_pages"))
    return zone.lines.read().select(
        *schemas.SOURCE_FIELDS, partition_month_start(), "response_id"
    )


def ingest_backfill_months(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 1, 1),
    last: date = date(2025, 6, 1),
) -> DataFrame:
    """Backfill months into the existing raw table and return merge counts and table totals per month."""
    inputs = Inputs(spark, data_dir)
    zone = RawZone.in_scratch(spark)
    ingest.bootstrap_raw_table(zone, inputs.read("sales_raw"))
    merge_counts = ingest.backfill(zone, inputs.read("source_pages"), first, last)
    monthly_totals = ingest.compute_monthly_totals(
        zone.lines.read().filter(partition_month_start().isin(*merge_counts))
    )
    count_rows = [(month, *counts) for month, counts in merge_counts.items()]
    return (
        create_local_df(
            spark, count_rows, "month_start date, inserted bigint, updated bigint"
        )
        .join(
            monthly_totals.toDF("month_start", "table_lines", "table_revenue"),
            "month_start",
            "left",
        )
        .fillna(0)
    )


def ingest_reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the CSV report comparing source-reported and loaded row counts per month."""
    views = Views(spark, data_dir)
    report = RawZone.in_scratch(spark).count_report
    update_count_report(report, views.inputs.read("source_counts"), views.core)
    return report.read()


def bronze_table_refresh(
    spark: SparkSession, data_dir: str, published_at: datetime = START_OF_2025
) -> DataFrame:
    """Register the raw files as a table, append later loads, refresh it, and return counts per partition."""
    raw = Views(spark, data_dir).raw
    path = new_scratch_path(spark, "bronze")
    table_name = f"bronze_sales_{uuid.uuid4().hex[:12]}"
    try:
        bronze.append_raw_files(filter_by_load_time(raw, None, published_at), path)
        before = checkpointed(
            bronze.refresh_bronze_table(spark, table_name, path)
            .groupBy(*MONTH_PARTITION_COLUMNS)
            .count()
        )
        bronze.append_raw_files(filter_by_load_time(raw, published_at, None), path)
        after = checkpointed(
            bronze.summarize_partitions(
                bronze.refresh_bronze_table(spark, table_name, path)
            )
        )
    finally:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", args={"table": table_name})
    return after.join(
        before,
        [
            after[column].eqNullSafe(before[column])
            for column in MONTH_PARTITION_COLUMNS
        ],
        "left",
    ).select(
        after.year,
        after.month,
        "row_count",
        coalesce("count", lit(0)).alias("rows_before_refresh"),
        "line_count",
        "load_count",
        "first_date",
        "last_date",
    )


def cursor_extract(
    spark: SparkSession, data_dir: str, first_run: datetime = START_OF_2025
) -> DataFrame:
    """Run two extracts with a date cursor per month and return monthly accepted and skipped row counts."""
    raw = Views(spark, data_dir).raw
    extract = CursorExtract(spark, new_scratch_path(spark, "extract"))
    # The first run has no cursor yet, so it skips no rows.
    first_stats = extract.run(filter_by_load_time(raw, None, first_run)).select(
        "month_start", "accepted"
    )
    second_stats = extract.run(filter_by_load_time(raw, first_run, None))
    return second_stats.join(first_stats, "month_start", "left").select(
        "month_start",
        coalesce(first_stats.accepted, lit(0)).alias("accepted_first"),
        second_stats.accepted.alias("accepted_second"),
        "skipped",
        "cursor_date",
    )


def staging_watermark_merge(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[datetime] = (START_OF_2024, START_OF_2025),
) -> DataFrame:
    """Merge loads into staging over several runs (the last has no new data) and return per-run merge and table stats."""
    raw = Views(spark, data_dir).raw
    staging = Warehouse.in_scratch(spark).staging
    reports = []
    for run_number, loaded_before in enumerate((*earlier_runs, None, None), 1):
        run_stats = incremental.merge_new_loads(
            staging, filter_by_load_time(raw, None, loaded_before)
        )
        report = staging.read().agg(
            lit(run_number).alias("run"),
            *(
                lit(count).cast("bigint").alias(name)
                for name, count in run_stats._asdict().items()
            ),
            F.count("*").alias("table_rows"),
            total("revenue").alias("table_revenue"),
            F.max(schemas.LOAD_ID).alias("watermark"),
        )
        reports.append(report)
    return union_all(reports)


def core_lookback_merge(
    spark: SparkSession, data_dir: str, first_run: datetime = START_OF_2025
) -> DataFrame:
    """Return the core table after a full load and a lookback merge, tagging each line with the run that wrote it."""
    raw = Views(spark, data_dir).raw
    core = Warehouse.in_scratch(spark).core
    for run_number, loaded_before in enumerate((first_run, None), 1):
        lookback_start = incremental.get_next_lookback_start(core)
        loads = incremental.filter_loads_for_lookback(
            filter_by_load_time(raw, None, loaded_before), lookback_start
        )
        lines = with_sales_month(build_core_lines(build_staged_lines(loads)))
        incremental.merge_lookback(
            core, lines.withColumn("written_by_run", lit(run_number)), ["invoice_id"]
        )
    return core.read().select(
        "invoice_id",
        "transaction_date",
        "store_id",
        "revenue",
        "transaction_type",
        "written_by_run",
    )


def incremental_drift_audit(
    spark: SparkSession, data_dir: str, first_run: datetime = START_OF_2025
) -> DataFrame:
    """Return the lines that differ between a table maintained by lookback merges and a full refresh."""
    views = Views(spark, data_dir)
    initial_lines = materialize(
        build_staged_lines(filter_by_load_time(views.raw, None, first_run)).select(
            "invoice_id", *DRIFT_COLUMNS
        )
    )
    # Lines inside the lookback window are merged as is, so only those outside it can drift.
    is_merged = coalesce(
        incremental.in_lookback(incremental.get_lookback_start(initial_lines)),
        lit(False),
    )
    return find_drifted_lines(views.core.filter(~is_merged), initial_lines)


def store_snapshot_runs(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (START_OF_2024, START_OF_2025, START_OF_2026),
) -> DataFrame:
    """Snapshot the latest store attributes at each run time and return the resulting SCD Type 2 versions."""
    raw = Views(spark, data_dir).raw
    warehouse = Warehouse.in_scratch(spark)
    for run_time in run_times:
        raw_as_of_run = (
            raw
            if run_time == run_times[-1]
            else filter_by_load_time(raw, None, run_time)
        )
        snapshot_stores(warehouse, build_staged_lines(raw_as_of_run), run_time)
    return warehouse.dim_store.read().select(
        "store_id",
        "valid_from",
        "store_name",
        "city",
        "county",
        "valid_to",
        "is_current",
    )


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the warehouse, then return row counts and revenue for the fact table and each mart."""
    warehouse = Warehouse.in_scratch(spark)
    full_refresh(warehouse, _build_sources(Views(spark, data_dir)))
    gold_tables = {
        "fact": warehouse.fact.read().withColumnRenamed("revenue", "total_revenue"),
        "category_mart": warehouse.category_mart.read(),
        "vendor_mart": warehouse.vendor_mart.read(),
        "county_mart": warehouse.county_mart.read(),
        "store_mart": warehouse.store_mart.read(),
    }
    agg_exprs = (
        F.count("*").alias("row_count"),
        total("total_revenue").alias("revenue"),
    )
    return union_all(
        df.agg(lit(name).alias("table_name"), *agg_exprs)
        for name, df in gold_tables.items()
    )


def warehouse_incremental_run(
    spark: SparkSession, data_dir: str, first_run: datetime = START_OF_2025
) -> DataFrame:
    """Load the warehouse, update it with lookback merges, and return monthly fact table totals."""
    views = Views(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    for loaded_before in (first_run, None):
        incremental_run(warehouse, _build_sources(views, loaded_before))
    return _summarize_fact_by_month(warehouse)


def warehouse_catch_up_run(
    spark: SparkSession, data_dir: str, first_run: datetime = START_OF_2025
) -> DataFrame:
    """Load the warehouse, rewrite only the months changed by later loads, and return monthly fact table totals."""
    views = Views(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    for loaded_before in (first_run, None):
        catch_up_run(warehouse, _build_sources(views, loaded_before))
    return _summarize_fact_by_month(warehouse)


def mapping_change_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, apply the next version of the mappings, and return the revenue reassigned between names."""
    views = Views(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    incremental_run(warehouse, _build_sources(views))
    new_mappings = Mappings(
        views.inputs.read("vendor_mapping_next"),
        views.inputs.read("category_mapping_next"),
    )
    return apply_mapping_changes(warehouse, new_mappings)


def check_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging and core tables and count null keys in each layer from source to core."""
    views = Views(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    staged = warehouse.staging.overwrite(with_sales_month(views.staged)).read()
    warehouse.core.overwrite(build_core_lines(staged, "sales_month"), shuffle=False)
    return null_key_report(warehouse, views.raw, views.inputs.read("source_pages"))


def warehouse_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and report the failures of each of its data tests."""
    warehouse = Warehouse.in_scratch(spark)
    full_refresh(warehouse, _build_sources(Views(spark, data_dir)))
    return warehouse.test_results.read()


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold tables, refresh the dashboard extracts, and compute KPIs from them."""
    views = Views(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    warehouse.fact.overwrite(views.fact)
    build_marts(warehouse, views.stores)
    dashboard.refresh_extracts(warehouse)
    return dashboard.compute_kpis(warehouse)


def source_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from source pages to tested marts and return monthly market metrics from the fact table."""
    views = Views(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    pages = views.inputs.read("source_pages")
    source_counts = views.inputs.read("source_counts")
    run_source_to_gold(
        RawZone.in_scratch(spark), warehouse, pages, source_counts, views.mappings
    )
    return summarize_monthly_market(warehouse.fact.read())


def _build_sources(views: Views, loaded_before: datetime | None = None) -> Sources:
    return Sources(
        filter_by_load_time(views.raw, None, loaded_before),
        views.mappings,
        views.inputs.read("store_snapshots"),
    )


def _summarize_fact_by_month(warehouse: Warehouse) -> DataFrame:
    fact = warehouse.fact.read()
    return fact.groupBy("sales_month").agg(
        F.count("*").alias("fact_rows"),
        count_distinct("invoice_id").alias("transaction_count"),
        exact_sum("revenue").alias("total_revenue"),
    )
