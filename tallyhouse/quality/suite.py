"""Data quality test suite for a built warehouse."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tallyhouse.functions.measures import total
from tallyhouse.functions.text import is_blank
from tallyhouse.models.layout import Warehouse
from tallyhouse.models.marts import CATEGORY_SERIES_KEYS, VENDOR
from tallyhouse.models.silver import build_core_lines
from tallyhouse.models.staging import STAGED_COLUMNS, build_staged_lines
from tallyhouse.operators.frames import create_local_df, union_all
from tallyhouse.quality import checks
from tallyhouse.rules import CALENDAR_END, CALENDAR_START, PLAUSIBLE_REVENUE
from tallyhouse.session import run_concurrently
from tallyhouse.sources.pages import explode_pages
from tallyhouse.sources.schemas import LINE_KEY, ROW_ID
from tallyhouse.storage.scratch import checkpointed

logger = logging.getLogger(__name__)

# Maps each line rule to the core table column it tests.
_LINE_RULE_COLUMNS = {
    "date_not_null": "transaction_date",
    "store_not_null": "store_id",
    "bottles_not_null": "bottles_sold",
    "revenue_not_null": "revenue",
    "city_not_empty": "city",
    "revenue_between": "revenue",
}


def line_rules() -> dict[str, Column]:
    """Return the failure condition for each core line rule that bad source data can violate."""
    return {
        **{
            name: checks.any_null(column)
            for name, column in _LINE_RULE_COLUMNS.items()
            if name.endswith("_not_null")
        },
        "city_not_empty": is_blank("city"),
        "revenue_between": checks.out_of_range("revenue", *PLAUSIBLE_REVENUE),
    }


def store_rules() -> dict[str, Column]:
    """Return the failure condition for each store mart rule."""
    return {
        "no_null_metrics": checks.any_null("total_revenue", "total_transactions"),
        "no_negative_values": checks.any_negative(
            "total_revenue", "total_bottles_sold", "total_volume_liters"
        ),
    }


def find_failing_lines(raw: DataFrame) -> DataFrame:
    """Return one row per line and violated rule, with the offending raw value."""
    raw_columns = {
        f"raw_{column}": STAGED_COLUMNS[column][0]
        for column in _LINE_RULE_COLUMNS.values()
    }
    lines = build_core_lines(
        build_staged_lines(
            raw, *(col(source).alias(name) for name, source in raw_columns.items())
        ),
        *raw_columns,
    )
    raw_values = (
        when(col("test_name") == name, col(f"raw_{column}"))
        for name, column in _LINE_RULE_COLUMNS.items()
    )
    failures = checks.find_rule_violations(lines, line_rules())
    return failures.select(
        "invoice_id", "test_name", coalesce(*raw_values).alias("raw_value")
    )


def run_data_tests(warehouse: Warehouse, raw: DataFrame) -> dict[str, int]:
    """Run all data tests on the raw, silver and gold tables and return the failure count per test.

    Test failures do not abort the run. They are logged, and all counts are written to the warehouse.
    """
    staging = warehouse.staging.read()
    core = warehouse.core.read()
    store_mart = warehouse.store_mart.read()
    results = run_concurrently(
        warehouse.spark,
        partial(
            _count_violations,
            source_unique=[checks.find_duplicate_keys(raw, [LINE_KEY])],
        ),
        partial(
            _count_violations,
            staging_unique=[
                checks.find_duplicate_keys(staging, ["invoice_id", ROW_ID])
            ],
        ),
        partial(
            _count_violations,
            staging_unique=[checks.find_duplicate_keys(core, ["invoice_id"])],
        ),
        partial(
            _count_rule_failures,
            core,
            {**line_rules(), "city_not_null": checks.any_null("city")},
        ),
        partial(_test_monthly_marts, warehouse),
        partial(
            _count_rule_failures,
            store_mart,
            {f"store_{name}": rule for name, rule in store_rules().items()},
        ),
        partial(_test_store_mart, store_mart, warehouse.current_stores()),
    )
    failure_counts = Counter()
    for result in results:
        failure_counts.update(result)
    for name, count in failure_counts.items():
        if count:
            logger.warning("Data test %s failed on %d rows", name, count)
    report_rows = [(name, count, count == 0) for name, count in failure_counts.items()]
    schema = "test_name string, failures bigint, passed boolean"
    warehouse.test_results.overwrite(
        create_local_df(warehouse.spark, report_rows, schema)
    )
    return dict(failure_counts)


def null_key_report(
    warehouse: Warehouse, raw: DataFrame, pages: DataFrame
) -> DataFrame:
    """Report not-null test results for the line key and row id across the source, raw, staging and core layers.

    Deduplication would collapse rows with a null key into a single line, so source and raw rows are tested before it.
    """
    records = (
        explode_pages(pages, f"struct<{LINE_KEY} string>")
        .filter("record is not null")
        .select("record.*")
    )
    tables_to_test = {
        "source": (records, [LINE_KEY]),
        "raw": (raw, [LINE_KEY]),
        "staging": (warehouse.staging.read(), ["invoice_id", ROW_ID]),
        "core": (warehouse.core.read(), ["invoice_id"]),
    }
    reports = (
        df.agg(
            F.count("*").alias("rows_tested"),
            *(count_if(checks.any_null(key)).alias(key) for key in keys),
        )
        .unpivot("rows_tested", keys, "column_name", "failures")
        .select(lit(name).alias("table_name"), "column_name", "rows_tested", "failures")
        for name, (df, keys) in tables_to_test.items()
    )
    return union_all(reports).withColumn("passed", col("failures") == 0)


def _count_rule_failures(
    rows: DataFrame, rules: Mapping[str, Column]
) -> dict[str, int]:
    """Count the failing rows for each rule in a single scan."""
    return (
        rows.agg(
            *(count_if(condition).alias(name) for name, condition in rules.items())
        )
        .first()
        .asDict()
    )


def _test_monthly_marts(warehouse: Warehouse) -> dict[str, int]:
    """Reconcile the three monthly marts with the fact table and check for missing or null grid cells.

    The fact table is scanned once. Each check skips cells with a null key, so it sees only the
    grouping set for its own grain.
    """
    in_calendar = col("sales_month").between(CALENDAR_START, CALENDAR_END)
    dense_marts = {
        VENDOR: warehouse.vendor_mart.read(),
        "county": warehouse.county_mart.read(),
    }
    grains = [
        ["sales_month", *CATEGORY_SERIES_KEYS],
        *(["sales_month", entity] for entity in dense_marts),
    ]
    grouped = (
        warehouse.fact.read()
        .filter(in_calendar)
        .groupingSets(grains, *grains[0], *dense_marts)
    )
    fact_totals = checkpointed(grouped.agg(total("revenue").alias("revenue")))
    # The category mart is not zero-filled, so a cell present on only one side is a failure.
    category_mart = warehouse.category_mart.read().filter(in_calendar)
    return _count_violations(
        mart_reconciliation=[
            checks.find_unreconciled_cells(
                category_mart, fact_totals, CATEGORY_SERIES_KEYS, both_ways=True
            ),
            *(
                checks.find_unreconciled_cells(mart, fact_totals, [entity])
                for entity, mart in dense_marts.items()
            ),
        ],
        mart_grid=[
            *(
                checks.find_missing_grid_cells(mart, fact_totals, entity)
                for entity, mart in dense_marts.items()
            ),
            *(
                mart.filter(checks.any_null("total_revenue", "total_volume"))
                for mart in dense_marts.values()
            ),
        ],
    )


def _test_store_mart(mart: DataFrame, stores: DataFrame) -> dict[str, int]:
    key_violations = (
        checks.find_duplicate_keys(mart, ["store_id"]),
        mart.filter(checks.any_null("store_id")),
    )
    return _count_violations(
        store_coverage=[
            checks.find_missing_members(mart, stores, "store_id"),
            *key_violations,
        ],
        churn_logic=[
            checks.find_churn_status_mismatches(mart),
            checks.find_negative_inactivity(mart),
        ],
    )


def _count_violations(**violations: Sequence[DataFrame]) -> dict[str, int]:
    """Count the violating rows for each test name in a single query."""
    labeled_dfs = (
        df.select(lit(name).alias("test_name"))
        for name, dfs in violations.items()
        for df in dfs
    )
    return dict.fromkeys(violations, 0) | dict(
        union_all(labeled_dfs).groupBy("test_name").count().collect()
    )
