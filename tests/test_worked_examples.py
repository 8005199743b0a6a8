"""Tests for marts, analyses and quality checks using small synthetic datasets with hand-calculated results."""

from datetime import UTC, date, datetime

import pytest
from pytest import approx

from tallyhouse.insights import categories, stores, vendors
from tallyhouse.models import marts
from tallyhouse.models.mappings import Mappings
from tallyhouse.models.marts import CATEGORY, VENDOR
from tallyhouse.models.silver import build_core_lines, sales_fact, standardize_lines
from tallyhouse.models.staging import build_staged_lines, parse_raw_records
from tallyhouse.operators.frames import create_local_df
from tallyhouse.quality import (
    checks,
    correlation,
    geography,
    lateness,
    lines,
    revisions,
    source,
)
from tallyhouse.sources import schemas
from tests.support import make_raw_row, make_raw_df, collect_sorted

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))
STORES_SCHEMA = "store_id string, store_name string, county string, city string"


@pytest.fixture
def fact_of(spark):
    """Return a sales fact factory that takes space-separated raw field names and (date, dollars, *values) rows."""
    empty_mappings = Mappings(
        *(
            create_local_df(spark, [], schema)
            for schema in (
                schemas.VENDOR_MAPPING_SCHEMA,
                schemas.CATEGORY_MAPPING_SCHEMA,
            )
        )
    )

    def build_fact(fields: str, *rows: tuple):
        raw_rows = (
            make_raw_row(
                f"line {index}",
                str(day),
                sale_dollars=str(dollars),
                **dict(zip(fields.split(), values)),
            )
            for index, (day, dollars, *values) in enumerate(rows)
        )
        return sales_fact(
            standardize_lines(
                build_core_lines(parse_raw_records(make_raw_df(spark, raw_rows))),
                empty_mappings,
            )
        )

    return build_fact


def test_county_mart_fills_missing_months_and_computes_revenue_share(fact_of):
    fact_df = fact_of(
        "county store",
        (JANUARY, 20, "A", "1"),
        (JANUARY, 10, "A", "1"),
        (JANUARY, 10, None, None),
        (MARCH, 5, "A", "2"),
    )
    metrics = (
        "total_revenue",
        "active_stores",
        "revenue_share",
        "mom_growth_pct",
        "seasonality_index",
        "hhi_index",
    )
    assert collect_sorted(
        marts.county_mart(fact_df), "county", "sales_month", *metrics
    ) == [
        ("A", JANUARY, 30, 1, 0.75, None, 1.5, 0.625),
        ("A", FEBRUARY, 0, 0, None, -1, None, None),
        ("A", MARCH, 5, 1, 1, None, 2, 1),
        ("UNASSIGNED", JANUARY, 10, 0, 0.25, None, 0.5, 0.625),
        ("UNASSIGNED", FEBRUARY, 0, 0, None, -1, None, None),
        ("UNASSIGNED", MARCH, 0, 0, 0, None, 0, 1),
    ]


def test_store_mart_churn_status_boundaries(spark, fact_of):
    def days_before_april(days: int) -> date:
        return date.fromordinal(APRIL.toordinal() - days)

    boundary_rows = [
        (days_before_april(days), 1, str(days)) for days in (30, 31, 60, 61, 90, 91)
    ]
    active_store_rows = [
        (days_before_april(2), 10, "busy", "x"),
        (days_before_april(2), 20, "busy", "y"),
        ("undated", -6, "busy", None),
    ]
    fact_df = fact_of(
        "store vendor_name", (APRIL, 1, "unlisted"), *boundary_rows, *active_store_rows
    )
    stores_df = create_local_df(
        spark,
        [
            (store_id, None, None, None)
            for store_id in "30 31 60 61 90 91 busy idle".split()
        ],
        STORES_SCHEMA,
    )
    mart_df = marts.store_mart(fact_df, stores_df)
    expected_statuses = [
        "ACTIVE",
        *["AT_RISK_30_60"] * 2,
        *["AT_RISK_60_90"] * 2,
        "CHURNED_90_PLUS",
        "ACTIVE",
        "NO_ACTIVITY",
    ]
    assert [
        status for _, status in collect_sorted(mart_df, "store_id", "churn_status")
    ] == expected_statuses
    metrics = (
        "total_transactions",
        "active_days",
        "avg_order_value",
        "vendor_diversity",
        "inactivity_days",
    )
    assert collect_sorted(mart_df, "store_id", *metrics)[-2:] == [
        ("busy", 3, 1, 8, 2, 2),
        ("idle", *[None] * 5),
    ]
    assert collect_sorted(
        lines.find_unlisted_stores(fact_df, stores_df), "store_id", "total_revenue"
    ) == [("unlisted", 1)]


def test_pareto_breaks_ties_by_name_and_skips_undated_revenue(fact_of):
    fact_df = fact_of(
        "vendor_name",
        (JANUARY, 25, "c"),
        (MARCH, 25, "b"),
        (MARCH, 50, "d"),
        ("undated", 9, "a"),
        (MARCH, 7, None),
    )
    expected = [
        (1, "D", 0.5, 0.375),
        (2, "B", 0.75, 0.375),
        (3, "C", 1, 0.375),
        (4, "A", 1, 0.375),
    ]
    assert (
        collect_sorted(
            vendors.pareto(fact_df), "revenue_rank", VENDOR, "cum_pct", "hhi_index"
        )
        == expected
    )


@pytest.mark.parametrize(
    "richer, expected", [(53_000.05, []), (53_000.07, [("poor", -20_000.01, 1)])]
)
def test_store_exactly_at_shortfall_threshold_is_not_at_risk(spark, richer, expected):
    rows = [("poor", None, 13_000.05), ("rich", None, richer), ("idle", None, None)]
    at_risk_df = stores.at_risk(
        create_local_df(
            spark, rows, "store_id string, store_name string, total_revenue double"
        )
    )
    assert (
        collect_sorted(at_risk_df, "store_id", "variance", "risk_store_count")
        == expected
    )


def test_constant_growth_has_no_momentum(fact_of):
    revenue_by_category = {
        "a": (33, 36.30, 39.93),
        "b": (1210, 1331, 1464.10),
        "c": (1210, 1331, 1464.11),
        "d": (1210, 1331, 1464.09),
        "e": (-33, 36.30, -39.93),
        "f": (0, 0, 5),
    }
    rows = [
        (month, dollars, category)
        for category, totals in revenue_by_category.items()
        for month, dollars in zip((JANUARY, MARCH, APRIL), totals)
    ]
    april_df = categories.acceleration(
        marts.category_mart(fact_of("category_name", *rows))
    ).filter("month(sales_month) = 4")
    assert [label for _, label in collect_sorted(april_df, CATEGORY, "momentum")] == [
        None,
        None,
        "ACCELERATING",
        "DECELERATING",
        None,
        None,
    ]


def test_anomalies_and_volatility(spark):
    # Residuals 0, 0, 0, x have a stddev of x / 2, so x has a z-score of exactly 2; a fourth 0 puts it over the threshold.
    residuals = {
        "edge": [0, 0, 0, 8],
        "beyond": [0, 0, 0, 0, -10],
        "petty": [0, 0, 0, 0, 1],
        None: [0, 0, 0, 0, 10],
    }
    rows = [
        (
            date(2024, month, 1),
            category,
            "group",
            8.0 + residual,
            8.0,
            float(residual),
            month / 4,
        )
        for category, series in residuals.items()
        for month, residual in enumerate(series, 1)
    ]
    metrics_schema = "total_revenue double, expected_revenue double, residual_revenue double, seasonal_index double"
    mart_df = create_local_df(
        spark,
        rows,
        f"sales_month date, {CATEGORY} string, category_group string, {metrics_schema}",
    )
    assert collect_sorted(categories.anomalies(mart_df), CATEGORY, "z_score") == [
        ("beyond", approx(-(5**0.5)))
    ]
    assert collect_sorted(categories.volatility(mart_df))[1] == (
        "edge",
        "group",
        4,
        10,
        approx(0.4),
        0.75,
        approx(0.4),
    )


def test_cohorts_and_churn_transitions(fact_of):
    fact_df = fact_of(
        "store",
        ("2024-01-30", 5, "a"),
        ("2024-01-29", 7, "b"),
        (MARCH, -2, "a"),
        (MARCH, 9, None),
    )
    assert collect_sorted(stores.cohort_retention(fact_df)) == [
        (JANUARY, 0, 2, 2, 12, 1),
        (JANUARY, 1, 2, 0, 0, 0),
        (JANUARY, 2, 2, 1, -2, 0.5),
    ]
    assert collect_sorted(stores.churn_transitions(fact_df)) == [
        (date(2024, 1, 31), "NEW", "ACTIVE", 2),
        (date(2024, 2, 29), "ACTIVE", "ACTIVE", 1),
        (date(2024, 2, 29), "ACTIVE", "AT_RISK_30_60", 1),
        (date(2024, 3, 31), "ACTIVE", "ACTIVE", 1),
        (date(2024, 3, 31), "AT_RISK_30_60", "AT_RISK_60_90", 1),
    ]


def test_price_index_tracks_prices_not_product_mix(fact_of):
    january_rows = [(JANUARY, 30, "v", "cheap", "3"), (JANUARY, 70, "v", "dear", "1")]
    february_rows = [
        (FEBRUARY, 20, "v", "cheap", "1"),
        (FEBRUARY, 700, "v", "dear", "10"),
        (FEBRUARY, -70, "v", "dear", "-1"),
    ]
    fact_df = fact_of(
        "vendor_name itemno sale_bottles",
        *january_rows,
        *february_rows,
        (MARCH, 5, "v", "new", "1"),
        (APRIL, 1, "v", "dear", "1"),
    )
    assert [row[1:] for row in collect_sorted(vendors.price_index(fact_df))] == [
        (JANUARY, None, 0, None, 100),
        (FEBRUARY, JANUARY, 2, 1.3, 130),
        (MARCH, FEBRUARY, 0, None, 130),
        (APRIL, MARCH, 0, None, 130),
    ]


def test_assortment_gaps_list_missing_items_bought_by_county_peers(spark, fact_of):
    stores_df = create_local_df(
        spark,
        [(store_id, None, "A", None) for store_id in "abc"]
        + [("d", None, "UNASSIGNED", None)],
        STORES_SCHEMA,
    )
    purchases = [
        (MARCH, 1, *store_item) for store_item in ("az", "az", "ay", "ax", "bz", "dw")
    ]
    gaps_df = stores.find_assortment_gaps(
        fact_of("store itemno", *purchases, (MARCH, -1, "b", "x")), stores_df, count=2
    )
    expected = [
        ("b", 1, "A", "x", 1, 0.5),
        ("b", 2, "A", "y", 1, 0.5),
        ("c", 1, "A", "z", 2, 1),
        ("c", 2, "A", "x", 1, 0.5),
    ]
    assert collect_sorted(gaps_df) == expected


def test_revision_bridge_reconciles_month_close_to_current_revenue(spark):
    close_load = int(datetime(2024, 2, 11, tzinfo=UTC).timestamp()) - 1_700_000_000
    history = [
        ("corrected", JANUARY, close_load - 1, 10),
        ("corrected", JANUARY, close_load, 13),
        ("late", JANUARY, close_load, 200),
        ("moved out", JANUARY, close_load - 1, 4000),
        ("moved out", "undated", close_load, 1),
        ("moved in", "undated", close_load - 1, 1),
        ("moved in", JANUARY, close_load, 50_000),
    ]
    raw_df = make_raw_df(
        spark,
        [
            make_raw_row(key, str(day), load, sale_dollars=str(dollars))
            for key, day, load, dollars in history
        ],
    )
    assert collect_sorted(
        revisions.build_revision_bridge(parse_raw_records(raw_df))
    ) == [(JANUARY, 2, 3, 4010, 200, 50_000, 4000, 3, 50_213)]


def test_lateness_is_measured_against_previous_loads(spark):
    second_load = [
        make_raw_row("a", "2024-03-10", 2),
        make_raw_row("b", "2024-03-09", 2),
        make_raw_row("c", "junk", 2),
    ]
    parsed_df = parse_raw_records(
        make_raw_df(
            spark, [make_raw_row("a", "2024-03-20"), *second_load, *second_load]
        )
    )
    expected = [(1, 0, 0, None, 0, None), (3, 1, 1, date(2024, 3, 20), 1, 11)]
    assert [
        row[1:] for row in collect_sorted(lateness.summarize_load_lateness(parsed_df))
    ] == expected
    expected_misses = [
        (9, 3, 2, approx(1 / 3)),
        (10, 3, 1, approx(2 / 3)),
        (11, 3, 0, 1),
    ]
    assert (
        collect_sorted(lateness.count_lookback_misses(parsed_df, [9, 10, 11]))
        == expected_misses
    )


def test_correlations_use_pairwise_complete_rows(spark):
    pairs = [("1", "1"), ("3", "2"), ("2", "3"), ("junk", "9"), ("0", "0"), ("0", "-1")]
    raw_df = make_raw_df(
        spark,
        [
            make_raw_row("a", sale_bottles=bottles, sale_dollars=dollars)
            for bottles, dollars in pairs
        ],
    )
    matrix_df = correlation.correlation_matrix(
        raw_df, ["sale_bottles", "sale_dollars"]
    ).filter("column_a < column_b")
    expected = [
        ("ALL", 5, approx(7 / 68**0.5)),
        ("RETURN", 2, None),
        ("SALE", 3, approx(0.5)),
    ]
    assert collect_sorted(matrix_df, "scope", "pair_count", "correlation") == expected


def test_county_imputation_prefers_zip_code_over_city(spark):
    with_county = [
        ("1", "b", "Ash", "100"),
        ("2", "a", "Elm", "100"),
        ("3", "c", "ash", None),
        ("4", "c", "ASH", ""),
    ]
    without_county = [
        ("zip", " ", "Ash", "100"),
        ("city", None, "Ash", ""),
        ("none", None, None, None),
    ]
    locations_df = create_local_df(
        spark,
        with_county + without_county,
        "invoice_id string, county string, city string, zipcode string",
    )
    expected = [
        ("city", "C", "CITY", 2 / 3),
        ("none", "UNASSIGNED", "NONE", None),
        ("zip", "A", "ZIPCODE", 0.5),
    ]
    assert collect_sorted(geography.impute_counties(locations_df)) == expected


def test_complete_fetch_requires_all_pages_end_marker_and_matching_count(spark):
    fetched_at = datetime(2024, 5, 1, 12, tzinfo=UTC)
    page_body = '[{"invoice_line_no":"a"},{"invoice_line_no":"a"},{}]'
    fetches = {
        1: [(1, page_body), (2, "[]")],
        2: [(1, page_body), (2, "[{"), (3, "[]")],
        3: [(1, page_body)],
        4: [(1, "[]")],
    }
    pages = [
        (0, feed_id, JANUARY, page_number, fetched_at, 200, body)
        for feed_id, responses in fetches.items()
        for page_number, body in responses
    ]
    counts_df = create_local_df(
        spark,
        [(feed_id, JANUARY, 1, fetched_at) for feed_id in fetches],
        schemas.SOURCE_COUNTS_SCHEMA,
    )
    report_df = source.check_fetch_completeness(
        create_local_df(spark, pages, schemas.SOURCE_PAGES_SCHEMA), counts_df
    )
    expected = [
        (1, 0, True, 1, True),
        (2, 1, True, 1, False),
        (3, 0, False, 1, False),
        (4, 0, True, 0, False),
    ]
    assert (
        collect_sorted(
            report_df, "feed_id", "missing_pages", "finished", "line_count", "complete"
        )
        == expected
    )


def test_amount_check_has_one_cent_tolerance(spark):
    rows = [
        make_raw_row(
            dollars, sale_bottles="3", state_bottle_retail="1.10", sale_dollars=dollars
        )
        for dollars in ("3.31", "3.28", "?")
    ]
    inconsistent_df = lines.inconsistent_amounts(
        build_staged_lines(make_raw_df(spark, rows))
    )
    assert collect_sorted(inconsistent_df, "invoice_id", "measure", "excess") == [
        ("3.28", "revenue", -0.02)
    ]


def test_bidirectional_reconciliation_finds_rows_missing_from_either_side(
    spark, fact_of
):
    fact_df = fact_of(
        "county", (JANUARY, 1, "close"), (JANUARY, 1, "far"), (JANUARY, 1, "lost")
    )
    mart_rows = [
        (JANUARY, "CLOSE", 1.01),
        (JANUARY, "FAR", 1.02),
        (JANUARY, "EXTRA", 0.0),
    ]
    mart_df = create_local_df(
        spark, mart_rows, "sales_month date, county string, total_revenue double"
    )
    expected = [
        ("EXTRA", "MISSING_IN_FACT"),
        ("FAR", "VALUE_MISMATCH"),
        ("LOST", "MISSING_IN_GOLD"),
    ]
    assert (
        collect_sorted(
            checks.find_unreconciled_cells(
                mart_df, fact_df, ["county"], both_ways=True
            ),
            "county",
            "test_type",
        )
        == expected
    )
    assert collect_sorted(
        checks.find_unreconciled_cells(mart_df, fact_df, ["county"]), "county"
    ) == [("FAR",)]


def test_detects_negative_inactivity(spark):
    rows = [("ahead", MARCH, -1), ("level", FEBRUARY, 0), ("idle", None, None)]
    mart_df = create_local_df(
        spark, rows, "store_id string, last_purchase_date date, inactivity_days int"
    )
    assert collect_sorted(checks.find_negative_inactivity(mart_df)) == [
        ("ahead", MARCH, -1, MARCH)
    ]
