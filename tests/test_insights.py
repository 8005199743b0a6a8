"""Tests for marts and analyses, using cases small enough to verify by hand."""

from datetime import date

import pytest

from tallyhouse.insights.categories import growth_matrix
from tallyhouse.insights.slices import filter_slice, slice_totals
from tallyhouse.insights.vendors import share_shifts
from tallyhouse.models.marts import CATEGORY, VENDOR, category_mart, vendor_mart
from tallyhouse.models.views import Views
from tallyhouse.operators.frames import create_local_df
from tests.support import collect_sorted

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def fact(spark, *sales: tuple):
    """Build a fact DataFrame from (name, month, revenue) tuples, using the name as both vendor and category."""
    sales_df = create_local_df(
        spark, sales, "name string, sales_month date, revenue double"
    )
    return sales_df.selectExpr(
        "*",
        f"name {VENDOR}",
        f"name {CATEGORY}",
        "'G' category_group",
        "1d volume_liters_sold",
    )


def test_vendor_mart_zero_fills_missing_months(spark):
    mart_df = vendor_mart(fact(spark, ("A", JANUARY, 100.0), ("A", MARCH, 150.0)))
    expected = [
        (JANUARY, 100.0, None, 1.0),
        (FEBRUARY, 0.0, -1.0, None),
        (MARCH, 150.0, None, 1.0),
    ]
    assert (
        collect_sorted(
            mart_df, "sales_month", "total_revenue", "mom_growth_pct", "hhi_index"
        )
        == expected
    )


def test_category_mart_skips_missing_months(spark):
    mart_df = category_mart(fact(spark, ("A", JANUARY, 100.0), ("A", MARCH, 150.0)))
    expected = [(JANUARY, None, 100.0, 0.8), (MARCH, 0.5, 125.0, 1.2)]
    assert (
        collect_sorted(
            mart_df, "sales_month", "mom_growth_pct", "trend_revenue", "seasonal_index"
        )
        == expected
    )


def test_growth_matrix_orders_month_columns_chronologically(spark):
    rows = [("A", MARCH, 0.5), ("B", date(2023, 12, 1), -0.25)]
    matrix_df = growth_matrix(
        create_local_df(
            spark, rows, f"{CATEGORY} string, sales_month date, mom_growth_pct double"
        )
    )
    assert matrix_df.columns == [CATEGORY, "2023-12", "2024-03"]
    assert collect_sorted(matrix_df) == [("A", None, 0.5), ("B", -0.25, None)]


def test_share_shift_contributions_sum_to_total_hhi_change(spark):
    sales = [
        ("A", JANUARY, 99.0),
        ("A", FEBRUARY, 5.0),
        ("B", FEBRUARY, 5.0),
        ("A", MARCH, 8.0),
        ("C", MARCH, 2.0),
    ]
    shifts = collect_sorted(
        share_shifts(fact(spark, *sales), months=1),
        VENDOR,
        "share_change",
        "hhi_change",
    )
    assert [share_change for _, share_change, _ in shifts] == pytest.approx(
        [0.3, -0.5, 0.2]
    )
    assert sum(hhi_change for _, _, hhi_change in shifts) == pytest.approx(0.68 - 0.5)


def test_filter_slice_row_counts_match_aggregate_slices(spark, awkward_folder):
    views = Views(spark, awkward_folder)
    fact_df = views.fact.checkpoint()
    slices_df = views.inputs.read("dashboard_slices")
    expected_counts = {
        slice_id: filter_slice(fact_df, *conditions).count()
        for slice_id, *conditions in slices_df.collect()
    }
    assert (
        dict(collect_sorted(slice_totals(fact_df, slices_df), "slice_id", "line_count"))
        == expected_counts
    )
