"""Test sketch-based distinct counts and quantiles against exact results computed row by row."""

from collections import defaultdict

import pytest

from tallyhouse.insights.queries import approx_active_stores, approx_price_quantiles
from tallyhouse.insights.sketches import estimate_active_stores, store_sketches
from tallyhouse.models.marts import CATEGORY
from tallyhouse.models.views import Views
from tests.support import data_folder, collect_sorted


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_folder):
    return data_folder("sf0.001") if request.param == "sample" else awkward_folder


def test_active_store_estimates_are_within_tolerance_at_every_rollup_level(
    spark, folder
):
    stores_by_group = defaultdict(list)
    for county, month, store_id in collect_sorted(
        Views(spark, folder).core.select("county", "sales_month", "store_id").dropna()
    ):
        for geo_level, geo_name in (("county", county), ("state", None)):
            stores_by_group[f"{geo_level}_month", geo_name, month].append(store_id)
            stores_by_group[
                f"{geo_level}_year", geo_name, month.replace(month=1)
            ].append(store_id)

    estimates = {
        row[:3]: row[3:] for row in collect_sorted(approx_active_stores(spark, folder))
    }
    assert estimates == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.05))
        for key, ids in stores_by_group.items()
    }


def test_stores_in_multiple_counties_are_counted_once_at_high_cardinality(spark):
    sales_df = spark.range(300_000).selectExpr(
        "string(id % 100000) store_id",
        "string(id % 3) county",
        "date '2024-01-01' sales_month",
    )
    for (estimate,) in collect_sorted(
        estimate_active_stores(store_sketches(sales_df)), "active_stores"
    ):
        assert estimate == pytest.approx(100_000, rel=0.03)


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, folder):
    prices = defaultdict(list)
    sales_df = (
        Views(spark, folder)
        .fact.select(CATEGORY, "revenue", "volume_liters_sold")
        .dropna()
    )
    for category, revenue, liters in collect_sorted(sales_df):
        if revenue > 0 and liters > 0:
            prices[category].append(revenue / liters)

    result = collect_sorted(approx_price_quantiles(spark, folder))
    assert {row[0]: row[1] for row in result} == {
        category: len(values) for category, values in prices.items()
    }
    for category, count, *estimates in result:
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in prices[category]
            assert (
                sum(price <= estimate for price in prices[category])
                >= (quantile - 0.01) * count
            )
            assert (
                sum(price < estimate for price in prices[category])
                <= (quantile + 0.01) * count
            )
