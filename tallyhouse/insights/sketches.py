"""Approximate aggregates from fixed-size, mergeable sketches, which avoid shuffling the fact rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    xxhash64,
)

from tallyhouse.models.marts import CATEGORY

# 2^14 registers give a standard error of 0.8%; low cardinalities are almost exact.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_PERCENTILES = (10, 50, 90, 99)


def store_sketches(fact: DataFrame) -> DataFrame:
    """Return the line count and a HyperLogLog sketch of store IDs for each county and month."""
    # Hash the IDs first, because the sketch ignores empty strings.
    return (
        fact.filter("sales_month is not null and store_id is not null")
        .groupBy("county", "sales_month")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg(xxhash64("store_id"), _SKETCH_BITS).alias("stores"),
        )
    )


def estimate_active_stores(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct stores per county and statewide, by month and by year."""
    areas = {"county": col("county"), "state": lit(None).cast("string")}
    rollup_levels = [
        struct(
            lit(f"{area}_{period}").alias("level"),
            county.alias("county"),
            trunc("sales_month", period).alias("period_start"),
        )
        for area, county in areas.items()
        for period in ("month", "year")
    ]
    active_stores = hll_sketch_estimate(hll_union_agg("stores"))
    return (
        sketches.select(inline(array(*rollup_levels)), "line_count", "stores")
        .groupBy("level", "county", "period_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            active_stores.alias("active_stores"),
        )
    )


def price_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate price-per-liter quantiles for each category, using rows with positive revenue and volume."""
    estimates = percentile_approx(
        "price_per_liter",
        [percent / 100 for percent in _PERCENTILES],
        _QUANTILE_ACCURACY,
    )
    quantiles = (
        estimates[index].alias(f"p{percent}")
        for index, percent in enumerate(_PERCENTILES)
    )
    return (
        fact.filter(
            f"{CATEGORY} is not null and revenue > 0 and volume_liters_sold > 0"
        )
        .groupBy(CATEGORY)
        .agg(count("*").alias("line_count"), *quantiles)
    )
