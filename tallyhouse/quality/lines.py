"""Checks for invoice lines that parse successfully but are misstated in or excluded from the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tallyhouse.functions.measures import exact_difference
from tallyhouse.models.marts import aggregate_store_activity

# The source reports dollars and liters to two decimal places.
_SOURCE_PRECISION = 0.01
_MILLILITERS_PER_LITER = 1000


def inconsistent_amounts(
    lines: DataFrame, tolerance: float = _SOURCE_PRECISION
) -> DataFrame:
    """Return one row per line and measure that does not match bottles sold times the unit price or volume.

    This catches data entry errors that are too small to fail the revenue range test.
    """
    bottles = col("bottles_sold")
    implied_amounts = {
        "revenue": bottles * col("state_bottle_retail"),
        "volume_liters_sold": bottles
        * col("bottle_volume_ml")
        / _MILLILITERS_PER_LITER,
    }
    amount_structs = (
        struct(
            lit(name).alias("measure"),
            col(name).alias("stated"),
            value.alias("implied"),
        )
        for name, value in implied_amounts.items()
    )
    return (
        lines.select("invoice_id", inline(array(*amount_structs)))
        # Pre-filter with an approximate comparison so that nearly all lines skip the exact one.
        .filter(F.abs(col("stated") - col("implied")) > tolerance / 2)
        .withColumn("excess", exact_difference("stated", "implied"))
        .filter(F.abs("excess") > tolerance)
    )


def find_unlisted_stores(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Return stores that have invoice lines but no dimension row, with the revenue missing from the store mart.

    Lines without a store are grouped into one row with a null `store_id`.
    """
    unlisted_stores = aggregate_store_activity(lines).join(
        stores, "store_id", "left_anti"
    )
    return unlisted_stores.drop("total_bottles_sold", "total_volume_liters")
