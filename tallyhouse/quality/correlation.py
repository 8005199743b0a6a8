"""Correlations between the raw price and quantity columns."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    explode,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tallyhouse.functions.classes import transaction_type
from tallyhouse.functions.parsing import parse_decimal
from tallyhouse.operators.frames import create_local_df

MEASURES = (
    "state_bottle_cost",
    "state_bottle_retail",
    "sale_bottles",
    "sale_dollars",
    "sale_liters",
)

_SCOPES = ("ALL", "SALE", "RETURN")
_AXIS_MOMENTS = {"mean": avg, "var": var_pop, "min": F.min, "max": F.max}


def correlation_matrix(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures, overall and separately for sales and returns.

    Each pair uses the rows where both values parse. The coefficient is null if either measure is
    constant, which is detected from its min and max because variance is subject to rounding error.
    """
    pairs = list(combinations_with_replacement(measures, 2))
    pair_index = {
        names: index for index, (a, b) in enumerate(pairs) for names in ((a, b), (b, a))
    }
    cells = [
        (scope, a, b, pair_index[a, b])
        for scope, a, b in product(_SCOPES, measures, measures)
    ]
    return (
        create_local_df(
            raw.sparkSession,
            cells,
            "scope string, column_a string, column_b string, pair int",
        )
        .join(
            _pooled_correlations(_compute_moments(raw, measures, pairs)),
            ["scope", "pair"],
            "left",
        )
        .fillna(0, "pair_count")
        .drop("pair")
    )


def _compute_moments(
    raw: DataFrame, measures: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute count, covariance, means, variances and min/max per pair and transaction type in a single scan."""
    points = array(*(struct(col(a).alias("x"), col(b).alias("y")) for a, b in pairs))
    axis_aggs = (
        agg_fn(axis).alias(f"{name}_{axis}")
        for axis in "xy"
        for name, agg_fn in _AXIS_MOMENTS.items()
    )
    return (
        raw.select(
            *(
                parse_decimal(name).alias(name)
                for name in dict.fromkeys([*measures, "sale_dollars"])
            )
        )
        .select(
            transaction_type("sale_dollars").alias("kind"),
            posexplode(points).alias("pair", "point"),
        )
        .select("kind", "pair", "point.*")
        .filter("x is not null and y is not null")
        .groupBy("kind", "pair")
        .agg(F.count("*").alias("n"), covar_pop("x", "y").alias("cov_xy"), *axis_aggs)
    )


def _pooled_correlations(moments: DataFrame) -> DataFrame:
    """Compute correlations per transaction type, and overall by pooling the moments of both types."""
    count = F.sum("n")

    def pool_moment(within_group: str, between_group: Column) -> Column:
        # With at most two groups, this weight converts the (co)variance of their means to the between-group term.
        weight = 4 * F.min("n").cast("double") * F.max("n") / F.pow(count, 2)
        return F.sum(col("n") * col(within_group)) / count + weight * between_group

    covariance = pool_moment("cov_xy", covar_pop("mean_x", "mean_y"))
    stddev_product = sqrt(pool_moment("var_x", var_pop("mean_x"))) * sqrt(
        pool_moment("var_y", var_pop("mean_y"))
    )
    has_variance = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    return (
        moments.withColumn("scope", explode(array("kind", lit("ALL"))))
        .groupBy("scope", "pair")
        .agg(
            count.alias("pair_count"),
            when(has_variance, try_divide(covariance, stddev_product)).alias(
                "correlation"
            ),
        )
    )
