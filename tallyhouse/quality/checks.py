"""Generic data tests. Each returns the failing rows, so an empty result means the test passed."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.classes import churn_status
from tallyhouse.functions.measures import exact_difference, total
from tallyhouse.operators.ranking import with_global_aggregates
from tallyhouse.operators.spread import reduce_by_key
from tallyhouse.rules import RECONCILIATION_TOLERANCE


def any_null(*columns: str) -> Column:
    """Check whether any of the columns is null."""
    return reduce(or_, (col(column).isNull() for column in columns))


def any_negative(*columns: str) -> Column:
    """Check whether any of the columns is negative. Nulls are not flagged."""
    return reduce(or_, (col(column) < 0 for column in columns))


def out_of_range(column: str, lower_bound: float, upper_bound: float) -> Column:
    """Check whether the value is outside the inclusive range. Nulls are not flagged."""
    return ~col(column).between(lower_bound, upper_bound)


def find_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each row once per failure condition it matches, with the rule's name in `test_name`."""
    failed_rules = array(*(when(condition, name) for name, condition in rules.items()))
    return df.filter(reduce(or_, rules.values())).withColumn(
        "test_name", explode(array_compact(failed_rules))
    )


def find_duplicate_keys(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate non-null values, checking each column for uniqueness separately."""
    key_structs = (
        struct(lit(column).alias("column_name"), col(column).alias("key_value"))
        for column in columns
    )
    unpivoted = df.select("*", inline(array(*key_structs))).filter(
        "key_value is not null"
    )
    keys = ["column_name", "key_value"]
    agg_exprs = (count("*").alias("n_records"), *extra_aggs)
    return reduce_by_key(
        unpivoted, keys, lambda subset: subset.groupBy(*keys).agg(*agg_exprs)
    ).filter("n_records > 1")


def find_unreconciled_cells(
    mart: DataFrame,
    fact: DataFrame,
    grain: Sequence[str],
    metric: str = "revenue",
    mart_metric: str = "total_revenue",
    tolerance: float = RECONCILIATION_TOLERANCE,
    both_ways: bool = False,
) -> DataFrame:
    """Return the groups, by month and `grain`, whose mart and fact totals differ by more than `tolerance`.

    Groups with a null key are skipped. Groups present on only one side are expected with a
    zero-filled mart, so they are reported only if `both_ways` is set.
    """
    keys = ["period", *grain]

    def aggregate_to_grain(df: DataFrame, metric_column: str, alias: str) -> DataFrame:
        valid_rows = df.withColumnRenamed("sales_month", "period").filter(
            ~any_null(*keys)
        )
        return valid_rows.groupBy(*keys).agg(total(metric_column).alias(alias))

    mart_totals = aggregate_to_grain(mart, mart_metric, "gold_value")
    fact_totals = aggregate_to_grain(fact, metric, "fact_value")
    diff = F.abs(
        exact_difference(
            coalesce("gold_value", lit(0.0)), coalesce("fact_value", lit(0.0))
        )
    )
    failure_type = (
        when(col("gold_value").isNull(), "MISSING_IN_GOLD")
        .when(col("fact_value").isNull(), "MISSING_IN_FACT")
        .when(diff > tolerance, "VALUE_MISMATCH")
    )
    joined = mart_totals.join(fact_totals, keys, "full" if both_ways else "inner")
    return joined.withColumns({"diff": diff, "test_type": failure_type}).filter(
        "test_type is not null"
    )


def find_missing_grid_cells(
    mart: DataFrame, fact: DataFrame, dimension: str
) -> DataFrame:
    """Return the combinations of the fact table's months and dimension members that are missing from the mart.

    Avoids a cross join by subtracting each member's mart months from the set of all fact months.
    """
    valid_rows = fact.filter(~any_null("sales_month", dimension))
    all_months = fact.agg(collect_set("sales_month")).scalar()
    mart_months = mart.groupBy(dimension).agg(
        collect_set("sales_month").alias("months")
    )
    return (
        valid_rows.select(dimension)
        .distinct()
        .join(mart_months, dimension, "left")
        .withColumn("lacking", array_except(all_months, coalesce("months", array())))
        .select(
            col(dimension).alias("dimension_value"), explode("lacking").alias("period")
        )
    )


def find_missing_members(
    mart: DataFrame, members: DataFrame, join_key: str
) -> DataFrame:
    """Return the current dimension members that have no row in the mart."""
    return members.join(mart, join_key, "left_anti")


def find_churn_status_mismatches(store_mart: DataFrame) -> DataFrame:
    """Return stores whose churn status is inconsistent with `inactivity_days`. Stores with no purchases are skipped."""
    return (
        store_mart.withColumn("expected_status", churn_status("inactivity_days"))
        .filter("inactivity_days is not null and churn_status != expected_status")
        .select("store_id", "inactivity_days", "churn_status", "expected_status")
    )


def find_negative_inactivity(store_mart: DataFrame) -> DataFrame:
    """Return stores with a purchase after the mart's anchor date, along with the mart's latest purchase date."""
    violations = store_mart.filter("inactivity_days < 0").select(
        "store_id", "last_purchase_date", "inactivity_days"
    )
    return with_global_aggregates(
        violations, store_mart, max_date=F.max("last_purchase_date")
    )
