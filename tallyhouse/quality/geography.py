"""County imputation for invoice lines with a missing county."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, nullif, struct

from tallyhouse.functions.measures import top_name_by_amount
from tallyhouse.functions.text import cleaned, coalesce_unassigned
from tallyhouse.operators.lookups import broadcast_if_small
from tallyhouse.storage.scratch import materialize

_LOCATION_COLUMNS = ("county", "city", "zipcode")


def impute_counties(lines: DataFrame) -> DataFrame:
    """For each line without a county, propose the most frequent county for its zip code, falling back to its city.

    `lines` must have `invoice_id`, `county`, `city` and `zipcode`. Blank strings are treated as null.
    """
    location_exprs = (
        nullif(cleaned(column), lit("")).alias(column) for column in _LOCATION_COLUMNS
    )
    cleaned_lines = materialize(lines.select("invoice_id", *location_exprs))
    location_counts = materialize(
        cleaned_lines.filter("county is not null")
        .groupBy(*_LOCATION_COLUMNS)
        .agg(count("*").alias("lines"))
    )
    proposal = coalesce("by_zipcode", "by_city")
    return (
        cleaned_lines.filter("county is null")
        .join(
            broadcast_if_small(_most_frequent_county(location_counts, "zipcode")),
            _salted_location_key("zipcode"),
            "left",
        )
        .join(
            broadcast_if_small(_most_frequent_county(location_counts, "city")),
            _salted_location_key("city"),
            "left",
        )
        .select(
            "invoice_id",
            coalesce_unassigned(proposal["county"]).alias("proposed_county"),
            coalesce(proposal["basis"], lit("NONE")).alias("basis"),
            proposal["support"].alias("support"),
        )
    )


def _salted_location_key(column: str) -> Column:
    """Build a join condition that salts null keys to avoid skew. The leading space prevents matches with trimmed values."""
    return coalesce(column, concat(lit(" "), "invoice_id")) == col(f"known_{column}")


def _most_frequent_county(location_counts: DataFrame, column: str) -> DataFrame:
    """Return a struct per zip code or city with its most frequent county and that county's share of the lines."""
    county_counts = (
        location_counts.filter(col(column).isNotNull())
        .groupBy(column, "county")
        .agg(F.sum("lines").alias("lines"))
    )
    proposal = struct(
        top_name_by_amount("county", "lines").alias("county"),
        lit(column.upper()).alias("basis"),
        (F.max("lines") / F.sum("lines")).alias("support"),
    )
    return county_counts.groupBy(col(column).alias(f"known_{column}")).agg(
        proposal.alias(f"by_{column}")
    )
