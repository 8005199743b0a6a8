"""SCD Type 2 store dimension, tracking the history of each store's name and location."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, md5

from tallyhouse.functions.dates import utc_midnight, format_utc_timestamp
from tallyhouse.functions.text import cleaned, coalesce_unassigned
from tallyhouse.operators.latest import keep_latest
from tallyhouse.operators.versions import build_scd2_versions

# Tracked attributes: a change in any of these creates a new version.
STORE_ATTRIBUTES = ("store_name", "city", "county")


def clean_store_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Clean snapshots with the same rules as invoice lines and set `seen_at` to midnight UTC on the batch date."""
    return snapshots_df.select(
        "store_id",
        cleaned("store_name").alias("store_name"),
        coalesce_unassigned(cleaned("city")).alias("city"),
        coalesce_unassigned(cleaned("county")).alias("county"),
        utc_midnight("batch_date").alias("seen_at"),
    )


def build_store_versions(snapshots_df: DataFrame) -> DataFrame:
    """Build one SCD2 row for each period in which a store's name and location were unchanged."""
    return build_scd2_versions(snapshots_df, "store_id", STORE_ATTRIBUTES)


def current_stores(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest attributes of every store that appears in any snapshot."""
    return keep_latest(snapshots_df, ["store_id"], ["seen_at"]).drop("seen_at")


def build_store_dimension(versions_df: DataFrame) -> DataFrame:
    """Give each store version a surrogate key that is stable across rebuilds."""
    surrogate_key = md5(
        concat_ws("-", "store_id", format_utc_timestamp("valid_from"))
    ).alias("store_sk")
    return versions_df.select(
        surrogate_key,
        "store_id",
        *STORE_ATTRIBUTES,
        "valid_from",
        "valid_to",
        "is_current"
    )
