"""Slowly changing dimensions (SCD Type 2): version history and point-in-time joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lag, lead, least, struct

from tallyhouse.functions.dates import (
    month_start,
    month_range,
    to_utc_date,
    utc_midnight,
)
from tallyhouse.storage.scratch import checkpointed


def build_scd2_versions(
    snapshots_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build one row per period of unchanged attributes, with `valid_from`, `valid_to` and `is_current`.

    `snapshots_df` holds each key's attributes as of `seen_at`. Comparisons are null-safe, and a
    key's absence from a snapshot does not close its version. Duplicates are dropped before the
    shuffle, so each key's window holds one row per timestamp.
    """
    window = Window.partitionBy(key).orderBy("seen_at")
    state = struct(*attributes)
    return (
        snapshots_df.select(key, *attributes, "seen_at")
        .distinct()
        .withColumn("_changed", ~state.eqNullSafe(lag(state).over(window)))
        .filter("_changed")
        .withColumns(
            {"valid_from": col("seen_at"), "valid_to": lead("seen_at").over(window)}
        )
        .select(
            key,
            *attributes,
            "valid_from",
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )
    )


def update_scd2_versions(
    current_df: DataFrame, snapshots_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Apply new snapshots and return the versions that replace those in `current_df`.

    Snapshots older than a key's current version are ignored because closed versions are immutable.
    Reprocessing a snapshot is therefore idempotent.
    """
    baseline_df = current_df.select(
        key, *attributes, col("valid_from").alias("seen_at")
    )
    new_snapshots_df = (
        snapshots_df.join(current_df.select(key, "valid_from"), key, "left")
        .filter("valid_from is null or seen_at > valid_from")
        .select(*baseline_df.columns)
    )
    return build_scd2_versions(
        baseline_df.unionByName(new_snapshots_df), key, attributes
    )


def join_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    date_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Join each row to its key's attributes as of midnight UTC on `date_col`, and add a `matched` flag.

    Versions are exploded into the months they cover and joined on key and month. This spreads a hot
    key across months and compares each row only with that month's versions. Dates after the last
    change are clamped to that change's month, so open versions need no sentinel end date.
    """
    versions_df = checkpointed(versions_df)
    start_month = month_start(to_utc_date("valid_from"))
    end_month = month_start(to_utc_date("valid_to"))
    last_change_month = versions_df.agg(F.max(start_month)).scalar()
    monthly_versions_df = versions_df.withColumn(
        "_until", coalesce(end_month, last_change_month)
    ).select(
        col(key).alias("_key"),
        explode(month_range(start_month, "_until")).alias("_month"),
        "valid_from",
        "valid_to",
        *attributes,
    )
    as_of_time = utc_midnight(date_col)
    join_condition = (
        (col(key) == col("_key"))
        & (col("_row_month") == col("_month"))
        & (col("valid_from") <= as_of_time)
        & (col("valid_to").isNull() | (as_of_time < col("valid_to")))
    )
    return (
        df.withColumn("_row_month", least(month_start(date_col), last_change_month))
        .join(monthly_versions_df, join_condition, "left")
        .select(*df.columns, *attributes, col("_key").isNotNull().alias("matched"))
    )
