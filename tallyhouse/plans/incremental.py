"""Incremental merge strategies: by load ID and by lookback window."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.dates import day_literal, month_start
from tallyhouse.functions.parsing import parse_day
from tallyhouse.models.silver import with_sales_month
from tallyhouse.models.staging import get_latest_lines, parse_raw_records
from tallyhouse.operators.lookups import broadcast_if_small
from tallyhouse.rules import LOOKBACK_DAYS
from tallyhouse.sources.schemas import DELIVERY_ORDER, LOAD_ID
from tallyhouse.storage.merge import MergeCounts, upsert
from tallyhouse.storage.scratch import checkpointed, materialize
from tallyhouse.storage.table import Table

_WATERMARK = "watermark"


class StagingRunStats(NamedTuple):
    """Counts of raw rows read and staging rows inserted or updated in a run."""

    rows_read: int
    inserted: int = 0
    updated: int = 0


def merge_new_loads(staging: Table, raw: DataFrame) -> StagingRunStats:
    """Stage the raw rows above the table's watermark (its highest load ID) and upsert them by invoice line.

    The watermark is committed atomically with the data, so it cannot get ahead of it. Filtering on it
    as a literal lets the scan skip files from earlier loads. An empty table receives all loads.
    """
    watermark = _get_watermark(staging)
    loads_df = raw if watermark is None else raw.filter(col(LOAD_ID) > watermark)
    rows_read, max_load_id = loads_df.agg(count("*"), F.max(LOAD_ID)).first()
    if staging.exists and not rows_read:
        return StagingRunStats(rows_read)
    merge_counts = upsert(
        staging,
        _prepare_staging_rows(staging, loads_df),
        ["invoice_id"],
        notes={_WATERMARK: max_load_id},
        shuffle=False,
    )
    return StagingRunStats(rows_read, *merge_counts)


def merge_changed_loads(
    staging: Table, load_sizes: Table, raw: DataFrame
) -> StagingRunStats:
    """Stage every load whose row count differs from the one in `load_sizes`, then update that table.

    Unlike a watermark, this also detects loads that arrive in parts or out of order. A row only
    replaces an older record, so restaging a load is idempotent.
    """
    sizes_df = _count_rows_per_load(raw)
    changed_df = (
        sizes_df.subtract(load_sizes.read())
        if staging.exists and load_sizes.exists
        else sizes_df
    )
    rows_read, min_load_id, max_load_id = changed_df.agg(
        F.sum("count"), F.min(LOAD_ID), F.max(LOAD_ID)
    ).first()
    if staging.exists and not rows_read:
        return StagingRunStats(0)
    loads_df = raw.filter(col(LOAD_ID) >= min_load_id).join(
        broadcast_if_small(materialize(changed_df)), LOAD_ID, "left_semi"
    )
    metadata = {
        _WATERMARK: max(
            filter(None, (max_load_id, _get_watermark(staging))), default=None
        )
    }
    lines_df = _prepare_staging_rows(staging, loads_df)
    merge_counts = upsert(
        staging,
        lines_df,
        ["invoice_id"],
        newest_by=DELIVERY_ORDER,
        notes=metadata,
        shuffle=False,
    )
    load_sizes.overwrite(sizes_df)
    return StagingRunStats(rows_read or 0, *merge_counts)


def stage_all_loads(staging: Table, load_sizes: Table, raw: DataFrame) -> None:
    """Fully refresh the staging table, recording the watermark and load sizes for later incremental merges."""
    sizes_df = _count_rows_per_load(raw)
    staging.overwrite(
        _prepare_staging_rows(staging, raw),
        notes={_WATERMARK: sizes_df.agg(F.max(LOAD_ID)).first()[0]},
        shuffle=False,
    )
    load_sizes.overwrite(sizes_df)


def _prepare_staging_rows(staging: Table, raw: DataFrame) -> DataFrame:
    """Return the staged lines with their sales month, partitioned to match the staging table."""
    return get_latest_lines(
        with_sales_month(parse_raw_records(raw)), staging.partition_by
    )


def _count_rows_per_load(raw: DataFrame) -> DataFrame:
    return checkpointed(raw.groupBy(LOAD_ID).count())


def _get_watermark(staging: Table) -> str | None:
    """Return the watermark from the table metadata, scanning the table only if none was recorded."""
    if _WATERMARK in staging.notes or not staging.exists:
        return staging.notes.get(_WATERMARK)
    return staging.read().agg(F.max(LOAD_ID)).first()[0]


def get_lookback_start(lines_df: DataFrame, days: int = LOOKBACK_DAYS) -> date | None:
    """Return the start of the lookback window ending at the latest transaction date, or None if there are no dates."""
    max_date = lines_df.agg(F.max("transaction_date")).first()[0]
    if max_date is None:
        return None
    return max_date - min(timedelta(days), max_date - date.min)


def get_next_lookback_start(table: Table, days: int = LOOKBACK_DAYS) -> date | None:
    """Return the start date for the table's next merge, reading only its last partition. None means all dates."""
    return (
        get_lookback_start(table.read_last_partition(), days) if table.exists else None
    )


def filter_loads_for_lookback(raw: DataFrame, start_date: date | None) -> DataFrame:
    """Return the raw rows of the first load with a row dated on or after `start_date`, and of all later loads.

    Earlier loads can neither contribute nor supersede a line in the lookback window, so they need not be staged.
    """
    if start_date is None:
        return raw
    # Valid dates sort correctly as strings, and only the string predicate is pushed down to the file statistics.
    recent_df = raw.filter(
        (col("date") >= start_date.isoformat())
        & (parse_day("date") >= day_literal(start_date))
    )
    min_load_id = recent_df.agg(F.min(LOAD_ID)).first()[0]
    return (
        raw.limit(0) if min_load_id is None else raw.filter(col(LOAD_ID) >= min_load_id)
    )


def in_lookback(start_date: date | None) -> Column:
    """Return a predicate for lines dated on or after `start_date` that prunes both month and day partitions."""
    if start_date is None:
        return lit(True)
    lower_bound = day_literal(start_date)
    return (col("sales_month") >= month_start(lower_bound)) & (
        col("transaction_date") >= lower_bound
    )


def merge_lookback(
    table: Table,
    lines_df: DataFrame,
    keys: Sequence[str],
    days: int = LOOKBACK_DAYS,
    shuffle: bool = True,
) -> MergeCounts:
    """Upsert by key the lines dated at most `days` before the table's latest transaction date.

    Older and undated lines are neither inserted nor updated. A table with no dated rows receives all lines.
    Pass `shuffle=False` if the lines are read from a table with the same partitioning.
    """
    return upsert(
        table,
        lines_df.filter(in_lookback(get_next_lookback_start(table, days))),
        keys,
        shuffle=shuffle,
    )
