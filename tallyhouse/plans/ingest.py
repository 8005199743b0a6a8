"""Ingest source pages into the raw table, which stores one row of unparsed strings per invoice line."""

import logging
import time
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, count, count_if, lit

from tallyhouse.functions.measures import total
from tallyhouse.functions.parsing import parse_decimal
from tallyhouse.models.staging import get_latest_raw_records
from tallyhouse.plans.raw_zone import (
    MONTH_PARTITION_COLUMNS,
    RawZone,
    partition_month_start,
    with_month_partitions,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.pages import (
    RECORD_ORDER,
    parse_page_records,
    summarize_responses,
    get_latest_records,
)
from tallyhouse.sources.schemas import LINE_KEY, LOAD_ID, ROW_ID, SOURCE_FIELDS
from tallyhouse.storage.merge import MergeCounts, upsert
from tallyhouse.storage.scratch import temporary_copy

logger = logging.getLogger(__name__)


class LoadReport(NamedTuple):
    """Counts for one load: pages and records received or rejected, and raw rows inserted or updated."""

    pages: int
    rejected_pages: int
    records: int
    rejected_records: int
    inserted: int
    updated: int


def load_month(zone: RawZone, pages: DataFrame, month: date) -> LoadReport:
    """Load the pages fetched for the month containing the given date."""
    return load_pages(zone, pages.filter(col("month_start") == month.replace(day=1)))


def load_pages(zone: RawZone, pages: DataFrame) -> LoadReport:
    """Upsert the page records as a single load and log the responses. Each response body is parsed once.

    A record replaces an existing line only if it comes from a later response, so loads are
    idempotent and pages can be loaded in any order.
    """
    with temporary_copy(parse_page_records(pages)) as records:
        response_stats = summarize_responses(records)
        merge_counts, _, input_counts = run_concurrently(
            zone.spark,
            lambda: upsert(
                zone.lines,
                _with_load_metadata(get_latest_records(records)),
                [LINE_KEY],
                newest_by=RECORD_ORDER,
            ),
            lambda: upsert(zone.responses, response_stats, ["response_id"]),
            lambda: _summarize_outcomes(response_stats),
        )
    report = LoadReport(**input_counts, **merge_counts._asdict())
    logger.info("Loaded %s", report)
    return report


def _summarize_outcomes(response_stats: DataFrame) -> dict[str, int]:
    counts = response_stats.agg(
        count("*").alias("pages"),
        count_if(~col("is_good")).alias("rejected_pages"),
        F.sum("records").alias("records"),
        F.sum(col("records") - col("accepted_records")).alias("rejected_records"),
    )
    return counts.fillna(0).first().asDict()


def _with_load_metadata(records: DataFrame) -> DataFrame:
    """Convert records to raw rows, adding a timestamp-based load ID and a row ID based on source position."""
    load_id = lit(f"{time.time():.6f}")
    row_id = concat_ws("-", load_id, *RECORD_ORDER)
    raw_lines = records.select(
        *SOURCE_FIELDS, load_id.alias(LOAD_ID), row_id.alias(ROW_ID), *RECORD_ORDER
    )
    return with_month_partitions(raw_lines)


def bootstrap_raw_table(zone: RawZone, raw: DataFrame) -> None:
    """Initialize the raw table with the latest row per line from append-only loads. No-op if the table exists."""
    if not zone.lines.exists:
        lineage_columns = {
            "response_id": lit(None).cast("bigint"),
            "record_position": lit(None).cast("int"),
        }
        lines = get_latest_raw_records(
            with_month_partitions(raw), MONTH_PARTITION_COLUMNS
        ).withColumns(lineage_columns)
        zone.lines.overwrite(
            lines.select(
                *lines.drop(*MONTH_PARTITION_COLUMNS).columns, *MONTH_PARTITION_COLUMNS
            ),
            shuffle=False,
        )


def month_range(first: date, last: date) -> list[date]:
    """Return the first day of each month from `first` to `last`, inclusive."""
    month_indices = range(
        first.year * 12 + first.month - 1, last.year * 12 + last.month
    )
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def backfill(
    zone: RawZone,
    pages: DataFrame,
    first: date,
    last: date,
    run_name: str | None = None,
) -> dict[date, MergeCounts]:
    """Load a range of months sequentially, then publish the raw table.

    Progress is committed with each month's data, so a restart skips completed months. Records are
    deduplicated across the whole range first, so each line belongs to exactly one month. To
    backfill the same range again with new pages, use a new `run_name`.
    """
    run_name = run_name or f"{first:%Y-%m} to {last:%Y-%m}"
    labels = {
        month: f"backfill {run_name}: {month:%Y-%m}"
        for month in month_range(first, last)
    }
    if not labels:
        raise ValueError(
            f"The last month, {last:%Y-%m}, lies before the first, {first:%Y-%m}"
        )
    if pending := {
        month: label for month, label in labels.items() if label not in zone.lines.notes
    }:
        in_range = pages.filter(col("month_start").between(min(labels), max(labels)))
        # Sort by month so that each monthly load can skip the row groups of other months.
        with temporary_copy(
            get_latest_records(parse_page_records(in_range)).sortWithinPartitions(
                "month_start"
            )
        ) as latest_records:
            _load_months(zone, latest_records, pending)
    zone.publish()
    return {
        month: MergeCounts(**zone.lines.notes[label]) for month, label in labels.items()
    }


def _load_months(
    zone: RawZone, latest_records: DataFrame, labels: Mapping[date, str]
) -> None:
    partitions_by_month = _find_existing_partitions(zone, latest_records)
    for month, label in labels.items():
        batch = _with_load_metadata(latest_records.filter(col("month_start") == month))
        merge_counts = upsert(
            zone.lines,
            batch,
            [LINE_KEY],
            among=partitions_by_month.get(month, ()),
            record_as=label,
        )
        logger.info("Back-filled %s: %s", month, merge_counts)


def _find_existing_partitions(
    zone: RawZone, latest_records: DataFrame
) -> dict[date, list[str]]:
    """Map each month to the partitions that already contain its line keys, using a single table scan."""
    if not zone.lines.exists:
        return {}
    existing = zone.lines.read().select(
        LINE_KEY, zone.lines.partition_of_row().alias("partition")
    )
    return dict(
        existing.join(latest_records, LINE_KEY)
        .groupBy("month_start")
        .agg(collect_set("partition"))
        .collect()
    )


def compute_monthly_totals(raw_lines: DataFrame) -> DataFrame:
    """Compute `line_count` and `total_revenue` per month partition. Revenue excludes unparseable amounts."""
    return raw_lines.groupBy(partition_month_start()).agg(
        count("*").alias("line_count"),
        total(parse_decimal("sale_dollars")).alias("total_revenue"),
    )
