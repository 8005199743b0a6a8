"""Build the warehouse with a full refresh, an incremental run or a catch-up run.

All three modes run the same steps in the same order. They differ only in how raw rows are loaded
into staging and how each silver table is refreshed from its upstream table.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tallyhouse.models import marts, silver
from tallyhouse.models.calendar import build_date_dimension, build_month_dimension
from tallyhouse.models.layout import Warehouse
from tallyhouse.models.mappings import Mappings
from tallyhouse.models.stores import clean_store_snapshots
from tallyhouse.plans.incremental import (
    StagingRunStats,
    merge_changed_loads,
    merge_lookback,
    merge_new_loads,
    stage_all_loads,
)
from tallyhouse.plans.store_history import merge_store_history, snapshot_stores
from tallyhouse.quality.revisions import compute_remapped_revenue
from tallyhouse.quality.suite import run_data_tests
from tallyhouse.rules import LOOKBACK_DAYS
from tallyhouse.session import run_concurrently
from tallyhouse.storage.merge import Derivation
from tallyhouse.storage.scratch import checkpointed

logger = logging.getLogger(__name__)

# Refreshes one silver table, given its derivation and merge keys.
_RefreshFn = Callable[[Derivation, Sequence[str]], None]


@dataclass(frozen=True)
class Sources:
    """Inputs to a warehouse run.

    Without `store_snapshots`, stores are snapshotted from their invoice lines at `run_time` (default: now).
    """

    raw: DataFrame
    mappings: Mappings
    store_snapshots: DataFrame | None = None
    run_time: datetime | None = None


def full_refresh(warehouse: Warehouse, sources: Sources) -> dict[str, int]:
    """Rebuild every table except the store history, run the data tests, and return their failure counts.

    Lines are shuffled once for staging, by date and key, and once more to cluster the fact table.
    Intermediate tables are projections, each sorted and written by the tasks that read its upstream table.
    """
    run_concurrently(
        warehouse.spark,
        lambda: stage_all_loads(warehouse.staging, warehouse.load_sizes, sources.raw),
        lambda: load_seeds(warehouse, sources.mappings),
        lambda: build_calendar(warehouse),
    )
    _refresh_downstream_tables(
        warehouse, sources, lambda derivation, _: derivation.rebuild()
    )
    build_marts(warehouse, warehouse.current_stores())
    return run_data_tests(warehouse, sources.raw)


def incremental_run(
    warehouse: Warehouse, sources: Sources, lookback_days: int = LOOKBACK_DAYS
) -> None:
    """Stage new loads, merge the lookback window downstream, and rebuild the gold tables.

    Missing tables are loaded in full. Each table detects new data from its own state, so the run can
    resume after a failure at any step. Corrections older than the lookback window reach only
    staging until the next `catch_up_run` or `full_refresh`.
    """

    def merge_or_rebuild(derivation: Derivation, keys: Sequence[str]) -> None:
        if derivation.table.exists:
            lines = derivation.derive(derivation.source.read())
            merge_lookback(
                derivation.table, lines, keys, lookback_days, derivation.shuffle
            )
        else:
            derivation.rebuild()

    merges_by_item = warehouse.standardized.exists
    _stage_new_loads(
        warehouse, sources, lambda: merge_new_loads(warehouse.staging, sources.raw)
    )
    _refresh_downstream_tables(warehouse, sources, merge_or_rebuild)
    build_marts(warehouse, warehouse.current_stores(), repeated_lines=merges_by_item)


def catch_up_run(warehouse: Warehouse, sources: Sources) -> None:
    """Load all rows missing from staging and recompute every stale date partition.

    A partition is stale if it changed in staging or contains a name whose mapping changed. The result
    matches a full refresh without rewriting other partitions, even with late-arriving corrections,
    partial or out-of-order loads, or rows missed by earlier lookback merges.
    """

    def refresh_stale_partitions(derivation: Derivation, _keys: Sequence[str]) -> None:
        uses_mappings = derivation.table is warehouse.standardized
        derivation.catch_up(
            also=(
                _find_remapped_partitions(warehouse, warehouse.mappings())
                if uses_mappings
                else ()
            )
        )

    _stage_new_loads(
        warehouse,
        sources,
        lambda: merge_changed_loads(
            warehouse.staging, warehouse.load_sizes, sources.raw
        ),
    )
    _refresh_downstream_tables(warehouse, sources, refresh_stale_partitions)
    build_marts(warehouse, warehouse.current_stores())


def apply_mapping_changes(warehouse: Warehouse, new_mappings: Mappings) -> DataFrame:
    """Apply new mappings to an existing warehouse and return the revenue reassigned between names.

    Only date partitions containing an affected name are rewritten. The seed tables are overwritten
    last, so a restarted run still reports against the previous mappings.
    """
    previous_mappings = warehouse.mappings()
    standardized, fact = _build_mapped_derivations(warehouse, new_mappings)
    standardized.catch_up(also=_find_remapped_partitions(warehouse, new_mappings))
    fact.catch_up()
    build_marts(warehouse, warehouse.current_stores())
    load_seeds(warehouse, new_mappings)
    return compute_remapped_revenue(
        warehouse.standardized.read(), warehouse.fact.read(), previous_mappings
    )


def load_seeds(warehouse: Warehouse, mappings: Mappings) -> None:
    """Write the vendor and category seed tables to record which mappings the warehouse was built with."""
    warehouse.vendor_mapping.overwrite(mappings.vendors, shuffle=False)
    warehouse.category_mapping.overwrite(mappings.categories, shuffle=False)


def build_calendar(warehouse: Warehouse) -> None:
    """Write the date and month dimensions."""
    warehouse.dim_date.overwrite(build_date_dimension(warehouse.spark), shuffle=False)
    warehouse.dim_month.overwrite(
        build_month_dimension(warehouse.dim_date.read()), shuffle=False
    )


def build_marts(
    warehouse: Warehouse, stores: DataFrame, repeated_lines: bool = False
) -> None:
    """Rebuild the four marts, each reading only the fact table columns it needs."""
    fact = warehouse.fact.read()
    duplicates = (
        checkpointed(marts.find_duplicate_lines(fact)) if repeated_lines else None
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.category_mart.overwrite(
            marts.category_mart(fact, duplicates)
        ),
        lambda: warehouse.vendor_mart.overwrite(marts.vendor_mart(fact, duplicates)),
        lambda: warehouse.county_mart.overwrite(marts.county_mart(fact, duplicates)),
        lambda: warehouse.store_mart.overwrite(
            marts.store_mart(fact, stores, duplicates)
        ),
    )


def _stage_new_loads(
    warehouse: Warehouse, sources: Sources, stage_fn: Callable[[], StagingRunStats]
) -> None:
    steps = [stage_fn, lambda: load_seeds(warehouse, sources.mappings)]
    if not warehouse.dim_month.exists:
        steps.append(lambda: build_calendar(warehouse))
    staging_stats, *_ = run_concurrently(warehouse.spark, *steps)
    logger.info("Staged %s", staging_stats)


def _build_mapped_derivations(
    warehouse: Warehouse, mappings: Mappings
) -> tuple[Derivation, Derivation]:
    """Return the derivations for the standardized and fact tables."""
    return (
        Derivation(
            warehouse.standardized,
            warehouse.core,
            lambda lines: silver.standardize_lines(lines, mappings),
        ),
        Derivation(warehouse.fact, warehouse.standardized, silver.sales_fact),
    )


def _find_remapped_partitions(warehouse: Warehouse, mappings: Mappings) -> set[str]:
    table = warehouse.standardized
    return (
        table.partitions_of(silver.find_lines_to_restate(table.read(), mappings))
        if table.exists
        else set()
    )


def _refresh_downstream_tables(
    warehouse: Warehouse, sources: Sources, refresh_fn: _RefreshFn
) -> None:
    """Refresh the silver tables, fact table and store dimension downstream of staging."""
    staging = warehouse.staging
    geography = Derivation(
        warehouse.geography,
        staging,
        lambda lines: silver.refine_geography(lines, "sales_month"),
    )
    core = Derivation(
        warehouse.core,
        staging,
        lambda lines: silver.build_core_lines(lines, "sales_month"),
    )
    standardized, fact = _build_mapped_derivations(warehouse, warehouse.mappings())

    def update_fact() -> None:
        refresh_fn(core, ["invoice_id"])
        refresh_fn(standardized, ["invoice_id", "item_id"])
        fact.catch_up()

    def update_stores() -> None:
        if sources.store_snapshots is None:
            snapshot_stores(
                warehouse, staging.read(), sources.run_time or datetime.now(UTC)
            )
        else:
            merge_store_history(
                warehouse, clean_store_snapshots(sources.store_snapshots)
            )

    run_concurrently(
        warehouse.spark,
        update_fact,
        lambda: refresh_fn(geography, ["invoice_id"]),
        update_stores,
    )
