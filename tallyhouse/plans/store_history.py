"""Maintain the SCD Type 2 store history and the store dimension derived from it."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.models.layout import Warehouse
from tallyhouse.models.staging import get_latest_store_attributes
from tallyhouse.models.stores import (
    STORE_ATTRIBUTES,
    build_store_dimension,
    build_store_versions,
)
from tallyhouse.operators.versions import update_scd2_versions

logger = logging.getLogger(__name__)

_CURRENT_PARTITIONS = {"is_current=true"}


def merge_store_history(
    warehouse: Warehouse, snapshots: DataFrame, notes: dict | None = None
) -> None:
    """Merge store snapshots into the history and rebuild the store dimension.

    Only the partition of current versions is read and overwritten. Expired versions are appended to
    the historical partition, whose existing files are never rewritten.
    """
    history = warehouse.store_history
    if history.exists:
        versions = update_scd2_versions(
            history.read(_CURRENT_PARTITIONS), snapshots, "store_id", STORE_ATTRIBUTES
        )
        history.overwrite(versions, _CURRENT_PARTITIONS, notes)
    else:
        history.overwrite(build_store_versions(snapshots), notes=notes)
    _write_dimension(warehouse)


def snapshot_stores(
    warehouse: Warehouse, staged: DataFrame, run_time: datetime
) -> None:
    """Snapshot each store's attributes from its latest invoice line, effective at `run_time`.

    No versions are added unless `run_time` is later than the last recorded run.
    """
    if run_time.tzinfo is None:
        raise ValueError("The run time needs a time zone")
    last_run = warehouse.store_history.notes.get("last_run_time")
    if last_run and run_time <= datetime.fromisoformat(last_run):
        logger.info("The store history already reaches %s", last_run)
        _write_dimension(warehouse)
        return
    snapshots = get_latest_store_attributes(staged).withColumn("seen_at", lit(run_time))
    merge_store_history(warehouse, snapshots, {"last_run_time": run_time.isoformat()})


def _write_dimension(warehouse: Warehouse) -> None:
    warehouse.dim_store.overwrite(build_store_dimension(warehouse.store_history.read()))
