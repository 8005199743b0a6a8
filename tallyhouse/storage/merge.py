"""Upserts, appends and incremental refreshes of derived tables. Each operation is a single commit."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    struct,
    when,
)

from tallyhouse.storage.scratch import temporary_copy
from tallyhouse.storage.table import Contents, Table

# Maximum size of one broadcast batch of keys to delete, and the estimated hash table overhead per key.
BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_KEY = 48

# A partition is compacted into one folder once merges have fragmented it across more folders than this.
MOST_FOLDERS_PER_PARTITION = 32


class MergeCounts(NamedTuple):
    """The number of rows inserted and updated by an upsert."""

    inserted: int
    updated: int


def upsert(
    table: Table,
    updates_df: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str] = (),
    among: Collection[str] | None = None,
    record_as: str | None = None,
    notes: Mapping[str, Any] | None = None,
    shuffle: bool = True,
) -> MergeCounts:
    """Upsert `updates_df` into the table, replacing rows with matching keys and inserting the rest.

    `updates_df` must have one row per key; key comparison is null-safe. With `newest_by`, an update
    applies only if it is greater than the existing row in those columns, so batches can be replayed
    or arrive out of order. If the partitions containing the updated keys are known, pass them in
    `among` to limit the scan. With `record_as`, the counts are saved under that name in the same
    commit's metadata, along with any other `notes`. Pass `shuffle=False` if the updates are already
    distributed by partition.

    The updates are computed and written once, alongside the existing data. A join on just the key
    columns then finds superseded rows across partitions, and only the affected partitions are
    rewritten, so a key that moves to another partition leaves no stale duplicate. The updated key
    range is pushed down to the scan to skip files and pages outside it.
    """
    existing = table.contents
    incoming = table.write(updates_df, shuffle)
    incoming_df = table.load(incoming)
    candidates = existing.only(among)
    updated_count = stale_count = 0
    incoming_count, range_filter = _get_count_and_range_filter(incoming_df, keys[0])
    if incoming_count and candidates.folders:
        with temporary_copy(
            _find_superseded_keys(
                table,
                table.load(candidates).filter(range_filter),
                incoming_df,
                keys,
                newest_by,
            )
        ) as superseded_df:
            stats_by_side = _summarize_superseded_keys(superseded_df, keys)
            if partition_stats := stats_by_side.get("stored"):
                existing, updated_count = _remove_superseded_rows(
                    table, existing, superseded_df, keys, partition_stats
                ), sum(stats.rows for stats in partition_stats)
            if partition_stats := stats_by_side.get("incoming"):
                incoming, stale_count = _remove_superseded_rows(
                    table, incoming, superseded_df, keys, partition_stats
                ), sum(stats.rows for stats in partition_stats)
    counts = MergeCounts(
        inserted=incoming_count - stale_count - updated_count, updated=updated_count
    )
    notes = {**(notes or {}), **({record_as: counts._asdict()} if record_as else {})}
    if any(counts) or notes or not table.exists:
        table.commit(_compact_partitions(table, existing.plus(incoming)), notes)
    return counts


def append_and_compact(table: Table, df: DataFrame) -> None:
    """Append rows and compact only the partitions that exceed the folder limit."""
    table.commit(_compact_partitions(table, table.contents.plus(table.write(df))))


def _get_count_and_range_filter(df: DataFrame, key: str) -> tuple[int, Column]:
    """Return the row count and a literal min/max predicate matching every value of `key`, including any nulls."""
    row_count, non_null_count, min_key, max_key = df.agg(
        count("*"), count(key), F.min(key), F.max(key)
    ).first()
    in_range = col(key).between(min_key, max_key)
    return row_count, (
        in_range if non_null_count == row_count else in_range | col(key).isNull()
    )


def _null_safe_join_condition(
    keys: Sequence[str], left_alias: str, right_alias: str
) -> list[Column]:
    return [
        col(f"{left_alias}.{key}").eqNullSafe(col(f"{right_alias}.{key}"))
        for key in keys
    ]


def _find_superseded_keys(
    table: Table,
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str],
) -> DataFrame:
    """Return each key present in both inputs, with the `side` and `partition` of the superseded row."""
    existing_df, incoming_df = (
        df.select(
            *keys,
            struct(*newest_by).alias("age"),
            table.partition_of_row().alias("partition"),
        ).alias(side)
        for side, df in (("stored", existing_df), ("incoming", incoming_df))
    )
    is_update = col("stored.age") < col("incoming.age") if newest_by else lit(True)
    return existing_df.join(
        incoming_df, _null_safe_join_condition(keys, "stored", "incoming")
    ).select(
        *(f"stored.{key}" for key in keys),
        when(is_update, "stored").otherwise("incoming").alias("side"),
        when(is_update, col("stored.partition"))
        .otherwise(col("incoming.partition"))
        .alias("partition"),
    )


def _summarize_superseded_keys(
    superseded_df: DataFrame, keys: Sequence[str]
) -> dict[str, list[Row]]:
    """Return the superseded row count and estimated key size per partition, grouped by side."""
    stats_df = superseded_df.groupBy("side", "partition").agg(
        count("*").alias("rows"),
        F.sum(octet_length(concat_ws("", *keys)) + _BYTES_PER_KEY).alias("key_bytes"),
    )
    stats_by_side = defaultdict(list)
    for stats in sorted(stats_df.collect()):
        stats_by_side[stats.side].append(stats)
    return stats_by_side


def _batch_partitions(
    partition_stats: Sequence[Row],
) -> Iterator[tuple[list[str], bool]]:
    """Yield `(partitions, can_broadcast)` batches. Partitions over the broadcast limit form one final batch."""
    batch, key_bytes, oversized_partitions = [], 0, []
    for stats in partition_stats:
        if stats.key_bytes > BROADCAST_BYTES:
            oversized_partitions.append(stats.partition)
            continue
        if key_bytes + stats.key_bytes > BROADCAST_BYTES:
            yield batch, True
            batch, key_bytes = [], 0
        batch.append(stats.partition)
        key_bytes += stats.key_bytes
    if batch:
        yield batch, True
    if oversized_partitions:
        yield oversized_partitions, False


def _remove_superseded_rows(
    table: Table,
    contents: Contents,
    superseded_df: DataFrame,
    keys: Sequence[str],
    partition_stats: Sequence[Row],
) -> Contents:
    """Rewrite one side's affected partitions without superseded rows, shuffling only if keys are too large to broadcast."""
    side_keys_df = superseded_df.filter(col("side") == partition_stats[0].side)
    for partitions, can_broadcast in _batch_partitions(partition_stats):
        delete_keys_df = (
            side_keys_df.filter(col("partition").isin(partitions))
            .select(*keys)
            .alias("gone")
        )
        df = table.load(contents.only(partitions)).alias("rows")
        retained_df = df.join(
            broadcast(delete_keys_df) if can_broadcast else delete_keys_df,
            _null_safe_join_condition(keys, "rows", "gone"),
            "left_anti",
        )
        contents = contents.plus(
            table.write(retained_df, shuffle=not can_broadcast), replacing=partitions
        )
    return contents


def _compact_partitions(table: Table, contents: Contents) -> Contents:
    fragmented = {
        name
        for name, folder_count in contents.partitions().items()
        if folder_count > MOST_FOLDERS_PER_PARTITION
    }
    if not fragmented:
        return contents
    return contents.plus(
        table.write(table.load(contents.only(fragmented))), replacing=fragmented
    )


class Derivation(NamedTuple):
    """A partition-preserving transformation from `source` to a derived `table`.

    The source may be partitioned more finely than the table. The source version is committed with
    the data, so a job interrupted after updating the source can resume on its next run. The commit
    also records `basis`, a fingerprint of any other dependencies. Unless `shuffle` is set, rows are
    written by the tasks that read them.
    """

    table: Table
    source: Table
    derive: Callable[[DataFrame], DataFrame]
    shuffle: bool = False
    basis: int | None = None

    def rebuild(self, partitions: Collection[str] | None = None) -> None:
        """Recompute the whole table, or only the given partitions."""
        source_partitions = self.source.contents.partitions()
        partitions_to_read = (
            None
            if partitions is None
            else {name for name in source_partitions if self._outer(name) in partitions}
        )
        notes = {"source_version": self.source.version, "basis": self.basis}
        self.table.overwrite(
            self.derive(self.source.read(partitions_to_read)),
            partitions,
            notes,
            self.shuffle,
        )

    def catch_up(self, also: Collection[str] = ()) -> None:
        """Recompute the partitions whose source data changed since the last refresh, plus those in `also`."""
        last_source_version = self.table.notes.get("source_version")
        if last_source_version is None or self.table.notes.get("basis") != self.basis:
            self.rebuild()
            return
        source_contents = self.source.contents
        changed = set(
            map(
                self._outer,
                source_contents.partitions_unlike(
                    self.source.contents_at(last_source_version)
                ),
            )
        )
        orphaned = self.table.contents.partitions().keys() - map(
            self._outer, source_contents.partitions()
        )
        if stale := changed.union(orphaned, also):
            self.rebuild(stale)

    def _outer(self, source_partition: str) -> str:
        return "/".join(source_partition.split("/")[: len(self.table.partition_by)])
