"""Tests for table storage, upserts and scratch space."""

import random
from collections import Counter
from datetime import date
from itertools import permutations
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tallyhouse.operators.frames import create_local_df
from tallyhouse.plans.retention import find_unreferenced_folders
from tallyhouse.storage import merge
from tallyhouse.storage.merge import Derivation, upsert
from tallyhouse.storage.scratch import get_scratch_dir, temporary_copy
from tallyhouse.storage.table import Table
from tests.support import collect_sorted, stopped_at_commit

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
STORED_ROWS = [
    ("a", JANUARY, 1),
    ("b", FEBRUARY, 1),
    ("c", None, 1),
    (None, FEBRUARY, 1),
]


def make_df(spark, *rows):
    return create_local_df(spark, rows, "key string, month date, load int")


def reopen_table(table: Table) -> Table:
    return Table.at(table.spark, table.path)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/lines", partition_by=["month"]).overwrite(
        make_df(spark, *STORED_ROWS)
    )


def test_read_fails_for_missing_table_but_succeeds_for_empty_table(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["month"])
    with pytest.raises(FileNotFoundError):
        table.read()
    empty_df = reopen_table(table.overwrite(make_df(spark))).read()
    assert (empty_df.columns, empty_df.count()) == (["key", "month", "load"], 0)


def test_reader_keeps_snapshot_after_overwrite(spark, table):
    snapshot_df = table.read()
    old_folders = table.contents.folders
    table.overwrite(make_df(spark, ("z", MARCH, 2)))
    assert collect_sorted(snapshot_df) == STORED_ROWS
    assert collect_sorted(reopen_table(table).read()) == [("z", MARCH, 2)]
    assert list(find_unreferenced_folders(spark, table.path)) == [
        f"{table.path}/{folder}" for folder in old_folders
    ]


def test_conflicting_write_fails_and_preserves_first_commit(spark, table):
    reopen_table(table).append(make_df(spark, ("first", MARCH, 2)))
    with pytest.raises(FileExistsError):
        table.append(make_df(spark, ("second", MARCH, 2)))
    assert reopen_table(table).read().count() == len(STORED_ROWS) + 1


def test_rejects_schema_or_partitioning_mismatch(spark, table):
    with pytest.raises(ValueError, match="stored columns"):
        table.append(make_df(spark, ("z", MARCH, 2)).drop("load"))
    with pytest.raises(ValueError, match="not partitioned by"):
        Table(spark, table.path, partition_by=["load"]).read()


@pytest.mark.parametrize("broadcast_bytes", [merge.BROADCAST_BYTES, 0])
def test_upsert_removes_old_row_when_key_changes_partition(
    spark, table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(merge, "BROADCAST_BYTES", broadcast_bytes)
    changes = [("a", MARCH, 2), ("c", MARCH, 2), ("d", None, 2), (None, None, 2)]
    assert upsert(table, make_df(spark, *changes), ["key"]) == (1, 3)
    assert collect_sorted(reopen_table(table).read()) == [
        changes[0],
        ("b", FEBRUARY, 1),
        *changes[1:],
    ]
    assert "month=2024-01-01" not in table.contents.partitions()


def test_upsert_does_not_rewrite_insert_only_partitions(spark, table):
    february_files = set(table.read({"month=2024-02-01"}).inputFiles())
    upsert(table, make_df(spark, ("a", JANUARY, 2), ("new", FEBRUARY, 2)), ["key"])
    assert february_files and february_files < set(table.read().inputFiles())


def test_upsert_is_independent_of_batch_order(spark, tmp_path):
    batches = [
        [("a", JANUARY, 1), ("b", JANUARY, 3)],
        [("a", MARCH, 2), ("b", MARCH, 2), ("c", MARCH, 2)],
    ]
    for i, ordered_batches in enumerate(permutations(batches)):
        table = Table(spark, f"{tmp_path}/{i}", partition_by=["month"])
        for batch in ordered_batches:
            upsert(table, make_df(spark, *batch), ["key"], newest_by=["load"])
        assert collect_sorted(table.read()) == [
            ("a", MARCH, 2),
            ("b", JANUARY, 3),
            ("c", MARCH, 2),
        ]


def test_random_upserts_match_in_memory_reference(spark, table):
    rng = random.Random(5)
    keys = [*"abcdefgh", "", None]
    expected = {row[0]: row for row in STORED_ROWS}
    for _ in range(6):
        batch = [
            (key, rng.choice((JANUARY, FEBRUARY, None)), rng.randrange(6))
            for key in rng.sample(keys, 5)
        ]
        inserts = [row for row in batch if row[0] not in expected]
        updates = [
            row for row in batch if row[0] in expected and row[2] > expected[row[0]][2]
        ]
        expected |= {row[0]: row for row in inserts + updates}
        assert upsert(table, make_df(spark, *batch), ["key"], newest_by=["load"]) == (
            len(inserts),
            len(updates),
        )
        assert Counter(collect_sorted(table.read())) == Counter(expected.values())


def test_upsert_is_idempotent(spark, table):
    assert upsert(table, make_df(spark, *STORED_ROWS), ["key"], newest_by=["load"]) == (
        0,
        0,
    )
    assert reopen_table(table).version == 1


def test_upsert_supports_composite_key_on_unpartitioned_table(spark, tmp_path):
    table = Table(spark, str(tmp_path)).overwrite(
        make_df(spark, ("a", JANUARY, 1), ("a", None, 1))
    )
    assert upsert(
        table, make_df(spark, ("a", None, 2), ("a", MARCH, 2)), ["key", "month"]
    ) == (1, 1)
    assert collect_sorted(table.read()) == [
        ("a", JANUARY, 1),
        ("a", MARCH, 2),
        ("a", None, 2),
    ]


def test_interrupted_upsert_leaves_table_unchanged(spark, table):
    changes_df = make_df(spark, ("a", MARCH, 2))
    with stopped_at_commit("lines"):
        upsert(table, changes_df, ["key"], record_as="load 2")
    table = reopen_table(table)
    assert (collect_sorted(table.read()), table.notes) == (STORED_ROWS, {})
    upsert(table, changes_df, ["key"], record_as="load 2")
    assert collect_sorted(table.read()) == [("a", MARCH, 2), *STORED_ROWS[1:]]
    assert reopen_table(table).notes == {"load 2": {"inserted": 0, "updated": 1}}


def test_repeated_small_upserts_trigger_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(merge, "MOST_FOLDERS_PER_PARTITION", 2)
    for key in "xy":
        upsert(table, make_df(spark, (key, JANUARY, 2)), ["key"])
    assert table.contents.partitions()["month=2024-01-01"] == 1
    assert table.read().count() == len(STORED_ROWS) + 2


def test_derived_table_refreshes_only_changed_and_emptied_partitions(
    spark, table, tmp_path
):
    counts_table = Table(spark, f"{tmp_path}/counts", partition_by=["month"])
    derivation = Derivation(counts_table, table, lambda df: df.groupBy("month").count())
    derivation.catch_up()
    previous_contents = counts_table.contents
    upsert(table, make_df(spark, ("a", MARCH, 2)), ["key"])
    derivation.catch_up()
    derivation.catch_up()
    assert collect_sorted(counts_table.read()) == [(FEBRUARY, 2), (MARCH, 1), (None, 1)]
    assert counts_table.contents.partitions_unlike(previous_contents) == {
        "month=2024-01-01",
        "month=2024-03-01",
    }
    assert counts_table.version == 2


def test_temporary_copy_uses_scratch_dir_and_is_deleted_on_exit(spark):
    with temporary_copy(spark.range(3)) as temp_df:
        file_path = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert file_path.exists() and file_path.is_relative_to(
            urlparse(get_scratch_dir(spark)).path
        )
    assert not file_path.exists()


def mock_cluster_session(
    configured_dir: str | None, checkpoint_dir: str | None
) -> Mock:
    session = Mock()
    session.conf.get.return_value = configured_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = checkpoint_dir
    return session


def test_scratch_dir_does_not_fall_back_to_local_disk_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_cluster_session(None, None))


@pytest.mark.parametrize(
    ("checkpoints", "is_moved"),
    [(None, True), ("file:/x/1", True), ("hdfs://n/shared/1", False)],
)
def test_checkpoint_dir_follows_cluster_config(checkpoints, is_moved):
    session = mock_cluster_session("hdfs:///shared/", checkpoints)
    assert get_scratch_dir(session) == "hdfs:///shared"
    assert session.sparkContext.setCheckpointDir.called == is_moved
