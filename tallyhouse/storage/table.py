"""Parquet tables with atomic commits.

Overwriting Parquet in place is unsafe for a merge: Spark cannot overwrite its own input, a partition
whose last row is deleted is left behind, and a failure mid-commit loses data. Instead, Spark always
writes to a new folder, and a small commit file then lists the folders that make up the table:

    <table>/write=00002-5f3a9c1e/sales_month=2025-01-01/part-....parquet
    <table>/commits/0000000002.json

Partitions that a write does not replace keep their files. This module never deletes anything;
`tallyhouse.plans.retention` lists what is safe to delete.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, concat, concat_ws, lit
from pyspark.sql.types import StructType

from tallyhouse.storage.files import HadoopFileSystem
from tallyhouse.storage.splits import sortable_splits

WRITE_PREFIX = "write="

# Spark's placeholder for a null partition value in folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Default write options per format, which a table's options can override. Every line is stored in several
# tables and versions, so the higher compression ratio is worth the cost.
_WRITE_OPTIONS = {"parquet": {"compression": "zstd"}}


def _partition_of(folder: str) -> str:
    return folder.partition("/")[2]


def _column_types(schema: dict) -> dict:
    return {column["name"]: column["type"] for column in schema["fields"]}


class Contents(NamedTuple):
    """A manifest of written data: its schema and folders. Partitions are named like 'year=2025/month=3'."""

    schema: dict | None
    folders: list[str]

    def partitions(self) -> Counter[str]:
        """Return the number of folders in each partition."""
        return Counter(map(_partition_of, self.folders))

    def partitions_unlike(self, other: "Contents") -> set[str]:
        """Return the partitions whose folders differ between the two manifests."""
        return {
            _partition_of(folder) for folder in set(self.folders) ^ set(other.folders)
        }

    def only(self, partitions: Collection[str] | None) -> "Contents":
        """Filter the manifest to the given partitions; None selects all."""
        if partitions is None:
            return self
        return Contents(
            self.schema,
            [folder for folder in self.folders if _partition_of(folder) in partitions],
        )

    def plus(self, other: "Contents", replacing: Collection[str] = ()) -> "Contents":
        """Combine this manifest with `other`, first dropping the existing partitions listed in `replacing`."""
        retained_folders = [
            folder for folder in self.folders if _partition_of(folder) not in replacing
        ]
        if retained_folders and _column_types(self.schema) != _column_types(
            other.schema
        ):
            raise ValueError(
                "The new rows do not have the stored columns; overwrite the whole table to change them"
            )
        return Contents(other.schema, retained_folders + other.folders)


class _Commit(NamedTuple):
    version: int
    partition_by: list[str]
    contents: Contents
    notes: dict[str, Any]


@dataclass
class Table:
    """A single-writer table. An instance sees a snapshot taken on first use, plus its own writes.

    `partition_by` lists date, integer or boolean columns. `cluster_by` sorts rows within each file,
    so that filters on those columns skip most pages. With `disjoint_files`, rows are also range
    partitioned so that files do not overlap, at the cost of a sampling pass and a shuffle.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    disjoint_files: bool = False
    file_format: str = "parquet"
    options: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        """Open the Parquet table at `path`, reading its partition columns from the latest commit."""
        return cls(spark, path, cls(spark, path)._last_commit().partition_by)

    @property
    def exists(self) -> bool:
        """Whether the table has been written, even if it is empty."""
        return self.contents.schema is not None

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._head.version

    @property
    def contents(self) -> Contents:
        """The manifest of the current version."""
        return self._head.contents

    @property
    def notes(self) -> Mapping[str, Any]:
        """Commit metadata: job state, such as cursors, committed atomically with the data."""
        return self._head.notes

    def contents_at(self, version: int) -> Contents:
        """Return the manifest as of the given version."""
        return self._read_commit(version).contents

    def partition_of_row(self) -> Column:
        """Return a column expression for each row's partition name."""
        values = {
            name: coalesce(col(name).cast("string"), lit(_NULL_PARTITION))
            for name in self.partition_by
        }
        return concat_ws(
            "/", *(concat(lit(f"{name}="), value) for name, value in values.items())
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names for the rows in `df`."""
        return set(df.agg(collect_set(self.partition_of_row())).first()[0])

    def written_folders(self) -> list[str]:
        """List all data folders, including those from earlier versions and interrupted writes."""
        write_dirs = [
            name
            for name in self._files.names_in(self.path)
            if name.startswith(WRITE_PREFIX)
        ]
        return [
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return self.load(self.contents.only(partitions))

    def read_last_partition(self) -> DataFrame:
        """Read the latest non-null partition of a table partitioned by a single date column."""
        return self.read(
            sorted(
                name
                for name in self.contents.partitions()
                if _NULL_PARTITION not in name
            )[-1:]
        )

    def load(self, contents: Contents) -> DataFrame:
        """Read the folders in a manifest, whether or not they are committed."""
        if contents.schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        schema = StructType.fromJson(contents.schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(basePath=self.path, **self.options)
        )
        return reader.load(
            [f"{self.path}/{folder}" for folder in contents.folders]
        ).select(*schema.names)

    def overwrite(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        notes: Mapping[str, Any] | None = None,
        shuffle: bool = True,
    ) -> Self:
        """Overwrite the whole table, or only the given partitions. Rows for other partitions are appended."""
        new_contents = self.write(df, shuffle)
        return self.commit(
            (
                new_contents
                if partitions is None
                else self.contents.plus(new_contents, replacing=partitions)
            ),
            notes,
        )

    def append(self, df: DataFrame) -> Self:
        """Append rows without rewriting existing files."""
        return self.overwrite(df, partitions=())

    def write(self, df: DataFrame, shuffle: bool = True) -> Contents:
        """Stage `df` in new folders, which are not part of the table until committed.

        Pass `shuffle=False` if the data is already well distributed, such as a projection of a table
        with the same partitioning. The input is then read in splits small enough to sort in memory.
        """
        if self.disjoint_files:
            df = df.repartitionByRange(*self.partition_by, *self.cluster_by)
        elif shuffle:
            # Adaptive query execution splits large partitions across tasks and coalesces small ones.
            df = df.hint("rebalance", *self.partition_by)
        if sort_columns := [*self.partition_by, *self.cluster_by]:
            df = df.sortWithinPartitions(*sort_columns)
        write_dir = f"{WRITE_PREFIX}{self.version + 1:05d}-{uuid.uuid4().hex[:8]}"
        options = {**_WRITE_OPTIONS.get(self.file_format, {}), **self.options}
        writer = (
            df.write.format(self.file_format)
            .options(**options)
            .partitionBy(*self.partition_by)
        )
        sorts_without_shuffle = sort_columns and not (shuffle or self.disjoint_files)
        with sortable_splits(self.spark) if sorts_without_shuffle else nullcontext():
            writer.save(f"{self.path}/{write_dir}")
        return Contents(df.schema.jsonValue(), self._folders_of(write_dir))

    def commit(
        self, contents: Contents, notes: Mapping[str, Any] | None = None
    ) -> Self:
        """Atomically commit `contents` and `notes` as the next version. Fails if another writer committed first."""
        commit = _Commit(
            self.version + 1,
            list(self.partition_by),
            contents,
            {**self.notes, **(notes or {})},
        )
        commit_json = json.dumps({**commit._asdict(), "contents": contents._asdict()})
        self._files.create_text(self._commit_path(commit.version), commit_json)
        self._head = commit
        return self

    @cached_property
    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.path)

    @cached_property
    def _head(self) -> _Commit:
        commit = self._last_commit()
        if commit.partition_by != list(self.partition_by):
            raise ValueError(
                f"{self.path} is not partitioned by {list(self.partition_by)} but {commit.partition_by}"
            )
        return commit

    def _last_commit(self) -> _Commit:
        commit_files = self._files.names_in(f"{self.path}/commits")
        return self._read_commit(
            int(commit_files[-1].removesuffix(".json")) if commit_files else 0
        )

    def _read_commit(self, version: int) -> _Commit:
        if version == 0:
            return _Commit(0, list(self.partition_by), Contents(None, []), {})
        payload = json.loads(self._files.read_text(self._commit_path(version)))
        return _Commit(
            version,
            payload["partition_by"],
            Contents(**payload["contents"]),
            payload["notes"],
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _folders_of(self, write_dir: str) -> list[str]:
        folders = [write_dir]
        for _ in self.partition_by:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self._files.names_in(f"{self.path}/{parent}")
            ]
        return folders
