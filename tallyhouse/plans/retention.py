"""Find orphaned files left by rewrites and interrupted jobs. Deleting them is left to the operator."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

from tallyhouse.plans.raw_zone import PUBLISHED_VERSION
from tallyhouse.storage.files import HadoopFileSystem
from tallyhouse.storage.scratch import MATERIALIZED_PREFIX
from tallyhouse.storage.table import WRITE_PREFIX, Table


def find_unreferenced_folders(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield the data folders under `root` that are not referenced by their table's current or published version.

    If `root` is the shared scratch directory, materialized intermediate results are included. In-progress
    writes are also listed, so the result is only valid while no job is running.
    """
    fs, root = HadoopFileSystem(spark, root), root.rstrip("/")
    yield from (
        f"{root}/{name}"
        for name in fs.names_in(root)
        if re.fullmatch(f"{MATERIALIZED_PREFIX}-[0-9a-f]{{12}}", name)
    )
    for path in _list_table_paths(fs, root):
        table = Table.at(spark, path)
        published = table.contents_at(table.notes.get(PUBLISHED_VERSION, table.version))
        referenced_folders = {*table.contents.folders, *published.folders}
        yield from (
            f"{path}/{folder}"
            for folder in table.written_folders()
            if folder not in referenced_folders
        )


def _list_table_paths(fs: HadoopFileSystem, folder: str) -> Iterator[str]:
    names = fs.names_in(folder) if fs.is_folder(folder) else []
    if any(name.startswith(WRITE_PREFIX) for name in names):
        yield folder
        return
    for name in names:
        yield from _list_table_paths(fs, f"{folder}/{name}")
