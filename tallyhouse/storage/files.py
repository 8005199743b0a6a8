"""Small-file operations on any Hadoop-compatible file system, using the session's credentials."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for `root`: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def is_folder(self, path: str) -> bool:
        """Return whether the path exists and is a directory."""
        return self._system.isDirectory(self._path(path))

    def size_of(self, uri: str) -> int:
        """Return a file's size in bytes, given its URI as returned by `DataFrame.inputFiles`."""
        return self._system.getFileStatus(
            self._path(self._jvm.java.net.URI(uri))
        ).getLen()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._system.exists(path):
            return []
        names = (entry.getPath().getName() for entry in self._system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        """Read the full contents of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raise FileExistsError if it already exists."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(path)

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a uniquely named temporary directory under the root and delete only that directory on exit."""
        temp_dir = f"{self._root}/temporary-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)
