"""Batch and streaming readers for the input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.sources.schemas import INPUT_SCHEMAS, LOAD_ID
from tallyhouse.storage.files import HadoopFileSystem


class Inputs:
    """Reader for the input tables in `folder`, each a Parquet file or directory named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's files as a stream, in arrival order."""
        path = f"{self.folder}/{table}.parquet"
        if not HadoopFileSystem(self.spark, path).is_folder(path):
            # The file stream source requires a directory or glob, so match a single file with a glob.
            path = f"{self.folder}/{{{table}.parquet}}"
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)


def filter_by_load_time(
    raw: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the raw rows loaded from `start` (inclusive) to `end` (exclusive). None means unbounded.

    Load ids are Unix seconds stored as strings, so comparing them as strings allows Parquet predicate pushdown.
    """
    if start:
        raw = raw.filter(col(LOAD_ID) >= f"{start.timestamp():.0f}")
    if end:
        raw = raw.filter(col(LOAD_ID) < f"{end.timestamp():.0f}")
    return raw
