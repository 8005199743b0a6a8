"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.storage.table import Table

_DATE_PARTITION_COLUMNS = {
    "month": ["sales_month"],
    "day": ["sales_month", "transaction_date"],
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under one folder.

    A correction rewrites its line's date partitions, which are monthly or daily depending on
    `partition_by`. This setting is fixed for a given folder and applies only to jobs over raw loads.
    """

    input_table = "sales_raw"

    def __init__(self, spark: SparkSession, folder: str, partition_by: str = "month"):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._by_date = _DATE_PARTITION_COLUMNS[partition_by]

    def restate(self) -> None:
        """Restate stored data at startup to reflect configuration changes since the last run."""

    def admit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Validate a micro-batch and raise if it must not be applied. A replayed batch keeps its `batch_id`."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations. These run on the stream itself so the source can prune columns."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch of prepared rows. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the state after the batches applied so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like '5 minutes'. Without one, process available data and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.admit(batch_df, batch_id)
            self.apply(batch_df)

        self.restate()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.prepare(stream_df).writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _table(self, name: str, **table_kwargs: Any) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", **table_kwargs)
