"""SCD Type 2 store history from snapshot batches that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import pmod, row_number, xxhash64

from tallyhouse.models.stores import (
    STORE_ATTRIBUTES,
    clean_store_snapshots,
    build_store_versions,
)
from tallyhouse.storage.merge import Derivation, append_and_compact
from tallyhouse.streaming.job import StreamJob


class StoreHistoryStream(StreamJob):
    """Maintains numbered SCD Type 2 versions of each store.

    A late batch can split a version or change its start date. This cannot be resolved from the
    versions alone, so all snapshots are retained. Stores are hashed into `num_buckets` buckets, and
    only those affected by a micro-batch are recomputed. The bucket count is fixed for a given folder.
    """

    input_table = "store_snapshots"

    def __init__(self, spark: SparkSession, folder: str, num_buckets: int = 32):
        super().__init__(spark, folder)
        self._bucket = pmod(xxhash64("store_id"), num_buckets).alias("bucket")
        self.sightings = self._table(
            "sightings", partition_by=["bucket"], cluster_by=["store_id"]
        )
        self.history = self._table(
            "history", partition_by=["bucket"], cluster_by=["store_id", "version"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_store_snapshots(stream_df).select("*", self._bucket)

    def apply(self, batch_df: DataFrame) -> None:
        # A replayed batch appends duplicate rows, which are deduplicated when versions are derived.
        append_and_compact(self.sightings, batch_df.distinct())
        Derivation(
            self.history, self.sightings, self._numbered_versions, shuffle=True
        ).catch_up()

    def result(self) -> DataFrame:
        return self.history.read().drop("bucket")

    def _numbered_versions(self, snapshots_df: DataFrame) -> DataFrame:
        version = row_number().over(
            Window.partitionBy("store_id").orderBy("valid_from")
        )
        return build_store_versions(snapshots_df).select(
            "store_id",
            version.alias("version"),
            *STORE_ATTRIBUTES,
            "valid_from",
            "valid_to",
            "is_current",
            self._bucket
        )
