"""Streaming ingestion of source pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse.plans.ingest import load_pages, compute_monthly_totals
from tallyhouse.plans.raw_zone import RawZone
from tallyhouse.streaming.job import StreamJob


class PageStream(StreamJob):
    """Ingests each micro-batch of pages into the raw zone as one load and publishes it once complete."""

    input_table = "source_pages"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.zone = RawZone(spark, self.folder)

    def apply(self, batch_df: DataFrame) -> None:
        load_pages(self.zone, batch_df)
        self.zone.publish()

    def result(self) -> DataFrame:
        """Return response counts, accepted record counts and deduplicated line totals per requested month."""
        responses_df = self.zone.responses.read()
        lines_df = self.zone.lines.read().filter("response_id is not null")
        monthly_df = responses_df.groupBy("month_start").agg(
            count("*").alias("response_count"),
            count_if(~col("is_good")).alias("rejected_responses"),
            F.sum("accepted_records").alias("accepted_records"),
        )
        return monthly_df.join(
            compute_monthly_totals(lines_df), "month_start", "left"
        ).fillna(0)
