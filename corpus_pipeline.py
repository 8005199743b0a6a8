"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes the Spark session, the previous stage's output and the input data directory.
Every stage except the last preserves its input schema. See the individual operators for how null
texts and ids, duplicate rows and empty tables are handled.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import remove_leaks
from tallyhouse.llm.frames import read_table, stored
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.secret_scan import mask_secrets
from tallyhouse.llm.tokens import read_vocabulary
from tallyhouse.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Rows with no words are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in the `benchmark` table and drop mostly contaminated texts. Other rows are unchanged."""
    return remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping any rows."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into batches. A null or empty text yields a single end token."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into batches of token ids.")
    parser.add_argument("data", help="folder of the documents and benchmark tables")
    parser.add_argument("out", help="new folder for the batches")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.out)
