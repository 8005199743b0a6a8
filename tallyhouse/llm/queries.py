"""Queries that apply each text operator to a full input table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.decontamination import find_leaks
from tallyhouse.llm.frames import in_fold, read_table
from tallyhouse.llm.jaccard import find_near_duplicate_groups
from tallyhouse.llm.language_id import fit_classifier, identify_languages
from tallyhouse.llm.language_model import score_documents
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.secret_scan import PLAIN_KINDS, find_secrets
from tallyhouse.llm.sharding import record_size, shard_documents
from tallyhouse.llm.suffix_dedup import remove_duplicate_substrings
from tallyhouse.llm.tokens import read_vocabulary


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size. Changing the count requires a full reshard."""
    return shard_documents(read_table(spark, data_dir, "documents"), 40).select(
        "doc_id",
        record_size("text").alias("size"),
        crc32(coalesce(col("text").cast("string"), lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts and whether it passes the fixed rules and the outlier test."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "peers", "distance"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under models trained on six of seven folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(7, 2)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier substrings of 100+ bytes, and hash the deduplicated text."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on four of five folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    predictions = identify_languages(
        documents, fit_classifier(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret findings as a string, with counts and a digest of those in `PLAIN_KINDS`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PLAIN_KINDS
        ),
        sha2(format_findings(filter_by_kind(*PLAIN_KINDS)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs at 80% Jaccard similarity of five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in 10-grams shared with benchmark items, and which items match."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document and pack the sequences into length-bucketed batches."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_vocabulary())
