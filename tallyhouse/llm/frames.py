"""Shared DataFrame helpers for the text operators."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    log2,
    md5,
    struct,
    unhex,
    when,
)

from tallyhouse.storage.scratch import materialize, temporary_copy

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory `<table>.parquet` from `input_dir`."""
    return spark.read.parquet(f"{str(input_dir).rstrip('/')}/{table}.parquet")


def select_id_and_text(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_columns`, to avoid name collisions with intermediate columns."""
    return documents.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_columns
    )


def digest(text: Column | str) -> Column:
    """Return a text's 16-byte MD5 digest, treating null as empty. The risk of accidental collisions is negligible."""
    return unhex(md5(coalesce(text, lit(""))))


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame by writing it to shared scratch storage and reading it back."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def materialize_scoped(scope: ExitStack, df: DataFrame) -> DataFrame:
    """Like `stored`, but delete the files when `scope` exits. Use for large intermediates that no result depends on."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return scope.enter_context(temporary_copy(df))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files without waiting for garbage collection, since a written table no longer needs them."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return at most `max_rows` rows with the highest `count`, using a histogram to avoid a sort."""
    bucket = floor(8 * log2("count"))
    cumulative_rows = 0
    for bucket_id, num_rows in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_rows += num_rows
        if cumulative_rows > max_rows:
            return counts.filter(bucket > bucket_id)
    return counts


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct, so they pass through an operator without name collisions."""
    return struct(df["*"]).alias("row")


def unpack_row_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack the `row` struct with its text replaced. If `n_chars` exists, recompute it where the text changed."""
    row = col("row").withField("text", text)
    if "n_chars" in df.schema["row"].dataType.names:
        changed = ~text.eqNullSafe(col("row.text"))
        row = row.withField(
            "n_chars", when(changed, length(text)).otherwise(col("row.n_chars"))
        )
    return df.select(row.alias("row")).select("row.*")
