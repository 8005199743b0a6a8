"""Synthetic text and DataFrame helpers for testing the text operators."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.frames import create_local_df
from tests.support import data_folder

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "xa": "ka lo mi ta ren su vo na".split(),
    "xb": "sch ürg ein zwö ach pf ung tz".split(),
    "xc": "жи ры ко ла ту ме ня".split(),
}
# Output and intermediate column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMNS = "row size kept words lines spans digest group vector range bucket n_tokens held_out score node a.b".split()


def generate_text(num_words: int, seed: object, language: str = "xa") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng, parts = random.Random(str(seed)), []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        is_sentence_start = not parts or "." in parts[-1]
        parts.append(
            (word.capitalize() if is_sentence_start else word)
            + rng.choices([" ", ". ", ".\n"], [40, 3, 1])[0]
        )
    return "".join(parts).strip()


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows covering nulls, duplicates, unusual characters and very long texts."""
    duplicate_row = (1007, generate_text(80, "repeated"))
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\r\n\x0b\x0c"),
        (1003, "One"),
        (1004, "ÉCOLE école ΣΑΣ \U0001f600\x00 İ  x\x85y \x1c z"),
        (1005, generate_text(30_000, "long")),
        (1006, "w" * 150_000),
        duplicate_row,
        duplicate_row,
        (1007, generate_text(70, "same id")),
        (None, generate_text(60, "no id")),
        (None, None),
        (-(2**63), generate_text(55, "least id")),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows. `clashing` adds `CONFLICTING_COLUMNS`."""
    padded_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    df = create_local_df(spark, padded_rows, DOCUMENTS_SCHEMA)
    return with_conflicting_columns(df) if clashing else df


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def read_sample_rows(
    table_name: str, *columns: str, size: str = "sf0.001"
) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(Path(data_folder(size)) / f"{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as deterministically sorted tuples, for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
