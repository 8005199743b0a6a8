"""Test text metrics against plain Python, robust estimates against NumPy, and quality filtering against labels."""

import re
import unicodedata
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import robust, text_statistics
from tallyhouse.llm.quality import drop_low_quality, evaluate_quality
from tallyhouse.llm.queries import document_quality
from tallyhouse.operators import lookups, skew
from tallyhouse.operators.frames import create_local_df
from tests.llm.support import (
    make_documents_df,
    edge_case_texts,
    generate_text,
    read_sample_rows,
    sort_rows,
)
from tests.support import data_folder

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_metrics(doc_id, text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    word_chars, n_symbols = len(b"".join(words).decode()), len(
        re.findall(r"[#*$%&|<>]", text or "")
    )
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_sample_data_matches_reference_metrics_and_labels(spark):
    results = document_quality(spark, data_folder("sf0.01")).collect()
    texts = read_sample_rows("documents", "doc_id", "text", size="sf0.01")
    assert sort_rows(row[: len(BASE_COLUMNS)] for row in results) == sort_rows(
        expected_base_metrics(*row) for row in texts
    )
    labels = dict(read_sample_rows("labels", "doc_id", "quality", size="sf0.01"))
    matches = [
        row.kept == labels[row.doc_id]
        for row in results
        if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean(matches) > 0.99


def test_handles_edge_cases_and_threshold_boundaries(spark):
    def make_distinct_words(count):
        return " ".join(f"w{i}" for i in range(count))

    boundary_rows = [
        (1, make_distinct_words(49)),
        (2, make_distinct_words(50)),
        (3, make_distinct_words(30) + " a" * 30),
        (4, make_distinct_words(30) + " a" * 31),
    ]
    texts = [*edge_case_texts(), *boundary_rows, (5, "a\n \n \na\na \nb\r\nb")]
    results = (
        evaluate_quality(make_documents_df(spark, texts, clashing=True))
        .select(*BASE_COLUMNS, "kept", "distance")
        .collect()
    )
    assert sort_rows(row[: len(BASE_COLUMNS)] for row in results) == sort_rows(
        expected_base_metrics(*row) for row in texts
    )
    assert {(row.kept, row.distance) for row in results if row.base_failed} == {
        (False, None)
    }
    assert {row.doc_id for row in results if row.base_failed} & {1, 2, 3, 4} == {1, 4}
    assert [row.kept for row in results if row.doc_id == 1007] == [True] * 3


def test_ngram_hash_collisions_do_not_affect_counts(spark, monkeypatch):
    monkeypatch.setattr(text_statistics, "_PLACE_BITS", 58)
    texts = [
        (size, generate_text(size, size) + " " + generate_text(size // 3, size))
        for size in (3, 12, 40, 900)
    ]
    counts_df = text_statistics.with_counts(make_documents_df(spark, texts)).select(
        *BASE_COLUMNS[:-1]
    )
    assert sort_rows(counts_df) == sort_rows(
        expected_base_metrics(*row)[:-1] for row in texts
    )


def test_counts_unicode_uppercase_digits_and_punctuation(spark):
    text = f"{generate_text(40, 1, 'xb')} «{generate_text(40, 2, 'xc')}» \U0001d400a\U0001f600 2024-03, a1"
    category_counts = Counter(map(unicodedata.category, text))
    n_punctuation = sum(
        count for category, count in category_counts.items() if category.startswith("P")
    )
    counts_df = text_statistics.with_counts(
        make_documents_df(spark, [(1, text)])
    ).select("n_upper", "n_digits", "n_punctuation")
    assert sort_rows(counts_df) == [
        (category_counts["Lu"], category_counts["Nd"], n_punctuation)
    ]


def test_uses_source_as_peer_group_when_large_enough(spark):
    normal_rows = [(i, generate_text(120, i), "xa", "plain") for i in range(70)]
    uppercase_rows = [
        (100 + i, generate_text(120, -i).upper(), "xa", "loud") for i in range(55)
    ]
    # Synthetic low-quality text. Its many duplicates must not skew the reference distribution.
    low_quality_rows = [
        (200 + i, generate_text(120, "junk").replace(" ", " | "), "xa", "plain")
        for i in range(90)
    ]
    uppercase_text = generate_text(120, "shout").upper()
    test_rows = [
        (300, uppercase_text, "xa", "plain"),
        (301, uppercase_text, "xa", "tiny"),
        (302, generate_text(120, "lone"), None, None),
    ]
    results = {
        row.doc_id: row
        for row in evaluate_quality(
            make_documents_df(
                spark, normal_rows + uppercase_rows + low_quality_rows + test_rows
            )
        ).collect()
    }
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {
        *range(200, 290),
        300,
        301,
    }
    assert [results[doc_id].peers for doc_id in (300, 301, 302)] == [
        "source",
        "language",
        "corpus",
    ]


def test_filters_duplicates_consistently_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookups, "SMALL_FILE_BYTES", 0)
    monkeypatch.setattr(skew, "SHARE_ROWS", 5)
    valid_rows = [(i, generate_text(120, i)) for i in range(60)] + [
        (None, generate_text(120, 0))
    ] * 40
    filtered_df = drop_low_quality(
        make_documents_df(spark, valid_rows + [(99, "too short")] * 40, clashing=True)
    )
    assert sort_rows(filtered_df) == sort_rows(
        make_documents_df(spark, valid_rows, clashing=True)
    )


@pytest.mark.parametrize("broadcast_groups", [10, 2])
def test_estimates_are_robust_to_25_percent_outliers(
    spark, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(robust, "BROADCAST_GROUPS", broadcast_groups)
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.5], [1.5, 1.0]])
    groups = {
        "large": ([0, 0], 6000),
        "small": ([50, -5], 1500),
        "other": ([9, 9], 1500),
    }
    points = [
        (name, vector.tolist())
        for name, (center, size) in groups.items()
        for vector in [
            *rng.multivariate_normal(center, covariance, size),
            *rng.normal(center, 1, (size // 3, 2)) + [-8, 8],
        ]
    ]
    points = create_local_df(spark, points, "group string, vector array<double>")
    estimates = robust.fit_minimum_covariance(points, [0.01, 0.01]).collect()
    assert {row.group for row in estimates} == set(groups)
    for row in estimates:
        estimated_covariance = np.linalg.inv(np.reshape(row.precision, (2, 2)))
        assert row.center == pytest.approx(groups[row.group][0], abs=0.2)
        assert estimated_covariance == pytest.approx(covariance, rel=0.2)
        assert row.log_determinant == pytest.approx(
            np.log(np.linalg.det(estimated_covariance))
        )


@pytest.mark.parametrize("texts", [[], [(1, "too short")]])
def test_handles_input_with_no_valid_documents(spark, texts):
    assert sort_rows(
        evaluate_quality(make_documents_df(spark, texts)).select("doc_id", "kept")
    ) == [(1, False)] * len(texts)
