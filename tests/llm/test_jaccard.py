"""Test near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import hashlib
import itertools
import random
from fractions import Fraction

import pytest

from tallyhouse.llm import jaccard
from tallyhouse.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tallyhouse.operators import lookups, skew
from tests.llm.support import (
    make_documents_df,
    edge_case_texts,
    generate_text,
    sort_rows,
    tokenize,
)


def brute_force(texts, threshold=Fraction(4, 5), width=5):
    shingle_sets = []
    for words in (tokenize(text) for _, text in texts):
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, 1))
                if words
            }
        )
    labels = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(texts, shingle_sets, labels):
        member_ids = [
            row[0]
            for row, other_label in zip(texts, labels)
            if other_label == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None)


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_groups_edge_cases_transitive_chains_and_pairs_at_threshold(spark):
    at_threshold = [
        numbered_words(0, 8),
        numbered_words(0, 9),
        numbered_words(100, 183),
        numbered_words(100, 204),
        numbered_words(300, 356),
        numbered_words(300, 369),
    ]
    chain = [numbered_words(500 + offset, 604 + offset) for offset in range(0, 50, 10)]
    short_texts = [
        "a b",
        "A\tB",
        "b a",
        "a b c d",
        "a b c d e",
        "É",
        "é",
        "",
        "x " * 9,
        "x " * 99,
    ]
    near_duplicates = [
        generate_text(60, "no id") + " more",
        generate_text(30_000, "long") + " more",
    ]
    texts = edge_case_texts() + list(
        enumerate(at_threshold + chain + short_texts + near_duplicates)
    )
    assert sort_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts, clashing=True))
    ) == sort_rows(brute_force(texts))


@pytest.mark.parametrize(
    "threshold, width, chunk_texts, frequent",
    [("0.8", 5, 128, 1000), ("0.8", 5, 1, 0), ("0.6", 3, 2, 1000)],
)
def test_groups_edited_variants_near_threshold(
    spark, monkeypatch, threshold, width, chunk_texts, frequent
):
    monkeypatch.setattr(jaccard, "CHUNK_TEXTS", chunk_texts)
    monkeypatch.setattr(jaccard, "FREQUENT_SHINGLES", frequent)
    rng = random.Random(chunk_texts)
    variants = [generate_text(size, size).split() for size in (20, 66, 70, 130, 260)]
    for i in range(250):
        words = list(rng.choice(variants))
        for edit in range(
            rng.randint(0, 1 + int(len(words) * (1 - float(threshold)) / width))
        ):
            start = rng.randrange(len(words))
            words[start : start + rng.randint(0, 3)] = [
                f"edit{i}-{edit}"
            ] * rng.randint(0, 2)
        variants.append(words)
    texts = list(zip(rng.sample(range(999), len(variants)), map(" ".join, variants)))
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), float(threshold), width
    )
    assert sort_rows(groups_df) == sort_rows(
        brute_force(texts, Fraction(threshold), width)
    )


def test_groups_many_exact_and_near_duplicates_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CHUNK_TEXTS", 4)
    monkeypatch.setattr(lookups, "SMALL_FILE_BYTES", 0)
    monkeypatch.setattr(skew, "SHARE_ROWS", 5)
    near_duplicates = [
        f"{numbered_words(0, 100)} {numbered_words(1000 * extra, 1001 * extra)}"
        for extra in range(1, 40)
    ]
    texts = list(
        enumerate(
            near_duplicates
            + [generate_text(60, "copied")] * 40
            + [None] * 10
            + [generate_text(60, seed) for seed in range(30)]
        )
    )
    assert sort_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts))
    ) == sort_rows(brute_force(texts))


def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "CHUNK_TEXTS", 2)
    texts = [(offset, numbered_words(offset, offset + 104)) for offset in range(20)] + [
        (99, numbered_words(0, 104))
    ]
    pairs_df, members_df = find_similar_pairs(make_documents_df(spark, texts))
    min_id_by_digest = {
        bytes(row.digest): row.doc_id
        for row in members_df.orderBy("doc_id", ascending=False).collect()
    }
    actual = [
        (*sorted(min_id_by_digest[bytes(digest)] for digest in row[:2]), row.similarity)
        for row in pairs_df.collect()
    ]
    offset_pairs = itertools.combinations(range(20), 2)
    assert sorted(actual) == [
        (a, b, (100 - b + a) / (100 + b - a)) for a, b in offset_pairs if b - a <= 11
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = numbered_words(0, 50)
    low_hash_text, high_hash_text = sorted(
        ["no id", "No id"], key=lambda value: hashlib.md5(value.encode()).digest()
    )
    retained = [
        (2, text + " more"),
        (7, "alone"),
        (None, low_hash_text),
        (8, None),
        (9, None),
    ]
    duplicates = [
        (None, text),
        (3, text),
        (2, text + " more"),
        (4, text.upper()),
        (None, high_hash_text),
    ]
    assert sort_rows(
        drop_near_duplicates(make_documents_df(spark, duplicates + retained))
    ) == sort_rows(make_documents_df(spark, retained))


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
