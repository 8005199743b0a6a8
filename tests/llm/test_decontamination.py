"""Test the suffix automaton against substring search, and leak detection against brute-force n-gram matching."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import decontamination
from tallyhouse.llm.automaton import SuffixAutomaton
from tallyhouse.llm.decontamination import LeakThresholds, find_leaks, remove_leaks
from tallyhouse.llm.frames import stored
from tallyhouse.operators import lookups, skew
from tallyhouse.operators.frames import create_local_df
from tests.llm.support import (
    make_documents_df,
    edge_case_texts,
    generate_text,
    sort_rows,
    with_conflicting_columns,
    tokenize,
)

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force(text, items, thresholds):
    words = tokenize(text, WORD_PATTERN)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text, WORD_PATTERN)) for item_id, item_text in items
    ):
        ngram_size = thresholds.window(len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions |= set(range(start, start + ngram_size))
                item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_positions),
        sorted(map(str, item_ids - {None})),
    )


def assert_matches_brute_force(spark, texts, items, thresholds):
    documents_df = make_documents_df(spark, texts, clashing=True)
    items_df = with_conflicting_columns(create_local_df(spark, items, ITEMS_SCHEMA))
    actual = [
        (
            *row[:3],
            [
                position
                for span in row.spans
                for position in range(span.first_word, span.end_word)
            ],
            row.item_ids,
        )
        for row in find_leaks(documents_df, items_df, thresholds).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force(text, items, thresholds)) for doc_id, text in texts
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=30))
def test_automaton_finds_longest_match_at_each_position(sequences, text):
    def longest_match_length(end):
        return max(
            (
                end - start
                for start in range(end)
                if any(text[start:end] in sequence for sequence in sequences)
            ),
            default=0,
        )

    assert [length for _, length in SuffixAutomaton(sequences).matches(text)] == [
        longest_match_length(end + 1) for end in range(len(text))
    ]


@pytest.mark.parametrize(
    "limits, part_bytes", [(LeakThresholds(), 10**6), (LeakThresholds(8, 0.75), 150)]
)
def test_find_leaks_matches_brute_force_with_and_without_chunking(
    spark, monkeypatch, limits, part_bytes
):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    rng = random.Random(0)

    def make_random_text(num_words):
        return "".join(
            rng.choice(["a", "B", "b", "é7"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(num_words)
        )

    items = [
        (i, make_random_text(num_words))
        for i, num_words in enumerate([5, 6, 7, 9, 10, 10, 11, 12, 20, 40, 60, 6])
    ]
    assert_matches_brute_force(
        spark,
        [(i, make_random_text(rng.randrange(300))) for i in range(120)],
        items,
        limits,
    )


def test_find_leaks_handles_edge_case_documents_and_items(spark):
    suffix = generate_text(30_000, "long")[-200:]
    items = [
        (1, None),
        (2, "?!"),
        (None, "one"),
        (10, suffix),
        (10, suffix),
        (9, suffix),
        (9, generate_text(80, "repeated")),
    ]
    assert_matches_brute_force(spark, edge_case_texts(), items, LeakThresholds())
    assert_matches_brute_force(spark, edge_case_texts()[:4], [], LeakThresholds())
    assert_matches_brute_force(spark, [], items, LeakThresholds())


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_chunking_removes_same_spans_without_materializing_clean_text(
    spark, monkeypatch, broadcast_bytes
):
    items = [(i, generate_text(20, f"item {i}")) for i in range(6)]
    contaminated = [
        (i, f"{generate_text(90, i)} {item} {items[i - 1][1]}") for i, item in items
    ]
    documents_df = make_documents_df(
        spark, edge_case_texts() + contaminated * 2, clashing=True
    )
    items_df = create_local_df(spark, items, ITEMS_SCHEMA)
    expected = sort_rows(remove_leaks(documents_df, items_df))
    stored_text_counts = []

    def stored_spy(df):
        stored_df = stored(df)
        stored_text_counts.append(
            stored_df.count() if "text" in stored_df.columns else 0
        )
        return stored_df

    monkeypatch.setattr(decontamination, "stored", stored_spy)
    monkeypatch.setattr(decontamination, "PART_BYTES", 250)
    monkeypatch.setattr(lookups, "SMALL_FILE_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "SHARE_ROWS", 1)
    assert sort_rows(remove_leaks(documents_df, items_df)) == expected
    assert len(stored_text_counts) > 3 and sum(stored_text_counts) == 2 * len(
        contaminated
    )


def test_removes_leaked_spans_and_drops_heavily_contaminated_documents(spark):
    item = "a b c d e f g h i j k"
    prefix = "Été " * 20
    suffix = " fin" * 20
    texts = [
        (1, f"{prefix}{item.upper()},{suffix}"),
        (2, f"{item} and little else"),
        (3, f"{prefix}a b c d e {item} f g h i j{suffix}"),
        (4, item[4:]),
    ]
    cleaned_df = remove_leaks(
        make_documents_df(spark, texts),
        create_local_df(spark, [(0, item)], ITEMS_SCHEMA),
    )
    assert sort_rows(cleaned_df) == sort_rows(
        make_documents_df(spark, [(1, f"{prefix}\n,{suffix}"), texts[3]])
    )
