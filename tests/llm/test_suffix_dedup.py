"""Test the loser tree merge against sorting, and substring deduplication against a brute-force sliding window."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import suffix_dedup
from tallyhouse.llm.queries import repeated_passages
from tallyhouse.llm.string_merge import (
    front_decode,
    front_encode,
    merge,
    common_prefix_lengths,
)
from tallyhouse.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.support import (
    make_documents_df,
    edge_case_texts,
    generate_text,
    read_sample_rows,
    sort_rows,
)
from tests.support import data_folder


def brute_force(texts, min_length):
    seen = set()
    for doc_id, text in sorted(texts, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), sum(duplicate_mask), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(df, texts, min_length):
    rows = remove_duplicate_substrings(df, min_length).collect()
    actual = [(*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in rows]
    assert sort_rows(actual) == sort_rows(brute_force(texts, min_length))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(*[st.sampled_from([0, 1, 255])] * 4), max_size=9),
        min_size=1,
        max_size=7,
    )
)
def test_merging_front_coded_runs_returns_sort_order_and_common_prefix_lengths(runs):
    matrices = [np.array(sorted(run), np.uint8).reshape(-1, 4) for run in runs]
    encoded_runs = [front_encode(matrix) for matrix in matrices]
    order, prefix_lengths = merge(encoded_runs, 4)
    merged = np.concatenate([front_decode(run, 4) for run in encoded_runs])[order]
    assert list(map(tuple, merged.tolist())) == sorted(
        string for run in runs for string in run
    )
    assert prefix_lengths.tolist() == common_prefix_lengths(merged).tolist()


def test_sample_results_match_brute_force(spark):
    expected = brute_force(read_sample_rows("documents", "doc_id", "text"), 100)
    digests = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest()) for row in expected
    ]
    assert sort_rows(repeated_passages(spark, data_folder("sf0.001"))) == sort_rows(
        digests
    )


def test_handles_edge_case_rows_and_duplicates_at_length_threshold(spark):
    passage = generate_text(60, "passage")
    boundary_cases = [
        passage,
        f"<{passage[:99]}>",
        f"<{passage[:100]}>",
        passage[:50],
        passage[50:100],
        "ab" * 200,
        "é" * 51,
    ]
    texts = edge_case_texts() + list(
        enumerate([*boundary_cases, passage[200:300] + passage[:100]])
    )
    assert_matches_brute_force(
        make_documents_df(spark, texts, clashing=True), texts, 100
    )


@pytest.mark.parametrize(
    "length, fan_out, hot_anchor", [(100, 512, 10**6), (100, 3, 4), (40, 2, 8)]
)
def test_deduplicates_random_fragments_with_multiple_blocks_levels_and_hot_anchors(
    spark, monkeypatch, length, fan_out, hot_anchor
):
    for name, value in {
        "BLOCK_BYTES": 4000,
        "FAN_OUT": fan_out,
        "HOT_ANCHOR": hot_anchor,
    }.items():
        monkeypatch.setattr(suffix_dedup, name, value)
    rng = random.Random(length)
    source = (
        generate_text(300, "source") + "".join(rng.choices("\0a", k=600)) + "xyz" * 60
    )

    def sample_fragment():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(length // 2, 2 * length)]

    texts = [
        (doc_id, "".join(sample_fragment() for _ in range(rng.randint(0, 5))))
        for doc_id in rng.sample(range(999), 150)
    ]
    assert_matches_brute_force(make_documents_df(spark, texts), texts, length)


@pytest.mark.parametrize("texts", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, texts):
    assert_matches_brute_force(make_documents_df(spark, texts), texts, 100)
