"""Test bucket bounds against exhaustive search, tokenization against tiktoken, and batch packing invariants."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import packing
from tallyhouse.llm.packing import (
    find_optimal_bucket_bounds,
    pack_documents,
    pack_sequences,
)
from tallyhouse.llm.queries import packed_batches
from tallyhouse.llm.tokens import (
    SPLIT_PATTERN,
    token_id_dtype,
    read_vocabulary,
    tokenize_documents,
)
from tallyhouse.operators.frames import create_local_df
from tests.llm.support import (
    make_documents_df,
    edge_case_texts,
    read_sample_rows,
    sort_rows,
)
from tests.support import data_folder


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def encode(vocabulary):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
    )
    return lambda text: [*encoding.encode_ordinary(text or ""), len(vocabulary)]


def assert_well_packed(rows, lengths, max_length, batch_tokens):
    expected_sequences = [
        (doc_id, start, min(max_length, size - start))
        for doc_id, size in lengths
        for start in range(0, size, max_length)
    ]
    assert sort_rows(row[:3] for row in rows) == sort_rows(expected_sequences)
    bounds = sorted({row.padded_length for row in rows})
    batches = defaultdict(list)
    for row in rows:
        assert (
            row.padded_length
            == bounds[row.bucket]
            == min(bound for bound in bounds if bound >= row.n_tokens)
        )
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots)))
        assert len(slots) * length <= batch_tokens
        assert (
            len(slots) == batch_tokens // length
            or (batch_id + 1, length) not in batches
        )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=8),
    st.integers(1, 4),
)
def test_bucket_bounds_minimize_padding(histogram, num_buckets):
    def count_padded_tokens(bounds):
        return sum(
            count * min(bound for bound in bounds if bound >= length)
            for length, count in histogram.items()
        )

    candidates = itertools.combinations_with_replacement(histogram, num_buckets - 1)
    bounds = find_optimal_bucket_bounds(histogram, num_buckets)
    assert len(bounds) <= num_buckets
    assert count_padded_tokens(bounds) == min(
        count_padded_tokens([*inner, max(histogram)]) for inner in candidates
    )


def test_per_word_tokenization_matches_full_text_tokenization(
    spark, vocabulary, encode
):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "\n",
        " ",
        "'s",
        "the",
        "é",
        "12",
        "!",
        "\U0001f600",
        "<|endoftext|>",
    ]
    texts = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(12)))) for i in range(2000)
    ]
    sequences_df = tokenize_documents(make_documents_df(spark, texts), vocabulary, 1000)
    actual = [
        (*row[:3], np.frombuffer(row.token_ids, token_id_dtype(vocabulary)).tolist())
        for row in sequences_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, 0, len(encode(text)), encode(text)) for doc_id, text in texts
    )


def test_long_whitespace_run_does_not_overflow_tokenizer(spark, vocabulary):
    assert (
        tokenize_documents(
            make_documents_df(spark, [(1, " " * 2_000_000 + "x")]), vocabulary, 1000
        ).count()
        == 2001
    )


def test_sample_data_satisfies_packing_invariants(spark, encode):
    lengths = [
        (doc_id, len(encode(text)))
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    ]
    assert_well_packed(
        packed_batches(spark, data_folder("sf0.001")).collect(), lengths, 4096, 65_536
    )


def test_packing_preserves_all_tokens_for_edge_cases(spark, vocabulary, encode):
    packed = pack_documents(
        make_documents_df(spark, edge_case_texts(), clashing=True),
        vocabulary,
        512,
        3,
        2000,
    ).collect()
    assert_well_packed(
        packed,
        [(doc_id, len(encode(text))) for doc_id, text in edge_case_texts()],
        512,
        2000,
    )
    sequences = sorted(
        (row.token_start, row.token_ids) for row in packed if row.doc_id == 1005
    )
    assert [
        token for _, ids in sequences for token in np.frombuffer(ids, np.uint16)
    ] == encode(dict(edge_case_texts())[1005])
    assert pack_documents(make_documents_df(spark, []), vocabulary).isEmpty()


def test_skewed_bucket_is_packed_deterministically(spark, monkeypatch):
    monkeypatch.setattr(packing, "LANE_ROWS", 20)
    lengths = [(i, 7 if i % 3 == 0 else 1 + i % 90) for i in range(900)] + [
        (None, 7)
    ] * 50
    sequences = [
        (doc_id, start, min(size - start, 64), b"")
        for doc_id, size in lengths
        for start in range(0, size, 64)
    ]
    sequences_df = create_local_df(
        spark,
        sequences,
        "doc_id long, token_start long, n_tokens long, token_ids binary",
    )
    packed = pack_sequences(sequences_df, 5, 200).collect()
    assert_well_packed(packed, lengths, 64, 200)
    assert sort_rows(pack_sequences(sequences_df.repartition(5), 5, 200)) == sort_rows(
        packed
    )
