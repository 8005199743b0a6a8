"""Test the unigram baseline against plain Python counts, and check what the log-bilinear model learns."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import language_model
from tallyhouse.llm.frames import in_fold
from tallyhouse.llm.language_model import score_documents
from tallyhouse.llm.log_bilinear import Scorer, Trainer, init_parameters
from tallyhouse.llm.queries import language_model_scores
from tests.llm.support import (
    make_documents_df,
    edge_case_texts,
    generate_text,
    read_sample_rows,
    sort_rows,
    tokenize,
)
from tests.support import data_folder


def assert_baseline(scored, texts):
    rows = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 7 == 2,
            [*tokenize(text), None],
        )
        for doc_id, text in texts
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    total = counts.total()

    def compute_metrics(tokens):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return len(tokens), sum(token in counts for token in tokens), total, score

    expected = sort_rows(
        (doc_id, held_out, *compute_metrics(tokens))
        for doc_id, held_out, tokens in rows
    )
    assert [row[:-1] for row in sort_rows(scored)] == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-10)) for row in expected
    ]
    assert all(-math.inf < row.score < 0 for row in scored)


def test_model_outperforms_exact_baseline_on_held_out_data(spark):
    scored = language_model_scores(spark, data_folder("sf0.01")).collect()
    assert_baseline(
        scored, read_sample_rows("documents", "doc_id", "text", size="sf0.01")
    )
    assert np.mean([row.score > row.base_score for row in scored if row.held_out]) > 0.9


def test_scores_edge_cases_with_joined_counts_and_multiple_shards(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CARRIED_WORDS", 20)
    monkeypatch.setattr(language_model, "SHARE_TOKENS", 10_000)
    texts = edge_case_texts() + [(i, generate_text(30, i, "xb")) for i in range(30)]
    scored = score_documents(
        make_documents_df(spark, texts, clashing=True), in_fold(7, 2)
    ).collect()
    assert_baseline(scored, texts)
    rescored = score_documents(
        make_documents_df(spark, texts[::-1]).repartition(2), in_fold(7, 2)
    ).collect()
    assert sorted(row.score for row in rescored) == pytest.approx(
        sorted(row.score for row in scored)
    )


def test_learns_word_order_and_excludes_held_out_rows_from_training(spark):
    cycle = "one two three four five six seven eight".split()
    forward = " ".join(cycle * 40)
    backward = " ".join(cycle[::-1] * 40)
    texts = [
        (doc_id, backward if doc_id < 0 else forward) for doc_id in range(-400, 200)
    ]
    scored = {
        row.doc_id: row
        for row in score_documents(
            make_documents_df(spark, texts), col("doc_id") < 0
        ).collect()
    }
    assert scored[1].base_score == pytest.approx(scored[-1].base_score)
    assert scored[-1].score < scored[1].base_score < 2 * scored[1].score


def test_probabilities_sum_to_one_and_use_both_context_tokens():
    rng, vocab_size = np.random.default_rng(1), 6
    contexts = rng.integers(vocab_size, size=(60_000, 2))
    frequencies = np.full(vocab_size, 1 / vocab_size)
    trainer = Trainer(init_parameters(vocab_size, 0), frequencies, rng)
    trainer.learn(contexts, contexts[:, 0] % 2 * 3 + contexts[:, 1] % 3)
    prev1, prev2, targets = np.indices((vocab_size,) * 3).reshape(3, -1)
    probabilities = np.exp(
        Scorer(trainer.parameters, frequencies).log_probabilities(
            np.column_stack([prev1, prev2]), targets
        )
    )
    assert probabilities.reshape(-1, vocab_size).sum(axis=1) == pytest.approx(
        1, abs=1e-5
    )
    assert probabilities[targets == prev1 % 2 * 3 + prev2 % 3].min() > 0.8


@pytest.mark.parametrize("texts", [[], [(1, "never seen")]])
def test_handles_empty_training_set(spark, texts):
    scored_df = score_documents(make_documents_df(spark, texts), lit(True))
    assert sort_rows(scored_df.drop("score")) == [(1, True, 3, 0, 0, 0.0)] * len(texts)
