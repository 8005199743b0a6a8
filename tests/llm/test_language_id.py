"""Test the language classifier's held-out accuracy, sparsity and calibration."""

import zlib

import numpy as np
import pytest

from tallyhouse.llm.language_id import fit_classifier, identify_languages
from tallyhouse.llm.queries import document_languages
from tallyhouse.llm.softmax_regression import fit_temperature, fit_weights
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    edge_case_texts,
    generate_text,
    read_sample_rows,
    sort_rows,
)
from tests.support import data_folder


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    languages = dict(read_sample_rows("documents", "doc_id", "lang", size="sf0.01"))
    predictions = document_languages(spark, data_folder("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in languages
    }
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == languages[row.doc_id] for row in held_out])
    assert accuracy > 0.97
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)


def test_handles_edge_cases_and_rare_language_with_small_training_sample(spark):
    counts = {"xa": 400, "xb": 40, "xc": 6}
    labelled = [
        (0, generate_text(40, seed, lang), lang)
        for lang, count in counts.items()
        for seed in range(count)
    ]
    unusable = [
        (0, None, "none"),
        (0, "123", "digits"),
        (0, generate_text(40, "unlabelled"), None),
    ]
    classifier = fit_classifier(
        make_documents_df(spark, labelled * 2 + unusable, clashing=True),
        sample_rows_per_language=20,
    )
    assert classifier.languages == list(SYLLABLES)

    # The test rows are deliberately mislabelled: prediction must ignore the label.
    test_rows = [
        (i, generate_text(12, "fresh", lang).upper(), "xb")
        for i, lang in enumerate(SYLLABLES)
    ]
    texts = [*test_rows, (3, "12 + 3 = ½ \U0001f600"), *edge_case_texts()]
    predictions = identify_languages(
        make_documents_df(spark, texts, clashing=True), classifier
    ).collect()
    lang_by_id = {row.doc_id: row.lang_pred for row in predictions}
    assert [lang_by_id[doc_id] for doc_id in (0, 1, 2, 1005, 3, 1000, 1001, 1002)] == [
        "xa",
        "xb",
        "xc",
        "xa",
        *["und"] * 4,
    ]
    assert len(predictions) == len(texts)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        for row in predictions
    )


def test_handles_empty_training_set(spark):
    classifier = fit_classifier(make_documents_df(spark, []))
    assert sort_rows(
        identify_languages(make_documents_df(spark, [(1, "words")]), classifier)
    ) == [(1, "und", 0.0)]
    assert identify_languages(make_documents_df(spark, []), classifier).isEmpty()


def test_l1_penalty_selects_only_informative_features():
    rng = np.random.default_rng(0)
    examples = [
        (np.array([label, rng.integers(2, 400)]), np.ones(2), label)
        for label in rng.integers(2, size=800)
    ]
    assert np.flatnonzero(
        fit_weights(examples, 400, 2, l1=1.0, l2=0.1).any(axis=1)
    ).tolist() == [0, 1]
    assert fit_weights(examples, 400, 2, l1=0.0, l2=0.1).any(axis=1).sum() > 300


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
