"""Language identification using a character n-gram classifier trained on labelled documents.

Each text is represented as an L2-normalized TF-IDF vector of its hashed 1- to 3-grams. Document
frequencies are computed over all labelled rows. The weights are fitted on a bounded sample of
untruncated texts, with one fifth held out for probability calibration.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, pmod, when, xxhash64

from tallyhouse.llm.arrays import (
    to_list_array,
    from_list_array,
    slice_batches,
    find_run_starts,
    sum_by_group,
)
from tallyhouse.llm.frames import select_id_and_text, stored
from tallyhouse.llm.softmax_regression import fit_temperature, fit_weights, log_softmax

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 3
# The n-gram hash and text index are packed into 32 bits, so a slice must have fewer than 2**14 texts.
_FEATURE_BITS, _SLICE_BYTES = 18, 2**18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EPOCHS, _CALIBRATION_EVERY = 2, 5


class LanguageClassifier(NamedTuple):
    """A fitted classifier. `features` lists the ids with nonzero weights; `weights` has shape (languages, features)."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float


class _SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout. Vector `i` has the entries in `bounds[i]:bounds[i + 1]`."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def fit_classifier(
    labelled: DataFrame,
    sample_rows_per_language: int = 1500,
    max_sample_chars: int = 30_000_000,
    l1: float = 0.005,
    l2: float = 0.01,
) -> LanguageClassifier:
    """Train a classifier on the rows with a non-null `lang` and at least one letter in `text`.

    Samples about `sample_rows_per_language` distinct texts per language by hash (or all of them if
    there are fewer), capped at `max_sample_chars` characters in total. If no rows qualify, the
    classifier has no languages. Raises ValueError if there are more than `MAX_LANGUAGES` labels.
    """
    examples = labelled.select(col("lang").cast("string"), col("text").cast("string"))
    examples = examples.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    idf = _inverse_document_frequencies(examples)
    sample = _sample_per_language(examples, sample_rows_per_language, max_sample_chars)
    schema = "draw long, lang string, features array<int>, values array<float>"
    sample = (
        sample.mapInArrow(partial(_vectorize_batches, idf), schema)
        .toArrow()
        .sort_by("draw")
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    (features, bounds), (values, _) = from_list_array(
        sample["features"]
    ), from_list_array(sample["values"])

    is_holdout = np.zeros(len(labels), np.bool_)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_EVERY - 1 :: _CALIBRATION_EVERY
            ]
        ] = True
    seen_features = np.flatnonzero(np.bincount(features))
    feature_indices = _build_feature_index(seen_features)[features]
    rows = [
        (feature_indices[start:end], values[start:end], label)
        for start, end, label in zip(bounds, bounds[1:], labels)
    ]
    train_rows = [rows[i] for i in np.flatnonzero(~is_holdout)]
    weights = fit_weights(
        _EPOCHS * train_rows, len(seen_features), len(languages), l1, l2
    )
    logits = np.array(
        [tf_idf @ weights[indices] for indices, tf_idf, _ in rows]
    ).reshape(len(rows), len(languages))
    temperature = fit_temperature(logits[is_holdout], labels[is_holdout])
    is_nonzero = weights.any(axis=1)
    return LanguageClassifier(
        languages.tolist(),
        idf,
        seen_features[is_nonzero],
        weights[is_nonzero].T.copy(),
        temperature,
    )


def identify_languages(
    documents: DataFrame, classifier: LanguageClassifier
) -> DataFrame:
    """Return each row's `doc_id`, predicted language `lang_pred` and calibrated probability `score`.

    Predictions use only the text, without truncation. Texts that are null or have no letters get
    `und` with a score of 0, as do all texts if the classifier has no languages. Ties are broken
    alphabetically. Ids may be null or duplicated. Other columns are ignored; empty input produces no rows.
    """
    texts = select_id_and_text(documents).withColumn(
        "text", when(col("text").rlike(_LETTER_PATTERN), col("text"))
    )
    if not classifier.languages:
        return texts.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    return texts.mapInArrow(
        partial(_predict, classifier), "doc_id long, lang_pred string, score double"
    )


def _count_ngrams(texts: pa.Array) -> _SparseVectors:
    """Count hashed n-grams in lowercased texts, treating non-letter ASCII characters as spaces."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).fill_null("").to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    code_points = np.where(
        (code_points < 0x80) & (code_points - ord("a") >= 26),
        np.uint32(ord(" ")),
        code_points,
    )
    base_keys = np.arange(len(padded) + 1, dtype=np.uint32) << _FEATURE_BITS
    text_keys = np.repeat(base_keys[:-1], [len(text) for text in padded])

    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
        keys.append(
            (text_keys[offset:] | hashes >> (32 - _FEATURE_BITS))[
                text_keys[offset:] == text_keys[: len(hashes)]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    starts = find_run_starts(keys)
    distinct = keys[starts]
    counts = np.diff(starts, append=len(keys))
    return _SparseVectors(
        (distinct % 2**_FEATURE_BITS).astype(np.int32),
        counts,
        np.searchsorted(distinct, base_keys),
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    features, counts, bounds = _count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(sum_by_group(values**2, bounds)).astype(np.float32)
    return _SparseVectors(features, values / np.repeat(norms, np.diff(bounds)), bounds)


def _inverse_document_frequencies(examples: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights. Every text is space-padded, so the maximum frequency equals the document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(2**_FEATURE_BITS, np.int64)
        for batch in slice_batches(batches, _SLICE_BYTES):
            np.add.at(doc_freqs, _count_ngrams(batch["text"]).features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    counts = examples.select("text").mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    counts = counts.groupBy("feature").agg(F.sum("holders").alias("holders")).toArrow()
    frequencies = np.zeros(2**_FEATURE_BITS)
    frequencies[counts["feature"].to_numpy()] = counts["holders"].to_numpy()
    return (1 + np.log((1 + frequencies.max()) / (1 + frequencies))).astype(np.float32)


def _sample_per_language(
    examples: DataFrame, rows_per_language: int, max_chars: int
) -> DataFrame:
    """Sample the distinct examples with the lowest hash (`draw`) per language, within the row and character budgets."""
    hashed = examples.withColumn("draw", pmod(xxhash64("lang", "text"), 2**62))
    keys = stored(
        hashed.select("lang", "draw", length("text").alias("characters")).distinct()
    )
    lang_counts = keys.groupBy("lang").count()
    if lang_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    ranked = keys.join(broadcast(lang_counts), "lang").withColumn(
        "rank", col("draw") / 2**62 * col("count")
    )
    sampled = ranked.filter(
        (col("rank") < rows_per_language) & (col("characters") <= max_chars)
    )
    sampled = sampled.toArrow().sort_by("rank")
    sampled = sampled.filter(
        np.cumsum(sampled["characters"].to_numpy(), dtype=np.int64) <= max_chars
    ).select(["draw"])
    return hashed.join(
        broadcast(examples.sparkSession.createDataFrame(sampled)), "draw"
    ).dropDuplicates(["draw"])


def _vectorize_batches(
    idf: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        features, values, bounds = _tf_idf(batch["text"], idf)
        vectors = {
            "features": to_list_array(features, bounds),
            "values": to_list_array(values, bounds),
        }
        yield pa.record_batch({"draw": batch["draw"], "lang": batch["lang"], **vectors})


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    """Map every possible feature id to its index in `features`, or -1 if absent."""
    index = np.full(2**_FEATURE_BITS, -1, np.int32)
    index[features] = np.arange(len(features))
    return index


def _predict(
    classifier: LanguageClassifier, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([*classifier.languages, UNDETERMINED])
    # Features without a weight map to index -1, which selects the appended column of zeros.
    feature_index = _build_feature_index(classifier.features).astype(np.intp)
    weights = np.pad(classifier.weights, ((0, 0), (0, 1)))
    for batch in slice_batches(batches, _SLICE_BYTES):
        features, values, bounds = _tf_idf(batch["text"], classifier.idf)
        indices = feature_index[features]
        logits = np.column_stack(
            [
                sum_by_group(lang_weights[indices] * values, bounds)
                for lang_weights in weights
            ]
        )
        probabilities = np.exp(log_softmax(logits / classifier.temperature))
        has_letter = batch["text"].is_valid().to_numpy(zero_copy_only=False)
        predictions = np.where(
            has_letter, probabilities.argmax(axis=1), len(classifier.languages)
        )
        scores = probabilities.max(axis=1) * has_letter
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": labels.take(predictions),
                "score": scores,
            }
        )
