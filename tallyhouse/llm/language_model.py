"""Score documents with a neural language model trained on the corpus itself, plus a unigram baseline.

Texts are split on whitespace, ASCII-lowercased and terminated with an end-of-text (EOS) token. The
network predicts units: EOS, each of the most frequent words, and for any other word a suffix class
hashed from its last two bytes. A class's probability is split among its words by add-one smoothed
counts, with mass reserved for an unseen word, so the model is normalized for any vocabulary size.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    sizes_to_bounds,
    slice_batches,
    mix64,
    split_words,
    sum_by_group,
    to_utf8_bytes,
)
from tallyhouse.llm.frames import select_id_and_text, get_most_frequent, stored
from tallyhouse.llm.log_bilinear import Scorer, Trainer, init_parameters
from tallyhouse.storage.scratch import checkpointed

# Maximum number of word counts shipped in the task closure. The remaining counts are looked up by a join.
CARRIED_WORDS = 300_000
# Approximate number of training tokens per model replica.
SHARE_TOKENS = 4_000_000

# Unit id layout: suffix classes, then EOS, then frequent words.
_ENDINGS, _WORD_UNITS = 511, 1536
_END_TOKEN = _ENDINGS
_ENCODED_SCHEMA = "doc_id long, held_out boolean, units binary, n_known long, log_counts double, rare_words array<long>"


class _Vocabulary(NamedTuple):
    """The top words in descending order of frequency, and training set totals."""

    words: np.ndarray
    counts: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int
    unit_weights: np.ndarray

    @property
    def unit_frequencies(self) -> np.ndarray:
        return self.unit_weights / self.unit_weights.sum()


def score_documents(
    documents: DataFrame, held_out: Column, epochs: int = 2, seed: int = 0
) -> DataFrame:
    """Train on every token of the rows that are not `held_out`, and score all rows.

    Returns per row: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), the corpus's
    `train_tokens`, and the text's log10-probability under add-one unigrams (`base_score`) and under
    the network (`score`). Training texts are hash-partitioned. Each epoch trains one replica per
    partition and averages them, so the model does not depend on how the input is partitioned.

    A null or empty text is a single EOS token, and texts are never truncated. Ids may be null.
    Duplicate rows are each counted and scored, but are deduplicated to train the network. With no
    training data, every token is unknown. Other columns are ignored; empty input gives empty output.
    """
    texts = select_id_and_text(documents, held_out.eqNullSafe(True).alias("held_out"))
    train_texts = texts.where(~col("held_out")).select("text")
    counts = train_texts.mapInArrow(_count_words, "word long, ending short, count long")
    counts = stored(
        counts.groupBy("word").agg(
            F.min("ending").alias("ending"), F.sum("count").alias("count")
        )
    )
    vocabulary = _vocabulary(counts, train_texts.count())
    encoded = texts.mapInArrow(partial(_encode, vocabulary), _ENCODED_SCHEMA)
    encoded = stored(encoded.withColumn("row", monotonically_increasing_id()))

    train_partitions = _partition_for_training(
        encoded.where(~col("held_out")), vocabulary.tokens
    )
    parameters = init_parameters(len(vocabulary.unit_weights), seed)
    for epoch in range(epochs):
        parameters = _train_epoch(
            train_partitions, parameters, vocabulary, (seed, epoch)
        )
    scored = encoded.drop("rare_words").mapInArrow(
        partial(_score, parameters, vocabulary.unit_weights),
        "doc_id long, held_out boolean, n_known long, log_counts double, row long, n_tokens long, log_units double",
    )

    rare_stats = (
        encoded.select("row", explode("rare_words").alias("word"))
        .join(counts, "word")
        .groupBy("row")
    )
    rare_stats = rare_stats.agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
    )
    log_counts = col("log_counts") + zeroifnull("log_rare")
    log_total = math.log10(vocabulary.tokens + vocabulary.distinct_tokens + 1)
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
        lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_units")).alias("score"),
    )


def _hash_word_suffixes(words: TokenizedTexts) -> np.ndarray:
    last_byte = words.data[words.ends - 1].astype(np.uint64)
    second_last_byte = words.data[words.ends - 2] * (words.ends - words.starts > 1)
    return (mix64(last_byte << 8 | second_last_byte) % _ENDINGS).astype(np.int16)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 4 * 2**20):
        words = split_words(batch["text"])
        codes, unique_hashes = pd.factorize(words.hashes.view(np.int64))
        suffix_classes = np.zeros(len(unique_hashes), np.int16)
        suffix_classes[codes] = _hash_word_suffixes(words)
        yield pa.record_batch(
            {
                "word": unique_hashes,
                "ending": suffix_classes,
                "count": np.bincount(codes),
            }
        )


def _vocabulary(counts: DataFrame, num_texts: int) -> _Vocabulary:
    """Build the vocabulary. A unit's weight sums its words' add-one counts, plus one per class for an unseen word."""
    top_words = (
        get_most_frequent(counts, CARRIED_WORDS)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    words, suffix_classes, top_counts = (
        top_words[name].to_numpy() for name in ("word", "ending", "count")
    )
    class_weights = np.ones(_ENDINGS)
    num_tokens = num_texts
    num_distinct = min(num_texts, 1)
    for suffix_class, class_tokens, class_words in (
        counts.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    ):
        class_weights[suffix_class] += class_tokens + class_words
        num_tokens = num_tokens + class_tokens
        num_distinct = num_distinct + class_words
    word_weights = top_counts[:_WORD_UNITS] + 1
    np.subtract.at(class_weights, suffix_classes[:_WORD_UNITS], word_weights)
    weights = np.concatenate([class_weights, [num_texts + 1], word_weights])
    return _Vocabulary(words, top_counts, num_texts, num_tokens, num_distinct, weights)


def _encode(
    vocabulary: _Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as 16-bit unit ids, with totals over EOS and top words, and a list of its rare words."""
    word_index = pd.Index(vocabulary.words)
    log_counts = np.append(np.log10(vocabulary.counts + 1), 0)
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        hashes = words.hashes.view(np.int64)
        ranks = word_index.get_indexer(hashes)
        rare_indices = np.flatnonzero(ranks < 0)
        rare_bounds = np.searchsorted(rare_indices, words.bounds)
        units = np.where(
            (ranks >= 0) & (ranks < _WORD_UNITS),
            _END_TOKEN + 1 + ranks,
            _hash_word_suffixes(words),
        )
        units = np.insert(units.astype("<u2"), words.bounds[1:], _END_TOKEN)
        bounds = sizes_to_bounds(np.diff(words.bounds) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "units": [
                    units[start:end].tobytes() for start, end in zip(bounds, bounds[1:])
                ],
                "n_known": np.diff(words.bounds)
                - np.diff(rare_bounds)
                + min(vocabulary.texts, 1),
                "log_counts": sum_by_group(log_counts[ranks], words.bounds)
                + math.log10(vocabulary.texts + 1),
                "rare_words": to_list_array(hashes[rare_indices], rare_bounds),
            }
        )


def _extract_contexts_and_targets(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's context and target unit, and the text boundaries. Contexts are left-padded with EOS."""
    encoded = to_utf8_bytes(batch["units"])
    units = np.frombuffer(b"".join(encoded), "<u2").astype(np.intp)
    lag1 = np.roll(units, 1)
    lag2 = np.where(lag1 == _END_TOKEN, _END_TOKEN, np.roll(units, 2))
    return (
        np.column_stack([lag1, lag2]),
        units,
        sizes_to_bounds([len(text) // 2 for text in encoded]),
    )


def _partition_for_training(encoded: DataFrame, tokens: int) -> DataFrame:
    """Deduplicate and hash-partition the texts so each partition is representative, regardless of input order."""
    deduplicated = encoded.select(
        xxhash64("doc_id", "units").alias("draw"), "units"
    ).dropDuplicates(["draw"])
    return checkpointed(
        deduplicated.repartition(
            tokens // SHARE_TOKENS + 1, "draw"
        ).sortWithinPartitions("draw")
    )


def _train_epoch(
    train_partitions: DataFrame,
    parameters: np.ndarray,
    vocabulary: _Vocabulary,
    seeds: tuple[int, int],
) -> np.ndarray:
    """Train one replica per partition for an epoch and return the token-weighted average of their parameters."""
    frequencies = vocabulary.unit_frequencies

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(
            parameters,
            frequencies,
            np.random.default_rng([*seeds, TaskContext.get().partitionId()]),
        )
        num_tokens = 0
        for batch in slice_batches(batches, column="units"):
            contexts, units, _ = _extract_contexts_and_targets(batch)
            trainer.learn(contexts, units)
            num_tokens += len(units)
        if num_tokens:
            indices = np.arange(len(parameters))
            weights = np.full(len(parameters), num_tokens)
            yield pa.record_batch(
                {"number": indices, "value": trainer.parameters, "tokens": weights}
            )

    replicas = train_partitions.select("units").mapInArrow(
        train_replica, "number long, value float, tokens long"
    )
    weighted_mean = F.sum(col("value").cast("double") * col("tokens")) / F.sum("tokens")
    averaged = (
        replicas.groupBy("number")
        .agg(weighted_mean.cast("float").alias("value"))
        .toArrow()
        .sort_by("number")
    )
    return averaged["value"].to_numpy() if len(averaged) else parameters


def _score(
    parameters: np.ndarray, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum log10(unit probability / unit weight) per text. Adding the words' log-counts gives the final score."""
    scorer, log_weights = None, np.log(weights)
    for batch in slice_batches(batches, column="units"):
        scorer = scorer or Scorer(parameters, weights / weights.sum())
        contexts, units, bounds = _extract_contexts_and_targets(batch)
        log_units = sum_by_group(
            scorer.log_probabilities(contexts, units) - log_weights[units], bounds
        ) / math.log(10)
        with_token_counts = batch.drop_columns("units").append_column(
            "n_tokens", np.diff(bounds)
        )
        yield with_token_counts.append_column("log_units", log_units)
