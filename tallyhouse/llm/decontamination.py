"""Benchmark decontamination: detect and remove passages that training texts share with test items.

Words are runs of letters and digits, with ASCII letters lowercased. The benchmark items are indexed
in a suffix automaton, and each text is streamed through it to find the longest match ending at each
word. A match is a leak if it is long enough or covers enough of its item. Each task holds its own
automaton, so the corpus is not shuffled. A benchmark too large for one automaton is partitioned, at
the cost of one scan per partition and one join of the leaks back to the texts.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.arrays import (
    ALPHANUMERIC,
    TokenizedTexts,
    slice_batches,
    split_words,
)
from tallyhouse.llm.automaton import SuffixAutomaton
from tallyhouse.llm.frames import (
    digest,
    select_id_and_text,
    stored,
    pack_row,
    unpack_row_with_text,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.skew import skew_aware_join

# Bytes of benchmark text per automaton. At this size, the automaton uses about 150 MB per task.
PART_BYTES = 2 * 2**20

_SPAN_TYPE = "struct<first_word: int, end_word: int, start_byte: int, end_byte: int>"


class LeakThresholds(NamedTuple):
    """Minimum match length for a leak: the smaller of `words` and `item_share` of the item's word count."""

    words: int = 10
    item_share: float = 1.0

    def window(self, item_word_count: int) -> int:
        return max(1, min(self.words, math.ceil(self.item_share * item_word_count)))


def find_leaks(
    documents: DataFrame, items: DataFrame, limits: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Find the benchmark leaks in each document.

    `items` must have `item_id` and `text`. Returns `doc_id`, `n_words`, `n_hit` (the leaked word
    count), `spans`, `item_ids` and `longest_leak` for each row. Spans are sorted, disjoint and
    end-exclusive, with both word and UTF-8 byte offsets. Item ids are distinct and sorted as
    strings; an item with a null id still produces leaks but is not listed.

    Null documents and items have no words, and long texts are never truncated. Rows are scanned
    independently, so ids may be null or duplicated. Duplicate items have no effect, and other
    columns are ignored. Empty `items` produces no leaks, and empty `documents` produces no rows.
    """
    scanned = _scan_for_leaks(select_id_and_text(documents), items, limits)
    return scanned.select(
        "doc_id", "n_words", "n_hit", "spans", "item_ids", "longest_leak"
    )


def remove_leaks(
    documents: DataFrame,
    items: DataFrame,
    limits: LeakThresholds = LeakThresholds(),
    max_leak_ratio: float = 0.5,
) -> DataFrame:
    """Replace each span reported by `find_leaks` with a newline, keeping all columns.

    A row is dropped if its fraction of leaked words exceeds `max_leak_ratio`, or if joining the
    remaining segments creates a new leak.
    """
    texts = documents.select(pack_row(documents), col("text").cast("string"))
    scanned = _scan_for_leaks(texts, items, limits)
    repairable = scanned.where(col("n_hit").between(1, max_leak_ratio * col("n_words")))
    # Materialize the few cleaned texts before rescanning, since two scans in one task would need two Python workers.
    cleaned = stored(
        repairable.select("row", _remove_spans(col("text"), col("spans")).alias("text"))
    )
    return unpack_row_with_text(
        scanned.union(_scan_for_leaks(cleaned, items, limits)).where("n_hit = 0"),
        col("text"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans.end_byte, 0)
    ends = array_append(spans.start_byte, octet_length(text))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: text.cast("binary").substr(start + 1, end - start),
    )
    return array_join(segments.cast("array<string>"), "\n")


def _scan_for_leaks(
    texts: DataFrame, items: DataFrame, limits: LeakThresholds
) -> DataFrame:
    """Add the leak columns for `text`, in one pass per item partition. Only leaks are persisted between passes."""
    items = (
        items.select(col("item_id").cast("string"), col("text").cast("string"))
        .where("text != ''")
        .distinct()
    )
    num_partitions = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / PART_BYTES
    )

    def scan_item_partition(partition_id: int, df: DataFrame) -> DataFrame:
        partition_items = items.where(
            pmod(xxhash64("item_id", "text"), num_partitions) == partition_id
        ).toArrow()
        return df.mapInArrow(partial(_add_leaks, partition_items, limits), df.schema)

    texts = texts.withColumns({"n_words": lit(0).cast("long"), **_empty_leak_columns()})
    if num_partitions > 1:
        scan_input = texts.select("text", "n_words", *_empty_leak_columns())
        texts = _with_scan_results(
            texts,
            (scan_item_partition(i, scan_input) for i in range(1, num_partitions)),
        )
    leaked_words = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return scan_item_partition(0, texts).withColumn("n_hit", leaked_words)


def _empty_leak_columns() -> dict[str, Column]:
    return {
        "longest_leak": lit(0).cast("long"),
        "spans": array().cast(f"array<{_SPAN_TYPE}>"),
        "item_ids": array().cast("array<string>"),
    }


def _with_scan_results(texts: DataFrame, scans: Iterator[DataFrame]) -> DataFrame:
    """Run the scans sequentially and join their leaks to the texts. Spans are not yet sorted or merged."""
    text_digest = digest("text").alias("digest")
    leaks_per_scan = (
        scan.where(size("spans") > 0).select(text_digest, *_empty_leak_columns())
        for scan in scans
    )
    all_leaks = union_all(
        [stored(leaks.dropDuplicates(["digest"])) for leaks in leaks_per_scan]
    )
    array_aggs = (
        flatten(collect_list(name)).alias(name) for name in ("spans", "item_ids")
    )
    text_leaks = stored(
        all_leaks.groupBy("digest").agg(
            F.max("longest_leak").alias("longest_leak"), *array_aggs
        )
    )
    joined = skew_aware_join(
        texts.drop(*_empty_leak_columns()).select("*", text_digest),
        text_leaks,
        ["digest"],
        "left",
    )
    return joined.withColumns(
        {
            name: coalesce(name, default)
            for name, default in _empty_leak_columns().items()
        }
    ).drop("digest")


class _ItemIndex:
    """A suffix automaton over benchmark items, with the windows that end at each state.

    A window is an n-gram of an item with the minimum length that counts as a leak.
    """

    def __init__(self, items: pa.Table, limits: LeakThresholds):
        words = split_words(items["text"], ALPHANUMERIC)
        tokens, vocabulary = pd.factorize(words.hashes)
        sequences = [
            tokens[start:end].tolist()
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
        self._vocabulary = pd.Index(vocabulary)
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._shortest = min(
            (limits.window(len(sequence)) for sequence in sequences if sequence),
            default=1,
        )

        items_by_state = defaultdict(lambda: defaultdict(set))
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            window_size = limits.window(len(sequence))
            state = 0
            for position, token in enumerate(sequence, 1):
                state = automaton.suffix_state(
                    automaton.moves[state][token], window_size
                )
                if position >= window_size:
                    items_by_state[state][window_size].add(item_id)
        self._windows = [()] * len(automaton.links)
        for state in np.argsort(automaton.lengths)[1:].tolist():
            self._windows[state] = (
                *items_by_state.get(state, {}).items(),
                *self._windows[automaton.links[state]],
            )

    def leaks(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int, set]]:
        """Yield (text index, start word, end word, match length, item ids) for each occurrence of a window."""
        tokens = self._vocabulary.get_indexer(words.hashes)
        for text_idx, start, stop in self._known_stretches(tokens, words.bounds):
            for end, (state, match_length) in enumerate(
                self._automaton.matches(tokens[start:stop].tolist()), start + 1
            ):
                for window_size, item_ids in self._windows[state]:
                    if window_size <= match_length:
                        yield text_idx, end - window_size, end, match_length, item_ids

    def _known_stretches(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start, stop) for each run of in-vocabulary tokens long enough to leak.

        An out-of-vocabulary token resets the automaton, so only these runs need to be scanned.
        """
        in_vocab = tokens >= 0
        continues_run = np.zeros(len(tokens) + 1, np.bool_)
        continues_run[1:-1] = in_vocab[1:] & in_vocab[:-1]
        continues_run[bounds] = False
        starts = np.flatnonzero(in_vocab & ~continues_run[:-1])
        stops = np.flatnonzero(in_vocab & ~continues_run[1:]) + 1
        is_long_enough = stops - starts >= self._shortest
        text_indices = np.searchsorted(bounds, starts[is_long_enough], "right") - 1
        return zip(
            text_indices.tolist(),
            starts[is_long_enough].tolist(),
            stops[is_long_enough].tolist(),
        )


def _add_leaks(
    items: pa.Table, limits: LeakThresholds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = _ItemIndex(items, limits)
    for batch in slice_batches(batches):
        words = split_words(batch["text"], ALPHANUMERIC)
        results = batch.select(["spans", "item_ids", "longest_leak"]).to_pydict()
        spans = defaultdict(
            list,
            {
                text_idx: []
                for text_idx, existing in enumerate(results["spans"])
                if existing
            },
        )
        item_ids = defaultdict(set)
        for text_idx, start, end, match_length, matched_ids in index.leaks(words):
            spans[text_idx].append((start, end))
            item_ids[text_idx] |= matched_ids
            results["longest_leak"][text_idx] = max(
                results["longest_leak"][text_idx], match_length
            )
        for text_idx, new_spans in spans.items():
            results["spans"][text_idx] = _merge_spans(
                words, text_idx, results["spans"][text_idx], new_spans
            )
            results["item_ids"][text_idx] = sorted(
                item_ids[text_idx].union(results["item_ids"][text_idx]) - {None}
            )
        columns = (
            dict(zip(batch.column_names, batch.columns))
            | results
            | {"n_words": np.diff(words.bounds)}
        )
        yield pa.record_batch(columns, batch.schema)


def _merge_spans(
    words: TokenizedTexts,
    text_idx: int,
    existing: list[dict],
    new: list[tuple[int, int]],
) -> list[dict]:
    """Merge a text's existing and new spans wherever they overlap or touch.

    Word offsets in `new` are relative to the batch slice; existing and returned spans are relative to the text.
    """
    word_offset = words.bounds[text_idx]
    byte_offset = words.text_starts[text_idx]
    merged: list[list[int]] = []
    for start, end in sorted(
        new
        + [
            (word_offset + span["first_word"], word_offset + span["end_word"])
            for span in existing
        ]
    ):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [
        {
            "first_word": start - word_offset,
            "end_word": end - word_offset,
            "start_byte": words.starts[start] - byte_offset,
            "end_byte": words.ends[end - 1] - byte_offset,
        }
        for start, end in merged
    ]
