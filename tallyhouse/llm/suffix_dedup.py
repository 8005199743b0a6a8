"""Exact substring deduplication that keeps first occurrences, using a distributed merge sort of suffixes.

1. Pack the texts into blocks of a few megabytes, regardless of id or content.
2. Count the anchor fingerprints (see `suffixes`). A suffix whose anchor occurs only once has a
   unique prefix and does not need to be sorted.
3. Sort each block's remaining suffixes and hash-partition them by their leading bytes into
   front-coded runs. Each node merges the runs it receives with a loser tree. With more than
   `FAN_OUT` blocks the merge takes several levels, which keeps runs long at any corpus size.
4. When equal windows reach the same node, record the later ones as spans and forward only the
   earliest. Finally, group the spans by block and remove them from the texts.

Hashes are used only for filtering and partitioning. Bytes are removed only after an exact comparison.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, monotonically_increasing_id

from tallyhouse.llm.arrays import (
    to_list_array,
    sizes_to_bounds,
    slice_batches,
    mix64,
    find_run_starts,
    sum_by_group,
    to_utf8_bytes,
)
from tallyhouse.llm.frames import select_id_and_text
from tallyhouse.llm.suffixes import (
    ANCHOR_BYTES,
    SORT_BATCH_SIZE,
    SPAN_DTYPE,
    Suffixes,
    encode_runs,
    find_anchors,
    merge_runs,
    find_duplicate_windows,
    sort_suffixes,
    hash_windows,
)
from tallyhouse.storage.scratch import checkpointed

BLOCK_BYTES = 4 * 2**20
FAN_OUT = 512
# To avoid skew, anchors that occur more often than this have each window partitioned by a hash of all its bytes.
HOT_ANCHOR = 20_000

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"node": pa.int64(), "run": pa.binary(), "spans": pa.binary()}
)
_MESSAGE_SCHEMA = "node long, run binary, spans binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


class _ButterflyNetwork(NamedTuple):
    """Butterfly routing network: each level sets one digit of a suffix's node id to the target's digit."""

    base: int
    levels: int

    @property
    def nodes(self) -> int:
        return self.base**self.levels

    def next_nodes(self, node: int, level: int, suffixes: Suffixes) -> np.ndarray:
        stride = self.base**level
        targets = suffixes.places["target"].astype(np.int64)
        return (
            node + (targets // stride % self.base - node // stride % self.base) * stride
        )


def remove_duplicate_substrings(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove every UTF-8 byte covered by a `length`-byte substring that also occurs earlier in the input.

    Occurrences are ordered by document id, then by offset, and never cross document boundaries.
    Each output row has `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` as end-exclusive
    byte ranges, and the `kept` bytes. A removal may split a multi-byte character.

    Null texts count as empty, and long texts are never truncated. Null ids sort last. Rows with the
    same id, including duplicate rows, are taken in read order. Other columns are ignored, and empty
    input yields empty output.
    """
    if not ANCHOR_BYTES < length <= 1024:
        raise ValueError(f"The length must be above {ANCHOR_BYTES} and at most 1024")
    blocks = select_id_and_text(documents).mapInArrow(
        _pack_blocks, "doc_ids array<long>, sizes array<long>, data binary"
    )
    blocks = checkpointed(blocks.withColumn("block", monotonically_increasing_id()))
    total_bytes = (
        blocks.select(explode("sizes").alias("size")).agg(F.sum("size")).first()[0] or 0
    )
    min_nodes = max(math.ceil(total_bytes / BLOCK_BYTES), 2)
    levels = math.ceil(math.log(min_nodes, FAN_OUT))
    network = _ButterflyNetwork(math.ceil(min_nodes ** (1 / levels)), levels)

    anchors = blocks.mapInArrow(
        partial(_count_anchors, length), "fingerprint long, block long, count long"
    )
    occurrences = F.sum("count").over(Window.partitionBy("fingerprint"))
    repeated_anchors = anchors.withColumn("count", occurrences).where("count > 1")

    by_block = blocks.groupBy("block")
    messages = by_block.cogroup(repeated_anchors.groupBy("block")).applyInArrow(
        lambda block, block_anchors: _sort_block(block, block_anchors, length, network),
        _MESSAGE_SCHEMA,
    )
    for level in range(1, levels):
        messages = _relay_messages(messages, length, network, level)
    spans = messages.groupBy("node").applyInArrow(
        lambda node_messages: _group_spans_by_block(node_messages, length),
        "block long, spans binary",
    )
    return by_block.cogroup(spans.groupBy("block")).applyInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, BLOCK_BYTES):
        texts = to_utf8_bytes(batch["text"])
        doc_ids = to_list_array(batch["doc_id"], sizes_to_bounds([len(batch)]))
        data = zstandard.compress(b"".join(texts), 1)
        yield pa.record_batch(
            {
                "doc_ids": doc_ids,
                "sizes": [[len(text) for text in texts]],
                "data": [data],
            }
        )


def _unpack_block(
    blocks: pa.Table | pa.RecordBatch, row: int = 0
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return a block's id, decompressed bytes and text sizes."""
    data = np.frombuffer(zstandard.decompress(blocks["data"][row].as_py()), np.uint8)
    return blocks["block"][row].as_py(), data, blocks["sizes"][row].values.to_numpy()


def _count_anchors(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, data, sizes in (
        _unpack_block(batch, row) for batch in batches for row in range(len(batch))
    ):
        for _, fingerprints in find_anchors(data, sizes, length):
            distinct, counts = np.unique(
                fingerprints.view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                {
                    "fingerprint": distinct,
                    "block": np.full_like(distinct, block_id),
                    "count": counts,
                }
            )


def _sort_block(
    block: pa.Table, repeated_anchors: pa.Table, length: int, network: _ButterflyNetwork
) -> pa.Table:
    """Sort a block's suffixes with repeated anchors, deduplicate them locally, and partition the rest by node."""
    block_id, data, sizes = _unpack_block(block)
    doc_ids = block["doc_ids"][0].values.fill_null(np.iinfo(np.int64).max).to_numpy()
    node = int(mix64(np.array([block_id], np.uint64))[0] % network.nodes)
    repeated_fingerprints = repeated_anchors["fingerprint"].to_numpy().view(np.uint64)
    hot_fingerprints = repeated_fingerprints[
        repeated_anchors["count"].to_numpy() > HOT_ANCHOR
    ]

    runs, spans = [], []
    for locations, fingerprints in find_anchors(data, sizes, length):
        locations["block"] = block_id
        locations["doc_id"] = doc_ids[
            np.searchsorted(np.cumsum(sizes), locations["offset"], "right")
        ]
        locations["target"] = np.where(
            pd.Index(fingerprints).isin(hot_fingerprints),
            network.nodes,
            fingerprints % network.nodes,
        )
        suffixes = sort_suffixes(
            data, locations[pd.Index(fingerprints).isin(repeated_fingerprints)], length
        )
        duplicate_spans, first_seen_mask = find_duplicate_windows(suffixes)
        spans.append(duplicate_spans)
        for batch in _split_hot_anchors(data, suffixes, first_seen_mask, network.nodes):
            runs.extend(encode_runs(batch, network.next_nodes(node, 0, batch)))
    return _build_messages(node, runs, spans)


def _split_hot_anchors(
    data: np.ndarray, suffixes: Suffixes, first_seen_mask: np.ndarray, num_nodes: int
) -> Iterator[Suffixes]:
    """Yield the suffixes that hold the first occurrence of a window.

    Hot suffixes, marked by a target of `num_nodes`, are expanded into one suffix per such window.
    """
    length = suffixes.strings.shape[1]
    is_hot = suffixes.places["target"] == num_nodes
    yield suffixes.take(np.flatnonzero(first_seen_mask.any(axis=0) & ~is_hot))
    lookbacks, rows = np.nonzero(first_seen_mask & is_hot)
    for start in range(0, len(rows), SORT_BATCH_SIZE):
        locations = suffixes.places[rows[start : start + SORT_BATCH_SIZE]]
        locations["offset"] = (
            locations["offset"] - lookbacks[start : start + SORT_BATCH_SIZE]
        )
        locations["nearest"] = locations["farthest"] = 0
        locations["target"] = (
            hash_windows(data, locations["offset"], length) % num_nodes
        )
        yield sort_suffixes(data, locations, length)


def _build_messages(
    node: int, runs: Iterable[tuple[int, bytes]], spans: list[np.ndarray]
) -> pa.Table:
    """Build messages that send runs to their next nodes and keep duplicate spans on `node` until the last level."""
    rows = [{"node": target, "run": run} for target, run in runs]
    return pa.Table.from_pylist(
        [*rows, {"node": node, "spans": b"".join(part.tobytes() for part in spans)}],
        _MESSAGE_ARROW_SCHEMA,
    )


def _merge_messages(
    node_messages: pa.Table, length: int
) -> tuple[np.ndarray, Suffixes | None]:
    """Merge a node's runs and return all its duplicate spans and the suffixes that still hold a first occurrence."""
    pending_spans = np.frombuffer(
        b"".join(node_messages["spans"].drop_null().to_pylist()), SPAN_DTYPE
    )
    if not (runs := node_messages["run"].drop_null().to_pylist()):
        return pending_spans, None
    suffixes = merge_runs(runs, length)
    new_spans, first_seen_mask = find_duplicate_windows(suffixes)
    return np.concatenate([pending_spans, new_spans]), suffixes.take(
        np.flatnonzero(first_seen_mask.any(axis=0))
    )


def _relay_messages(
    messages: DataFrame, length: int, network: _ButterflyNetwork, level: int
) -> DataFrame:
    def merge_and_forward(node_messages: pa.Table) -> pa.Table:
        node, (spans, remaining) = node_messages["node"][0].as_py(), _merge_messages(
            node_messages, length
        )
        return _build_messages(
            node,
            (
                encode_runs(remaining, network.next_nodes(node, level, remaining))
                if remaining
                else []
            ),
            [spans],
        )

    return messages.groupBy("node").applyInArrow(merge_and_forward, _MESSAGE_SCHEMA)


def _group_spans_by_block(node_messages: pa.Table, length: int) -> pa.Table:
    spans, _ = _merge_messages(node_messages, length)
    spans = spans[np.argsort(spans["block"])]
    starts = find_run_starts(spans["block"])
    payloads = [part.tobytes() for part in np.split(spans, starts)[1:]]
    return pa.table(
        {"block": spans["block"][starts], "spans": pa.array(payloads, pa.binary())}
    )


def _remove_spans(block: pa.Table, found: pa.Table) -> pa.Table:
    _, data, sizes = _unpack_block(block)
    bounds = sizes_to_bounds(sizes)
    spans = np.frombuffer(b"".join(found["spans"].to_pylist()), SPAN_DTYPE)
    spans = spans[np.argsort(spans["start"])]
    max_ends = np.maximum.accumulate(spans["end"])
    doc_indices = np.searchsorted(bounds, spans["start"], "right") - 1
    is_new_span = np.ones(len(spans), np.bool_)
    is_new_span[1:] = (spans["start"][1:] > max_ends[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    starts = spans["start"][is_new_span].astype(np.int64)
    ends = max_ends[np.roll(is_new_span, -1)]
    doc_indices = doc_indices[is_new_span]

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_bounds = np.searchsorted(doc_indices, np.arange(len(bounds)))
    removed_sizes = sum_by_group(ends - starts, span_bounds).astype(np.int64)
    doc_spans = pa.StructArray.from_arrays(
        [starts - bounds[doc_indices], ends - bounds[doc_indices]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_bytes": sizes,
            "n_removed": removed_sizes,
            "spans": to_list_array(doc_spans, span_bounds),
            "kept": [
                text.tobytes()
                for text in np.split(
                    retained_bytes, np.cumsum(sizes - removed_sizes)[:-1]
                )
            ],
        }
    )
