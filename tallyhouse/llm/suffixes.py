"""Sparse suffix array that finds every duplicate window of a given length.

A window's anchor is its minimizer: the 32-byte substring with the lowest hash. Equal windows have
their anchors at the same relative offset, and neighboring windows usually share one, so only
suffixes that start at anchors need sorting: about one in 35 for 100-byte windows. Each suffix
represents the windows that start `nearest` to `farthest` bytes before it, and stores those bytes
as its left context.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sliding_uint64_view,
    find_run_starts,
)
from tallyhouse.llm.string_merge import (
    FrontCoded,
    front_decode,
    front_encode,
    prefix_mask,
    merge,
    common_prefix_lengths,
    argsort_strings,
)

ANCHOR_BYTES = 32
# Approximate number of suffixes sorted per batch.
SORT_BATCH_SIZE = 2**17

# A suffix's start position, the windows it represents, and the target node where it is checked for duplicates.
LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("block", "<i8"),
        ("offset", "<u4"),
        ("nearest", "<u2"),
        ("farthest", "<u2"),
        ("target", "<u4"),
    ]
)
SPAN_DTYPE = np.dtype([("block", "<i8"), ("start", "<u4"), ("end", "<u4")])

_PIECE, _POSITION_BITS = 2**15, 17
_NO_WINDOW = np.uint64(2**64 - 1)


class Suffixes(NamedTuple):
    """Sorted suffixes with their locations, longest common prefix (LCP) array and reversed left contexts."""

    places: np.ndarray
    strings: np.ndarray
    shared: np.ndarray
    before: np.ndarray

    def take(self, rows: np.ndarray) -> "Suffixes":
        strings = self.strings[rows]
        return Suffixes(
            self.places[rows],
            strings,
            common_prefix_lengths(strings),
            self.before[rows],
        )


def find_anchors(
    data: np.ndarray, sizes: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of anchor locations and fingerprints for concatenated texts of the given sizes."""
    window_counts = np.maximum(sizes - length + 1, 0)
    crosses_end = np.repeat(
        np.tile([False, True], len(sizes)),
        np.column_stack([window_counts, sizes - window_counts]).ravel(),
    )
    chunk_starts = range(0, len(data) - length + 1, _PIECE)
    batch = []
    batch_size = 0
    for start in chunk_starts:
        locations, fingerprints = _find_chunk_anchors(
            data[start : start + _PIECE + length - 1], crosses_end[start:], length
        )
        locations["offset"] += start
        batch.append((locations, fingerprints))
        batch_size += len(locations)
        if batch_size >= SORT_BATCH_SIZE or start == chunk_starts[-1]:
            yield tuple(map(np.concatenate, zip(*batch)))
            batch, batch_size = [], 0


def _find_chunk_anchors(
    data: np.ndarray, crosses_end: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(sliding_uint64_view(data).copy())
    hashes = hashes[:-8] * GOLDEN_GAMMA + hashes[8:]
    hashes = ((hashes[:-16] ^ (hashes[:-16] >> 32)) + hashes[16:]) * GOLDEN_GAMMA

    # Pack each hash's position into its low bits, then compute the sliding-window minimum by doubling.
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    num_candidates = length - ANCHOR_BYTES + 1
    while step := min(width, num_candidates - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    minimizers[crosses_end[: len(minimizers)]] = _NO_WINDOW

    first_windows = find_run_starts(minimizers)
    is_valid = minimizers[first_windows] != _NO_WINDOW
    first_windows, last_windows = (
        first_windows[is_valid],
        np.append(first_windows[1:], len(minimizers))[is_valid] - 1,
    )
    offsets = (minimizers[first_windows] % 2**_POSITION_BITS).astype(np.intp)
    locations = np.zeros(len(offsets), LOCATION_DTYPE)
    locations["offset"], locations["nearest"], locations["farthest"] = (
        offsets,
        offsets - last_windows,
        offsets - first_windows,
    )
    return locations, mix64(hashes[offsets])


def hash_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the full contents of each window."""
    words = sliding_uint64_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = mix64(hashes + words[starts + offset])
    return hashes


def sort_suffixes(data: np.ndarray, locations: np.ndarray, length: int) -> Suffixes:
    """Sort the suffixes at the given locations, zeroing any bytes outside each suffix's windows."""
    max_lookback = length - ANCHOR_BYTES
    offsets = locations["offset"]
    padded = np.pad(data, (max_lookback, length))
    strings = sliding_window_view(padded[max_lookback:], length)[offsets] * prefix_mask(
        length - locations["nearest"], length
    )
    contexts = sliding_window_view(padded, max_lookback)[offsets][
        :, ::-1
    ] * prefix_mask(locations["farthest"], max_lookback)
    order = argsort_strings(strings)
    strings = strings[order]
    return Suffixes(
        locations[order], strings, common_prefix_lengths(strings), contexts[order]
    )


def find_duplicate_windows(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans of duplicate windows in `suffixes` and a first-occurrence mask indexed by (lookback, suffix).

    Two windows that start `lookback` bytes before their anchors are equal if those bytes match and
    both lie in a suffix array interval whose common prefix covers the rest of the window.
    """
    locations, count, length = suffixes.places, *suffixes.strings.shape
    context_order = argsort_strings(suffixes.before)
    context_lcp = common_prefix_lengths(suffixes.before[context_order])
    context_ranks = np.argsort(context_order)
    corpus_order = np.lexsort(
        [locations["offset"], locations["block"], locations["doc_id"]]
    )
    nearest = locations["nearest"][corpus_order]
    farthest = locations["farthest"][corpus_order]

    first_seen_mask = np.zeros((length - ANCHOR_BYTES + 1, count), np.bool_)
    min_lookback = np.full(count, length)
    max_lookback = np.full(count, -1)
    for lookback, is_first in enumerate(first_seen_mask):
        rows = corpus_order[
            np.flatnonzero((nearest <= lookback) & (lookback <= farthest))
        ]
        intervals = np.cumsum(suffixes.shared < length - lookback)[rows]
        context_intervals = np.cumsum(context_lcp < lookback)[context_ranks[rows]]
        is_duplicate = pd.Index(
            intervals * (count + 1) + context_intervals
        ).duplicated()
        is_first[rows], duplicate_rows = ~is_duplicate, rows[is_duplicate]
        min_lookback[duplicate_rows], max_lookback[duplicate_rows] = (
            np.minimum(min_lookback[duplicate_rows], lookback),
            lookback,
        )

    # All windows of a suffix overlap at its anchor, so its duplicate windows merge into a single span.
    span_rows = np.flatnonzero(max_lookback >= 0)
    spans = np.zeros(len(span_rows), SPAN_DTYPE)
    offsets = locations["offset"][span_rows]
    spans["block"] = locations["block"][span_rows]
    spans["start"], spans["end"] = (
        offsets - max_lookback[span_rows],
        offsets - min_lookback[span_rows] + length,
    )
    return spans, first_seen_mask


def encode_runs(suffixes: Suffixes, nodes: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Group suffixes by destination node and yield each node with its front-coded, compressed run."""
    compressor = zstandard.ZstdCompressor(level=1)
    node_order = np.argsort(nodes, kind="stable")
    for rows in np.split(node_order, find_run_starts(nodes[node_order]))[1:]:
        locations = suffixes.places[rows]
        front_coded = front_encode(suffixes.strings[rows])
        context_bytes = suffixes.before[rows][
            prefix_mask(locations["farthest"], suffixes.before.shape[1])
        ]
        parts = [
            len(rows).to_bytes(4),
            locations.tobytes(),
            front_coded.shared.astype("<u2").tobytes(),
            context_bytes,
            front_coded.tails,
        ]
        yield int(nodes[rows[0]]), compressor.compress(b"".join(parts))


def merge_runs(runs: Sequence[bytes], length: int) -> Suffixes:
    """Decode one or more runs and merge them into a single sorted run."""
    decompressor = zstandard.ZstdDecompressor()
    locations, front_coded, context_bytes = zip(
        *(_decode_run(decompressor.decompress(run)) for run in runs)
    )
    order, lcp = merge(front_coded, length)

    locations = np.frombuffer(b"".join(locations), LOCATION_DTYPE)
    contexts = np.zeros((len(locations), length - ANCHOR_BYTES), np.uint8)
    contexts[prefix_mask(locations["farthest"], contexts.shape[1])] = np.frombuffer(
        b"".join(context_bytes), np.uint8
    )
    combined = FrontCoded(
        np.concatenate([run.shared for run in front_coded]),
        b"".join(run.tails for run in front_coded),
    )
    return Suffixes(
        locations[order], front_decode(combined, length)[order], lcp, contexts[order]
    )


def _decode_run(run: bytes) -> tuple[bytes, FrontCoded, bytes]:
    count = int.from_bytes(run[:4])
    lcp_offset = 4 + count * LOCATION_DTYPE.itemsize
    context_offset = lcp_offset + 2 * count
    tails_offset = context_offset + int(
        np.frombuffer(run, LOCATION_DTYPE, count, 4)["farthest"].sum()
    )
    front_coded = FrontCoded(
        np.frombuffer(run, "<u2", count, lcp_offset), run[tails_offset:]
    )
    return run[4:lcp_offset], front_coded, run[context_offset:tails_offset]
