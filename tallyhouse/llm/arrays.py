"""Executor-side helpers for processing Arrow batches as flat NumPy arrays and tokenizing text."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants: the increment and the two mixing multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Translation tables that map word bytes to 1 and delimiter bytes to 0.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))


class TokenizedTexts(NamedTuple):
    """Flattened words for a batch of texts. The words of text `i` are at `bounds[i]:bounds[i + 1]`.

    Each word is the byte range `data[start:end]`, identified by a 64-bit hash of those bytes.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2**20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` bytes in `column`, to limit a task's memory usage."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + 64
        )
        split_points = [
            *find_run_starts(sizes_to_bounds(row_sizes)[:-1] // target_bytes),
            len(batch),
        ]
        for start, end in zip(split_points, split_points[1:]):
            yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_words(texts: pa.Array, word_bytes: bytes = NON_WHITESPACE) -> TokenizedTexts:
    """Lowercase ASCII letters, tokenize into maximal runs of `word_bytes` and hash each word."""
    encoded = to_utf8_bytes(texts)
    data = b" ".join([b"", *encoded, b" " * 8]).lower()
    is_word_byte = np.frombuffer(data.translate(word_bytes), np.bool_)
    word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = word_boundaries[0::2]
    ends = word_boundaries[1::2]
    text_starts = sizes_to_bounds([len(text) + 1 for text in encoded]) + 1
    hashes = _hash_byte_ranges(data, starts, ends)
    bounds = np.searchsorted(starts, text_starts)
    return TokenizedTexts(
        np.frombuffer(data, np.uint8), starts, ends, hashes, bounds, text_starts
    )


def _hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range in 8-byte chunks. Most words fit in one chunk, so only longer ones need a second pass."""
    uint64_view = sliding_uint64_view(data)

    def hash_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining_bytes = (end - start).view(np.uint64)
        return mix64(
            mix64(uint64_view[start] << (64 - 8 * np.minimum(remaining_bytes, 8)))
            + remaining_bytes * GOLDEN_GAMMA
        )

    hashes = hash_chunk(starts, ends)
    long_word_indices = np.flatnonzero(ends - starts > 8)
    extra_chunk_counts = (ends[long_word_indices] - starts[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, extra_chunk_counts)
    np.add.at(
        hashes,
        word_indices,
        hash_chunk(
            starts[word_indices]
            + 8 * (positions_within_groups(extra_chunk_counts) + 1),
            ends[word_indices],
        ),
    )
    return hashes


def sliding_uint64_view(data: bytes | np.ndarray) -> np.ndarray:
    """Return a zero-copy view that reads a little-endian uint64 at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_bounds(sizes: Iterable[int]) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, given the group sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def sum_by_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each group's values as float64, returning 0 for empty groups."""
    sums = np.zeros(len(bounds) - 1)
    nonempty_groups = np.flatnonzero(np.diff(bounds))
    sums[nonempty_groups] = np.add.reduceat(
        values, bounds[nonempty_groups], dtype=np.float64
    )
    return sums


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), np.bool_)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and group bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and group bounds of an Arrow list array, which must not contain nulls."""
    return pc.list_flatten(list_array).to_numpy(), sizes_to_bounds(
        pc.list_value_length(list_array).to_numpy()
    )
