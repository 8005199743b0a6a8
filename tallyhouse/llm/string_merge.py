"""Sort, front-code and merge fixed-width byte strings stored as the rows of a matrix.

The merge follows Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class FrontCoded(NamedTuple):
    """Sorted strings, stored as each one's common prefix length with its predecessor and the remaining bytes."""

    shared: np.ndarray
    tails: bytes


def argsort_strings(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows lexicographically by their bytes."""
    return np.argsort(
        np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel(),
        kind="stable",
    )


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, or 0 for the first row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), np.bool_)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1).astype(np.uint16)


def prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask selecting the first `lengths[i]` elements of each row `i`."""
    return np.arange(width, dtype=np.uint16) < lengths[:, None]


def front_encode(strings: np.ndarray) -> FrontCoded:
    """Front-code sorted rows by dropping the prefix each shares with the previous row."""
    lcp = common_prefix_lengths(strings)
    return FrontCoded(lcp, strings[~prefix_mask(lcp, strings.shape[1])].tobytes())


def front_decode(run: FrontCoded, width: int) -> np.ndarray:
    """Decode a front-coded run into a matrix with one string per row."""
    tail_mask = ~prefix_mask(run.shared, width)
    strings = np.zeros(tail_mask.shape, np.uint8)
    strings[tail_mask] = np.frombuffer(run.tails, np.uint8)
    source_rows = np.maximum.accumulate(
        tail_mask * np.arange(len(tail_mask), dtype=np.int32)[:, None], axis=0
    )
    return np.take_along_axis(strings, source_rows, axis=0)


def merge(runs: Sequence[FrontCoded], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs, returning the sort order as indices into the concatenated runs, and its LCP array.

    Uses an LCP-aware loser tree. Each entry stores only its tail, as an integer: the bytes from its
    first mismatch with the string it lost to. The entries on the winner's path and the next string
    in the winner's run are all relative to the winner, so comparing tails is equivalent to comparing
    full strings, and a shorter tail is always smaller. Each comparison trims the loser's tail to the
    first mismatch, so bytes known to be equal are never compared again.
    """
    sentinel = 1 << 8 * width
    # Indexed by the highest differing bit. Each mask keeps that bit's byte and all following bytes.
    tail_masks = [
        sentinel | ((1 << (bits + 7) // 8 * 8) - 1) for bits in range(8 * width + 2)
    ]
    tail_iters = [_iter_tails(run, width) for run in runs]
    num_runs = len(runs)

    # Node n has children 2n and 2n + 1, and run r is the leaf `num_runs + r`.
    winners = [(sentinel, 0)] * num_runs + [
        (next(tails, sentinel), run) for run, tails in enumerate(tail_iters)
    ]
    loser_tails = [0] * num_runs
    loser_runs = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], (loser_tail, loser_runs[node]) = sorted(
            winners[2 * node : 2 * node + 2]
        )
        loser_tails[node] = (
            loser_tail & tail_masks[(loser_tail ^ winners[node][0]).bit_length()]
        )

    source_runs, tail_bits = [], []
    tail, run = winners[1] if runs else (sentinel, 0)
    while tail < sentinel:
        source_runs.append(run)
        tail_bits.append(tail.bit_length())
        tail = next(tail_iters[run], sentinel)
        node = num_runs + run
        while node := node >> 1:
            loser_tail = loser_tails[node]
            if loser_tail < tail:
                tail, loser_tail = loser_tail, tail
                run, loser_runs[node] = loser_runs[node], run
            loser_tails[node] = (
                loser_tail & tail_masks[(loser_tail ^ tail).bit_length()]
            )

    order = np.empty(len(source_runs), np.intp)
    order[np.argsort(source_runs, kind="stable")] = np.arange(len(order))
    lcp = (width - (np.array(tail_bits) + 7) // 8).astype(np.uint16)
    lcp[:1] = 0
    return order, lcp


def _iter_tails(run: FrontCoded, width: int) -> Iterator[int]:
    start = 0
    for end in np.cumsum(width - run.shared.astype(np.int64)).tolist():
        yield int.from_bytes(run.tails[start:end])
        start = end
