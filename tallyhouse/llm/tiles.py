"""Shingle set construction and all-pairs set similarity within a tile.

The bitmap overlap bound comes from Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set
Similarity Joins with Bitwise Operations" (2020).
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import GOLDEN_GAMMA, mix64, find_run_starts, split_words

_BITS_PER_SHINGLE = 4


class SimilarityEdge(NamedTuple):
    """A pair of set labels in ascending order, with the Jaccard similarity of the sets."""

    one: int
    other: int
    similarity: float


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, list[slice]]:
    """Return negative 63-bit hashes of word shingles, and each text's slice of the hash array.

    A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    words = split_words(texts)
    starts = words.bounds[:-1]
    word_counts = np.diff(words.bounds)
    padded = np.pad(words.hashes, (0, shingle_size))
    hashes = np.zeros_like(words.hashes)
    for offset in range(shingle_size):
        short_text_starts = starts[(word_counts > 0) & (word_counts <= offset)]
        hashes = hashes * GOLDEN_GAMMA + padded[offset : offset + len(hashes)]
        hashes[short_text_starts] -= padded[short_text_starts + offset]
    ends = starts + np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    return (mix64(hashes) | 2**63).view(np.int64), list(
        map(slice, starts.tolist(), ends.tolist())
    )


def build_shingle_sets(hashes: np.ndarray, slices: list[slice]) -> list[np.ndarray]:
    """Return the distinct hashes of each slice in ascending order."""
    return [
        values[find_run_starts(values)]
        for values in (np.sort(hashes[text_slice]) for text_slice in slices)
    ]


class Tile:
    """Shingle sets sorted by size, each with an XOR bitmap in which every shingle toggles one bit.

    Each bit that differs between two bitmaps implies a shingle present in only one of the sets, so
    the Hamming distance gives an upper bound on their overlap.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], labels: np.ndarray, threshold: Fraction
    ):
        order = np.argsort([len(shingles) for shingles in sets], kind="stable")
        self._sets = [sets[index] for index in order]
        self._labels = labels[order]
        self._threshold = threshold
        self._sizes = sizes = np.array([len(shingles) for shingles in self._sets])
        self._band_starts = np.searchsorted(
            sizes * threshold.denominator, sizes * threshold.numerator
        )
        n_bits = max(64, 1 << int(_BITS_PER_SHINGLE * sizes[-1] - 1).bit_length())
        toggle_counts = (
            np.bincount(shingles & (n_bits - 1), minlength=n_bits)
            for shingles in self._sets
        )
        self._bitmaps = np.array(
            [np.packbits(counts & 1) for counts in toggle_counts]
        ).view(np.uint64)

    def all_links(self) -> Iterator[SimilarityEdge]:
        """Yield an edge for every pair that meets the similarity threshold."""
        for index, start in enumerate(self._band_starts):
            for candidate in self._candidates(index, np.arange(start, index)):
                yield from self._verified(index, candidate)

    def spanning_links(self) -> Iterator[SimilarityEdge]:
        """Yield a spanning forest of `all_links`. Sets that share a label count as connected and are not compared."""
        roots = self._labels.copy()
        for index, start in enumerate(self._band_starts):
            for candidate in self._candidates(
                index, start + np.flatnonzero(roots[start:index] != roots[index])
            ):
                if roots[candidate] != roots[index] and (
                    edges := self._verified(index, candidate)
                ):
                    roots[roots == roots[index]] = roots[candidate]
                    yield from edges

    def _candidates(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the `other_indices` that pass the bitmap filter, ordered by ascending Hamming distance."""
        distances = np.bitwise_count(
            self._bitmaps[other_indices] ^ self._bitmaps[index]
        ).sum(axis=1, dtype=np.int64)
        total_sizes = self._sizes[other_indices] + self._sizes[index]
        passing = np.flatnonzero(
            self._is_similar((total_sizes - distances) // 2, total_sizes)
        )
        return other_indices[passing[np.argsort(distances[passing])]]

    def _verified(self, index: int, candidate: int) -> list[SimilarityEdge]:
        """Return the pair's edge if its exact Jaccard similarity meets the threshold, otherwise an empty list."""
        larger = self._sets[index]
        smaller = self._sets[candidate]
        overlap = np.count_nonzero(
            larger.take(np.searchsorted(larger, smaller), mode="clip") == smaller
        )
        total_size = len(larger) + len(smaller)
        if not self._is_similar(overlap, total_size):
            return []
        return [
            SimilarityEdge(
                *sorted(self._labels[[index, candidate]].tolist()),
                overlap / (total_size - overlap),
            )
        ]

    def _is_similar(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * self._threshold.denominator
            >= (total_size - overlap) * self._threshold.numerator
        )
