"""Brute-force reference implementations of the library's distributed algorithms."""

from collections.abc import Iterable, Sequence


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def find_nearest(
    text: str, candidates: Iterable[str], max_distance: int
) -> tuple[str | None, int | None]:
    """Return the nearest candidate within `max_distance` and its edit distance, or (None, None).

    Ties are broken lexicographically.
    """
    similar_in_length = (
        other for other in candidates if abs(len(other) - len(text)) <= max_distance
    )
    distance, nearest = min(
        ((edit_distance(text, other), other) for other in similar_in_length),
        default=(0, None),
    )
    return (
        (nearest, distance)
        if nearest is not None and distance <= max_distance
        else (None, None)
    )


def smallest_connected(edges: Sequence[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def area_under_curve(scores: Sequence[float], labels: Sequence[bool]) -> float:
    """Return the ROC AUC: the probability that a positive outscores a negative, with ties counting as half."""
    positive = [score for score, label in zip(scores, labels) if label]
    negative = [score for score, label in zip(scores, labels) if not label]
    return sum((p > n) + (p == n) / 2 for p in positive for n in negative) / (
        len(positive) * len(negative)
    )
