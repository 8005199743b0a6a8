"""Multinomial logistic regression on sparse vectors, calibrated with temperature scaling."""

from collections.abc import Iterable

import numpy as np

_RATE, _SMOOTHING = 1.0, 0.05
_TEMPERATURES = 2.0 ** np.linspace(-5, 5, 201)


def fit_weights(
    examples: Iterable[tuple[np.ndarray, np.ndarray, int]],
    num_features: int,
    num_classes: int,
    l1: float,
    l2: float,
) -> np.ndarray:
    """Fit a feature-by-class weight matrix from a stream of (distinct feature indices, values, label) examples.

    Uses FTRL-Proximal (follow-the-regularized-leader; McMahan et al., 2013). Each weight is computed
    in closed form from its accumulated gradient, and is exactly zero while that stays within `l1`.
    """
    grad_sums, squared_grad_sums = np.zeros((2, num_features, num_classes), np.float32)

    def solve_weights(sums: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        return (np.clip(sums, -l1, l1) - sums) / (
            (_SMOOTHING + grad_norms) / _RATE + l2
        )

    for indices, values, label in examples:
        sums, squares = grad_sums.take(indices, axis=0), squared_grad_sums.take(
            indices, axis=0
        )
        grad_norms = np.sqrt(squares)
        weights = solve_weights(sums, grad_norms)
        errors = np.exp(log_softmax(values @ weights))
        errors[label] -= 1
        gradients = np.outer(values, errors)
        squares += gradients**2
        grad_sums[indices], squared_grad_sums[indices] = (
            sums + gradients - (np.sqrt(squares) - grad_norms) / _RATE * weights,
            squares,
        )
    return solve_weights(grad_sums, np.sqrt(squared_grad_sums))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log-loss on held-out examples, or 1 if there are none.

    As in Platt scaling, the targets are smoothed with one pseudo-count, so that a few correctly
    classified examples do not lead to overconfidence.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    targets = (num_examples * np.eye(num_classes)[labels] + 1 / num_classes) / (
        num_examples + 1
    )
    return float(
        max(
            _TEMPERATURES,
            key=lambda temperature: (targets * log_softmax(logits / temperature)).sum(),
        )
    )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Return the class log-probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
