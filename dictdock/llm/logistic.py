"""Logistic regression on a bounded sample with sparse features."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from dictdock.llm.arrays import offsets_to_row_indices, row_sums

type Slopes = tuple[np.ndarray, np.ndarray]


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` has ``values[bounds[i]:bounds[i + 1]]``, with matching column indices in ``features``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per feature."""
        return row_sums(weights[self.features] * self.values[:, None], self.bounds)

    def transposed(self, feature_count: int) -> "SparseRows":
        """Return the transpose, with one row per feature."""
        order = np.argsort(self.features, kind="stable")
        offsets = np.searchsorted(self.features[order], np.arange(feature_count + 1))
        return SparseRows(
            offsets, offsets_to_row_indices(self.bounds)[order], self.values[order]
        )


def hash_sample(df: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows with the smallest 64-bit ``row_hash``, regardless of partitioning.

    Rows are prefiltered to the expected hash range. Otherwise every task would emit its own ``max_rows`` candidates.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(row_hash / lit(2.0**64) + 0.5 <= fraction)
        .sort(row_hash)
        .limit(max_rows)
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Return class probabilities. Class 0 is the reference class: its logit is 0 and is omitted from ``logits``."""
    padded_logits = np.pad(logits, ((0, 0), (1, 0)))
    exp_logits = np.exp(padded_logits - padded_logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities for classes that are not mutually exclusive."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_one_vs_rest(
    features: np.ndarray, targets: np.ndarray, ridge: float, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a binary classifier for each indicator column of ``targets`` and return the signed weights and biases."""
    prior = np.log((targets.sum(axis=0) + 0.1) / (len(targets) + 1))

    def compute_gradients(weights: np.ndarray, bias: np.ndarray) -> Slopes:
        errors = sigmoid(features @ weights + bias) - targets
        return features.T @ errors, errors.sum(axis=0)

    return _minimise_with_adam(
        compute_gradients, features.shape[1], prior, -np.inf, ridge, steps
    )


def fit_logistic(
    features: SparseRows,
    labels: np.ndarray,
    shape: tuple[int, int],
    ridge: float,
    lasso: float = 0.0,
    steps: int = 200,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases for all but the reference class; ``shape`` is ``(feature_count, class_count)``.

    Weights are constrained to be non-negative: a feature can only count against the reference class, so evidence is
    not diluted by the rest of a long text.
    """
    feature_count, class_count = shape
    features_t = features.transposed(feature_count)
    targets = np.eye(class_count, dtype=np.float32)[labels][:, 1:]
    prior = np.log((targets.sum(axis=0) + 0.1) / (np.count_nonzero(labels == 0) + 1))

    def compute_gradients(weights: np.ndarray, bias: np.ndarray) -> Slopes:
        errors = softmax(features.times(weights) + bias)[:, 1:] - targets
        return features_t.times(errors) + lasso, errors.sum(axis=0)

    return _minimise_with_adam(compute_gradients, feature_count, prior, 0, ridge, steps)


def _minimise_with_adam(
    gradient_fn: Callable[..., Slopes],
    feature_count: int,
    prior: np.ndarray,
    min_weight: float,
    ridge: float,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise a loss plus a ridge penalty with projected Adam, given the loss's weight and bias gradients."""
    params = np.zeros((feature_count + 1, len(prior)), np.float32)
    weights, bias = params[:-1], params[-1]
    bias[:] = prior
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        weight_grad, bias_grad = gradient_fn(weights, bias)
        gradient = np.vstack(
            [weight_grad + ridge * weights, bias_grad + ridge * (bias - prior)]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-6)
        )
        params -= 0.3 * (1 - step / (steps + 1)) * direction
        np.maximum(weights, min_weight, out=weights)
    return weights, bias
