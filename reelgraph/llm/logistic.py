"""Logistic regression on a sparse matrix of bounded size."""

from typing import NamedTuple

import numpy as np

MAX_NEWTON_STEPS = 30
MAX_CONJUGATE_STEPS = 30
TOLERANCE = 1e-4
# Pseudo-observations with no features. They keep the intercept finite, and low when there is no training data.
PRIOR_POSITIVES, PRIOR_EXAMPLES = 0.01, 1.0


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int
    n_columns: int

    def with_column(self, values: np.ndarray) -> "SparseRows":
        """Return a new matrix with `values` appended as the last column."""
        new_entries = (
            np.arange(self.n_rows),
            np.full(self.n_rows, self.n_columns),
            values,
        )
        return SparseRows(
            *map(np.append, self[:3], new_entries), self.n_rows, self.n_columns + 1
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row. The last weight is the intercept."""
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)
            + weights[-1]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column, with the all-ones intercept column last."""
        sums = np.bincount(
            self.columns, self.values * row_weights[self.rows], self.n_columns
        )
        return np.append(sums, row_weights.sum())


def predict_probabilities(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row."""
    return np.exp(-np.logaddexp(0, -features.margins(weights)))


def fit_logistic(
    features: SparseRows, targets: np.ndarray, train_mask: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimise log loss on the `train_mask` rows plus an L2 `penalty`, by truncated Newton."""
    features = features._replace(n_rows=features.n_rows + 1)
    targets, sample_weights = np.append(
        targets, PRIOR_POSITIVES / PRIOR_EXAMPLES
    ), np.append(train_mask, PRIOR_EXAMPLES)
    ridge = np.append(np.full(features.n_columns, penalty), 0)

    def loss(weights: np.ndarray) -> float:
        margins = features.margins(weights)
        return (
            sample_weights @ (np.logaddexp(0, margins) - targets * margins)
            + ridge @ weights**2 / 2
        )

    positive_rate = sample_weights @ targets / sample_weights.sum()
    weights = np.append(
        np.zeros(features.n_columns), np.log(positive_rate / (1 - positive_rate))
    )
    for _ in range(MAX_NEWTON_STEPS):
        predicted = predict_probabilities(features, weights)
        gradient = (
            features.column_sums(sample_weights * (predicted - targets))
            + ridge * weights
        )
        step = _newton_step(
            features, sample_weights * predicted * (1 - predicted), ridge, gradient
        )
        current_loss = loss(weights)
        while gradient @ step > TOLERANCE and loss(weights - step) >= current_loss:
            step /= 2
        if gradient @ step <= TOLERANCE:
            break
        weights -= step
    return weights


def _newton_step(
    features: SparseRows, curvature: np.ndarray, ridge: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Approximately solve `Hessian @ step = gradient` with the conjugate gradient method."""
    step = np.zeros_like(gradient)
    residual = gradient.copy()
    direction = gradient.copy()
    for _ in range(MAX_CONJUGATE_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-3 * (gradient @ gradient):
            break
        hessian_product = (
            features.column_sums(curvature * features.margins(direction))
            + ridge * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step += step_size * direction
        residual -= step_size * hessian_product
        direction = residual + direction * (residual @ residual / residual_norm_sq)
    return step
