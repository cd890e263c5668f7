"""Logistic regression on sparse features, and the L-BFGS optimizer shared by the small models."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyvet.llm.text import list_array


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    max_iter: int = 80,
) -> np.ndarray:
    """Minimize a smooth function with L-BFGS, starting from zero. ``objective`` returns the value and gradient."""
    x, history = np.zeros(size), deque(maxlen=20)
    value, gradient = objective(x)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        while (trial := objective(x + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if direction @ (trial[1] - gradient) <= 0:
            break
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits, one row per class, to log probabilities."""
    shifted = logits - logits.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


@dataclass(frozen=True)
class SparseRows:
    """A sparse binary matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    height: int

    @classmethod
    def of_pairs(
        cls, rows: np.ndarray, columns: np.ndarray, n_rows: int
    ) -> "SparseRows":
        """Build a matrix from (row, column) pairs, sorting and deduplicating them."""
        keys = np.sort(rows.astype(np.int64) << 32 | columns)
        keys = keys[np.diff(keys, prepend=-1) != 0]
        return cls(keys >> 32, keys & 0xFFFFFFFF, n_rows)

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "SparseRows":
        """Build a matrix from one list of column indices per row."""
        return cls.of_pairs(
            pc.list_parent_indices(lists).to_numpy(),
            pc.list_flatten(lists).to_numpy(),
            len(lists),
        )

    def to_lists(self) -> pa.ListArray:
        """Return one list of column indices per row."""
        return list_array(self.columns, np.bincount(self.rows, minlength=self.height))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each weight vector with every row."""
        return np.stack(
            [
                np.bincount(self.rows, vector[self.columns], self.height)
                for vector in weights
            ]
        )


@dataclass(frozen=True)
class LogisticModel:
    """A multinomial logistic regression model with a weight vector and a bias per class."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, features: SparseRows, width: int, targets: np.ndarray, reg_param: float
    ) -> "LogisticModel":
        """Fit to the probabilities in ``targets`` (one row per class) with L2 regularization strength ``reg_param``."""
        penalties = reg_param * np.append(np.ones(width), 0.01)

        def objective(flat_params: np.ndarray) -> tuple[float, np.ndarray]:
            params = flat_params.reshape(len(targets), -1)
            log_p = log_softmax(cls(params[:, :-1], params[:, -1]).logits(features))
            residuals = np.exp(log_p) - targets
            weight_gradient = [
                np.bincount(features.columns, row[features.rows], width)
                for row in residuals
            ]
            gradient = np.column_stack([weight_gradient, residuals.sum(axis=1)])
            return (penalties * params**2).sum() / 2 - (targets * log_p).sum(), (
                gradient + penalties * params
            ).ravel()

        params = minimize(objective, len(targets) * (width + 1)).reshape(
            len(targets), -1
        )
        return cls(params[:, :-1], params[:, -1])

    def logits(self, features: SparseRows) -> np.ndarray:
        """Return the logits, one row per class."""
        return features.times(self.weights) + self.bias[:, None]

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the predicted probabilities, one row per class."""
        return np.exp(log_softmax(self.logits(features)))
