"""A factorisation machine (Rendle, 2010) for sparse features and binary (0/1) labels.

Each feature has a weight and a short vector of latent factors, and each pair of features in a row
interacts through the dot product of their factors. The sum over all pairs equals
(square of the sum - sum of the squares) / 2, so the cost per row is linear in its number of
features rather than quadratic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """Sparse rows in flat arrays. Each row has at least one feature and no duplicate features."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[tuple[np.ndarray, np.ndarray]]) -> SparseRows:
        features, values = zip(*rows)
        sizes = np.array(list(map(len, features)))
        return cls(np.concatenate(features), np.concatenate(values), sizes)

    def sum(self, terms: np.ndarray) -> np.ndarray:
        """Sum the per-feature terms of each row along the last axis."""
        return np.add.reduceat(terms, np.cumsum(self.sizes) - self.sizes, axis=-1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for Adagrad on the logistic loss, with an L2 ``penalty``."""

    rank: int = 8
    n_steps: int = 300
    batch_rows: int = 128
    learning_rate: float = 0.1
    penalty: float = 0.003
    seed: int = 0


class FactorisationMachine(NamedTuple):
    """A weight and a column of ``factors`` per feature. A constant feature serves as the bias."""

    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: Sequence[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        n_features: int,
        config: TrainingConfig = TrainingConfig(),
    ) -> FactorisationMachine:
        """Fit a model to (features, values) rows. With no rows, the model always predicts 0.5."""
        rng = np.random.default_rng(config.seed)
        parameters = np.zeros((1 + config.rank, n_features))
        model = cls(parameters[0], parameters[1:])
        if not rows:
            return model
        model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
        squared_grad_sum = np.full_like(parameters, 1e-3)
        for _ in range(config.n_steps):
            batch = rng.integers(len(rows), size=config.batch_rows)
            gradient = model.gradient(
                SparseRows.of([rows[i] for i in batch]), labels[batch]
            )
            gradient += config.penalty * parameters
            squared_grad_sum += np.square(gradient)
            parameters -= config.learning_rate * gradient / np.sqrt(squared_grad_sum)
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean loss: row 0 for the weights, the rest for the factors."""
        probabilities, terms, sums = self._forward(rows)
        weight_grad = (
            np.repeat((probabilities - labels) / len(labels), rows.sizes) * rows.values
        )
        factor_grads = weight_grad * (np.repeat(sums, rows.sizes, axis=1) - terms)
        grads = (weight_grad, *factor_grads)
        return np.stack(
            [np.bincount(rows.features, grad, len(self.weights)) for grad in grads]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = rows.sum(terms)
        interactions = (np.square(sums) - rows.sum(np.square(terms))).sum(axis=0) / 2
        logits = rows.sum(self.weights[rows.features] * rows.values) + interactions
        return (1 + np.tanh(logits / 2)) / 2, terms, sums
