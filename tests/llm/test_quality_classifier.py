from itertools import combinations
from zlib import crc32

import numpy as np
import pytest

from feedwharf.llm import queries
from feedwharf.llm.factorisation import FactorisationMachine, SparseRows

LABELS = "doc_id bigint, quality int"
ROWS = [
    (np.array([0, 2, 5]), np.array([1.0, -2.0, 0.5])),
    (np.array([2]), np.array([3.0])),
]


def make_model(parameters):
    return FactorisationMachine(parameters[0], parameters[1:])


def test_sum_of_squares_matches_explicit_pairwise_interactions():
    model = make_model(np.random.default_rng(0).normal(0, 0.5, (4, 6)))
    logits = [
        model.weights[features] @ values
        + sum(
            model.factors[:, i] @ model.factors[:, j] * x * y
            for (i, x), (j, y) in combinations(zip(features, values), 2)
        )
        for features, values in ROWS
    ]
    expected = 1 / (1 + np.exp(-np.array(logits)))
    assert model.probabilities(SparseRows.of(ROWS)) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    parameters = np.random.default_rng(1).normal(0, 0.5, (4, 6))
    labels = np.array([1, 0])

    def log_loss(params):
        return -np.log(
            abs(1 - labels - make_model(params).probabilities(SparseRows.of(ROWS)))
        ).mean()

    steps = 1e-6 * np.eye(24).reshape(24, 4, 6)
    numerical_gradient = [
        (log_loss(parameters + step) - log_loss(parameters - step)) / 2e-6
        for step in steps
    ]
    gradient = make_model(parameters).gradient(SparseRows.of(ROWS), labels)
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-6)
