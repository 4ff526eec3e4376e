"""Solvers for small linear models fitted on a bounded training sample."""

from collections.abc import Sequence

import numpy as np

# A sparse vector as (indices, values).
Sparse = tuple[np.ndarray, np.ndarray]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    columns: Sequence[Sparse],
    labels: np.ndarray,
    num_unconstrained: int,
    l1: float,
    l2: float,
    epochs: int = 120,
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression by coordinate descent and return its weights and bias.

    Only the first ``num_unconstrained`` weights may be negative. Zero weights are only updated every tenth epoch.
    """
    bias = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    weights = np.zeros(len(columns))
    margins = np.full(len(labels), bias)
    for epoch in range(epochs):
        for column in np.flatnonzero(weights) if epoch % 10 else range(len(columns)):
            (rows, values), old_weight = columns[column], weights[column]
            probs = sigmoid(margins[rows])
            hessian = (probs * (1 - probs)) @ (values * values)
            rho = hessian * old_weight + (labels[rows] - probs) @ values
            new_weight = (
                max(rho - l1, 0)
                + (min(rho + l1, 0) if column < num_unconstrained else 0)
            ) / (hessian + l2)
            weights[column] = min(max(new_weight, old_weight - 1), old_weight + 1)
            margins[rows] += (weights[column] - old_weight) * values
        probs = sigmoid(margins)
        step = np.clip((labels - probs).sum() / (probs @ (1 - probs) + 1), -1, 1)
        bias, margins = bias + step, margins + step
    return weights, float(bias)


def fit_svm(
    rows: Sequence[Sparse],
    labels: np.ndarray,
    num_features: int,
    cost: float,
    epochs: int = 8,
) -> np.ndarray:
    """Fit a linear SVM with hinge loss by dual coordinate descent (Hsieh et al., 2008) and return its weights.

    Rows must have unit L2 norm and labels must be -1 or +1. Shuffling uses a fixed seed, so the fit is deterministic.
    """
    weights = np.zeros(num_features, np.float32)
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for row in rng.permutation(len(rows)):
            features, values = rows[row]
            dual = min(
                max(
                    duals[row]
                    + 1
                    - labels[row] * float(weights.take(features) @ values),
                    0,
                ),
                cost,
            )
            if dual != duals[row]:
                weights[features] += (
                    np.float32((dual - duals[row]) * labels[row]) * values
                )
                duals[row] = dual
    return weights
