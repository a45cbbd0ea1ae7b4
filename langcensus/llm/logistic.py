"""Logistic regression for small feature sets, solved to convergence with Newton's method."""

import numpy as np

from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def compute_logits(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights[0] + features @ weights[1:]


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    prior: np.ndarray | None = None,
    counts: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit the intercept and weights with a ``ridge`` penalty toward ``prior``. Empty input returns the prior."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    prior = (
        np.zeros(design_matrix.shape[1]) if prior is None else np.asarray(prior, float)
    )

    def compute_loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return np.sum(
            counts * (np.logaddexp(0, logits) - labels * logits)
        ) + ridge / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    while True:
        probs = sigmoid(design_matrix @ weights)
        current_loss = compute_loss(weights)
        gradient = design_matrix.T @ (counts * (probs - labels)) + ridge * (
            weights - prior
        )
        hessian = (
            design_matrix.T * (counts * probs * (1 - probs))
        ) @ design_matrix + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if not gradient @ step > 1e-10 * (1 + current_loss):
            return weights
        while compute_loss(weights - step) > current_loss - gradient @ step / 4:
            step /= 2
        weights = weights - step
