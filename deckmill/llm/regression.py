"""Logistic regression for datasets that fit in a single task's memory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Fitting stops when the gradient norm falls to this fraction of its initial value.
TOLERANCE = 1e-5


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in COO format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transpose(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Minimize weighted log loss plus an L2 penalty, and return the coefficients and final loss.

    Targets may be soft labels between 0 and 1. Uses Newton's method with backtracking line search.
    """

    def compute_loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        log_loss = sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return float(log_loss + l2_penalty / 2 * candidate @ candidate)

    coefs = np.zeros(features.shape[1])
    features_t = features.transpose()
    threshold = None
    while True:
        probabilities = sigmoid(features @ coefs)
        gradient = (
            features_t @ (sample_weights * (probabilities - targets))
            + l2_penalty * coefs
        )
        threshold = threshold or TOLERANCE * max(np.linalg.norm(gradient), l2_penalty)
        if np.linalg.norm(gradient) <= threshold:
            return coefs, compute_loss(coefs)
        hessian_weights = sample_weights * probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda v: features_t @ (hessian_weights * (features @ v)) + l2_penalty * v,
            gradient,
        )
        current_loss = compute_loss(coefs)
        while compute_loss(coefs - step) > current_loss:
            step /= 2
        coefs = coefs - step


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system with the conjugate gradient method."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > 0.01 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
