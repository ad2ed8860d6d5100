"""Calibrate raw classifier scores into probabilities using Platt scaling (Platt, 1999)."""

from dataclasses import dataclass

import numpy as np

_MAX_NEWTON_STEPS = 50
_RIDGE = 1e-9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow for logits of any magnitude."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


@dataclass(frozen=True)
class Calibration:
    """Maps a score to the positive-class probability ``sigmoid(slope * score + intercept)``."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)

    def log_losses(self, scores: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
        """Return the log loss of each example, in nats."""
        logits = self.slope * scores + self.intercept
        return np.logaddexp(0, np.where(is_positive, -logits, logits))


def fit_calibration(
    scores: np.ndarray, is_positive: np.ndarray, weights: np.ndarray | None = None
) -> Calibration:
    """Fit the slope and intercept by Newton's method. With no examples, every probability is 0.5.

    Targets are smoothed away from 0 and 1, which keeps the slope finite when the classes are
    perfectly separable.
    """
    weights = np.ones(len(scores)) if weights is None else weights
    n_positive = weights[is_positive].sum()
    n_negative = weights[~is_positive].sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.column_stack([scores, np.ones(len(scores))])

    def loss(params: np.ndarray) -> float:
        logits = features @ params
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    params = np.zeros(2)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(features @ params)
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (probs - targets)))
        params = min((params - step / 4**exponent for exponent in range(4)), key=loss)
    return Calibration(*params.tolist())
