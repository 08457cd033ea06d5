"""Probability calibration for raw classifier scores."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_NEWTON_STEPS = 50
_STEP_SIZES = 0.5 ** np.arange(12)
_L2_PENALTY = 1e-3


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class PlattCalibration:
    """Platt scaling: a logistic mapping from raw scores to probabilities (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> Self:
        """Fit on the scores of held-out examples and their 0/1 labels.

        Targets are Laplace-smoothed, so that a small, perfectly separable sample does not produce
        a step function.
        """
        num_positives = np.count_nonzero(labels)
        targets = np.where(
            labels,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )
        inputs = np.column_stack([scores, np.ones(len(scores))])
        params = np.zeros(2)

        def loss(candidate: np.ndarray) -> float:
            logits = inputs @ candidate
            penalty = _L2_PENALTY / 2 * candidate @ candidate
            return np.sum(np.logaddexp(0, logits) - targets * logits) + penalty

        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(inputs @ params)
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + _L2_PENALTY * np.eye(
                2
            )
            step = np.linalg.solve(
                hessian, inputs.T @ (probs - targets) + _L2_PENALTY * params
            )
            if np.abs(step).max() < 1e-6:
                break
            params = min(params - np.outer(_STEP_SIZES, step), key=loss)
        return cls(float(params[0]), float(params[1]))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)
