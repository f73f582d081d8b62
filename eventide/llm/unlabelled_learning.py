"""Learning a classifier from trusted positives and unlabelled rows.

The non-negative unbiased risk estimator writes the risk on negatives as the
risk of calling unlabelled rows negative, less the part that the positives
among them account for. That difference cannot be below zero in truth, so
where the sample drives it below, the step is turned around instead of letting
the model fit the estimate's error.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


@dataclass
class LinearModel:
    """Scores are the sigmoid of a weighted sum of standardised features."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((features - self.centre) / self.spread @ self.weights + self.bias)


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, *, standardise: bool = True, steps: int = 500,
        rate: float = 0.05, decay: float = 1e-4) -> LinearModel:
    """Minimise the non-negative risk under the logistic loss by Adam steps.

    ``positive`` and ``unlabelled`` are feature matrices, the latter drawn from
    the whole population, and ``prior`` is the share of positives there. With
    no positives at all every score is the prior.
    """
    width = unlabelled.shape[1]
    centre, spread = np.zeros(width), np.ones(width)
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    if standardise and len(unlabelled):
        centre, spread = unlabelled.mean(0), unlabelled.std(0) + 1e-6
    model = LinearModel(centre, spread, np.zeros(width), float(np.log(prior / (1 - prior))))
    if not len(positive) or not len(unlabelled):
        return model
    p = np.column_stack([(positive - centre) / spread, np.ones(len(positive))])
    u = np.column_stack([(unlabelled - centre) / spread, np.ones(len(unlabelled))])
    w = np.append(model.weights, model.bias)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        # logistic losses: log(1 + e^z) for calling a row negative, log(1 + e^-z) for positive
        on_negatives = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        toward = u.T @ _sigmoid(zu) / len(u) - prior * (p.T @ _sigmoid(zp)) / len(p)
        if on_negatives >= 0:
            slope = toward - prior * (p.T @ _sigmoid(-zp)) / len(p)
        else:
            slope = -toward
        slope[:-1] += decay * w[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    model.weights, model.bias = w[:-1], float(w[-1])
    return model
