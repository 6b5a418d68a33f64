"""Calibrate probabilities and score thresholds on a bounded set of held-out examples."""

from __future__ import annotations

import math

import numpy as np

TEMPERATURES = np.geomspace(0.02, 200, 161)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises cross-entropy, or 1 if there are no examples.

    The targets are smoothed by the rule of succession (Platt, 1999) to avoid overconfidence on a
    small sample with no misclassifications.
    """
    if not len(labels):
        return 1.0
    targets = np.ones(logits.shape)
    targets[np.arange(len(labels)), labels] += len(labels)
    losses = [
        -(targets * log_softmax(logits / temperature)).sum()
        for temperature in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def fit_upper_threshold(values: np.ndarray, tail_probability: float) -> float:
    """Return a threshold that new values exceed at a rate of about ``tail_probability`` or less.

    Uses the conformal quantile if the sample is large enough. Smaller samples fall back to the much
    looser bound from Cantelli's inequality, or to infinity if they have no variance.
    """
    rank = math.ceil((len(values) + 1) * (1 - tail_probability))
    if rank <= len(values):
        return float(np.sort(values)[rank - 1])
    if len(set(values.tolist())) < 2:
        return math.inf
    return float(
        values.mean() + values.std(ddof=1) * math.sqrt(1 / tail_probability - 1)
    )
