"""A single-hidden-layer neural network for binary classification, trained on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEPS = 1500
BATCH_ROWS = 256
LEARNING_RATE = 0.003
WEIGHT_PENALTY = 0.01


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, a ReLU hidden layer and one output logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.weights
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ w1 + b1, 0)
        return inputs, hidden, hidden @ w2 + b2

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of class 1 for each row."""
        return self._forward(features)[2]

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean log loss with L2 regularisation."""
        w1, _, w2, _ = self.weights
        inputs, hidden, logits = self._forward(features)
        errors = (sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(errors, w2) * (hidden > 0)
        return [
            inputs.T @ hidden_errors + WEIGHT_PENALTY * w1,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + WEIGHT_PENALTY * w2,
            errors.sum(keepdims=True),
        ]


def fit_network(
    features: np.ndarray, labels: np.ndarray, units: int, seed: int
) -> Network:
    """Train with Adam (Kingma and Ba, 2015). If a class is missing, predict the smoothed prior."""
    rng, (n_rows, n_features), n_positives = (
        np.random.default_rng(seed),
        features.shape,
        labels.sum(),
    )
    log_odds = np.log([(n_positives + 1) / (n_rows - n_positives + 1)])
    weights = (
        rng.normal(0, n_features**-0.5, (n_features, units)),
        np.zeros(units),
        np.zeros(units),
        log_odds,
    )
    if n_positives in (0, n_rows):
        return Network(np.zeros(n_features), np.ones(n_features), weights)

    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)
    first_moments, second_moments = (
        [np.zeros_like(w) for w in weights] for _ in range(2)
    )
    for step in range(1, STEPS + 1):
        batch = rng.integers(n_rows, size=BATCH_ROWS)
        gradients = network.gradients(features[batch], labels[batch])
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
