"""A two-layer neural network for binary classification with calibrated probabilities.

Calibration uses temperature scaling, with the temperature fitted on held-out examples (Guo,
Pleiss, Sun and Weinberger, "On Calibration of Modern Neural Networks", 2017).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_TEMPERATURES = np.geomspace(1 / 16, 16, 321)
# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SMOOTHING = 0.9, 0.999


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Uses at most ``max_examples`` examples, holding out one in ``calibrate_every`` for calibration.
    """

    max_examples: int = 50_000
    calibrate_every: int = 5
    n_hidden: int = 32
    n_steps: int = 1500
    batch_size: int = 256
    learning_rate: float = 0.003
    weight_decay: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if (
            min(
                self.max_examples,
                self.n_hidden,
                self.batch_size,
                self.calibrate_every - 1,
            )
            < 1
        ):
            raise ValueError("Sizes must be positive, and calibrate_every at least 2.")


@dataclass(frozen=True)
class Network:
    """A classifier with standardized inputs, one ReLU hidden layer and a single output logit."""

    mean: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return uncalibrated logits.

        Uses ``einsum`` because, unlike ``matmul``, its rounding does not depend on the batch.
        """
        w1, b1, w2, b2 = self.weights
        hidden = np.einsum("ij,jk->ik", (features - self.mean) / self.spread, w1) + b1
        return np.einsum("ij,j->i", np.maximum(hidden, 0), w2) + b2

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row of features."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> Network:
    """Train and calibrate a network on pre-shuffled examples. With no examples, it predicts 0.5."""
    is_holdout = (
        np.arange(len(labels)) % config.calibrate_every == config.calibrate_every - 1
    )
    x_train = features[~is_holdout].astype(float)
    mean, scale = (
        (x_train.mean(axis=0), x_train.std(axis=0))
        if len(x_train)
        else (0.0, np.ones(1))
    )
    # Smooth the scale so that low-variance features are not amplified on unseen texts.
    scale = scale + (scale.mean() or 1)
    network = Network(
        mean, scale, _descend((x_train - mean) / scale, labels[~is_holdout], config)
    )
    logits = network.logits(features[is_holdout])
    return replace(network, temperature=fit_temperature(logits, labels[is_holdout]))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood temperature by grid search, or 1 if there are no labels.

    Labels are smoothed with one pseudo-count to avoid overconfidence on small samples.
    """
    if not len(labels):
        return 1.0
    soft_labels = (labels * len(labels) + 1) / (len(labels) + 2)
    losses = [
        (np.logaddexp(0, logits / t) - soft_labels * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _descend(
    inputs: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, ...]:
    """Minimize cross-entropy with Adam, decaying the learning rate linearly to zero."""
    rng, (n_examples, n_inputs) = np.random.default_rng(config.seed), inputs.shape
    w1 = rng.normal(0, np.sqrt(2 / n_inputs), (n_inputs, config.n_hidden))
    weights = w1, np.zeros(config.n_hidden), np.zeros(config.n_hidden), np.zeros(1)
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    for step in range(1, config.n_steps + 1) if n_examples else ():
        batch_idx = rng.integers(n_examples, size=config.batch_size)
        decay = config.weight_decay / n_examples
        lr = config.learning_rate * (1 - (step - 1) / config.n_steps)
        lr *= np.sqrt(1 - _SMOOTHING**step) / (1 - _MOMENTUM**step)
        grads = compute_gradients(weights, inputs[batch_idx], labels[batch_idx], decay)
        for weight, grad, (exp_avg, exp_avg_sq) in zip(
            weights, grads, moments, strict=True
        ):
            exp_avg += (1 - _MOMENTUM) * (grad - exp_avg)
            exp_avg_sq += (1 - _SMOOTHING) * (grad**2 - exp_avg_sq)
            weight -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return weights


def compute_gradients(
    weights: tuple[np.ndarray, ...],
    inputs: np.ndarray,
    labels: np.ndarray,
    decay: float,
) -> tuple[np.ndarray, ...]:
    """Return the gradients of the mean cross-entropy loss with L2 regularization.

    The penalty is ``decay`` / 2 times the sum of squared weights, excluding biases.
    """
    w1, b1, w2, b2 = weights
    hidden = np.maximum(inputs @ w1 + b1, 0)
    grad_logits = (_sigmoid(hidden @ w2 + b2) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, w2) * (hidden > 0)
    return (
        inputs.T @ grad_hidden + decay * w1,
        grad_hidden.sum(axis=0),
        grad_logits @ hidden + decay * w2,
        grad_logits.sum(keepdims=True),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
