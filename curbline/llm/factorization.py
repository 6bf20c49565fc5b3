"""A factorization machine over binary features (S. Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a short latent factor vector. Each pair of co-occurring
features adds the dot product of their vectors, which captures interactions even between features
that have no effect individually.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a factorization machine.

    Attributes:
        rank: Number of latent factors per feature. Zero gives a linear model.
        weight_penalty: L1 penalty on the weights, relative to the total log loss over all examples.
        factor_penalty: L2 penalty on half the squared factors, on the same scale.
        dropout: Dropout rate for features seen mostly in positive examples. These tend to co-occur,
            so dropout forces each to be predictive on its own.
    """

    rank: int = 8
    n_steps: int = 1000
    batch_size: int = 256
    learning_rate: float = 0.1
    weight_penalty: float = 0.1
    factor_penalty: float = 2.0
    dropout: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model with a global ``bias`` and per-feature weights and latent factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Predict each row's positive-class probability from distinct (row, feature) pairs."""
        feature_terms = self.weights - np.square(self.factors).sum(axis=1) / 2
        log_odds = self.bias + np.bincount(rows, feature_terms[features], n_rows)
        for factor in self.factors.T:
            log_odds += np.square(np.bincount(rows, factor[features], n_rows)) / 2
        return _sigmoid(log_odds)


def fit_factorization_machine(
    bits: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Minimise the regularised log loss with Adam, given examples as bit-packed rows.

    Each feature's penalties grow with the square root of its smaller per-class count. This
    approximates its sampling noise, so common, neutral features are suppressed unless they carry a
    clear signal.
    """
    neg_counts, pos_counts = (
        _column_sums(bits[labels == label])[:n_features] for label in (0, 1)
    )
    noise = np.sqrt(np.minimum(neg_counts, pos_counts), dtype=np.float32)
    weight_penalty = (config.weight_penalty + noise) / max(len(labels), 1)
    factor_penalty = (config.factor_penalty + noise) / max(len(labels), 1)
    dropout = config.dropout * (pos_counts > neg_counts)

    rng = np.random.default_rng(config.seed)
    bias = np.array(
        [np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))], np.float32
    )
    weights = np.zeros(n_features, np.float32)
    factors = rng.normal(0, 0.05, (n_features, config.rank)).astype(np.float32)
    optimisers = [_Adam(params) for params in (bias, weights, factors)]

    for step in range(config.n_steps if n_features else 0):
        batch = rng.choice(
            len(labels), min(config.batch_size, len(labels)), replace=False
        )
        x = np.unpackbits(bits[batch], axis=1, count=n_features).astype(np.float32)
        x *= rng.random(n_features) >= dropout
        sums = x @ factors
        log_odds = (
            bias
            + x @ (weights - np.square(factors).sum(1) / 2)
            + np.square(sums).sum(1) / 2
        )
        error = ((_sigmoid(log_odds) - labels[batch]) / len(batch)).astype(np.float32)
        weight_grad = error @ x
        gradients = (
            error.sum(),
            weight_grad + weight_penalty * np.sign(weights),
            x.T @ (error[:, None] * sums)
            + (factor_penalty - weight_grad)[:, None] * factors,
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.descend(
                gradient, config.learning_rate * (1 - step / config.n_steps)
            )
    return FactorizationMachine(
        float(bias[0]), weights.astype(float), factors.astype(float)
    )


def _column_sums(bits: np.ndarray) -> np.ndarray:
    bit_counts = [np.count_nonzero(bits & 128 >> bit, axis=0) for bit in range(8)]
    return np.column_stack(bit_counts).ravel()


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


class _Adam:
    """Adam optimiser that updates a parameter array in place (D. Kingma and J. Ba, 2015)."""

    def __init__(self, params: np.ndarray) -> None:
        self._values = params
        self._mean = 0.0
        self._square = 0.0
        self._n_steps = 0

    def descend(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._n_steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * np.square(gradient)
        scale = np.sqrt(self._square / (1 - 0.99**self._n_steps)) + 1e-8
        self._values -= learning_rate / (1 - 0.9**self._n_steps) * self._mean / scale
