"""Two small trainable networks and an Adam optimiser that runs on task-local data."""

import math
from dataclasses import dataclass
from typing import Protocol

import numpy as np

from furrowcast.columns import DEFAULT_SEED
from furrowcast.learning.matrices import sigmoid
from furrowcast.learning.model import Layer

# Adam's decay rates and numerical stability constant (Kingma and Ba, 2015).
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-7


class Learner(Protocol):
    """A network with a flat parameter vector, a loss function and training hyperparameters."""

    learning_rate: float
    batch_size: int
    seed: int

    def initial(self, n_inputs: int) -> np.ndarray:
        """Return the initial parameters."""

    def gradient(
        self, params: np.ndarray, x: np.ndarray, y: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Compute the gradient of the mean loss over a batch."""


@dataclass(frozen=True)
class ReluRegressor:
    """A regressor with one hidden ReLU layer and a linear output, trained with MAE loss.

    Parameters, inputs and targets may share a leading axis to stack independent networks.
    Rows with a NaN target contribute zero gradient.
    """

    hidden: int = 8
    learning_rate: float = 0.01
    seed: int = DEFAULT_SEED
    batch_size: int = 32

    def initial(self, n_inputs: int) -> np.ndarray:
        """Return Glorot uniform weights (Glorot and Bengio, 2010) and zero biases."""
        rng = np.random.default_rng(self.seed)
        params = np.zeros((n_inputs + 2) * self.hidden + 1)
        w1, _, w2, _ = self._unpack(params)
        w1[:] = rng.uniform(-1, 1, w1.shape) * math.sqrt(6 / (n_inputs + self.hidden))
        w2[:] = rng.uniform(-1, 1, w2.shape) * math.sqrt(6 / (self.hidden + 1))
        return params

    def gradient(
        self,
        params: np.ndarray,
        x: np.ndarray,
        y: np.ndarray,
        rng: np.random.Generator | None = None,
    ) -> np.ndarray:
        w1, b1, w2, b2 = self._unpack(params)
        hidden = x @ w1
        hidden += b1
        np.maximum(hidden, 0.0, out=hidden)
        error = hidden @ w2.mT + b2 - y[..., None]
        grad_output = np.subtract(error > 0, error < 0, dtype=float) / y.shape[-1]
        relu_mask = (hidden > 0).astype(float)
        grad_w1 = (x * grad_output).mT @ relu_mask * w2
        grad_b1 = grad_output.mT @ relu_mask * w2
        grads = [grad_w1, grad_b1, grad_output.mT @ hidden, grad_output.sum(axis=-2)]
        return np.concatenate(
            [grad.reshape(*y.shape[:-1], -1) for grad in grads], axis=-1
        )

    def output(self, params: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Return the unclipped prediction for each row of `x`."""
        w1, b1, w2, b2 = self._unpack(params)
        return (np.maximum(x @ w1 + b1, 0.0) @ w2.mT + b2)[..., 0]

    def layers(
        self, params: np.ndarray, mean: float = 0.0, scale: float = 1.0
    ) -> list[Layer]:
        """Convert parameters to layers, undoing target standardisation with `mean` and `scale`."""
        w1, b1, w2, b2 = self._unpack(params)
        return [
            Layer("relu", w1.T.tolist(), b1[0].tolist()),
            Layer("linear", (w2 * scale).tolist(), (b2[0] * scale + mean).tolist()),
        ]

    def _unpack(self, params: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views of w1 (inputs, hidden), b1 (1, hidden), w2 (1, hidden) and b2 (1, 1)."""
        rows = params[..., :-1].reshape(*params.shape[:-1], -1, self.hidden)
        return (
            rows[..., :-2, :],
            rows[..., -2:-1, :],
            rows[..., -1:, :],
            params[..., -1:, None],
        )


@dataclass(frozen=True)
class SigmoidUnit:
    """A zero-initialised sigmoid unit with input dropout, trained with binary cross-entropy."""

    learning_rate: float = 0.001
    dropout: float = 0.25
    batch_size: int = 32
    seed: int = DEFAULT_SEED

    def initial(self, n_inputs: int) -> np.ndarray:
        return np.zeros(n_inputs + 1)

    def gradient(
        self, params: np.ndarray, x: np.ndarray, y: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        x_dropout = (
            x * (rng.random(x.shape, np.float32) >= self.dropout) / (1 - self.dropout)
        )
        grad_logits = (sigmoid(x_dropout @ params[:-1] + params[-1]) - y) / len(y)
        return np.append(grad_logits @ x_dropout, grad_logits.sum())

    def layers(self, params: np.ndarray) -> list[Layer]:
        """Convert parameters to a single sigmoid layer."""
        return [Layer("sigmoid", [params[:-1].tolist()], [float(params[-1])])]


def initial_state(learner: Learner, n_inputs: int) -> np.ndarray:
    """Return a three-row state: the initial parameters and Adam's two zeroed moment estimates."""
    params = learner.initial(n_inputs)
    return np.vstack([params, np.zeros((2, len(params)))])


def make_epoch_rng(seed: int, stream: int, epoch: int) -> np.random.Generator:
    """Create the random generator for one epoch. Its first draw is used to shuffle the rows."""
    return np.random.default_rng([seed, stream, epoch])


def run_epochs(
    learner: Learner,
    state: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    epochs: range,
    stream: int = 0,
) -> np.ndarray:
    """Resume mini-batch Adam from `state` and return the final state.

    Random draws depend only on the learner's seed, `stream` and the epoch number.
    """
    state = state.copy()
    n_rows = y.shape[-1]
    batch_size = learner.batch_size
    batch_starts = range(0, n_rows, batch_size)
    for epoch in epochs:
        rng = make_epoch_rng(learner.seed, stream, epoch)
        permutation = rng.permutation(n_rows)
        for step, start in enumerate(batch_starts, epoch * len(batch_starts) + 1):
            indices = permutation[start : start + batch_size]
            gradient = learner.gradient(
                state[0], x.take(indices, -2), y.take(indices, -1), rng
            )
            _adam_step(state, gradient, _bias_corrected_rate(learner, step))
    return state


def run_stacked_epoch(
    learner: ReluRegressor,
    state: np.ndarray,
    shards: np.ndarray,
    n_rows: np.ndarray,
    epoch: int,
) -> np.ndarray:
    """Run one epoch from `state` on each shard and return the states stacked along axis 1.

    `shards` holds each shard's `n_rows` shuffled rows, with the target in the last column, and
    must be sorted by descending row count. Each shard takes the same steps as in `run_epochs`,
    vectorised across shards because NumPy's per-call overhead far exceeds the work for one batch.
    """
    batch_size = learner.batch_size
    states = state[:, None].repeat(len(shards), axis=1)
    n_full, remainders = np.divmod(n_rows, batch_size)
    batch_counts, inverse_idx = np.unique(
        n_full + (remainders > 0), return_inverse=True
    )
    steps = epoch * batch_counts[:, None] + np.arange(1, batch_counts[-1] + 1)
    rates = np.array(
        [
            [_bias_corrected_rate(learner, step) for step in schedule]
            for schedule in steps.tolist()
        ]
    )[inverse_idx]

    def train_step(
        states: np.ndarray, batches: np.ndarray, rates: np.ndarray
    ) -> np.ndarray:
        x = batches[..., :-1].astype(float)
        y = batches[..., -1].astype(float)
        _adam_step(states, learner.gradient(states[0], x, y), rates[:, None])
        return states

    for i in range(n_full[0]):
        n_active = np.count_nonzero(n_full > i)
        batch = slice(i * batch_size, (i + 1) * batch_size)
        train_step(states[:, :n_active], shards[:n_active, batch], rates[:n_active, i])
    for remainder in np.unique(remainders[remainders > 0]):
        shard_idx = np.flatnonzero(remainders == remainder)
        batches = shards[
            shard_idx[:, None],
            n_full[shard_idx, None] * batch_size + np.arange(remainder),
        ]
        states[:, shard_idx] = train_step(
            states[:, shard_idx], batches, rates[shard_idx, n_full[shard_idx]]
        )
    return states


def _bias_corrected_rate(learner: Learner, step: int) -> float:
    return learner.learning_rate * math.sqrt(1 - _BETA_2**step) / (1 - _BETA_1**step)


def _adam_step(
    state: np.ndarray, gradient: np.ndarray, learning_rate: float | np.ndarray
) -> None:
    params, first_moment, second_moment = state
    first_moment += (1 - _BETA_1) * (gradient - first_moment)
    second_moment += (1 - _BETA_2) * (gradient * gradient - second_moment)
    params -= learning_rate * first_moment / (np.sqrt(second_moment) + _EPSILON)
