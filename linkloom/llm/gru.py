"""A bidirectional gated recurrent unit (GRU) network for sequence labeling.

Inputs are matrices of symbols with one row per time step and one column per sequence. Both
directions are computed in the same array operations: hidden states have shape
(direction, sequence, unit), and gates are ordered update, reset, candidate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

ADAM_DECAYS = 0.9, 0.99
MAX_GRADIENT_NORM = 1.0


class _Step(NamedTuple):
    earlier: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def _stack_bidirectional(per_step: np.ndarray) -> np.ndarray:
    return np.stack([per_step, per_step[::-1]], axis=1)


class BiGru(NamedTuple):
    """Model weights. ``inputs`` is a lookup table fusing embedding, input projection and bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, n_symbols: int, n_units: int, n_labels: int, rng: np.random.Generator
    ) -> BiGru:
        """Create a network with randomly initialized weights."""
        shapes = (
            (3, 2, n_symbols, n_units),
            (3, 2, n_units, n_units),
            (2, n_labels, n_units),
        )
        weights = [
            rng.normal(0, n_units**-0.5, shape).astype(np.float32) for shape in shapes
        ]
        return cls(*weights, np.zeros((n_labels, 1), np.float32))

    def _steps(self, symbols: np.ndarray) -> Iterator[_Step]:
        n_symbols, n_units = self.inputs.shape[2:]
        table = self.inputs.reshape(-1, n_units)
        row_offsets = n_symbols * np.arange(6).reshape(3, 2, 1)
        state = np.zeros((2, symbols.shape[1], n_units), table.dtype)
        for step_symbols in _stack_bidirectional(symbols):
            input_proj = table.take(step_symbols + row_offsets, axis=0)
            hidden_proj = state @ self.recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            # Compute the sigmoid via tanh, in place, because this loop runs once per corpus byte.
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset = gates
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, state - candidate
            state *= update
            state += candidate
            yield _Step(prev_state, update, reset, hidden_proj[2], candidate, state)

    def _softmax(self, steps) -> np.ndarray:
        direction_logits = np.stack([self.outputs @ step.state.mT for step in steps])
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return the label probabilities at each position, with shape (step, label, sequence)."""
        return self._softmax(self._steps(symbols))

    def gradient(
        self, symbols: np.ndarray, labels: np.ndarray, loss_weights: np.ndarray
    ) -> BiGru:
        """Compute the gradient of the cross-entropy loss by backpropagation through time.

        ``labels`` has one entry per sequence, and ``loss_weights`` one per position in a sequence.
        """
        steps = list(self._steps(symbols))
        d_logits = self._softmax(steps)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= loss_weights[:, None]
        d_outputs = np.zeros_like(self.outputs)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(steps[0].state)
        d_input_proj = []
        for step, d_step_logits in zip(
            reversed(steps), _stack_bidirectional(d_logits)[::-1]
        ):
            d_outputs += d_step_logits @ step.state
            d_state += d_step_logits.mT @ self.outputs
            d_activation = d_state * (1 - step.update)
            d_candidate = d_activation * (1 - step.candidate**2)
            d_update = d_activation * (step.earlier - step.candidate) * 2 * step.update
            d_reset = d_candidate * step.recalled * 2 * step.reset * (1 - step.reset)
            d_input_proj.append(np.stack([d_update, d_reset, d_candidate]))
            d_hidden_proj = np.stack([d_update, d_reset, d_candidate * step.reset])
            d_recurrent += step.earlier.mT @ d_hidden_proj
            d_state = d_state * step.update + (d_hidden_proj @ self.recurrent.mT).sum(
                axis=0
            )
        flat_symbols = np.concatenate(_stack_bidirectional(symbols)[::-1], axis=1)
        one_hot = np.eye(self.inputs.shape[2], dtype=self.inputs.dtype)[flat_symbols]
        d_inputs = one_hot.mT @ np.concatenate(d_input_proj, axis=2)
        return BiGru(
            d_inputs, d_recurrent, d_outputs, d_logits.sum(axis=(0, 2))[:, None]
        )

    def train(
        self, sample_batch: Callable[[], tuple], n_steps: int, learning_rate: float
    ) -> None:
        """Train in place with Adam, decaying the learning rate linearly to 0.

        ``sample_batch`` returns the arguments to ``gradient`` for one batch.
        """
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        )
        beta1, beta2 = ADAM_DECAYS
        for step in range(1, n_steps + 1):
            grads = self.gradient(*sample_batch())
            norm = float(np.sqrt(sum(np.square(grad).sum() for grad in grads)))
            step_size = (
                learning_rate
                * (1 - (step - 1) / n_steps)
                * (1 - beta2**step) ** 0.5
                / (1 - beta1**step)
            )
            for weights, grad, m, v in zip(self, grads, first_moments, second_moments):
                grad *= MAX_GRADIENT_NORM / max(norm, MAX_GRADIENT_NORM)
                m += (1 - beta1) * (grad - m)
                v += (1 - beta2) * (grad**2 - v)
                weights -= step_size * m / (np.sqrt(v) + 1e-8)
