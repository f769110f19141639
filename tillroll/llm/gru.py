"""A bidirectional GRU that classifies every byte of a window, with forward and backward passes.

Windows are the columns of a (position, window) array of symbols. Both directions are computed in the same
vectorized operations. Gates and states use the softsign activation, which is four times as fast as tanh in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
_N_SYMBOLS = PADDING + 1
_RESET, _UPDATE, _PROPOSAL = range(3)


class _StepCache(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    after: np.ndarray


class BidirectionalGRU(NamedTuple):
    embedding: np.ndarray  # shape: (gate, direction * symbol, unit)
    recurrent: np.ndarray  # shape: (gate, direction, unit, unit)
    output: np.ndarray  # shape: (direction, label, unit)
    bias: np.ndarray  # shape: (label,)

    @classmethod
    def initial(
        cls, n_units: int, n_labels: int, rng: np.random.Generator
    ) -> BidirectionalGRU:
        shapes = [
            (3, 2 * _N_SYMBOLS, n_units),
            (3, 2, n_units, n_units),
            (2, n_labels, n_units),
            (n_labels,),
        ]
        network = cls(
            *[rng.normal(0, 0.2, shape).astype(np.float32) for shape in shapes]
        )
        # Start with nearly closed update gates to avoid vanishing gradients early in training.
        network.embedding[_UPDATE] -= 1.5
        return network

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return per-byte label probabilities with shape (label, position, window)."""
        return self._read_out([step.after for step in self._steps(symbols)])[1]

    def gradient(self, symbols: np.ndarray, labels: np.ndarray) -> BidirectionalGRU:
        """Compute the gradient of the mean per-byte cross-entropy against each window's label, using BPTT."""
        steps = list(self._steps(symbols))
        states, grad_logits = self._read_out([step.after for step in steps])
        grad_logits[labels, :, np.arange(len(labels))] -= 1
        grad_logits *= (symbols != PADDING) / np.count_nonzero(symbols != PADDING)
        grad_logits = grad_logits.reshape(len(self.bias), -1)
        grad_forward, grad_backward = (grad_logits.T @ self.output).reshape(
            2, *symbols.shape, -1
        )
        grad_outputs = np.stack([grad_forward, grad_backward[::-1]], axis=1)

        grad_inputs = np.empty(
            (len(steps), 3, *steps[0].after.shape), grad_logits.dtype
        )
        grad_recurrent = np.zeros_like(self.recurrent)
        recurrent_t = self.recurrent.swapaxes(2, 3).copy()
        grad_next = 0
        for step, grad_output, grad_input in zip(
            steps[::-1], grad_outputs[::-1], grad_inputs[::-1], strict=True
        ):
            grad_state = grad_next + grad_output
            grad_input[_PROPOSAL] = (
                grad_state * step.gates[_UPDATE] * (1 - np.abs(step.proposal)) ** 2
            )
            grad_input[_RESET] = grad_input[_PROPOSAL] * step.recalled
            grad_input[_UPDATE] = grad_state * (step.proposal - step.before)
            grad_input[:_PROPOSAL] *= (1 - np.abs(2 * step.gates - 1)) ** 2 / 2
            grad_hidden_proj = grad_input.copy()
            grad_hidden_proj[_PROPOSAL] *= step.gates[_RESET]
            grad_recurrent += step.before.swapaxes(1, 2) @ grad_hidden_proj
            grad_next = grad_state * (1 - step.gates[_UPDATE]) + (
                grad_hidden_proj @ recurrent_t
            ).sum(axis=0)

        indices = _embedding_indices(symbols).ravel()
        unit_grads = grad_inputs.transpose(1, 4, 0, 2, 3).reshape(3, -1, len(indices))
        grad_embedding = np.array(
            [
                [np.bincount(indices, unit, 2 * _N_SYMBOLS) for unit in gate]
                for gate in unit_grads
            ]
        )
        return BidirectionalGRU(
            grad_embedding.swapaxes(1, 2),
            grad_recurrent,
            grad_logits @ states,
            grad_logits.sum(axis=1),
        )

    def _steps(self, symbols: np.ndarray) -> Iterator[_StepCache]:
        state = np.zeros(
            (2, symbols.shape[1], self.embedding.shape[2]), self.embedding.dtype
        )
        for indices in _embedding_indices(symbols):
            inputs = self.embedding.take(indices, axis=1)
            hidden_proj = state @ self.recurrent
            gates = inputs[:_PROPOSAL]
            candidate = inputs[_PROPOSAL]
            gates += hidden_proj[:_PROPOSAL]
            _softsign(gates)
            gates *= 0.5
            gates += 0.5
            candidate += gates[_RESET] * hidden_proj[_PROPOSAL]
            _softsign(candidate)
            step = _StepCache(
                state,
                gates,
                hidden_proj[_PROPOSAL],
                candidate,
                state + gates[_UPDATE] * (candidate - state),
            )
            state = step.after
            yield step

    def _read_out(self, states: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden states with shape (direction, byte, unit) and the output layer's softmax probabilities."""
        aligned = np.array(
            [[state[0] for state in states], [state[1] for state in reversed(states)]]
        )
        flat_states = aligned.reshape(2, -1, aligned.shape[3])
        logits = (self.output @ flat_states.swapaxes(1, 2)).sum(axis=0) + self.bias[
            :, None
        ]
        probs = np.exp(logits - logits.max(axis=0))
        probs /= probs.sum(axis=0)
        return flat_states, probs.reshape(-1, *aligned.shape[1:3])


def train(
    network: BidirectionalGRU,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Train ``network`` in place with Adam, taking one step on the next batch for each learning rate."""
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    for step, (lr, batch) in enumerate(zip(learning_rates, batches, strict=False), 1):
        for weights, grad, (exp_avg, exp_avg_sq) in zip(
            network, network.gradient(*batch), moments, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            weights -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )


def _embedding_indices(symbols: np.ndarray) -> np.ndarray:
    return np.stack([symbols, symbols[::-1] + _N_SYMBOLS], axis=1, dtype=np.intp)


def _softsign(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale
