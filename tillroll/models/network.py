"""Forward pass, backpropagation and Adam updates for the two-tower network, run on a block of rows within a task.

A network is a list of eight arrays: the weights and biases of the customer tower's two layers, followed by
those of the article tower.
"""

from typing import NamedTuple

import numpy as np

# Default Adam decay rates and epsilon (Kingma and Ba, 2015).
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-8


class Tower(NamedTuple):
    """One tower's four parameter arrays, and whether ``signed_log`` is applied to its inputs."""

    arrays: list[np.ndarray]
    squashes_inputs: bool

    def embed(self, inputs: np.ndarray) -> np.ndarray:
        """Compute embeddings. Rows are multiplied individually so that equal inputs give bitwise-identical outputs."""
        w1, b1, w2, b2 = self.arrays
        rows = (signed_log(inputs) if self.squashes_inputs else inputs)[:, None, :]
        return (np.maximum(rows @ w1 + b1, 0) @ w2 + b2)[:, 0, :]


def parameter_shapes(
    n_customer_inputs: int, n_article_inputs: int, units: int
) -> list[tuple[int, ...]]:
    return [
        shape
        for n_inputs in (n_customer_inputs, n_article_inputs)
        for shape in ((n_inputs, units), (units,), (units, units), (units,))
    ]


def unflatten(
    flat_params: np.ndarray, shapes: list[tuple[int, ...]]
) -> list[np.ndarray]:
    """Split a flat parameter vector into views, so Adam and averaging can operate on the whole network at once."""
    ends = np.cumsum([np.prod(shape) for shape in shapes])
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(flat_params, ends[:-1]), shapes, strict=True)
    ]


def signed_log(inputs: np.ndarray) -> np.ndarray:
    """Apply a signed log1p. It barely changes ratios but compresses outliers like a shared account's purchase count."""
    return np.sign(inputs) * np.log1p(np.abs(inputs))


def gradient(
    network: list[np.ndarray], features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the flattened gradient of the mean binary cross-entropy. ``features`` holds both towers' inputs."""
    towers = network[:4], network[4:]
    inputs = np.hsplit(features, [len(network[0])])
    hidden = [
        np.maximum(x @ tower[0] + tower[1], 0)
        for x, tower in zip(inputs, towers, strict=True)
    ]
    outputs = [h @ tower[2] + tower[3] for h, tower in zip(hidden, towers, strict=True)]
    logits = (outputs[0] * outputs[1]).sum(axis=1)
    grad_logits = ((1 + np.tanh(logits / 2)) / 2 - labels)[:, None] / len(labels)
    grads = []
    for x, h, tower, other_output in zip(
        inputs, hidden, towers, reversed(outputs), strict=True
    ):
        grad_output = grad_logits * other_output
        grad_hidden = (grad_output @ tower[2].T) * (h > 0)
        grads += [
            x.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            h.T @ grad_output,
            grad_output.sum(axis=0),
        ]
    return np.concatenate(grads, axis=None)


def run_adam_epoch(
    state: np.ndarray,
    shapes: list[tuple[int, ...]],
    features: np.ndarray,
    labels: np.ndarray,
    completed_steps: int,
    batch_size: int,
    learning_rate: float,
) -> np.ndarray:
    """Run one epoch of mini-batch Adam. ``state`` stacks the weights and the first and second moment estimates."""
    state = state.astype(np.float32)
    # These are all views of `state`, so each step updates it in place.
    weights, m, v = state
    network = unflatten(weights, shapes)
    for step, start in enumerate(
        range(0, len(labels), batch_size), completed_steps + 1
    ):
        grad = gradient(
            network,
            features[start : start + batch_size],
            labels[start : start + batch_size],
        )
        m += (1 - BETA_1) * (grad - m)
        v += (1 - BETA_2) * (grad * grad - v)
        weights -= (
            learning_rate
            / (1 - BETA_1**step)
            * m
            / (np.sqrt(v / (1 - BETA_2**step)) + EPSILON)
        )
    return state
