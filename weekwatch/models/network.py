"""NumPy forward pass, backpropagation and optimizer for a small dense ReLU network.

All weights and biases are stored in one flat vector. A training *state* concatenates that vector with
Adam's two moment estimates and step count (Kingma and Ba, 2015), so states can be averaged element-wise.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np

_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-8


def parameter_count(widths: Sequence[int]) -> int:
    return sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(widths))


def layers(
    parameters: np.ndarray, widths: Sequence[int]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return views of each layer's weights (fan-in by fan-out) and biases in a parameter vector or state."""
    views, offset = [], 0
    for fan_in, fan_out in pairwise(widths):
        block = parameters[offset : offset + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        views.append((block[:-1], block[-1]))
        offset += block.size
    return views


def initial_state(widths: Sequence[int], rng: np.random.Generator) -> np.ndarray:
    """Create a training state with Glorot uniform weights (Glorot and Bengio, 2010) and zeros elsewhere."""
    state = np.zeros(3 * parameter_count(widths) + 1)
    for weights, _ in layers(state, widths):
        bound = np.sqrt(6 / sum(weights.shape))
        weights[:] = rng.uniform(-bound, bound, weights.shape)
    return state


def _activations(
    network: list[tuple[np.ndarray, np.ndarray]], batch: np.ndarray
) -> list[np.ndarray]:
    outputs = [batch]
    for weights, biases in network[:-1]:
        outputs.append(np.maximum(outputs[-1] @ weights + biases, 0))
    weights, biases = network[-1]
    return [*outputs, outputs[-1] @ weights + biases]


def total_error(
    parameters: np.ndarray, widths: Sequence[int], batch: np.ndarray
) -> float:
    """Return the sum of the per-row mean squared reconstruction errors in ``batch``."""
    return (
        np.square(_activations(layers(parameters, widths), batch)[-1] - batch).sum()
        / widths[0]
    )


def error_and_gradient(
    parameters: np.ndarray, widths: Sequence[int], batch: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean squared reconstruction error of ``batch`` and its gradient."""
    network = layers(parameters, widths)
    *inputs, output = _activations(network, batch)
    residual = output - batch
    delta = residual * (2 / residual.size)
    gradients = []
    error = np.vdot(delta, residual) / 2
    for (weights, _), layer_input in zip(
        reversed(network), reversed(inputs), strict=True
    ):
        gradients += [delta.sum(axis=0), (layer_input.T @ delta).ravel()]
        delta = (delta @ weights.T) * (layer_input > 0)
    return error, np.concatenate(gradients[::-1])


def adam_steps(
    state: np.ndarray,
    widths: Sequence[int],
    batches: Iterable[np.ndarray],
    learning_rate: float,
) -> tuple[np.ndarray, float]:
    """Run one Adam step per batch. Return the new state and the total row error, measured before each update."""
    state, error_sum = state.copy(), 0.0
    parameters, first_moment, second_moment = state[:-1].reshape(3, -1)
    for batch in batches:
        error, gradient = error_and_gradient(parameters, widths, batch)
        error_sum += error * len(batch)
        state[-1] += 1
        first_moment += (1 - _BETA_1) * (gradient - first_moment)
        second_moment += (1 - _BETA_2) * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - _BETA_2 ** state[-1])) + _EPSILON
        parameters -= (
            learning_rate / (1 - _BETA_1 ** state[-1]) * first_moment / denominator
        )
    return state, error_sum


def reconstruct(
    parameters: np.ndarray, widths: Sequence[int], batch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's reconstruction and mean squared error.

    Matrix routines round differently depending on a row's position in the batch. Accumulating one input
    at a time gives identical rows bitwise-identical errors, so ties with a threshold are preserved.
    """
    outputs = np.ascontiguousarray(batch.T)
    for layer_index, (weights, biases) in enumerate(layers(parameters, widths)):
        inputs = np.maximum(outputs, 0) if layer_index else outputs
        outputs = np.repeat(biases[:, None], len(batch), axis=1)
        for weight, activation in zip(weights, inputs, strict=True):
            outputs += weight[:, None] * activation
    return outputs.T, sum(np.square(outputs - batch.T)) / widths[0]
