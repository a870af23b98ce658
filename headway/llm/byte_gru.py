"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a window.

Array axes are ordered by time step, gate (update, reset, candidate), direction, window and hidden unit.
Gates and candidates use the softsign activation, which is much cheaper to compute than tanh.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PAD_ID = 256
VOCAB_SIZE = 257


class GruWeights(NamedTuple):
    """Input and recurrent gate weights, plus the output layer's weights and bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def init_weights(
    num_classes: int, hidden_size: int, rng: np.random.Generator
) -> GruWeights:
    """Initialize random weights, biasing the update gates to range from short-term to long-term memory."""
    inputs = rng.normal(0, 0.2, (3, 2 * VOCAB_SIZE, hidden_size))
    inputs[0] += np.linspace(2, -6, hidden_size)
    recurrent = rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size))
    output = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
    return GruWeights(
        *(
            param.astype(np.float32)
            for param in (inputs, recurrent, output, np.zeros((num_classes, 1)))
        )
    )


def predict_position_probabilities(
    weights: GruWeights, windows: np.ndarray
) -> np.ndarray:
    """Return class probabilities of shape (time, class, window) for token IDs of shape (time, window)."""
    token_ids, state = _init_bidirectional_pass(weights, windows)
    logits = np.empty(
        (len(windows), 2, len(weights.bias), windows.shape[1]), state.dtype
    )
    for t, step_tokens in enumerate(token_ids):
        state = _gru_step(weights, step_tokens, state)[0]
        np.matmul(weights.output, state.swapaxes(1, 2), out=logits[t])
    return _softmax(weights, logits)


def compute_gradients(
    weights: GruWeights, windows: np.ndarray, labels: np.ndarray
) -> GruWeights:
    """Compute gradients of the mean cross-entropy over non-padding positions, using backpropagation through time."""
    token_ids, state = _init_bidirectional_pass(weights, windows)
    state_history, activation_cache = [state], []
    for step_tokens in token_ids:
        state, *activations = _gru_step(weights, step_tokens, state)
        state_history.append(state)
        activation_cache.append(activations)
    states = np.stack(state_history)

    grad_logits = _softmax(weights, weights.output @ states[1:].swapaxes(2, 3))
    grad_logits -= labels[:, None] == np.arange(len(weights.bias))[:, None]
    grad_logits *= (windows != PAD_ID)[:, None] / max(
        1, np.count_nonzero(windows != PAD_ID)
    )
    grad_logits_bidir = np.stack([grad_logits, grad_logits[::-1]], axis=1)
    grad_from_output = grad_logits_bidir.swapaxes(2, 3) @ weights.output

    grad_input_proj = np.empty((len(windows), 3, *state.shape), state.dtype)
    grad_recurrent = np.zeros_like(weights.recurrent)
    grad_state = np.zeros_like(state)
    for t in reversed(range(len(windows))):
        (gates, candidate, candidate_hidden_proj), prev_state, grad_gates = (
            activation_cache[t],
            states[t],
            grad_input_proj[t],
        )
        grad_state += grad_from_output[t]
        grad_gates[2] = grad_state * gates[0] * (1 - np.abs(candidate)) ** 2
        grad_gates[1] = grad_gates[2] * candidate_hidden_proj
        grad_gates[0] = grad_state * (candidate - prev_state)
        grad_gates[:2] *= 2 * np.minimum(gates, 1 - gates) ** 2
        grad_hidden_proj = grad_gates.copy()
        grad_hidden_proj[2] *= gates[1]
        grad_recurrent += prev_state.swapaxes(1, 2) @ grad_hidden_proj
        grad_state = grad_state * (1 - gates[0]) + (
            grad_hidden_proj @ weights.recurrent.swapaxes(2, 3)
        ).sum(axis=0)

    grad_inputs = np.empty_like(weights.inputs)
    for gate, unit in np.ndindex(3, state.shape[-1]):
        grad_inputs[gate, :, unit] = np.bincount(
            token_ids.ravel(),
            grad_input_proj[:, gate, ..., unit].ravel(),
            2 * VOCAB_SIZE,
        )
    return GruWeights(
        grad_inputs,
        grad_recurrent,
        (grad_logits_bidir @ states[1:]).sum(axis=0),
        grad_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    weights: GruWeights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Update ``weights`` in place with Adam, using one batch of windows and labels per learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches, strict=False), 1):
        grads = compute_gradients(weights, *batch)
        clip_divisor = max(
            1.0, sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
        )
        for param, grad, m, v in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad / clip_divisor - m)
            v += 0.01 * (np.square(grad / clip_divisor) - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)


def _init_bidirectional_pass(
    weights: GruWeights, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token IDs for the forward and backward directions, and a zero initial hidden state."""
    token_ids = np.stack([windows, windows[::-1] + VOCAB_SIZE], axis=1).astype(np.intp)
    return token_ids, np.zeros(
        (2, windows.shape[1], weights.inputs.shape[-1]), weights.inputs.dtype
    )


def _gru_step(
    weights: GruWeights, token_ids: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next hidden state, the gate activations, the candidate state and the candidate's hidden projection."""
    input_proj = weights.inputs.take(token_ids, axis=1)
    hidden_proj = state @ weights.recurrent
    gates, candidate = input_proj[:2], input_proj[2]
    gates += hidden_proj[:2]
    _softsign(gates)
    gates += 1
    gates *= 0.5
    candidate += gates[1] * hidden_proj[2]
    _softsign(candidate)
    next_state = candidate - state
    next_state *= gates[0]
    next_state += state
    return next_state, gates, candidate, hidden_proj[2]


def _softsign(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale


def _softmax(weights: GruWeights, logits: np.ndarray) -> np.ndarray:
    scores = logits[:, 0] + logits[::-1, 1] + weights.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores
