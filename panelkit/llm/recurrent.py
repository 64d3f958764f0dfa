"""Forward and backward passes of a bidirectional GRU with attention pooling.

Inputs have shape (steps, features, windows), so each gate is a contiguous block. Weights with a leading axis of
size two stack the forward and backward directions, which are computed together.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise small random weights for ``input_size`` features and ``hidden_size`` units per direction."""

    def random_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[-1]), shape).astype(np.float32)

    return {
        "input": random_normal(2, 3 * hidden_size, input_size),
        "recurrent": random_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": random_normal(2 * hidden_size),
        "output": random_normal(2 * hidden_size),
        "bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result += 1
    result *= 0.5
    return result


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Compute the logit for each window. Steps where ``mask`` is false are padding and get zero attention."""
    states = _compute_hidden_states(weights, inputs)
    return (
        _compute_attention_weights(weights, states, mask) * (weights["output"] @ states)
    ).sum(0) + weights["bias"]


def logits_and_gradients(
    weights: Weights,
    inputs: np.ndarray,
    mask: np.ndarray,
    loss_grad_fn: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, Weights, np.ndarray]:
    """Return the logits and the loss gradients with respect to the weights and the inputs.

    ``loss_grad_fn`` takes the logits and returns the gradient of the loss with respect to them.
    """
    cache = []
    states = _compute_hidden_states(weights, inputs, cache)
    attention = _compute_attention_weights(weights, states, mask)
    step_logits = weights["output"] @ states
    pooled = (attention * step_logits).sum(0)

    d_logits = loss_grad_fn(pooled + weights["bias"])
    d_step_logits = attention * d_logits
    d_scores = d_step_logits * (step_logits - pooled)
    gradients = {
        "bias": d_logits.sum(keepdims=True),
        "output": np.einsum("tfw,tw->f", states, d_step_logits),
        "attention": np.einsum("tfw,tw->f", states, d_scores),
    }
    d_states = (
        weights["output"][:, None] * d_step_logits[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )
    d_forward, d_backward = np.split(d_states, 2, axis=1)

    d_prev_state = 0
    d_input_proj = []
    d_hidden_proj = []
    for step in reversed(range(len(inputs))):
        prev_state, update_gate, reset_gate, hidden_proj, candidate = cache[step]
        d_state = d_prev_state + np.stack([d_forward[step], d_backward[-1 - step]])
        d_candidate = d_state * (1 - update_gate) * (1 - candidate**2)
        d_update = d_state * (prev_state - candidate) * update_gate * (1 - update_gate)
        d_reset = d_candidate * hidden_proj * reset_gate * (1 - reset_gate)
        d_input_proj.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
        d_hidden_proj.append(
            np.concatenate([d_update, d_reset, d_candidate * reset_gate], axis=1)
        )
        d_prev_state = (
            d_state * update_gate + weights["recurrent"].mT @ d_hidden_proj[-1]
        )

    d_input_proj = np.stack(d_input_proj[::-1])
    d_hidden_proj = np.stack(d_hidden_proj[::-1])
    gradients["gate_bias"] = d_input_proj.sum((0, 3))[..., None]
    gradients["input"] = (
        d_input_proj @ np.stack([inputs, inputs[::-1]], axis=1).mT
    ).sum(0)
    gradients["recurrent"] = (
        d_hidden_proj @ np.stack([prev_state for prev_state, *_ in cache]).mT
    ).sum(0)
    d_inputs = weights["input"].mT @ d_input_proj
    return pooled + weights["bias"], gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimiser that updates the weights in place."""

    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.means = {name: np.zeros_like(value) for name, value in weights.items()}
        self.squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimisation step using the given gradients."""
        self.steps += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.001 * (gradient**2 - self.squares[name])
            denominator = np.sqrt(self.squares[name] / (1 - 0.999**self.steps)) + 1e-6
            self.weights[name] -= (
                learning_rate / (1 - 0.9**self.steps) * self.means[name] / denominator
            )


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Compute both directions' hidden states at each step. If given, ``cache`` stores activations for backprop."""
    n_steps, _, n_windows = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    states = np.empty((n_steps, 2 * hidden_size, n_windows), inputs.dtype)
    state = np.zeros((2, hidden_size, n_windows), inputs.dtype)
    input_proj = np.empty((2, 3 * hidden_size, n_windows), inputs.dtype)
    for step in range(n_steps):
        np.matmul(weights["input"][0], inputs[step], out=input_proj[0])
        np.matmul(weights["input"][1], inputs[-1 - step], out=input_proj[1])
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        update_gate = gates[:, :hidden_size]
        reset_gate = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset_gate * hidden_proj[:, -hidden_size:]
        )
        if cache is not None:
            cache.append(
                (
                    state,
                    update_gate,
                    reset_gate,
                    hidden_proj[:, -hidden_size:],
                    candidate,
                )
            )
        state = candidate + update_gate * (state - candidate)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state
    return states


def _compute_attention_weights(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    exp_scores = np.exp(scores - scores.max(0))
    return exp_scores / exp_scores.sum(0)
