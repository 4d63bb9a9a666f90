"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (steps, features, windows). Keeping the window axis last makes each gate contiguous
in memory, so a time step takes a few vectorised operations regardless of the number of windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Randomly initialise the weights. GRU weights are indexed by direction, then by the three gates."""
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "recurrent": (2, 3 * n_hidden, n_hidden),
        "attention": (2 * n_hidden,),
        "output": (2 * n_hidden,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"bias": np.zeros((2, 3 * n_hidden, 1)), "offset": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def compute_logits(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Return one logit per window."""
    return _forward(weights, inputs, (None, None))[0]


def compute_gradients(
    weights: Weights,
    inputs: np.ndarray,
    loss_grad_fn: Callable[[np.ndarray], np.ndarray],
) -> tuple[Weights, np.ndarray]:
    """Return the weight and input gradients, given a function from the logits to their loss gradient."""
    caches = ([], [])
    logits, states, attn_weights, step_logits = _forward(weights, inputs, caches)
    d_logits = loss_grad_fn(logits)
    d_step_logits = attn_weights * d_logits
    d_attn_scores = d_step_logits * (step_logits + weights["offset"] - logits)
    d_states = weights["output"][:, None] * d_step_logits[:, None]
    d_states += weights["attention"][:, None] * d_attn_scores[:, None]
    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    grads["offset"] += d_logits.sum()
    grads["output"] += np.einsum("thw,tw->h", states, d_step_logits)
    grads["attention"] += np.einsum("thw,tw->h", states, d_attn_scores)

    d_inputs = np.zeros_like(inputs)
    for direction, (order, d_dir_states) in enumerate(
        zip(_DIRECTIONS, np.split(d_states, 2, axis=1))
    ):
        d_state = 0
        for step, (prev_state, update, reset, hidden_proj, candidate) in reversed(
            list(enumerate(caches[direction]))
        ):
            d_state = d_state + d_dir_states[order][step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate])
            d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset])
            grads["input"][direction] += d_input_proj @ inputs[order][step].T
            grads["recurrent"][direction] += d_hidden_proj @ prev_state.T
            grads["bias"][direction] += d_input_proj.sum(axis=1, keepdims=True)
            d_inputs[order][step] += weights["input"][direction].T @ d_input_proj
            d_state = (
                d_state * update + weights["recurrent"][direction].T @ d_hidden_proj
            )
    return grads, d_inputs


def _forward(
    weights: Weights, inputs: np.ndarray, caches: tuple[list | None, list | None]
):
    """Return the window logits and the per-step hidden states, attention weights and logits.

    Each direction's activations are appended to its cache for backpropagation, unless it is None.
    """
    n_hidden = weights["recurrent"].shape[-1]
    states = np.empty((len(inputs), 2 * n_hidden, inputs.shape[-1]), inputs.dtype)
    for direction, (order, dir_states) in enumerate(
        zip(_DIRECTIONS, np.split(states, 2, axis=1))
    ):
        state = np.zeros_like(dir_states[0])
        for step_inputs, step_state in zip(inputs[order], dir_states[order]):
            input_proj = weights["input"][direction] @ step_inputs
            hidden_proj = weights["recurrent"][direction] @ state
            input_proj += weights["bias"][direction]
            gates = sigmoid(input_proj[:-n_hidden] + hidden_proj[:-n_hidden])
            update, reset = gates[:n_hidden], gates[n_hidden:]
            candidate = np.tanh(
                input_proj[-n_hidden:] + reset * hidden_proj[-n_hidden:]
            )
            if caches[direction] is not None:
                caches[direction].append(
                    (state, update, reset, hidden_proj[-n_hidden:], candidate)
                )
            state = np.add(candidate, update * (state - candidate), out=step_state)
    attn_scores = weights["attention"] @ states
    step_logits = weights["output"] @ states
    attn_weights = np.exp(attn_scores - attn_scores.max(axis=0))
    attn_weights /= attn_weights.sum(axis=0)
    return (
        (attn_weights * step_logits).sum(axis=0) + weights["offset"],
        states,
        attn_weights,
        step_logits,
    )


class Adam:
    """The Adam optimiser, which updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, grads: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, grad in grads.items():
            self._means[name] += 0.1 * (grad - self._means[name])
            self._squares[name] += 0.01 * (grad**2 - self._squares[name])
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-6)
            )
