"""A bidirectional GRU (Cho et al., 2014) with attention pooling (Yang et al., 2016), backpropagation, and Adam.

Inputs have shape (steps, features, windows). Both directions are computed together along an extra axis.
"""

from typing import NamedTuple

import numpy as np

from ordermart.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]


class ForwardPass(NamedTuple):
    """The ``logits`` for a batch of windows and the activations cached for the backward pass."""

    logits: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def init_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> Weights:
    """Randomly initialize the weights for ``hidden_size`` units per direction."""

    def init_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": init_normal(2, 3 * hidden_size, input_size),
        "recurrent": init_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "key": init_normal(hidden_size, 2 * hidden_size),
        "query": init_normal(hidden_size),
        "output": init_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, inputs: np.ndarray, keep_steps: bool = False
) -> ForwardPass:
    """Compute one logit per window. Set ``keep_steps`` to cache the per-step activations that ``backward`` needs."""
    seq_len, _, batch_size = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
    steps = []
    for step in range(seq_len):
        step_inputs = inputs[[step, -1 - step]]
        input_proj = weights["input"] @ step_inputs + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate_proj = hidden_proj[:, -hidden_size:]
        candidate = np.tanh(input_proj[:, -hidden_size:] + reset * candidate_proj)
        if keep_steps:
            steps.append((step_inputs, state, update, reset, candidate_proj, candidate))
        state = state + update * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state
    keys = np.tanh(weights["key"] @ states)
    attn_scores = weights["query"] @ keys
    attention = np.exp(attn_scores - attn_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tw,tfw->fw", attention, states)
    return ForwardPass(
        weights["output"] @ pooled + weights["output_bias"],
        steps,
        states,
        keys,
        attention,
        pooled,
    )


def backward(
    weights: Weights, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the gradients with respect to the weights and the inputs."""
    hidden_size = weights["recurrent"].shape[2]
    d_pooled = np.outer(weights["output"], d_logits)
    d_attention = np.einsum("fw,tfw->tw", d_pooled, cache.states)
    d_attn_scores = cache.attention * (
        d_attention - (cache.attention * d_attention).sum(axis=0)
    )
    d_keys = d_attn_scores[:, None] * weights["query"][:, None] * (1 - cache.keys**2)
    d_states = cache.attention[:, None] * d_pooled + weights["key"].T @ d_keys
    gradients = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "gate_bias")
    } | {
        "key": (d_keys @ cache.states.mT).sum(axis=0),
        "query": np.einsum("tw,tfw->f", d_attn_scores, cache.keys),
        "output": cache.pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_inputs = np.zeros(
        (len(cache.steps), weights["input"].shape[2], len(d_logits)), d_states.dtype
    )
    d_state = 0
    for step, (
        step_inputs,
        prev_state,
        update,
        reset,
        candidate_proj,
        candidate,
    ) in reversed(list(enumerate(cache.steps))):
        d_state = d_state + np.stack(
            [d_states[step, :hidden_size], d_states[-1 - step, hidden_size:]]
        )
        d_candidate = d_state * update * (1 - candidate**2)
        d_gates = [
            d_state * (candidate - prev_state) * update * (1 - update),
            d_candidate * candidate_proj * reset * (1 - reset),
        ]
        d_input_proj = np.concatenate([*d_gates, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([*d_gates, d_candidate * reset], axis=1)
        gradients["input"] += d_input_proj @ step_inputs.mT
        gradients["recurrent"] += d_hidden_proj @ prev_state.mT
        gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_forward_input, d_reverse_input = weights["input"].mT @ d_input_proj
        d_inputs[step] += d_forward_input
        d_inputs[-1 - step] += d_reverse_input
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
    return gradients, d_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one update, moving each weight by about ``learning_rate`` against its gradient."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-6
            self._weights[name] -= (
                learning_rate / (1 - 0.9**self._steps) * first_moment / denominator
            )
