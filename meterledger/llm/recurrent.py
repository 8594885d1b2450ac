"""Forward and backward passes of a small bidirectional GRU with attention pooling.

Both directions are computed together. Hidden states have shape (step, direction, unit, window), so
each time step takes two matrix multiplications over all windows in a batch.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class ForwardPass:
    """The ``logits`` for a batch of windows and the activations cached for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    attention: np.ndarray
    evidence: np.ndarray


def init_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights, with row blocks for the update gate, reset gate and candidate."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * units, input_size)),
        "state": rng.normal(0, 0.5 * units**-0.5, (2, 3 * units, units)),
        "bias": np.zeros((2, 3 * units, 1)),
        "heads": rng.normal(0, (2 * units) ** -0.5, (2, 2 * units)),
        "offset": np.zeros(1),
    }
    # Spread the update gate biases so initial memory timescales range from one word to dozens.
    weights["bias"][:, :units, 0] = np.linspace(1, -4, units)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray, cache_gates: bool = False
) -> ForwardPass:
    """Run the forward pass on ``inputs`` of shape (step, window, feature).

    Window ``w`` has ``lengths[w]`` words. Each word's hidden states are projected to an attention
    score and a per-word logit (``evidence``). A window's logit is the mean of its word logits,
    weighted by the softmax of the scores. Padding is masked out of state updates and attention.
    """
    n_steps, n_windows, _ = inputs.shape
    units = weights["state"].shape[2]
    word_mask = (np.arange(n_steps)[:, None] < lengths).astype(inputs.dtype)
    update_mask = np.stack([word_mask, word_mask[::-1]], axis=1)[:, :, None]
    states = np.zeros((n_steps + 1, 2, units, n_windows), inputs.dtype)
    gates = []
    for step in range(n_steps):
        input_proj = weights["input"] @ inputs[[step, -1 - step]].transpose(0, 2, 1)
        input_proj += weights["bias"]
        hidden_proj = weights["state"] @ states[step]
        gate_values = sigmoid(input_proj[:, : 2 * units] + hidden_proj[:, : 2 * units])
        update = gate_values[:, :units]
        reset = gate_values[:, units:]
        recurrent = hidden_proj[:, 2 * units :]
        update *= update_mask[step]
        candidate = np.tanh(input_proj[:, 2 * units :] + reset * recurrent)
        np.add(states[step], update * (candidate - states[step]), out=states[step + 1])
        if cache_gates:
            gates.append((update, reset, recurrent, candidate))
    heads = weights["heads"]
    head_outputs = (
        heads[:, :units] @ states[1:, 0] + heads[:, units:] @ states[:0:-1, 1]
    )
    scores = np.where(word_mask > 0, head_outputs[:, 0], -1e9)
    word_logits = head_outputs[:, 1]
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * word_logits).sum(axis=0) + weights["offset"]
    return ForwardPass(logits, inputs, states, gates, attention, word_logits)


def backward(
    weights: Weights, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate the loss gradient ``d_logits`` and return the weight and input gradients."""
    states = cache.states
    units = cache.states.shape[2]
    pooled = cache.logits - weights["offset"]
    d_word_logits = d_logits * cache.attention
    d_head_outputs = np.stack(
        [d_word_logits * (cache.evidence - pooled), d_word_logits], axis=1
    )
    d_word_states = weights["heads"].T @ d_head_outputs
    d_outputs = np.stack(
        [d_word_states[:, :units], d_word_states[::-1, units:]], axis=1
    )

    d_input_proj = np.empty(
        (len(cache.gates), 2, 3 * units, len(d_logits)), states.dtype
    )
    d_hidden_proj = np.empty_like(d_input_proj)
    d_state = np.zeros_like(states[0])
    for step in reversed(range(len(cache.gates))):
        update, reset, recurrent, candidate = cache.gates[step]
        d_state += d_outputs[step]
        d_state_gated = d_state * update
        d_candidate = d_state_gated * (1 - candidate * candidate)
        d_recurrent = d_candidate * reset
        d_update = d_state_gated * (candidate - states[step]) * (1 - update)
        d_reset = d_recurrent * recurrent * (1 - reset)
        np.concatenate([d_update, d_reset, d_candidate], axis=1, out=d_input_proj[step])
        np.concatenate(
            [d_update, d_reset, d_recurrent], axis=1, out=d_hidden_proj[step]
        )
        d_state += (
            weights["state"].transpose(0, 2, 1) @ d_hidden_proj[step] - d_state_gated
        )

    word_states = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    gradients = {
        "input": (
            d_input_proj @ np.stack([cache.inputs, cache.inputs[::-1]], axis=1)
        ).sum(axis=0),
        "state": (d_hidden_proj @ states[:-1].transpose(0, 1, 3, 2)).sum(axis=0),
        "bias": d_input_proj.sum(axis=0).sum(axis=2, keepdims=True),
        "heads": (d_head_outputs @ word_states.transpose(0, 2, 1)).sum(axis=0),
        "offset": d_logits.sum(keepdims=True),
    }
    d_inputs = d_input_proj.transpose(0, 1, 3, 2) @ weights["input"]
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer with decoupled weight decay (AdamW). Updates the weights in place."""

    def __init__(self, weights: Weights, weight_decay: float) -> None:
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step to all weights."""
        self._steps += 1
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, values in self._weights.items():
            mean = self._means[name]
            mean_sq = self._squares[name]
            mean += 0.1 * (gradients[name] - mean)
            mean_sq += 0.01 * (gradients[name] ** 2 - mean_sq)
            values -= learning_rate * (
                bias_correction * mean / (np.sqrt(mean_sq) + 1e-4)
                + self._decay * values
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result
