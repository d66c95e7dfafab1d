"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (step, feature, window), so every operation is vectorized over a batch of windows.
Both directions are stacked on one axis and computed together.
"""

import numpy as np

from barloom.llm.fitting import Weights, sigmoid


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. Gate rows are ordered reset, update, candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """Forward pass over a batch of windows; ``logits`` holds one value per window.

    ``mask`` has shape (step, window) and is true for non-padding tokens. Windows are right-padded.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        learning: bool = False,
    ) -> None:
        self._weights = weights
        self._hidden = weights["recurrent"].shape[2]
        self._inputs = _stack_directions(inputs, inputs)
        self._present = _stack_directions(mask, mask)[:, :, None].astype(inputs.dtype)
        self._gates: list[tuple[np.ndarray, ...]] = []
        self._states = self._recur(learning)
        scores = np.where(mask, weights["attention"] @ self._states, -np.inf)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._values = weights["output"] @ self._states
        self._pooled = (self._attention * self._values).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def _recur(self, learning: bool) -> np.ndarray:
        """Compute each step's hidden states, concatenating both directions on the feature axis."""
        weights, hidden = self._weights, self._hidden
        n_steps, _, _, n_windows = self._inputs.shape
        states = np.empty((n_steps, 2, hidden, n_windows), self._inputs.dtype)
        state = np.zeros_like(states[0])
        for step in range(n_steps):
            x_proj = weights["input"] @ self._inputs[step] + weights["gate_bias"]
            h_proj = weights["recurrent"] @ state
            gates = sigmoid(x_proj[:, :-hidden] + h_proj[:, :-hidden])
            reset = gates[:, :hidden]
            update = gates[:, hidden:] * self._present[step]
            candidate = np.tanh(x_proj[:, -hidden:] + reset * h_proj[:, -hidden:])
            delta = candidate - state
            if learning:
                self._gates.append(
                    (state, reset, update, candidate, delta, h_proj[:, -hidden:])
                )
            state = np.add(state, update * delta, out=states[step])
        return np.concatenate([states[:, 0], states[::-1, 1]], axis=1)

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient from the logits to the weights and the inputs."""
        weights, hidden = self._weights, self._hidden
        d_values = self._attention * d_logits
        d_scores = d_values * (self._values - self._pooled)
        d_states = (
            d_values[:, None] * weights["output"][:, None]
            + d_scores[:, None] * weights["attention"][:, None]
        )
        d_x_proj, d_recurrent = self._unwind(
            _stack_directions(d_states[:, :hidden], d_states[:, hidden:])
        )
        d_inputs = weights["input"].mT @ d_x_proj
        d_weights = {
            "input": (d_x_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": d_recurrent,
            "gate_bias": d_x_proj.sum(axis=0).sum(axis=2, keepdims=True),
            "attention": np.einsum("sw,sfw->f", d_scores, self._states),
            "output": np.einsum("sw,sfw->f", d_values, self._states),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]

    def _unwind(self, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time to the input projections and the recurrent weights."""
        recurrent = self._weights["recurrent"]
        d_x_proj = []
        d_recurrent = np.zeros_like(recurrent)
        d_state = 0
        for d_upstream, gates in zip(d_states[::-1], self._gates[::-1]):
            prev_state, reset, update, candidate, delta, h_candidate = gates
            d_state = d_state + d_upstream
            d_delta = d_state * update
            d_candidate = d_delta * (1 - candidate * candidate)
            d_h_candidate = d_candidate * reset
            d_gates = [
                d_h_candidate * h_candidate * (1 - reset),
                d_delta * delta * (1 - update),
            ]
            d_x_proj.append(np.concatenate([*d_gates, d_candidate], axis=1))
            d_h_proj = np.concatenate([*d_gates, d_h_candidate], axis=1)
            d_recurrent += d_h_proj @ prev_state.mT
            d_state = d_state - d_delta + recurrent.mT @ d_h_proj
        return np.stack(d_x_proj[::-1]), d_recurrent


def _stack_directions(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], axis=1)
