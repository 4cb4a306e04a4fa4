"""A bidirectional GRU with attention pooling that maps a sequence of vectors to a single logit.

Arrays have shape (step, feature, sequence). Internally, a direction axis follows the step axis so that the forward
and backward directions run in the same loop.
"""

import numpy as np

from footfall.llm.training import Weights, random_weights, sigmoid


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise the weights. The three row blocks are for the reset gate, the update gate and the candidate state."""
    return {
        "input": random_weights(rng, 2, 3 * n_hidden, n_inputs),
        "recurrent": random_weights(rng, 2, 3 * n_hidden, n_hidden),
        "bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": random_weights(rng, 2 * n_hidden),
        "output": random_weights(rng, 2 * n_hidden),
        "output_bias": np.zeros(1, np.float32),
    }


def init_detector_weights(
    n_inputs: int, n_hidden: int, signal_indices: list[int], rng: np.random.Generator
) -> Weights:
    """Initialise weights that give a high logit when the inputs at ``signal_indices`` sum to more than 1 at any step.

    The first hidden unit of each direction tracks that sum and drives attention. Other weights start small and random.
    """
    weights = {
        name: 0.2 * values
        for name, values in init_weights(n_inputs, n_hidden, rng).items()
    }
    update_gate_row = n_hidden
    candidate_row = 2 * n_hidden
    (
        weights["input"][:, candidate_row, signal_indices],
        weights["bias"][:, candidate_row],
    ) = (2, -2)
    weights["bias"][:, update_gate_row] = 3
    weights["attention"][::n_hidden], weights["output"][::n_hidden] = 1, 3
    return weights


def _stack_bidirectional(sequences: np.ndarray) -> np.ndarray:
    return np.stack([sequences, sequences[::-1]], axis=1)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.swapaxes(-1, -2)).sum(axis=0)


class ForwardPass:
    """Compute a batch's ``logits`` and cache activations for backpropagation. Skips steps where ``mask`` is false."""

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray):
        n_steps, _, n_sequences = inputs.shape
        n = weights["recurrent"].shape[-1]
        w_gates, w_candidate = np.split(weights["recurrent"], [2 * n], axis=1)
        self._weights = weights
        self._inputs = _stack_bidirectional(inputs)
        self._live = _stack_bidirectional(mask.astype(inputs.dtype))[:, :, None]
        # Holds the input projections, which each step overwrites in place with its activations.
        self._units = weights["input"] @ self._inputs
        self._units += weights["bias"]
        self._states = np.zeros((n_steps + 1, 2, n, n_sequences), inputs.dtype)
        for step, (units, step_mask) in enumerate(zip(self._units, self._live)):
            state = self._states[step]
            gates = units[:, : 2 * n]
            candidate = units[:, 2 * n :]
            gates[:] = sigmoid(gates + w_gates @ state)
            np.tanh(candidate + w_candidate @ (gates[:, :n] * state), out=candidate)
            self._states[step + 1] = state + step_mask * gates[:, n:] * (
                candidate - state
            )

        self._outputs = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        scores = np.where(mask, weights["attention"] @ self._outputs, -1e4)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = np.einsum("ts,tfs->fs", self._attention, self._outputs)
        self.logits = weights["output"] @ self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and the inputs."""
        weights, n = self._weights, self._states.shape[2]
        d_pooled = weights["output"][:, None] * d_logits
        d_attention = np.einsum("fs,tfs->ts", d_pooled, self._outputs)
        d_scores = self._attention * (
            d_attention - (self._attention * d_attention).sum(axis=0)
        )
        d_outputs = (
            self._attention[:, None] * d_pooled
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_outputs = np.stack([d_outputs[:, :n], d_outputs[::-1, n:]], axis=1)

        w_gates_t, w_candidate_t = np.split(
            weights["recurrent"].swapaxes(1, 2), [2 * n], axis=2
        )
        d_units = np.empty_like(self._units)
        d_state = np.zeros_like(self._states[0])
        for step in reversed(range(len(d_units))):
            state = self._states[step]
            units = self._units[step]
            d_unit = d_units[step]
            reset = units[:, :n]
            update = units[:, n : 2 * n]
            candidate = units[:, 2 * n :]
            d_state += d_outputs[step]
            d_candidate = d_state * self._live[step] * update
            d_unit[:, 2 * n :] = d_candidate * (1 - candidate**2)
            d_unit[:, n : 2 * n] = d_candidate * (1 - update) * (candidate - state)
            d_state_via_candidate = reset * (w_candidate_t @ d_unit[:, 2 * n :])
            d_unit[:, :n] = d_state_via_candidate * (1 - reset) * state
            d_state += (
                d_state_via_candidate - d_candidate + w_gates_t @ d_unit[:, : 2 * n]
            )

        prev_states = self._states[:-1]
        d_w_gates = _sum_outer_products(d_units[:, :, : 2 * n], prev_states)
        d_w_candidate = _sum_outer_products(
            d_units[:, :, 2 * n :], self._units[:, :, :n] * prev_states
        )
        gradients = {
            "input": _sum_outer_products(d_units, self._inputs),
            "recurrent": np.concatenate([d_w_gates, d_w_candidate], axis=1),
            "bias": d_units.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("ts,tfs->f", d_scores, self._outputs),
            "output": self._pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = weights["input"].swapaxes(1, 2) @ d_units
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
