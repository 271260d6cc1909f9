"""A bidirectional gated recurrent unit (GRU; Cho et al. 2014) for per-byte classification."""

from dataclasses import dataclass

import numpy as np

from histomill.models.bags import Weights
from histomill.models.optimiser import AdamW, TrainingSettings

# Token id used to right-pad a window.
PADDING = 256

_UPDATE, _RESET, _CANDIDATE = range(3)

# Training probabilities of resetting a window's hidden state and of resampling its class.
_NEW_TEXT, _NEW_CLASS = 0.3, 0.7

# Regularisation penalty on closed update gates, so that units retain state only while it is useful.
MEMORY_COST = 0.1


@dataclass(frozen=True)
class ByteGru:
    """A byte-level GRU with both directions stacked, so that one array operation advances both.

    Windows are passed as a token matrix of shape (position, window). The weights are ``input``
    (gate, direction * token, unit), ``recurrent`` (gate, direction, unit, unit), ``output``
    (direction, class, unit) and ``bias`` (class, 1). Hidden states are (direction, window, unit).
    """

    weights: Weights

    @classmethod
    def untrained(
        cls, n_classes: int, n_units: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialise small random weights, with update gates biased towards retaining state."""
        input_weights = rng.normal(0, 0.3, (3, 2, PADDING + 1, n_units))
        input_weights[_UPDATE] -= np.linspace(-0.5, 1, n_units)
        # Padding fully closes the update gate: it leaves the state unchanged and gets no gradient.
        input_weights[_UPDATE, :, PADDING] = -1e4
        weights = {
            "input": input_weights.reshape(3, -1, n_units),
            "recurrent": rng.normal(
                0, 0.5 / np.sqrt(n_units), (3, 2, n_units, n_units)
            ),
            "output": rng.normal(0, 0.1, (2, n_classes, n_units)),
            "bias": np.zeros((n_classes, 1)),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    @classmethod
    def fit(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        n_units: int,
        n_steps: int,
        seed: int,
    ) -> "ByteGru":
        """Train on random class-balanced mini-batches.

        Most windows start from the previous batch's final hidden state, as in truncated
        backpropagation through time. This exposes the network to the states reached in long texts
        and teaches it to switch its prediction when the language changes.
        """
        rng = np.random.default_rng(seed)
        class_counts = np.bincount(labels)
        network = cls.untrained(len(class_counts), n_units, rng)
        optimiser = AdamW(TrainingSettings(epochs=n_steps, peak_rate=0.06))
        sorted_idx = labels.argsort(kind="stable")
        class_offsets = class_counts.cumsum() - class_counts
        batch_size = max(64, len(class_counts))
        classes = rng.integers(len(class_counts), size=batch_size)
        state = network.first_state(batch_size)
        for _ in range(n_steps):
            resample_class, keep_state = rng.random((2, batch_size)) < [
                [_NEW_CLASS],
                [1 - _NEW_TEXT],
            ]
            classes[resample_class] = rng.integers(
                len(class_counts), size=resample_class.sum()
            )
            batch = windows[
                :,
                sorted_idx[
                    class_offsets[classes] + rng.integers(class_counts[classes])
                ],
            ]
            gradient, state = network.gradient(
                batch, classes, state * keep_state[:, None], MEMORY_COST
            )
            network = cls(optimiser.step(network.weights, gradient))
        return network

    def first_state(self, n_windows: int) -> np.ndarray:
        """Return the all-zero initial hidden state for both directions."""
        recurrent = self.weights["recurrent"]
        return np.zeros((2, n_windows, recurrent.shape[-1]), recurrent.dtype)

    def read(
        self, windows: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a forward pass from `state`. Return the per-byte class probabilities, of shape
        (position, class, window) with 0 at padding, and each direction's final hidden state.
        """
        output_weights = self.weights["output"]
        logits = np.zeros(
            (len(windows), output_weights.shape[1], windows.shape[1]),
            output_weights.dtype,
        )
        for position, input_ids in enumerate(
            _bidirectional_input_indices(windows, windows)
        ):
            state = self._step(input_ids, state)[0]
            forward_logits, backward_logits = output_weights @ state.mT
            logits[position] += forward_logits
            logits[-1 - position] += backward_logits
        return self._softmax(logits, windows), state

    def state_between(
        self, left_context: np.ndarray, right_context: np.ndarray
    ) -> np.ndarray:
        """Return each direction's hidden state at the boundary between the two contexts."""
        state = self.first_state(left_context.shape[1])
        for input_ids in _bidirectional_input_indices(left_context, right_context):
            state = self._step(input_ids, state)[0]
        return state

    def gradient(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        state: np.ndarray,
        memory_cost: float = 0.0,
    ) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time. The loss is the mean cross-entropy over all bytes minus
        `memory_cost` times the mean log of the update gates. Hidden states are as in `read`.
        """
        input_ids = _bidirectional_input_indices(windows, windows)
        recurrent = self.weights["recurrent"]
        states, activation_cache = [state], []
        for step_ids in input_ids:
            state, *activations = self._step(step_ids, states[-1])
            states.append(state)
            activation_cache.append(activations)
        states = np.stack(states)
        is_byte = windows != PADDING
        direction_logits = self.weights["output"] @ states[1:].mT
        errors = self._softmax(
            direction_logits[:, 0] + direction_logits[::-1, 1], windows
        )
        errors[:, labels, np.arange(len(labels))] -= is_byte
        errors /= is_byte.sum()
        d_logits = np.stack([errors, errors[::-1]], axis=1)

        d_state_from_output = d_logits.mT @ self.weights["output"]
        d_state = 0
        d_gates = np.empty((3, *d_state_from_output.shape), d_state_from_output.dtype)
        d_recurrent = np.zeros_like(recurrent)
        gate_penalties = (input_ids % (PADDING + 1) != PADDING)[..., None].astype(
            state.dtype
        )
        gate_penalties *= memory_cost / (gate_penalties.sum() * state.shape[-1])
        for position in reversed(range(len(input_ids))):
            (update, reset, candidate), gated_hidden = activation_cache[position]
            prev_state = states[position]
            d_input_proj = d_gates[:, position]
            d_state = d_state + d_state_from_output[position]
            d_candidate = d_state * update
            d_input_proj[_CANDIDATE] = d_candidate * (1 - candidate * candidate)
            d_update = d_candidate * (candidate - prev_state) - gate_penalties[position]
            d_input_proj[_UPDATE] = 2 * d_update * (1 - update)
            d_input_proj[_RESET] = (
                2 * d_input_proj[_CANDIDATE] * gated_hidden * (1 - reset)
            )
            d_hidden_proj = d_input_proj.copy()
            d_hidden_proj[_CANDIDATE] *= reset
            d_recurrent += prev_state.mT @ d_hidden_proj
            d_state = d_state - d_candidate + (d_hidden_proj @ recurrent.mT).sum(axis=0)

        input_weights = self.weights["input"]
        n_units = recurrent.shape[-1]
        flat_idx = (
            input_ids[..., None].astype(np.intp) * n_units + np.arange(n_units)
        ).ravel()
        d_input = [
            np.bincount(flat_idx, d_gate.ravel(), input_weights[0].size)
            for d_gate in d_gates
        ]
        gradient = {
            "input": np.reshape(d_input, input_weights.shape).astype(
                input_weights.dtype
            ),
            "recurrent": d_recurrent,
            "output": (d_logits @ states[1:]).sum(axis=0),
            "bias": errors.sum(axis=(0, 2))[:, None],
        }
        return gradient, states[-1]

    def _step(self, input_ids: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the next hidden state, the gate activations and the reset-gated hidden projection.

        This runs once per byte of the corpus, so it uses in-place operations and computes the
        sigmoid gates as (1 + tanh x) / 2.
        """
        gates = self.weights["input"].take(input_ids, axis=1)
        hidden_proj = state @ self.weights["recurrent"]
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        gated_hidden = hidden_proj[_CANDIDATE]
        sigmoid_gates += hidden_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        gated_hidden *= gates[_RESET]
        candidate += gated_hidden
        np.tanh(candidate, out=candidate)
        next_state = candidate - state
        next_state *= gates[_UPDATE]
        next_state += state
        return next_state, gates, gated_hidden

    def _softmax(self, logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits += self.weights["bias"]
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits *= (windows != PADDING)[:, None] / logits.sum(axis=1, keepdims=True)
        return logits


def _bidirectional_input_indices(
    forward_tokens: np.ndarray, backward_tokens: np.ndarray
) -> np.ndarray:
    """Return row indices into the input weights, with shape (position, direction, window)."""
    return np.stack([forward_tokens, backward_tokens[::-1] + PADDING + 1], axis=1)
