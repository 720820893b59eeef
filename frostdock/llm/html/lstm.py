"""A bidirectional LSTM in NumPy that predicts a probability for each time step of a sequence."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from frostdock.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

Weights = dict[str, np.ndarray]
_DIRECTIONS = ("forward", "backward")
_BATCH_SEQUENCES = 24


@dataclass(frozen=True)
class BiLstm:
    """A dense layer, forward and backward LSTMs, and a logistic output layer over all three.

    Sequences are concatenated into one matrix and passed with their ``lengths``. They are processed
    as a batch, with one matrix product per time step and no padding or truncation.
    """

    weights: Weights

    @staticmethod
    def initial(
        num_features: int, hidden_size: int, rng: np.random.Generator
    ) -> BiLstm:
        shapes = {"dense": (num_features, hidden_size), "output": (3 * hidden_size, 1)}
        for direction in _DIRECTIONS:
            shapes |= {
                direction: (hidden_size, 4 * hidden_size),
                f"{direction} state": (hidden_size, 4 * hidden_size),
            }
        weights = {
            name: rng.normal(0, 0.5 / shape[0] ** 0.5, shape)
            for name, shape in shapes.items()
        }
        for name in ("dense", "output", *_DIRECTIONS):
            weights[f"{name} bias"] = np.zeros(shapes[name][1])
        return BiLstm(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def probabilities(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._forward(inputs, lengths)[-1]

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
        dense, lstm_passes, hidden, probabilities = self._forward(inputs, lengths)
        gradients: Weights = {}
        d_output = (probabilities - labels)[:, None] / len(labels)
        d_dense, *d_states = np.split(
            self._undo("output", hidden, d_output, gradients), 3, axis=1
        )
        for direction, lstm_pass, d_state in zip(_DIRECTIONS, lstm_passes, d_states):
            d_gates, gradients[f"{direction} state"] = lstm_pass.backpropagate(d_state)
            d_dense = d_dense + self._undo(direction, dense, d_gates, gradients)
        self._undo("dense", inputs, d_dense * (1 - dense**2), gradients)
        return gradients

    def _forward(self, inputs: np.ndarray, lengths: np.ndarray) -> tuple:
        dense = np.tanh(self._layer("dense", inputs))
        lstm_passes = [
            _LstmPass(
                self._layer(direction, dense),
                self.weights[f"{direction} state"],
                lengths,
                direction == "backward",
            )
            for direction in _DIRECTIONS
        ]
        hidden = np.hstack([dense, *(lstm_pass.states for lstm_pass in lstm_passes)])
        return dense, lstm_passes, hidden, _sigmoid(self._layer("output", hidden)[:, 0])

    def _layer(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights[name] + self.weights[f"{name} bias"]

    def _undo(
        self, name: str, inputs: np.ndarray, d_outputs: np.ndarray, gradients: Weights
    ) -> np.ndarray:
        """Store a layer's parameter gradients in ``gradients`` and return its input gradient."""
        gradients[name], gradients[f"{name} bias"] = (
            inputs.T @ d_outputs,
            d_outputs.sum(axis=0),
        )
        return d_outputs @ self.weights[name].T


def fit(
    inputs: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
    hidden_size: int = 24,
    num_steps: int = 600,
    learning_rate: float = 0.02,
) -> BiLstm:
    """Train on non-empty sequences with Adam, decaying the learning rate linearly to zero."""
    model = BiLstm.initial(inputs.shape[1], hidden_size, rng)
    first_moments = {
        name: np.zeros_like(values) for name, values in model.weights.items()
    }
    second_moments = {
        name: np.zeros_like(values) for name, values in model.weights.items()
    }
    starts = lengths_to_offsets(lengths)
    for step, batch in zip(range(1, num_steps + 1), _generate_batches(lengths, rng)):
        rows = concat_ranges(starts[batch], lengths[batch])
        bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        step_size = learning_rate * (1 - step / num_steps) * bias_correction
        for name, gradient in model.gradients(
            inputs[rows], lengths[batch], labels[rows]
        ).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            model.weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return model


class _LstmPass:
    """A unidirectional LSTM pass over all sequences, given the input projections for its gates."""

    def __init__(
        self,
        gate_inputs: np.ndarray,
        recurrent: np.ndarray,
        lengths: np.ndarray,
        backward: bool,
    ) -> None:
        self._recurrent = recurrent
        self._steps = []
        self.states = np.empty((len(gate_inputs), len(recurrent)), gate_inputs.dtype)
        state = cell = np.zeros((len(lengths), len(recurrent)), gate_inputs.dtype)
        for rows in _rows_by_step(lengths, backward):
            prev_state = state[: len(rows)]
            prev_cell = cell[: len(rows)]
            gates = _sigmoid(gate_inputs[rows] + prev_state @ recurrent)
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            cell = forget_gate * prev_cell + input_gate * (2 * candidate - 1)
            cell_tanh = np.tanh(cell)
            self.states[rows] = state = output_gate * cell_tanh
            self._steps.append((rows, prev_state, prev_cell, gates, cell_tanh))

    def backpropagate(self, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients with respect to the input projections and the recurrent weights."""
        d_gates = np.empty((len(d_states), self._recurrent.shape[1]), d_states.dtype)
        prev_states = np.empty_like(d_states)
        d_state_next, d_cell_next = np.zeros(
            (2, *self._steps[0][1].shape), d_states.dtype
        )
        for rows, prev_state, prev_cell, gates, cell_tanh in reversed(self._steps):
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            d_state = d_states[rows] + d_state_next[: len(rows)]
            d_cell = d_cell_next[: len(rows)] + d_state * output_gate * (
                1 - cell_tanh**2
            )
            d_input_gate = d_cell * (2 * candidate - 1)
            d_forget_gate = d_cell * prev_cell
            gate_grads = (
                d_input_gate,
                d_forget_gate,
                d_state * cell_tanh,
                2 * d_cell * input_gate,
            )
            d_gates[rows] = d_step = (
                np.concatenate(gate_grads, axis=1) * gates * (1 - gates)
            )
            prev_states[rows] = prev_state
            d_state_next[: len(rows)] = d_step @ self._recurrent.T
            d_cell_next[: len(rows)] = d_cell * forget_gate
        return d_gates, prev_states.T @ d_gates


def _rows_by_step(lengths: np.ndarray, backward: bool) -> list[np.ndarray]:
    """Return row indices per time step, longest sequence first so active ones form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    sequence = order[segment_ids(lengths[order])]
    step = concat_ranges(np.zeros_like(order), lengths[order])
    offsets = lengths_to_offsets(lengths)
    rows = offsets[sequence + 1] - 1 - step if backward else offsets[sequence] + step
    rows = rows[np.argsort(step, kind="stable")]
    return [
        rows[start:end]
        for start, end in pairwise(lengths_to_offsets(np.bincount(step)))
    ]


def _generate_batches(
    lengths: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield random batches of sequence indices indefinitely, grouping similar lengths together."""
    while True:
        order = np.argsort(lengths * rng.uniform(0.4, 1, len(lengths)))
        for start in rng.permutation(range(0, len(order), _BATCH_SEQUENCES)):
            yield order[start : start + _BATCH_SEQUENCES]


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(len(gates), 4, -1).swapaxes(0, 1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
