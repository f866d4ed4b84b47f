"""A gated recurrent unit (GRU) language model with a class-factored softmax.

The cell follows Cho et al. (2014). The output follows Goodman, "Classes for Fast Maximum Entropy
Training" (2001): one softmax predicts a class and another the token within it, so each prediction
evaluates only a small part of the vocabulary. Texts are batched into parallel lanes and processed
one window of time steps at a time. The hidden state carries across windows and is reset at the
start of each text. Backpropagation through time is truncated at window boundaries.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wattline.session import register_module_by_value

register_module_by_value(__name__)

# End-of-text token. As an input, it marks the start of a new text.
END = 0
_SCORING_BATCH_SIZE = 8192
_MAX_SCORING_LANES = 512


class Weights(NamedTuple):
    """Views into a flat parameter vector.

    Gates are stacked as update, reset and candidate. Each output matrix's last column is its bias.
    """

    embedding: np.ndarray
    input: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    class_output: np.ndarray
    symbol_output: np.ndarray


class _ForwardCache(NamedTuple):
    """Per-step inputs and activations for one window, cached for the backward pass."""

    inputs: np.ndarray
    embedded: np.ndarray
    carried: np.ndarray
    previous: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    states: np.ndarray


class Network:
    """GRU network. Class ``c`` holds token ids in ``[class_starts[c], class_starts[c + 1])``."""

    def __init__(
        self, class_starts: np.ndarray, units: int, vector: np.ndarray | None = None
    ):
        self.class_starts = class_starts
        self.units = units
        vocab_size = int(class_starts[-1])
        n_classes = len(class_starts) - 1
        self._class_of = np.repeat(
            np.arange(n_classes, dtype=np.uint16), np.diff(class_starts)
        )
        self._shapes = [(vocab_size, units), *[(3 * units, units)] * 2, (3 * units, 1)]
        self._shapes += [(n_classes, units + 1), (vocab_size, units + 1)]
        self._ends = np.cumsum([math.prod(shape) for shape in self._shapes])
        self.vector = np.zeros(self._ends[-1], np.float32) if vector is None else vector

    @classmethod
    def from_frequencies(
        cls, counts: np.ndarray, n_classes: int, units: int, seed: int
    ) -> "Network":
        """Initialize a network to predict the unigram distribution of the positive ``counts``.

        Classes are balanced by the sum of square-root counts, so frequent tokens get small classes.
        """
        sqrt_counts = np.sqrt(counts)
        class_ids = (
            (np.cumsum(sqrt_counts) - sqrt_counts) / sqrt_counts.sum() * n_classes
        ).astype(int)
        starts = np.flatnonzero(np.diff(class_ids, prepend=-1))
        network = cls(np.append(starts, len(counts)), units)
        weights = network.views(network.vector)
        rng = np.random.default_rng(seed)
        weights.embedding[:] = rng.normal(0, 0.1, weights.embedding.shape)
        for matrix in (weights.input, weights.recurrent):
            matrix[:] = rng.normal(0, units**-0.5, matrix.shape)
        # Initialize update gate biases for memory timescales of roughly 1 to 50 steps.
        weights.gate_bias[:units, 0] = np.linspace(-1, 4, units)
        weights.class_output[:, -1] = np.log(
            np.add.reduceat(counts, starts) / counts.sum()
        )
        weights.symbol_output[:, -1] = np.log(counts / counts.sum())
        return network

    def with_vector(self, vector: np.ndarray) -> "Network":
        return Network(self.class_starts, self.units, vector)

    def views(self, vector: np.ndarray) -> Weights:
        parts = np.split(vector, self._ends[:-1])
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )

    def log_likelihoods(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text. Every text must end with `END`."""
        lengths = np.diff(offsets)
        lane_count = int(
            np.clip(len(token_ids) // lengths.max(), 1, _MAX_SCORING_LANES)
        )
        positions, n_steps = _assign_to_lanes(lengths.tolist(), lane_count)
        lanes = np.full((n_steps + 1, lane_count), END, token_ids.dtype)
        for position, (start, end) in zip(positions, pairwise(offsets)):
            lanes[1:][position] = token_ids[start:end]

        weights = self.views(self.vector)
        windows = self._windows(weights, lanes, _SCORING_BATCH_SIZE // lane_count)
        log_probs = [
            self._predict(weights, cache.states, targets)[0]
            for cache, targets in windows
        ]
        log_probs = np.concatenate(log_probs)
        return np.array(
            [log_probs[position].sum(dtype=np.float64) for position in positions]
        )

    def gradients(self, lanes: np.ndarray, window: int) -> Iterator[np.ndarray]:
        """Yield the gradient of the mean loss for each window of ``lanes``, shaped (step, lane).

        The first step is input only. The parameter vector may be updated in place between windows.
        """
        weights = self.views(self.vector)
        for cache, targets in self._windows(weights, lanes, window):
            flat_grad = np.zeros_like(self.vector)
            grads = self.views(flat_grad)
            _, state_grads = self._predict(weights, cache.states, targets, grads)
            self._backward(weights, cache, state_grads, grads)
            yield flat_grad / targets.size

    def _windows(
        self, weights: Weights, lanes: np.ndarray, window: int
    ) -> Iterator[tuple[_ForwardCache, np.ndarray]]:
        state = np.zeros((self.units, lanes.shape[1]), self.vector.dtype)
        for start in range(0, len(lanes) - 1, window):
            token_ids = lanes[start : start + window + 1].astype(np.intp)
            cache = self._forward(weights, token_ids[:-1], state)
            state = cache.states[-1]
            yield cache, token_ids[1:]

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        units = self.units
        embedded = weights.embedding.take(inputs, axis=0)
        gates = weights.input @ embedded.transpose(0, 2, 1)
        gates += weights.gate_bias
        state_mask = (inputs != END).astype(state.dtype)
        hidden_projs = np.empty_like(gates)
        prev_states, states = np.empty((2, len(inputs), *state.shape), state.dtype)
        for step, gate in enumerate(gates):
            state = np.multiply(state, state_mask[step], out=prev_states[step])
            hidden_proj = np.matmul(weights.recurrent, state, out=hidden_projs[step])
            update_reset = gate[: 2 * units]
            candidate = gate[2 * units :]
            update_reset += hidden_proj[: 2 * units]
            _sigmoid_in_place(update_reset)
            candidate += update_reset[units:] * hidden_proj[2 * units :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate, update_reset[:units] * (state - candidate), out=states[step]
            )
        return _ForwardCache(
            inputs, embedded, state_mask, prev_states, hidden_projs, gates, states
        )

    def _backward(
        self,
        weights: Weights,
        cache: _ForwardCache,
        state_grads: np.ndarray,
        grads: Weights,
    ) -> None:
        """Backpropagate a window, overwriting cached gates and projections with their gradients."""
        units = self.units
        hidden_grad = np.zeros_like(state_grads[0])
        for step in reversed(range(len(state_grads))):
            gate = cache.gates[step]
            hidden_proj = cache.recalled[step]
            update, reset, candidate = gate.reshape(3, units, -1)
            hidden_grad += state_grads[step]
            carry_grad = hidden_grad * update
            candidate_grad = hidden_grad - carry_grad
            update *= candidate_grad * (cache.previous[step] - candidate)
            np.multiply(candidate_grad, 1 - candidate * candidate, out=candidate)
            proj_grad = candidate * reset
            np.multiply(proj_grad * hidden_proj[2 * units :], 1 - reset, out=reset)
            hidden_proj[: 2 * units], hidden_proj[2 * units :] = (
                gate[: 2 * units],
                proj_grad,
            )
            hidden_grad = (
                carry_grad + weights.recurrent.T @ hidden_proj
            ) * cache.carried[step]

        grads.recurrent[:] = (cache.recalled @ cache.previous.transpose(0, 2, 1)).sum(
            axis=0
        )
        grads.input[:] = (cache.gates @ cache.embedded).sum(axis=0)
        grads.gate_bias[:, 0] = cache.gates.sum(axis=0).sum(axis=1)
        flat_indices = cache.inputs[:, :, None] * units + np.arange(units)
        embedded_grads = cache.gates.transpose(0, 2, 1) @ weights.input
        np.add.at(grads.embedding.ravel(), flat_indices.ravel(), embedded_grads.ravel())

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability and, optionally, the hidden state gradients.

        Gradients are computed only if ``grads`` is given; its output layers are filled in place.
        """
        class_ids = self._class_of[targets.ravel()]
        order = np.argsort(class_ids, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        class_ids = class_ids[order]
        token_ids = targets.ravel()[order]
        hidden = np.ones((*targets.shape, self.units + 1), states.dtype)
        hidden[:, :, :-1] = states.transpose(0, 2, 1)
        hidden = hidden.reshape(len(order), -1).take(order, axis=0)

        log_probs, hidden_grads = _softmax(
            weights.class_output,
            hidden,
            class_ids.astype(np.intp),
            grads and grads.class_output,
        )
        bounds = pairwise(
            np.searchsorted(class_ids, np.arange(len(self.class_starts))).tolist()
        )
        for (first, last), (start, end) in zip(
            pairwise(self.class_starts.tolist()), bounds
        ):
            if last - first > 1 and start < end:
                in_class_log_probs, in_class_grads = _softmax(
                    weights.symbol_output[first:last],
                    hidden[start:end],
                    token_ids[start:end] - first,
                    grads and grads.symbol_output[first:last],
                )
                log_probs[start:end] += in_class_log_probs
                if grads:
                    hidden_grads[start:end] += in_class_grads

        log_probs = log_probs[inverse_order].reshape(targets.shape)
        if not grads:
            return log_probs, None
        state_grads = hidden_grads.take(inverse_order, axis=0).reshape(
            *targets.shape, -1
        )
        return log_probs, state_grads.transpose(0, 2, 1)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``vector`` in place."""

    def __init__(self, vector: np.ndarray, learning_rate: float) -> None:
        self.vector = vector
        self.learning_rate = learning_rate
        self.steps = 0
        self._mean = np.zeros_like(vector)
        self._square = np.zeros_like(vector)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self._mean += (gradient - self._mean) * (0.1 / (1 - 0.9**self.steps))
        self._square += (gradient * gradient - self._square) * (
            0.01 / (1 - 0.99**self.steps)
        )
        self.vector -= self.learning_rate * self._mean / (np.sqrt(self._square) + 1e-6)


def _assign_to_lanes(
    lengths: list[int], lane_count: int
) -> tuple[list[tuple[slice, int]], int]:
    """Greedily assign texts, longest first, to the least-loaded lane.

    Returns each text's (step slice, lane) position and the total number of steps needed.
    """
    lane_heap = [(0, lane) for lane in range(lane_count)]
    positions = [None] * len(lengths)
    for text_index in sorted(
        range(len(lengths)), key=lengths.__getitem__, reverse=True
    ):
        offset, lane = lane_heap[0]
        positions[text_index] = slice(offset, offset + lengths[text_index]), lane
        heapq.heapreplace(lane_heap, (offset + lengths[text_index], lane))
    return positions, max(lane_heap)[0]


def _softmax(
    weights: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    weight_grads: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each target's log probability and, optionally, the loss gradients for ``inputs``.

    Gradients are computed only if ``weight_grads`` is given, which is filled in place.
    """
    logits = weights @ inputs.T
    logits -= logits.max(axis=0)
    target_indices = targets * len(inputs) + np.arange(len(inputs))
    log_probs = logits.take(target_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    log_probs -= np.log(sum_exp)
    if weight_grads is None:
        return log_probs, None
    logit_grads = np.multiply(logits, 1 / sum_exp, out=logits)
    logit_grads.ravel()[target_indices] -= 1
    np.matmul(logit_grads, inputs, out=weight_grads)
    return log_probs, logit_grads.T @ weights[:, :-1]


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
