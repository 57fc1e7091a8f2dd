"""A gated recurrent unit (GRU) network over a fixed vocabulary of *units*, with a two-level hierarchical softmax.

P(unit | history) = P(class | state) * P(unit | class, state), so each step computes two small softmaxes
instead of one large one. Unit u is member ``u % class_size`` of class ``u // class_size``. Unit 0 marks the end
of a text and resets the hidden state. Texts are concatenated into parallel *lanes* (the batch dimension);
arrays are indexed by time step, feature and lane.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from flawmill.llm.arrays import lengths_to_offsets, concat_ranges, mark_run_starts

END_ID = 0
_MAX_LANES = 256
# Small inputs use fewer lanes so that training still performs this many updates.
_MIN_UPDATES = 64
# Approximate number of units per scoring window. Amortizes the setup cost and does not affect results.
_SCORING_UNITS = 16_384
_MAX_LOGIT = 70


class GRUWeights(NamedTuple):
    """GRU parameters. The gate matrices stack the update gate, reset gate and candidate state rows, in that order."""

    embedding: np.ndarray
    gates_from_input: np.ndarray
    gates_from_state: np.ndarray
    gate_bias: np.ndarray
    class_weights: np.ndarray
    class_bias: np.ndarray
    member_weights: np.ndarray
    member_bias: np.ndarray

    @classmethod
    def start(cls, unit_counts: np.ndarray, hidden_size: int, seed: int) -> GRUWeights:
        """Initialize random weights that roughly predict the frequencies in ``unit_counts`` (class by member)."""
        normal = np.random.default_rng(seed).normal
        (n_classes, class_size), counts = unit_counts.shape, unit_counts + 1e-6
        class_counts = counts.sum(axis=1, keepdims=True)
        # Spread the update gate biases so that the hidden state covers a range of time scales.
        gate_bias = np.r_[np.linspace(-3, 1, hidden_size), np.zeros(2 * hidden_size)][
            :, None
        ]
        params = (
            normal(0, 0.3, (counts.size, hidden_size)),
            normal(0, hidden_size**-0.5, (3 * hidden_size, hidden_size)),
            normal(0, 0.5 * hidden_size**-0.5, (3 * hidden_size, hidden_size)),
            gate_bias,
            normal(0, 0.05, (n_classes, hidden_size)),
            np.log(class_counts / counts.sum()),
            normal(0, 0.05, (n_classes, class_size, hidden_size)),
            np.log(counts / class_counts)[:, :, None],
        )
        return cls(*(param.astype(np.float32) for param in params))

    def flat(self) -> np.ndarray:
        """Flatten all weights into a new vector."""
        return np.concatenate([param.ravel() for param in self])

    def over(self, vector: np.ndarray) -> GRUWeights:
        """Unflatten ``vector`` into views with the same shapes as these weights."""
        chunks = np.split(vector, np.cumsum([param.size for param in self])[:-1])
        return GRUWeights(
            *(
                chunk.reshape(param.shape)
                for chunk, param in zip(chunks, self, strict=True)
            )
        )


class Trainer:
    """Truncated backpropagation through time with Adam. Hidden state carries across windows; gradients do not."""

    def __init__(self, network: GRUWeights, window: int, rate: float) -> None:
        self.weights = network.flat()
        self._network = network.over(self.weights)
        self._window = window
        self._rate = rate
        self._mean, self._square, self._n_updates = (
            np.zeros_like(self.weights),
            np.zeros_like(self.weights),
            0,
        )

    def learn(self, units: np.ndarray) -> None:
        """Train for one pass over complete, concatenated texts. The last lane is padded by wrapping to the start."""
        n_lanes = int(
            np.clip(len(units) // (self._window * _MIN_UPDATES), 1, _MAX_LANES)
        )
        shape = n_lanes, -(-len(units) // n_lanes)
        inputs = np.resize(np.roll(units, 1), shape).T
        targets = np.resize(units, shape).T
        for steps, cache in _unroll_windows(self._network, inputs, self._window):
            grad = compute_gradient(self._network, cache, targets[steps]).flat() / (
                self._window * n_lanes
            )
            grad /= max(1.0, float(np.linalg.norm(grad)))
            self._n_updates += 1
            self._mean += 0.1 * (grad - self._mean)
            self._square += 0.01 * (grad * grad - self._square)
            step_size = (
                self._rate
                * (1 - 0.99**self._n_updates) ** 0.5
                / (1 - 0.9**self._n_updates)
            )
            self.weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)


def compute_log_likelihoods(
    network: GRUWeights, units: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each text. A text stays in one lane, so its state is never truncated."""
    n_lanes = int(np.clip(len(units) // lengths.max(), 1, _MAX_LANES))
    lane_heap = [(0, lane) for lane in range(n_lanes)]
    placements = np.empty((len(lengths), 2), np.int64)
    for text_idx in np.argsort(-lengths).tolist():
        placements[text_idx] = offset, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (offset + int(lengths[text_idx]), lane))
    n_steps = max(lane_heap)[0]
    flat_indices = concat_ranges(placements[:, 1] * n_steps + placements[:, 0], lengths)
    targets = np.full((n_lanes, n_steps), END_ID, units.dtype)
    targets.ravel()[flat_indices] = units

    log_probs = np.empty(targets.shape, network.embedding.dtype)
    for steps, cache in _unroll_windows(
        network, np.roll(targets, 1, axis=1).T, _SCORING_UNITS // n_lanes
    ):
        log_probs.T[steps] = _HierarchicalSoftmax(
            network, cache, targets.T[steps]
        ).logs()
    return np.add.reduceat(
        log_probs.ravel()[flat_indices],
        lengths_to_offsets(lengths)[:-1],
        dtype=np.float64,
    )


class ForwardCache(NamedTuple):
    """Inputs and activations from one window's forward pass, saved for the backward pass."""

    inputs: np.ndarray
    embedded: np.ndarray
    gates: np.ndarray
    before: np.ndarray
    after: np.ndarray


def unroll(network: GRUWeights, inputs: np.ndarray, state: np.ndarray) -> ForwardCache:
    """Run the forward pass over one window."""
    hidden_size = len(state)
    # sigmoid(x) = (1 + tanh(x / 2)) / 2. Fold the inner factor of 1/2 and the bias into the weights.
    scale = np.repeat(
        np.array([[0.5], [1]], state.dtype), [2 * hidden_size, hidden_size], axis=0
    )
    embedded = np.pad(network.embedding, ((0, 0), (0, 1)), constant_values=1).take(
        inputs, axis=0
    )
    gates = (
        scale * np.hstack([network.gates_from_input, network.gate_bias])
    ) @ embedded.transpose(0, 2, 1)
    w_update_reset, w_candidate = np.split(
        scale * network.gates_from_state, [2 * hidden_size]
    )
    prev_states, next_states = np.empty((2, len(inputs), *state.shape), state.dtype)
    for gate, mask, h_prev, h_next in zip(
        gates,
        (inputs != END_ID).astype(state.dtype),
        prev_states,
        next_states,
        strict=True,
    ):
        np.multiply(state, mask, out=h_prev)
        update_reset = gate[: 2 * hidden_size]
        candidate = gate[2 * hidden_size :]
        update_reset += w_update_reset @ h_prev
        np.tanh(update_reset, out=update_reset)
        update_reset += 1
        update_reset *= 0.5
        candidate += w_candidate @ (update_reset[hidden_size:] * h_prev)
        np.tanh(candidate, out=candidate)
        state = np.add(
            h_prev, update_reset[:hidden_size] * (candidate - h_prev), out=h_next
        )
    return ForwardCache(inputs, embedded, gates, prev_states, next_states)


def compute_gradient(
    network: GRUWeights, cache: ForwardCache, targets: np.ndarray
) -> GRUWeights:
    """Return the gradient of the window's negative log likelihood, treating its initial state as constant."""
    d_next_states, d_output = _HierarchicalSoftmax(network, cache, targets).gradients()
    hidden_size = cache.after.shape[1]
    prev_states = cache.before
    update, reset, candidate = np.split(cache.gates, 3, axis=1)
    w_update_reset_t = network.gates_from_state[: 2 * hidden_size].T
    w_candidate_t = network.gates_from_state[2 * hidden_size :].T
    gated_states = reset * prev_states
    carry = 1 - update
    mask = (cache.inputs != END_ID).astype(prev_states.dtype)
    # Precompute each gate's local derivative for the whole window; the loop multiplies in the upstream gradient.
    d_gates = np.empty_like(cache.gates)
    d_update, d_reset, d_candidate = np.split(d_gates, 3, axis=1)
    np.multiply(cache.after - prev_states, carry, out=d_update)
    np.multiply(gated_states, 1 - reset, out=d_reset)
    np.multiply(update, 1 - candidate * candidate, out=d_candidate)
    d_state = np.zeros_like(prev_states[0])
    for step in reversed(range(len(prev_states))):
        d_state += d_next_states[step]
        d_update[step] *= d_state
        d_candidate[step] *= d_state
        d_gated_state = w_candidate_t @ d_candidate[step]
        d_reset[step] *= d_gated_state
        d_state *= carry[step]
        d_state += (
            d_gated_state * reset[step]
            + w_update_reset_t @ d_gates[step, : 2 * hidden_size]
        )
        d_state *= mask[step]

    order = np.argsort(cache.inputs.ravel(), kind="stable")
    sorted_inputs = cache.inputs.ravel()[order]
    d_embedding = np.zeros_like(network.embedding)
    d_embedded = (
        (d_gates.transpose(0, 2, 1) @ network.gates_from_input)
        .reshape(-1, hidden_size)
        .take(order, axis=0)
    )
    run_starts = np.flatnonzero(mark_run_starts(sorted_inputs))
    d_embedding[sorted_inputs[run_starts]] = np.add.reduceat(d_embedded, run_starts)
    d_from_input, d_bias = np.split(
        (d_gates @ cache.embedded).sum(axis=0), [hidden_size], axis=1
    )
    d_recurrent = d_gates[:, : 2 * hidden_size] @ prev_states.transpose(
        0, 2, 1
    ), d_candidate @ gated_states.transpose(0, 2, 1)
    return GRUWeights(
        d_embedding,
        d_from_input,
        np.concatenate(d_recurrent, axis=1).sum(axis=0),
        d_bias,
        *d_output,
    )


class _HierarchicalSoftmax:
    """Class and member softmaxes for a window. Targets are sorted by class so each class needs one matrix product.

    Each class's matrix stacks the rows for all classes above those for its own members, with biases in the last column.
    """

    def __init__(
        self, network: GRUWeights, cache: ForwardCache, targets: np.ndarray
    ) -> None:
        n_classes, class_size, hidden_size = network.member_weights.shape
        class_matrices = np.tile(
            _append_stabilized_bias(network.class_weights, network.class_bias),
            (n_classes, 1, 1),
        )
        self._matrices = np.concatenate(
            [
                class_matrices,
                _append_stabilized_bias(network.member_weights, network.member_bias),
            ],
            axis=1,
        )

        order = np.argsort(targets.ravel(), kind="stable")
        columns = np.arange(targets.size)
        self._unsort = np.empty(targets.shape, np.intp)
        self._unsort.ravel()[order] = columns
        target_class, target_member = np.divmod(
            targets.ravel()[order].astype(np.intp), class_size
        )
        self._chosen = (
            target_class * len(order) + columns,
            (n_classes + target_member) * len(order) + columns,
        )
        class_offsets = np.searchsorted(target_class, np.arange(n_classes + 1)).tolist()
        self._parts = list(map(slice, class_offsets, class_offsets[1:]))
        states = np.ones((*targets.shape, hidden_size + 1), cache.after.dtype)
        states[:, :, :hidden_size] = cache.after.transpose(0, 2, 1)
        self._states = states.reshape(-1, hidden_size + 1).take(order, axis=0)

        self._odds = np.empty((n_classes + class_size, len(order)), states.dtype)
        for class_slice, matrix in zip(self._parts, self._matrices, strict=True):
            np.matmul(
                matrix, self._states[class_slice].T, out=self._odds[:, class_slice]
            )
        self._softmaxes = np.split(np.exp(self._odds, out=self._odds), [n_classes])

    def logs(self) -> np.ndarray:
        """Return the log probability of each target."""
        levels = zip(self._chosen, self._softmaxes, strict=True)
        probs = np.multiply(
            *(
                self._odds.take(target_idx) / exp_logits.sum(axis=0)
                for target_idx, exp_logits in levels
            )
        )
        return np.log(np.maximum(probs, np.finfo(probs.dtype).tiny)).take(self._unsort)

    def gradients(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return gradients for the hidden states and the four output parameters. Overwrites ``_odds`` in place."""
        for target_idx, exp_logits in zip(self._chosen, self._softmaxes, strict=True):
            exp_logits *= 1 / exp_logits.sum(axis=0)
            self._odds.ravel()[target_idx] -= 1
        d_states = np.empty_like(self._states[:, :-1])
        d_matrices = np.empty_like(self._matrices)
        for class_slice, matrix, d_matrix in zip(
            self._parts, self._matrices, d_matrices, strict=True
        ):
            np.matmul(
                self._odds[:, class_slice].T, matrix[:, :-1], out=d_states[class_slice]
            )
            np.matmul(
                self._odds[:, class_slice], self._states[class_slice], out=d_matrix
            )
        d_classes, d_members = np.split(d_matrices, [len(d_matrices)], axis=1)
        d_output = [
            *np.split(d_classes.sum(axis=0), [-1], axis=1),
            *np.split(d_members, [-1], axis=2),
        ]
        return d_states.take(self._unsort, axis=0).transpose(0, 2, 1), d_output


def _unroll_windows(
    network: GRUWeights, inputs: np.ndarray, window: int
) -> Iterator[tuple[slice, ForwardCache]]:
    state = np.zeros(
        (network.embedding.shape[1], inputs.shape[1]), network.embedding.dtype
    )
    for start in range(0, len(inputs), window):
        cache = unroll(
            network, np.ascontiguousarray(inputs[start : start + window]), state
        )
        state = cache.after[-1]
        yield slice(start, start + window), cache


def _append_stabilized_bias(weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Append the bias column, shifted to prevent softmax overflow. States lie in [-1, 1], which bounds the logits."""
    logit_bound = (np.abs(weights).sum(axis=-1, keepdims=True) + bias).max(
        axis=-2, keepdims=True
    )
    return np.concatenate(
        [weights, bias - np.maximum(logit_bound - _MAX_LOGIT, 0)], axis=-1
    )
