"""A gated recurrent unit (GRU) network for next-symbol prediction, used in training and scoring tasks.

The cell follows Cho et al. (2014). The output is a class-factored softmax: one softmax predicts the
class, and a second predicts the symbol within that class (Goodman, 2001; Mikolov et al., 2011).

Texts are concatenated into one symbol array, each terminated by `END`. The array is split into a batch
of parallel lanes, processed one window of time steps at a time. All matrices have one column per lane
or token.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np

END = 0

_SCORING_LANES = 512
_SCORED_AT_ONCE = 1 << 14
# Logits up to this magnitude can be safely exponentiated and summed in single precision.
_MAX_SAFE_LOGIT = 64
# Adam's first and second moment decay rates (beta1, beta2), and the epsilon that prevents division by zero.
_MOMENTUM, _MEMORY, _EPSILON = 0.9, 0.99, 1e-6


class _Layers(NamedTuple):
    """Per-layer views into one flat array. The last column of each output layer is its bias."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    to_symbol: np.ndarray


class _StepCache(NamedTuple):
    """Activations from one forward step, cached for backpropagation."""

    embedded: np.ndarray
    goes_on: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


@dataclass(frozen=True, eq=False)
class RecurrentNetwork:
    """A GRU language model in which class k covers the symbols from ``class_bounds[k]`` up to the next bound.

    ``width`` is both the hidden state size and the embedding size.
    """

    class_bounds: np.ndarray
    width: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, n_classes: int, width: int, seed: int
    ) -> RecurrentNetwork:
        """Initialise a network to predict the unigram distribution given by the positive ``frequencies``.

        Classes have equal sums of square-root frequencies, which minimises the mean compute per token.
        """
        cumulative_sqrt = np.sqrt(frequencies).cumsum()
        starts = np.searchsorted(
            cumulative_sqrt, cumulative_sqrt[-1] * np.arange(n_classes) / n_classes
        )
        bounds = np.unique([*starts, len(frequencies)])
        n_weights = sum(math.prod(shape) for shape in _get_layer_shapes(bounds, width))
        network = cls(bounds, width, np.zeros(n_weights, np.float32))

        layers = network._layers(network.weights)
        rng = np.random.default_rng(seed)
        layers.embedding[:] = rng.normal(0, 0.1, layers.embedding.shape)
        # Initialise one feature to a constant for all symbols so that it acts as the gate bias.
        layers.embedding[0] = 1
        for layer in (layers.from_input, layers.from_state):
            layer[:] = rng.normal(0, 0.5 / math.sqrt(width), layer.shape)
        class_totals = np.add.reduceat(frequencies, bounds[:-1])
        layers.to_class[:, -1] = np.log(class_totals / class_totals.sum())
        layers.to_symbol[:, -1] = np.log(
            frequencies / class_totals.repeat(np.diff(bounds))
        )
        return network

    def log_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log-probability, given all preceding symbols in its text.

        Lanes start at text boundaries and carry their hidden state across windows. A lane that
        overruns its end only recomputes the same values as the next lane.
        """
        layers = self._layers(self.weights)
        log_probs = np.empty(len(symbols), self.weights.dtype)
        text_starts = np.concatenate([[0], np.flatnonzero(symbols == END) + 1])
        uniform_bounds = np.linspace(0, len(symbols), _SCORING_LANES + 1)
        lane_bounds = np.unique(
            text_starts[np.searchsorted(text_starts, uniform_bounds)]
        )
        offsets, ends = lane_bounds[:-1], lane_bounds[1:]
        state = self.blank_state(len(offsets))
        layers = _with_contiguous_embeddings(layers)
        while len(offsets):
            n_steps = min(
                _SCORED_AT_ONCE // len(offsets), int(np.median(ends - offsets))
            )
            positions = (offsets + np.arange(n_steps)[:, None]) % len(symbols)
            states = []
            for inputs in symbols[positions - 1]:
                state = _forward_step(layers, inputs, state).after
                states.append(state)
            log_probs[positions.ravel()] = self._predict(
                layers, states, symbols[positions].ravel()
            )[0]
            active = offsets + n_steps < ends
            offsets = offsets[active] + n_steps
            ends = ends[active]
            state = state.compress(active, axis=1)
        return log_probs

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss, its gradient and the final state for a window with one row per time step.

        Backpropagation is truncated: the gradient does not flow through the initial ``state``.
        """
        gradient = np.zeros_like(self.weights)
        layers = _with_contiguous_embeddings(self._layers(self.weights))
        grads = self._layers(gradient)
        tape = []
        for symbols in inputs:
            tape.append(_forward_step(layers, symbols, state))
            state = tape[-1].after
        log_probs, d_states = self._predict(
            layers, [step.after for step in tape], targets.ravel(), grads
        )

        d_recurrent, d_embeddings = 0, []
        for step, d_output in zip(
            reversed(tape), reversed(np.hsplit(d_states, len(tape)))
        ):
            d_recurrent, d_embedding = _backward_step(
                layers, step, d_output + d_recurrent, grads
            )
            d_embeddings.append(d_embedding)
        input_ids = inputs[::-1].ravel().astype(np.intp)
        for grad_row, d_output in zip(grads.embedding, np.hstack(d_embeddings)):
            np.add.at(grad_row, input_ids, d_output)
        gradient /= targets.size
        return -float(log_probs.mean()), gradient, state

    def blank_state(self, n_lanes: int) -> np.ndarray:
        return np.zeros((self.width, n_lanes), self.weights.dtype)

    def _layers(self, flat: np.ndarray) -> _Layers:
        shapes = _get_layer_shapes(self.class_bounds, self.width)
        chunks = np.split(flat, np.cumsum([math.prod(shape) for shape in shapes]))
        return _Layers(*map(np.reshape, chunks, shapes))

    def _predict(
        self,
        layers: _Layers,
        states: list[np.ndarray],
        targets: np.ndarray,
        grads: _Layers | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the target log-probabilities and, if ``grads`` is given, the loss gradient for each state.

        Output layer gradients are accumulated into ``grads``. Tokens are sorted by target so that
        each class occupies a contiguous block of columns.
        """
        order = np.argsort(targets, kind="stable")
        inverse_order = np.empty_like(order)
        targets = targets[order].astype(np.intp)
        inverse_order[order] = np.arange(len(order))
        features = np.ones((self.width + 1, len(order)), self.weights.dtype)
        np.hstack(states).take(order, axis=1, out=features[:-1], mode="clip")
        log_probs = np.empty_like(features[0])
        d_states = np.empty_like(features[:-1])
        # Features are in [-1, 1], so the L1 norm of a weight row bounds its logit.
        may_overflow = (
            np.abs(np.vstack([layers.to_class, layers.to_symbol])).sum(axis=1).max()
            > _MAX_SAFE_LOGIT
        )

        blocks = pairwise(np.searchsorted(targets, self.class_bounds).tolist())
        for class_id, (block, members) in enumerate(
            zip(blocks, pairwise(self.class_bounds.tolist()))
        ):
            if block[0] == block[1]:
                continue
            block, members = slice(*block), slice(*members)
            block_features = features[:, block]
            target_indices = (
                targets[block] - members.start,
                np.arange(block_features.shape[1]),
            )
            class_head = _Softmax(
                layers.to_class, block_features, class_id, may_overflow
            )
            symbol_head = _Softmax(
                layers.to_symbol[members], block_features, target_indices, may_overflow
            )
            log_probs[block] = class_head.found + symbol_head.found
            if grads:
                d_states[:, block] = class_head.pull(grads.to_class) + symbol_head.pull(
                    grads.to_symbol[members]
                )
        return log_probs[inverse_order], (
            d_states.take(inverse_order, axis=1, mode="clip") if grads else None
        )


class _Softmax:
    """A softmax layer over a block of features. ``found`` holds the log-probabilities at indices ``wanted``.

    The exponentials are never normalised: dividing the smaller feature matrix by their sums is much cheaper.
    """

    def __init__(
        self,
        layer: np.ndarray,
        features: np.ndarray,
        wanted: int | tuple,
        may_overflow: bool,
    ):
        self._layer = layer
        self._features = features
        self._wanted = wanted
        logits = layer @ features
        if may_overflow:
            logits -= logits.max(axis=0)
        self.found = logits[wanted].copy()
        self._odds = np.exp(logits, out=logits)
        self._totals = np.ones(len(layer), layer.dtype) @ self._odds
        self.found -= np.log(self._totals)

    def pull(self, layer_grad: np.ndarray) -> np.ndarray:
        """Add the layer's gradient to ``layer_grad`` and return the state gradients. Call at most once."""
        errors = self._odds
        inverse_totals = 1 / self._totals
        errors[self._wanted] -= self._totals
        layer_grad += errors @ (self._features * inverse_totals).T
        return self._layer[:, :-1].T @ errors * inverse_totals


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and Adam."""

    def __init__(self, network: RecurrentNetwork, window: int):
        self.network = replace(network, weights=network.weights.copy())
        self._window = window
        self._drift, self._energy = np.zeros(
            (2, len(network.weights)), network.weights.dtype
        )
        self._updates = 0

    def learn(self, symbols: np.ndarray, learning_rates: np.ndarray) -> None:
        """Train for one epoch, using as many lanes as needed to make one update per learning rate.

        Inputs too short to fill that many windows in a single lane get fewer updates.
        """
        n_windows = math.ceil(len(symbols) / self._window)
        n_lanes = math.ceil(n_windows / len(learning_rates))
        starts = (
            np.arange(n_lanes) * len(symbols) // n_lanes
            + np.arange(self._window)[:, None]
        )
        state = self.network.blank_state(n_lanes)
        for window_index, rate in enumerate(
            learning_rates[-math.ceil(n_windows / n_lanes) :].tolist()
        ):
            positions = (starts + window_index * self._window) % len(symbols)
            _, gradient, state = self.network.backpropagate(
                symbols[positions - 1], symbols[positions], state
            )
            self._update(gradient, rate)

    def _update(self, gradient: np.ndarray, rate: float) -> None:
        self._updates += 1
        self._drift *= _MOMENTUM
        self._drift += gradient
        self._energy *= _MEMORY
        self._energy += np.square(gradient, out=gradient)
        bias_correction1, bias_correction2 = (
            (1 - b**self._updates) / (1 - b) for b in (_MOMENTUM, _MEMORY)
        )
        update = np.sqrt(self._energy, out=gradient)
        update += _EPSILON * math.sqrt(bias_correction2)
        np.divide(self._drift, update, out=update)
        update *= rate * math.sqrt(bias_correction2) / bias_correction1
        self.network.weights[:] -= update


def _get_layer_shapes(class_bounds: np.ndarray, width: int) -> list[tuple[int, int]]:
    n_classes = len(class_bounds) - 1
    n_symbols = int(class_bounds[-1])
    gate_shape = (3 * width, width)
    return [
        (width, n_symbols),
        gate_shape,
        gate_shape,
        (n_classes, width + 1),
        (n_symbols, width + 1),
    ]


def _with_contiguous_embeddings(layers: _Layers) -> _Layers:
    """Return the layers with the embeddings copied so that each symbol's vector is contiguous in memory."""
    return layers._replace(embedding=np.asfortranarray(layers.embedding))


def _forward_step(
    layers: _Layers, symbols: np.ndarray, state: np.ndarray
) -> _StepCache:
    """Run one GRU time step for all lanes. The hidden state resets to zero after an `END`."""
    state_mask = (symbols != END).astype(state.dtype)
    embedded = layers.embedding.T.take(symbols, axis=0, mode="clip").T
    prev_state = state * state_mask
    gates = (layers.from_input @ embedded).reshape(3, *state.shape)
    state_projection = (layers.from_state @ prev_state).reshape(gates.shape)
    # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which cannot overflow.
    sigmoid_gates, (reset, update, candidate) = gates[:2], gates
    sigmoid_gates += state_projection[:2]
    np.tanh(sigmoid_gates, out=sigmoid_gates)
    sigmoid_gates += 1
    sigmoid_gates *= 0.5
    gated_projection = reset * state_projection[2]
    candidate += gated_projection
    np.tanh(candidate, out=candidate)
    next_state = prev_state - candidate
    next_state *= update
    next_state += candidate
    return _StepCache(
        embedded, state_mask, prev_state, gates, gated_projection, next_state
    )


def _backward_step(
    layers: _Layers, step: _StepCache, d_output: np.ndarray, grads: _Layers
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate one step's output gradient to the previous state and the input embeddings."""
    reset, update, candidate = step.gates
    d_reset, d_update, d_candidate = d_gates = np.empty_like(step.gates)
    d_prev_state = d_output * update
    d_candidate_output = d_output - d_prev_state
    np.multiply(d_candidate_output, 1 - candidate * candidate, out=d_candidate)
    np.multiply(d_candidate_output, step.after - candidate, out=d_update)
    np.multiply(d_candidate * step.recalled, 1 - reset, out=d_reset)
    d_gates[:2] *= 2

    d_gates_stacked = d_gates.reshape(-1, d_output.shape[1])
    grads.from_input[:] += d_gates_stacked @ step.embedded.T
    d_embedding = layers.from_input.T @ d_gates_stacked
    d_candidate *= reset
    grads.from_state[:] += d_gates_stacked @ step.before.T
    d_prev_state += layers.from_state.T @ d_gates_stacked
    d_prev_state *= step.goes_on
    return d_prev_state, d_embedding
