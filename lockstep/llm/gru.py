"""A gated recurrent unit (GRU) network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001), in NumPy.

Each document is a sequence of symbols terminated by an end symbol. That symbol is also the first input of the next
document, which starts from a zero hidden state. States are stored as columns so that each gate is contiguous.
"""

from dataclasses import dataclass
from math import prod
from types import SimpleNamespace

import numpy as np

from lockstep.llm.arrays import (
    order_rows_by_length,
    offsets_of,
    concat_ranges,
    run_offsets,
    chunk_slices,
)

# Approximate number of symbols whose hidden states are held in memory at once during scoring.
_SCORING_WINDOW = 8192


@dataclass(frozen=True)
class Network:
    """The GRU architecture. Class c contains the symbols in [class_offsets[c], class_offsets[c + 1]).

    Weights are stored in one flat vector so that they can be transferred, updated and averaged as a whole.
    """

    class_offsets: np.ndarray
    end_symbol: int
    n_hidden: int

    def layers(self, weights: np.ndarray) -> SimpleNamespace:
        """Return named per-layer views into a flat weight or gradient vector."""
        shapes = self._shapes()
        parts = np.split(weights, np.cumsum([prod(shape) for shape in shapes.values()]))
        return SimpleNamespace(
            **{
                name: part.reshape(shape)
                for (name, shape), part in zip(shapes.items(), parts)
            }
        )

    def initial_weights(self, frequencies: np.ndarray) -> np.ndarray:
        """Initialise weights to predict the unigram distribution, so training only has to learn from context."""
        weights = np.zeros(sum(map(prod, self._shapes().values())), np.float32)
        layers = self.layers(weights)
        rng = np.random.default_rng(0)
        for matrix in (layers.embedding, layers.input, layers.recurrent):
            matrix[:] = rng.normal(0, self.n_hidden**-0.5, matrix.shape)
        layers.gate_bias[self.n_hidden : 2 * self.n_hidden, 0] = np.linspace(
            -3, 1, self.n_hidden
        )
        class_totals = np.add.reduceat(frequencies, self.class_offsets[:-1])
        layers.class_bias[:, 0] = np.log(class_totals / class_totals.sum())
        layers.symbol_bias[:, 0] = np.log(
            frequencies / np.repeat(class_totals, np.diff(self.class_offsets))
        )
        return weights

    def log_probabilities(
        self, weights: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol given the preceding symbols in its document."""
        layers = self.layers(weights)
        inputs = np.roll(symbols, 1)
        starts, n_active = order_rows_by_length(offsets)
        state = np.zeros((self.n_hidden, len(starts)), weights.dtype)
        log_probs = np.empty(len(symbols), weights.dtype)
        for window in chunk_slices(n_active, _SCORING_WINDOW):
            batch_sizes = n_active[window]
            indices = starts[concat_ranges(0, batch_sizes)] + np.repeat(
                np.arange(window.start, window.stop), batch_sizes
            )
            input_proj = (
                layers.input @ layers.embedding.take(inputs[indices], axis=0).T
                + layers.gate_bias
            )
            states = np.empty((len(indices), self.n_hidden), weights.dtype)
            for start, batch_size in zip(
                offsets_of(batch_sizes).tolist(), batch_sizes.tolist()
            ):
                state = self._step(
                    layers,
                    input_proj[:, start : start + batch_size],
                    state[:, :batch_size],
                )[0]
                states[start : start + batch_size] = state.T
            log_probs[indices] = self._predict(layers, states, symbols[indices])[0]
        return log_probs

    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean loss over one (steps, batch) window, and the final hidden state.

        Backpropagation is truncated: the incoming state is treated as a constant.
        """
        gradient = np.zeros_like(weights)
        n = self.n_hidden
        layers = self.layers(weights)
        grads = self.layers(gradient)
        embedded = layers.embedding.take(inputs, axis=0)
        state_mask = (inputs != self.end_symbol).astype(weights.dtype)
        states, cache = np.empty_like(embedded), []
        for t in range(len(inputs)):
            prev_state = state * state_mask[t]
            state, *activations = self._step(
                layers, layers.input @ embedded[t].T + layers.gate_bias, prev_state
            )
            states[t] = state.T
            cache.append((prev_state, *activations))

        d_states = self._predict(layers, states.reshape(-1, n), targets.ravel(), grads)[
            1
        ].reshape(states.shape)
        d_state = np.zeros_like(state)
        d_embedded = np.empty_like(embedded)
        d_gates = np.empty((3 * n, inputs.shape[1]), weights.dtype)
        for t, (prev_state, reset, update, candidate_proj, candidate) in reversed(
            list(enumerate(cache))
        ):
            d_state += d_states[t].T
            d_candidate = d_state * update
            d_gates[2 * n :] = d_candidate * (1 - candidate * candidate)
            d_candidate_proj = d_gates[2 * n :] * reset
            d_gates[:n] = d_candidate_proj * candidate_proj * (1 - reset)
            d_gates[n : 2 * n] = d_candidate * (candidate - prev_state) * (1 - update)
            grads.input += d_gates @ embedded[t]
            grads.gate_bias += d_gates.sum(axis=1, keepdims=True)
            d_embedded[t] = d_gates.T @ layers.input
            d_gates[2 * n :] = d_candidate_proj
            grads.recurrent += d_gates @ prev_state.T
            d_state = (
                d_state - d_candidate + layers.recurrent.T @ d_gates
            ) * state_mask[t]
        np.add.at(
            grads.embedding.ravel(),
            (inputs[..., None] * n + np.arange(n)).ravel(),
            d_embedded.ravel(),
        )
        return gradient / targets.size, state

    def _shapes(self) -> dict[str, tuple[int, int]]:
        n_symbols = self.class_offsets[-1]
        n_classes = len(self.class_offsets) - 1
        n = self.n_hidden
        return {
            "embedding": (n_symbols, n),
            "input": (3 * n, n),
            "recurrent": (3 * n, n),
            "gate_bias": (3 * n, 1),
            "class_output": (n_classes, n),
            "class_bias": (n_classes, 1),
            "symbol_output": (n_symbols, n),
            "symbol_bias": (n_symbols, 1),
        }

    def _step(
        self, layers: SimpleNamespace, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next state and, for backpropagation, both gates and the candidate's recurrent term and value."""
        n = self.n_hidden
        hidden_proj = layers.recurrent @ state
        gates = 0.5 * np.tanh(0.5 * (input_proj[: 2 * n] + hidden_proj[: 2 * n])) + 0.5
        reset = gates[:n]
        update = gates[n:]
        candidate_proj = hidden_proj[2 * n :]
        candidate = np.tanh(input_proj[2 * n :] + reset * candidate_proj)
        return (
            state + update * (candidate - state),
            reset,
            update,
            candidate_proj,
            candidate,
        )

    def _predict(
        self,
        layers: SimpleNamespace,
        states: np.ndarray,
        targets: np.ndarray,
        grads: SimpleNamespace | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return log P(class) + log P(target | class). Given `grads`, also fill it and return the state gradients."""
        order = np.argsort(
            targets.astype(np.min_scalar_type(self.class_offsets[-1])), kind="stable"
        )
        states, targets = states.take(order, axis=0), targets[order]
        classes = np.searchsorted(self.class_offsets, targets, "right") - 1
        log_probs = np.zeros(len(targets), states.dtype)
        d_states = np.zeros_like(states) if grads else None

        def apply_softmax(
            layer: str, outputs: slice, rows: slice, labels: np.ndarray
        ) -> None:
            matrix = getattr(layers, f"{layer}_output")[outputs]
            label_indices = labels * len(labels) + np.arange(len(labels))
            scores = matrix @ states[rows].T
            scores += getattr(layers, f"{layer}_bias")[outputs]
            scores -= scores.max(axis=0)
            log_probs[rows] += scores.take(label_indices)
            totals = np.exp(scores, out=scores).sum(axis=0)
            log_probs[rows] -= np.log(totals)
            if grads:
                scores /= totals
                scores.ravel()[label_indices] -= 1
                getattr(grads, f"{layer}_output")[outputs] = scores @ states[rows]
                getattr(grads, f"{layer}_bias")[outputs] = scores.sum(
                    axis=1, keepdims=True
                )
                d_states[rows] += scores.T @ matrix

        apply_softmax("class", slice(None), slice(None), classes)
        bounds = run_offsets(classes).tolist()
        for start, stop in zip(bounds, bounds[1:]):
            class_start, class_stop = self.class_offsets[
                classes[start] : classes[start] + 2
            ]
            if class_stop - class_start > 1:
                apply_softmax(
                    "symbol",
                    slice(class_start, class_stop),
                    slice(start, stop),
                    targets[start:stop] - class_start,
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            d_states.take(inverse_order, axis=0) if grads else None
        )


@dataclass
class Trainer:
    """Trains one model replica with RMSProp and truncated backpropagation through time."""

    network: Network
    weights: np.ndarray
    learning_rate: float
    window: int
    n_updates: int = 0
    mean_square: np.ndarray | float = 0.0

    # Use the largest batch size (number of lanes) that still gives this many updates, clipped to the bounds below.
    _UPDATES_PER_STREAM = 64
    _MIN_LANES, _MAX_LANES = 8, 512
    _DECAY = 0.99

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over a document stream, carrying each sequence's hidden state across windows."""
        batch_size = np.clip(
            len(symbols) // (self.window * self._UPDATES_PER_STREAM),
            self._MIN_LANES,
            self._MAX_LANES,
        )
        n_windows = -(-len(symbols) // (batch_size * self.window))
        streams = (
            np.resize(stream, (batch_size, n_windows, self.window))
            for stream in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((self.network.n_hidden, batch_size), np.float32)
        for inputs, targets in zip(
            *(np.ascontiguousarray(stream.transpose(1, 2, 0)) for stream in streams)
        ):
            gradient, state = self.network.gradient(
                self.weights, inputs, targets, state
            )
            self.n_updates += 1
            self.mean_square = (
                self._DECAY * self.mean_square + (1 - self._DECAY) * gradient * gradient
            )
            step_size = self.learning_rate * (1 - self._DECAY**self.n_updates) ** 0.5
            self.weights = self.weights - step_size * gradient / (
                np.sqrt(self.mean_square) + 1e-6
            )
