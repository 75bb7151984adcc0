"""A gated recurrent unit (GRU) network over symbols (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

A symbol's probability is P(class) * P(symbol | class), so a prediction costs about twice the square root of the
vocabulary size. ``END_SYMBOL`` terminates a document and resets the hidden state when it appears as an input.

Documents are processed in batches of parallel sequences (lanes). Symbols have shape (step, batch), and hidden states
have shape (step, unit, batch).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spendmart.llm.tasks import sizes_to_offsets

END_SYMBOL = 0

_SCORED_PER_WINDOW = 16_384
_MAX_SCORED_STEPS = 256

# Logits up to this magnitude can be exponentiated and summed in float32 without first subtracting the maximum.
_MAX_SAFE_LOGIT = 60


class Weights:
    """Model parameters stored in a single ``flat`` vector, with named views into it."""

    def __init__(
        self, symbols: int, classes: int, units: int, flat: np.ndarray | None = None
    ):
        shapes = [
            (symbols, units),
            (3 * units, units),
            (3 * units, units),
            (3 * units, 1),
            (classes, units),
            (classes, 1),
            (symbols, units),
            (symbols, 1),
        ]
        offsets = sizes_to_offsets([rows * columns for rows, columns in shapes])
        self.sizes = (symbols, classes, units)
        self.flat = (
            np.zeros(offsets[-1], np.float32)
            if flat is None
            else flat.astype(np.float32)
        )
        views = [
            part.reshape(shape)
            for part, shape in zip(np.split(self.flat, offsets[1:-1]), shapes)
        ]
        # The rows of the three gate parameters are the reset gates, then the update gates, then the candidates.
        self.embedding, self.from_input, self.from_state, self.gate_bias = views[:4]
        self.to_class, self.class_bias, self.to_symbol, self.symbol_bias = views[4:]

    def __reduce__(self):
        return Weights, (*self.sizes, self.flat)


class _StepCache(NamedTuple):
    """Activations from one time step, cached for the backward pass."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class Network:
    """GRU language model in which class ``c`` covers the symbols in ``[class_starts[c], class_starts[c + 1])``."""

    def __init__(self, class_starts: np.ndarray, weights: Weights):
        self.class_starts = class_starts
        self.weights = weights
        self.units = weights.sizes[2]
        self._class_of = np.repeat(
            np.arange(len(class_starts) - 1, dtype=np.uint16), np.diff(class_starts)
        )

    @classmethod
    def untrained(cls, frequencies: np.ndarray, classes: int, units: int) -> "Network":
        """Initialize a network that predicts the unigram distribution given by ``frequencies`` for any input.

        Classes are balanced by the sum of square-root frequencies, which puts frequent symbols in small classes.
        """
        cumulative_mass = np.cumsum(np.sqrt(frequencies))
        boundaries = np.searchsorted(
            cumulative_mass, cumulative_mass[-1] * np.arange(1, classes) / classes
        )
        class_starts = np.unique([0, *boundaries, len(frequencies)])
        weights = Weights(len(frequencies), len(class_starts) - 1, units)
        rng = np.random.default_rng(0)
        weights.embedding[:] = rng.normal(0, 0.1, weights.embedding.shape)
        weights.from_input[:] = rng.normal(0, units**-0.5, weights.from_input.shape)
        weights.from_state[:] = rng.normal(0, units**-0.5, weights.from_state.shape)
        weights.gate_bias[units : 2 * units] = 1
        class_frequencies = np.add.reduceat(frequencies, class_starts[:-1])
        weights.class_bias[:, 0] = np.log(class_frequencies / class_frequencies.sum())
        weights.symbol_bias[:, 0] = np.log(
            frequencies / np.repeat(class_frequencies, np.diff(class_starts))
        )
        return cls(class_starts, weights)

    def with_weights(self, flat: np.ndarray) -> "Network":
        return Network(self.class_starts, Weights(*self.weights.sizes, flat))

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document delimited by ``offsets``, including its ``END_SYMBOL``.

        Each document is one sequence in the batch, and its hidden state carries over between windows. Finished
        documents are dropped from the batch.
        """
        inputs = np.roll(symbols, 1)
        lengths = np.diff(offsets)
        totals = np.zeros(len(lengths))
        active_docs = np.arange(len(lengths))
        state = np.zeros((self.units, len(active_docs)), np.float32)
        window_start = 0
        while len(active_docs):
            steps = (
                window_start
                + np.arange(
                    np.clip(
                        _SCORED_PER_WINDOW // len(active_docs), 1, _MAX_SCORED_STEPS
                    )
                )[:, None]
            )
            valid_mask = steps < lengths[active_docs]
            positions = np.where(valid_mask, offsets[active_docs] + steps, 0)
            states = self._read(inputs[positions], state)
            log_probs = self._predict(
                states.transpose(0, 2, 1)[valid_mask], symbols[positions[valid_mask]]
            )
            totals[active_docs] += np.bincount(
                np.nonzero(valid_mask)[1], log_probs, len(active_docs)
            )
            window_start += len(steps)
            is_active = lengths[active_docs] > window_start
            active_docs = active_docs[is_active]
            state = np.ascontiguousarray(states[-1][:, is_active])
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, Weights, np.ndarray]:
        """Return a window's negative log likelihood, its gradient (truncated at the window start) and final state."""
        gradient = Weights(*self.weights.sizes)
        caches = []
        states = self._read(inputs, state, caches)
        token_states = states.transpose(0, 2, 1).reshape(-1, self.units)
        state_grads = np.empty_like(token_states)
        log_probs = self._predict(token_states, targets.ravel(), gradient, state_grads)
        self._propagate(
            inputs,
            caches,
            state_grads.reshape(*inputs.shape, -1).transpose(0, 2, 1),
            gradient,
        )
        return -log_probs.sum(dtype=np.float64), gradient, states[-1]

    def _read(
        self,
        inputs: np.ndarray,
        state: np.ndarray,
        caches: list[_StepCache] | None = None,
    ) -> np.ndarray:
        """Run the forward pass and return the hidden state after each step."""
        weights, units = self.weights, self.units
        input_projs = weights.from_input @ weights.embedding.take(
            inputs, axis=0
        ).transpose(0, 2, 1)
        input_projs += weights.gate_bias
        states = np.empty((len(inputs), *state.shape), np.float32)
        for input_proj, carry_mask, next_state in zip(
            input_projs, (inputs != END_SYMBOL).astype(np.float32), states
        ):
            prev_state = state * carry_mask
            recurrent_proj = weights.from_state @ prev_state
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[: 2 * units] + recurrent_proj[: 2 * units])
            )
            candidate = np.tanh(
                input_proj[2 * units :] + gates[:units] * recurrent_proj[2 * units :]
            )
            state = np.add(
                candidate, gates[units:] * (prev_state - candidate), out=next_state
            )
            if caches is not None:
                caches.append(
                    _StepCache(
                        prev_state, gates, recurrent_proj[2 * units :], candidate
                    )
                )
        return states

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        gradient: Weights | None = None,
        state_grads: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log probability of each target given its row of ``states``.

        During training, also write the output layer gradients to ``gradient`` and the hidden state gradients to
        ``state_grads``.
        """
        weights = self.weights
        classes = self._class_of[targets]
        order = np.argsort(classes, kind="stable")
        states, targets, classes = (
            states.take(order, axis=0),
            targets[order],
            classes[order],
        )
        sorted_grads = np.zeros_like(states) if gradient else None
        # Append a row of ones so that the matrix product also adds the biases.
        augmented_states = np.vstack(
            [states.T, np.ones(len(states), np.float32)]
        ).copy()
        layers = {
            "class": np.hstack([weights.to_class, weights.class_bias]),
            "symbol": np.hstack([weights.to_symbol, weights.symbol_bias]),
        }
        # States lie between -1 and 1, so the weights alone bound the logits.
        may_overflow = any(
            np.linalg.norm(matrix, np.inf) > _MAX_SAFE_LOGIT
            for matrix in layers.values()
        )

        def compute_log_probs(
            layer: str, outputs: slice, rows: slice, labels: np.ndarray
        ) -> np.ndarray:
            logits = layers[layer][outputs] @ augmented_states[:, rows]
            count = len(labels)
            if may_overflow:
                logits -= logits.max(axis=0)
            label_indices = labels.astype(np.intp) * count + np.arange(count)
            label_logits = logits.take(label_indices)
            scores = np.exp(logits, out=logits)
            normalizers = np.ones(len(scores), np.float32) @ scores
            if gradient:
                scores *= 1 / normalizers
                scores.ravel()[label_indices] -= 1
                getattr(gradient, f"to_{layer}")[outputs] = scores @ states[rows]
                getattr(gradient, f"{layer}_bias")[outputs, 0] = (
                    scores @ augmented_states[-1, rows]
                )
                sorted_grads[rows] += (
                    scores.T @ getattr(weights, f"to_{layer}")[outputs]
                )
            return label_logits - np.log(normalizers)

        sorted_log_probs = compute_log_probs("class", slice(None), slice(None), classes)
        for outputs, rows in self._members(classes):
            sorted_log_probs[rows] += compute_log_probs(
                "symbol", outputs, rows, targets[rows] - outputs.start
            )
        if gradient:
            state_grads[order] = sorted_grads
        log_probs = np.empty_like(sorted_log_probs)
        log_probs[order] = sorted_log_probs
        return log_probs

    def _members(self, sorted_classes: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """Yield the symbol slice and row slice of each class in ``sorted_classes`` that has more than one symbol."""
        starts = self.class_starts.tolist()
        row_starts = np.searchsorted(sorted_classes, np.arange(len(starts))).tolist()
        for start, end, row_start, row_end in zip(
            starts, starts[1:], row_starts, row_starts[1:]
        ):
            if end - start > 1 and row_end > row_start:
                yield slice(start, end), slice(row_start, row_end)

    def _propagate(
        self,
        inputs: np.ndarray,
        caches: list[_StepCache],
        state_grads: np.ndarray,
        gradient: Weights,
    ) -> None:
        """Backpropagate ``state_grads`` through time, writing the gate and embedding gradients to ``gradient``."""
        weights, units = self.weights, self.units
        proj_grads = np.empty((len(inputs), 3 * units, inputs.shape[1]), np.float32)
        carry_mask = (inputs != END_SYMBOL).astype(np.float32)
        carry_grad = np.zeros(state_grads.shape[1:], np.float32)
        for step in reversed(range(len(inputs))):
            prev_state, gates, recurrent_candidate, candidate = caches[step]
            state_grad = carry_grad + state_grads[step]
            proj_grad = proj_grads[step]
            direct_grad = state_grad * gates[units:]
            proj_grad[2 * units :] = (state_grad - direct_grad) * (
                1 - candidate * candidate
            )
            proj_grad[:units] = proj_grad[2 * units :] * recurrent_candidate
            proj_grad[units : 2 * units] = state_grad * (prev_state - candidate)
            proj_grad[: 2 * units] *= gates * (1 - gates)
            recurrent_grad = proj_grad.copy()
            recurrent_grad[2 * units :] *= gates[:units]
            gradient.from_state += recurrent_grad @ prev_state.T
            carry_grad = (
                direct_grad + weights.from_state.T @ recurrent_grad
            ) * carry_mask[step]

        gradient.from_input[:] = (
            proj_grads @ weights.embedding.take(inputs, axis=0)
        ).sum(axis=0)
        gradient.gate_bias[:, 0] = proj_grads.sum(axis=0).sum(axis=1)
        symbols = inputs.ravel().astype(np.intp)
        for unit, unit_grads in enumerate(
            (weights.from_input.T @ proj_grads).transpose(1, 0, 2)
        ):
            gradient.embedding[:, unit] = np.bincount(
                symbols, unit_grads.ravel(), len(weights.embedding)
            )


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and Adam (Kingma and Ba, 2015)."""

    _MEAN_DECAY, _SQUARE_DECAY = 0.8, 0.98

    def __init__(
        self,
        network: Network,
        learning_rate: float,
        bptt_steps: int,
        max_batch_size: int,
    ):
        self.network = network.with_weights(network.weights.flat)
        self._learning_rate = learning_rate
        self._steps = bptt_steps
        self._lanes = max_batch_size
        self._mean, self._square = np.zeros((2, len(network.weights.flat)), np.float32)
        self._updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over concatenated documents, split into equal-length sequences. The last wraps around."""
        batch_size = int(np.clip(len(symbols) // (32 * self._steps), 1, self._lanes))
        shape = (batch_size, -(-len(symbols) // batch_size))
        inputs, targets = (
            np.resize(sequence, shape).T.copy()
            for sequence in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((self.network.units, batch_size), np.float32)
        for start in range(0, len(inputs), self._steps):
            window = slice(start, start + self._steps)
            _, gradient, state = self.network.gradient(
                inputs[window], targets[window], state
            )
            self._update(gradient.flat)

    def _update(self, gradient: np.ndarray) -> None:
        # The epsilon keeps the moment estimates of unused weights from decaying into denormals, which are very slow.
        gradient += 1e-12
        self._updates += 1
        self._mean += (1 - self._MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self._SQUARE_DECAY) * (gradient * gradient - self._square)
        # Gradients are summed over tokens, so adding 0.1 damps updates to weights affected by very few tokens.
        scale = np.sqrt(self._square / (1 - self._SQUARE_DECAY**self._updates)) + 0.1
        self.network.weights.flat -= (
            self._learning_rate
            / (1 - self._MEAN_DECAY**self._updates)
            * self._mean
            / scale
        )
