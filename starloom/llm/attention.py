"""A small causal self-attention language model in NumPy, with manual backpropagation.

The model has one layer: embeddings, then attention with a learned relative position bias per head
and a feed-forward block, both with residual connections. A two-level hierarchical softmax predicts
the frequency class and then the token within that class, which is far cheaper than a full softmax
over the vocabulary. Texts are processed in overlapping sliding windows: the leading tokens of a
window are context only, so each token is predicted exactly once.
"""

import math
from collections import namedtuple
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from types import SimpleNamespace

import numpy as np

from starloom.llm.ragged import Ragged, lengths_to_offsets, ranges

NO_TOKEN = -1
# Clip logits to this magnitude so that exp is stable without subtracting each row's maximum.
_LOGIT_LIMIT = 35.0
# Chunk sizes, in windows or array elements, that keep the working arrays in the CPU cache.
_CACHED_WINDOWS = 128
_CACHED_TRAINING_WINDOWS = 40
_CACHED_NUMBERS = 1 << 15
_MOST_LOGITS = 1 << 18
# Batches with fewer windows produce gradients that are too noisy.
_MIN_BATCH_SIZE = 32
# NumPy compares against an array of zeros several times faster than against a scalar zero.
_zeros = lru_cache(maxsize=4)(np.zeros)
_ones = lru_cache(maxsize=256)(np.ones)
_cached_dtype = lru_cache(maxsize=4)(np.dtype)


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters.

    Each window predicts ``stride`` tokens and repeats ``overlap`` tokens of the previous window.
    The ``max_vectors`` most frequent tokens have their own embeddings. All other tokens share one
    embedding and form a tail class, within which probabilities are based on token counts.
    """

    width: int = 32
    heads: int = 2
    hidden: int = 48
    stride: int = 16
    overlap: int = 8
    classes: int = 47
    max_vectors: int = 8192

    @property
    def span(self) -> int:
        return self.overlap + self.stride

    @cached_property
    def distances(self) -> np.ndarray:
        """Query position minus key position for each pair in a window; negative for future keys."""
        return np.arange(self.overlap, self.span)[:, None] - np.arange(self.span)


_Activations = namedtuple(
    "_Activations", "inputs queries keys values odds sums mixed raised states"
)
# A slice of the output matrix rows, and each hidden state's target index within that slice.
_Choice = namedtuple("_Choice", "options answers")


class AttentionModel:
    """A language model initialized from token ``counts``; the last token is end-of-text.

    Before training it approximates the unigram distribution. ``parameters`` is one flat array.
    """

    def __init__(
        self, counts: np.ndarray, config: Architecture = Architecture(), seed: int = 0
    ):
        self.shape = config
        by_frequency = np.argsort(-counts, kind="stable")
        self._rank = np.argsort(by_frequency).astype(np.int32)
        smoothed = counts[by_frequency] + 0.01
        num_seen = max(np.count_nonzero(counts), 1)
        self._vectors = num_vectors = int(
            min(num_seen, config.max_vectors, len(counts) - 1)
        )

        cum_mass = np.cumsum(np.sqrt(smoothed[:num_vectors]))
        class_starts = np.searchsorted(
            cum_mass, np.arange(config.classes) * cum_mass[-1] / config.classes
        )
        self._bounds = np.unique([*class_starts, num_vectors])
        self._class_of = (np.digitize(np.arange(len(counts)), self._bounds) - 1).astype(
            np.int16
        )
        self._row_of = np.minimum(np.arange(len(counts)), num_vectors)
        totals = np.add.reduceat(smoothed, self._bounds)
        self._log_share = np.log(smoothed / totals[self._class_of]).astype(np.float32)

        width, hidden = config.width, config.hidden
        self._layout = {
            "embedding": (num_vectors + 1, width),
            "projections": (3, width, width),
            "by_distance": (config.heads, config.span),
            "up": (width, hidden),
            "down": (hidden, width),
            # One row per token with its own embedding, followed by one row per class.
            "outputs": (num_vectors + len(totals), width),
            "biases": (num_vectors + len(totals),),
        }
        num_params = sum(map(math.prod, self._layout.values()))
        self.parameters = (
            np.random.default_rng(seed).normal(0, 0.1, num_params).astype(np.float32)
        )
        weights = self._named(self.parameters)
        weights.by_distance[:] = -np.outer(
            16.0 ** -np.arange(config.heads), np.arange(config.span)
        )
        weights.biases[:] = [
            *self._log_share[:num_vectors],
            *np.log(totals / totals.sum()),
        ]
        self._head_columns = np.eye(config.heads, dtype=np.float32).repeat(
            width // config.heads, 1
        )
        bias_indices = np.arange(config.heads * config.span).reshape(
            config.heads, config.span
        )
        self._distance_cells = bias_indices.take(config.distances, axis=1).ravel()

    def windows(self, texts: Ragged) -> np.ndarray:
        """Split texts into sliding windows of token frequency ranks.

        Each token appears in the last ``stride`` positions of exactly one window. Texts are
        left-padded with end-of-text tokens and right-padded with `NO_TOKEN`.
        """
        stride = self.shape.stride
        left_pad = self.shape.overlap + 1
        counts = -(-texts.lengths // stride)
        offsets = lengths_to_offsets(left_pad + counts * stride)
        padded = np.full(offsets[-1] + left_pad + stride, NO_TOKEN, np.int32)
        padded[ranges(offsets[:-1], np.full(len(counts), left_pad))] = self._rank[-1]
        padded[ranges(offsets[:-1] + left_pad, texts.lengths)] = self._rank[
            texts.values
        ]
        starts = np.repeat(offsets[:-1], counts) + stride * ranges(
            np.zeros_like(counts), counts
        )
        return np.lib.stride_tricks.sliding_window_view(padded, left_pad + stride)[
            starts
        ]

    def log_probabilities(self, texts: Ragged, batch: int = 1536) -> Ragged:
        """Return each token's natural log probability given the preceding tokens in its window."""
        windows = self.windows(texts)
        weights = self._prepared(np.arange(self._vectors + 1))
        targets = self._targets(windows)
        stride = self.shape.stride
        log_probs = np.empty(len(targets), self.parameters.dtype)
        states = np.empty((batch * stride, self.shape.width), log_probs.dtype)
        for batch_slice in _iter_slices(len(windows), batch):
            token_slice = slice(batch_slice.start * stride, batch_slice.stop * stride)
            batch_targets = targets[token_slice]
            batch_log_probs = log_probs[token_slice]
            for chunk in _iter_slices(
                batch_slice.stop - batch_slice.start, _CACHED_WINDOWS
            ):
                rows = slice(chunk.start * stride, chunk.stop * stride)
                states[rows] = chunk_states = self._read(
                    windows[batch_slice][chunk], weights
                ).states
                batch_log_probs[rows] = _log_softmax(
                    chunk_states, self._class_choice(batch_targets[rows]), weights
                )
            batch_log_probs += self._token_logs(
                states[: len(batch_targets)], batch_targets, weights
            )
        return Ragged(log_probs[targets != NO_TOKEN], texts.offsets)

    def descend(
        self, windows: np.ndarray, lr_range: Sequence[float], steps: int
    ) -> None:
        """Run one epoch of Adam with a linear learning rate schedule over ``lr_range``."""
        exp_avg, exp_avg_sq = np.zeros((2, len(self.parameters)), self.parameters.dtype)
        batch_size = max(-(-len(windows) // steps), _MIN_BATCH_SIZE)
        starts = range(0, len(windows), batch_size)
        for step, (start, lr) in enumerate(
            zip(starts, np.linspace(*lr_range, len(starts))), 1
        ):
            grads = self.gradient(windows[start : start + batch_size])
            step_size = float(lr) * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for chunk in _iter_slices(len(grads), _CACHED_NUMBERS):
                _update_moving_average(exp_avg_sq[chunk], np.square(grads[chunk]), 0.01)
                _update_moving_average(exp_avg[chunk], grads[chunk], 0.1)
                update = np.sqrt(exp_avg_sq[chunk], out=grads[chunk])
                update += 0.05
                np.divide(exp_avg[chunk], update, out=update)
                update *= step_size
                self.parameters[chunk] -= update

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood of the targets in ``windows``."""
        used_rows = np.flatnonzero(
            np.bincount(self._row_of.take(windows[:, :-1]).ravel())
        )
        weights = self._prepared(used_rows)
        flat_grads = np.zeros_like(self.parameters)
        grads = self._named(flat_grads)
        targets = self._targets(windows)
        chunks = list(_iter_slices(len(windows), _CACHED_TRAINING_WINDOWS))
        activations = [self._read(windows[chunk], weights) for chunk in chunks]
        states = np.concatenate([acts.states for acts in activations])

        valid_indices = np.flatnonzero(targets != NO_TOKEN)
        classes = self._class_choice(targets.take(valid_indices))
        d_states = np.zeros_like(states)
        d_valid = _softmax_backward(
            states.take(valid_indices, axis=0), classes, weights, grads
        )
        _put_rows(d_states, valid_indices, d_valid)
        d_states += self._tokens_back(states, targets, weights, grads)
        d_by_window = d_states.reshape(len(windows), -1)
        for chunk, acts in zip(chunks, activations):
            self._read_back(
                acts, d_by_window[chunk].reshape(acts.states.shape), weights, grads
            )
        return flat_grads

    def _targets(self, windows: np.ndarray) -> np.ndarray:
        return windows[:, -self.shape.stride :].astype(np.intp).ravel()

    def _prepared(self, used_rows: np.ndarray) -> SimpleNamespace:
        """Return the named parameters along with values precomputed from them.

        Only ``used_rows`` of the embedding are projected; ``places`` maps them to rows of the
        projected tables.
        """
        weights = self._named(self.parameters)
        distances = self.shape.distances
        weights.tables = weights.embedding.take(used_rows, axis=0) @ weights.projections
        weights.places = np.zeros(len(weights.embedding), np.intp)
        weights.places[used_rows] = np.arange(len(used_rows))
        weights.priors = np.exp(weights.biases)
        weights.causal = np.exp(weights.by_distance.take(distances, axis=1)) * (
            distances >= 0
        )
        return weights

    def _read(self, windows: np.ndarray, weights: SimpleNamespace) -> _Activations:
        """Run the forward pass through the attention and feed-forward blocks.

        Only the last ``stride`` inputs are used as queries.
        """
        config = self.shape
        inputs = self._row_of.take(windows[:, :-1])
        query_ids = inputs[:, config.overlap :]
        indices = weights.places.take(inputs)
        queries, keys, values = (
            self._split_heads(table.take(ids, axis=0))
            for table, ids in zip(
                weights.tables, (indices[:, config.overlap :], indices, indices)
            )
        )
        exp_logits = _bounded_exp(queries @ np.ascontiguousarray(keys.swapaxes(2, 3)))
        exp_logits *= weights.causal
        sums = _row_sums(exp_logits)
        attn_output = self._mix(exp_logits, values)
        attn_output *= (1 / sums).swapaxes(1, 2).reshape(
            -1, config.heads
        ) @ self._head_columns
        attn_output += weights.embedding.take(query_ids.ravel(), axis=0)
        ffn_hidden = attn_output @ weights.up
        np.maximum(
            ffn_hidden, _zeros(ffn_hidden.shape, ffn_hidden.dtype), out=ffn_hidden
        )
        states = ffn_hidden @ weights.down
        states += attn_output
        return _Activations(
            inputs,
            queries,
            keys,
            values,
            exp_logits,
            sums,
            attn_output,
            ffn_hidden,
            states,
        )

    def _read_back(
        self, acts: _Activations, d_states: np.ndarray, weights, grads
    ) -> None:
        """Backpropagate ``d_states`` through `_read`, accumulating into ``grads``."""
        config, num_windows = self.shape, len(acts.inputs)
        d_ffn_hidden = d_states @ weights.down.T.copy()
        d_ffn_hidden *= (acts.raised > 0).astype(d_ffn_hidden.dtype)
        d_attn_output = d_ffn_hidden @ weights.up.T.copy()
        d_attn_output += d_states
        grads.down += acts.raised.T @ d_states
        grads.up += acts.mixed.T @ d_ffn_hidden

        d_heads = self._split_heads(
            d_attn_output.reshape(num_windows, config.stride, config.width)
        )
        attention = acts.odds * (1 / acts.sums)[..., None]
        d_logits = d_heads @ np.ascontiguousarray(acts.values.swapaxes(2, 3))
        d_logits -= _row_sums(d_logits * attention)[..., None]
        d_logits *= attention
        np.add.at(
            grads.by_distance.ravel(),
            self._distance_cells,
            d_logits.sum(axis=0).ravel(),
        )

        def backprop_qkv(
            qkv_index: int, inputs: np.ndarray, d_projected: np.ndarray
        ) -> np.ndarray:
            grads.projections[qkv_index] += (
                inputs.reshape(-1, config.width).T @ d_projected
            )
            return (d_projected @ weights.projections[qkv_index].T.copy()).reshape(
                inputs.shape
            )

        embedded = weights.embedding.take(acts.inputs, axis=0)
        d_query_inputs = backprop_qkv(
            0, embedded[:, config.overlap :], self._mix(d_logits, acts.keys)
        )
        d_query_inputs += d_attn_output.reshape(d_query_inputs.shape)
        d_embedded = backprop_qkv(
            1, embedded, self._mix(d_logits.swapaxes(2, 3), acts.queries)
        )
        d_embedded += backprop_qkv(
            2, embedded, self._mix(attention.swapaxes(2, 3), d_heads)
        )
        d_embedded[:, config.overlap :] += d_query_inputs
        _scatter_add_rows(grads.embedding, acts.inputs, d_embedded)

    def _class_choice(self, targets: np.ndarray) -> _Choice:
        return _Choice(
            slice(self._vectors, None), self._class_of.take(targets).astype(np.intp)
        )

    def _token_choices(
        self, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, _Choice]]:
        """Group targets by class and yield their indices and within-class softmax targets.

        The tail class, which also contains `NO_TOKEN`, is skipped because its tokens have no
        output vectors.
        """
        classes = self._class_of.take(targets)
        bounds = self._bounds.tolist()
        order = np.argsort(classes, kind="stable")
        offsets = lengths_to_offsets(np.bincount(classes)).tolist()
        labels = (targets - self._bounds.take(classes)).take(order)
        for class_start, class_end, start, stop in zip(
            bounds, bounds[1:], offsets, offsets[1:]
        ):
            for chunk in _iter_slices(
                stop, _MOST_LOGITS // (class_end - class_start) + 1, start
            ):
                yield order[chunk], _Choice(
                    slice(class_start, class_end), labels[chunk]
                )

    def _token_logs(
        self, states: np.ndarray, targets: np.ndarray, weights
    ) -> np.ndarray:
        """Return the log probability of each target within its class."""
        log_probs = self._log_share.take(targets).astype(states.dtype)
        for indices, chunk_targets in self._token_choices(targets):
            log_probs[indices] = _log_softmax(
                states.take(indices, axis=0), chunk_targets, weights
            )
        return log_probs

    def _tokens_back(
        self, states: np.ndarray, targets: np.ndarray, weights, grads
    ) -> np.ndarray:
        """Apply `_softmax_backward` to each target within its class."""
        d_states = np.zeros_like(states)
        for indices, chunk_targets in self._token_choices(targets):
            d_chunk = _softmax_backward(
                states.take(indices, axis=0), chunk_targets, weights, grads
            )
            _put_rows(d_states, indices, d_chunk)
        return d_states

    def _named(self, flat: np.ndarray) -> SimpleNamespace:
        parts = np.split(
            flat, np.cumsum([math.prod(dims) for dims in self._layout.values()])
        )
        pairs = zip(self._layout.items(), parts)
        return SimpleNamespace(
            **{name: part.reshape(shape) for (name, shape), part in pairs}
        )

    def _split_heads(self, rows: np.ndarray) -> np.ndarray:
        return rows.reshape(*rows.shape[:2], self.shape.heads, -1).swapaxes(1, 2)

    def _mix(self, scores: np.ndarray, heads: np.ndarray) -> np.ndarray:
        """Compute ``scores @ heads`` per window and head, writing directly to full-width rows."""
        rows = np.empty((len(scores), scores.shape[2], self.shape.width), scores.dtype)
        np.matmul(scores, heads, out=self._split_heads(rows))
        return rows.reshape(-1, self.shape.width)


def _softmax_terms(
    states: np.ndarray, vectors: np.ndarray, priors: np.ndarray
) -> tuple:
    """Return the exponentiated logits without priors, and their prior-weighted sum per state.

    Candidates lie along axis 0 because NumPy is slow along a short last axis.
    """
    exp_logits = _bounded_exp(vectors @ states.T)
    return exp_logits, priors @ exp_logits


def _log_softmax(states: np.ndarray, targets: _Choice, weights) -> np.ndarray:
    """Return the log probability of each target."""
    output_rows, labels = targets
    priors = weights.priors[output_rows]
    exp_logits, sums = _softmax_terms(states, weights.outputs[output_rows], priors)
    target_indices = labels * len(states) + np.arange(len(states))
    return np.log(exp_logits.take(target_indices) * priors.take(labels) / sums)


def _softmax_backward(
    states: np.ndarray, targets: _Choice, weights, grads
) -> np.ndarray:
    """Return the gradient of the negated `_log_softmax` with respect to ``states``.

    Also accumulates the output weight and bias gradients into ``grads``.
    """
    output_rows, labels = targets
    vectors = weights.outputs[output_rows]
    priors = weights.priors[output_rows]
    exp_logits, sums = _softmax_terms(states, vectors, priors)
    target_indices = labels * len(states) + np.arange(len(states))
    # Reuse exp_logits for the logit gradient divided by the priors, which are then multiplied
    # into the smaller operands.
    exp_logits *= np.reciprocal(sums)
    exp_logits.ravel()[target_indices] -= np.reciprocal(priors).take(labels)
    grads.outputs[output_rows] += priors[:, None] * (exp_logits @ states)
    grads.biases[output_rows] += priors * _row_sums(exp_logits)
    return exp_logits.T @ (priors[:, None] * vectors)


def _update_moving_average(
    average: np.ndarray, values: np.ndarray, alpha: float
) -> None:
    """Update an exponential moving average in place. Overwrites ``values``."""
    values -= average
    values *= alpha
    average += values


def _put_rows(table: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
    """Assign ``table[ids] = rows``, copying each row as a single element."""
    row_dtype = _cached_dtype((np.void, table.shape[1] * table.itemsize))
    table.view(row_dtype).put(ids, rows.view(row_dtype))


def _scatter_add_rows(table: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
    """Apply ``table[ids] += rows``, accumulating over duplicate IDs.

    Even-width rows are viewed as complex numbers to add two elements at a time.
    """
    if table.shape[1] % 2 == 0:
        complex_dtype = np.result_type(table.dtype, np.complex64)
        table = table.view(complex_dtype)
        rows = rows.view(complex_dtype)
    indices = _flat_indices(*table.shape).take(ids, axis=0)
    np.add.at(table.reshape(-1), indices.ravel(), rows.ravel())


@lru_cache(maxsize=1)
def _flat_indices(num_rows: int, num_columns: int) -> np.ndarray:
    return np.arange(num_rows * num_columns).reshape(num_rows, num_columns)


def _iter_slices(stop: int, size: int, start: int = 0) -> Iterator[slice]:
    return (
        slice(offset, min(offset + size, stop)) for offset in range(start, stop, size)
    )


def _bounded_exp(logits: np.ndarray) -> np.ndarray:
    flat = logits.ravel()
    for start in range(0, len(flat), _CACHED_NUMBERS):
        chunk = flat[start : start + _CACHED_NUMBERS]
        if (
            chunk[chunk.argmax()] > _LOGIT_LIMIT
            or chunk[chunk.argmin()] < -_LOGIT_LIMIT
        ):
            chunk.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=chunk)
        np.exp(chunk, out=chunk)
    return flat.reshape(logits.shape)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over a short last axis using a dot product with ones, which is several times faster."""
    length = values.shape[-1]
    ones = _ones(1 << length.bit_length(), values.dtype)[:length]
    return (values.reshape(-1, length) @ ones).reshape(values.shape[:-1])
