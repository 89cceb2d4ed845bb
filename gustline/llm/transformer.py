"""A small causal self-attention model in NumPy: embeddings, one residual attention layer, and their gradients.

The model is sized to process a whole corpus on CPUs. With a single head, the query and key matrices are fused, as
are the value and output matrices. Position is encoded as a learned relative position bias. The output is a
hierarchical softmax that predicts a band and then a symbol within that band.

A window holds ``CONTEXT_LENGTH + 1`` symbols. Each of the last ``STRIDE`` is predicted from all preceding symbols.
Windows advance by ``STRIDE``, so every symbol is predicted once, with more than ``OVERLAP`` symbols of context.
"""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from gustline.llm.arrays import offsets

CONTEXT_LENGTH = 24
OVERLAP = CONTEXT_LENGTH // 2
STRIDE = CONTEXT_LENGTH - OVERLAP
EMBEDDING_DIM = 16
BAND_SIZE = 24
VOCAB_SIZE = BAND_SIZE * BAND_SIZE
BATCH_SIZE = 96

_PARAM_SHAPES = {
    "embedding": (VOCAB_SIZE, EMBEDDING_DIM),
    "distance": (CONTEXT_LENGTH,),
    "query_key": (EMBEDDING_DIM, EMBEDDING_DIM),
    "value": (EMBEDDING_DIM, EMBEDDING_DIM),
    "output": (EMBEDDING_DIM, 2 * BAND_SIZE),
}
_PARAM_OFFSETS = offsets(
    np.array([math.prod(shape) for shape in _PARAM_SHAPES.values()])
)
_RELATIVE_POSITIONS = np.arange(OVERLAP, CONTEXT_LENGTH)[:, None] - np.arange(
    CONTEXT_LENGTH
)
# One-hot relative position of each attention entry. Future keys get all-zero rows, which acts as the causal mask.
_RELATIVE_POSITION_ONE_HOT = (
    _RELATIVE_POSITIONS.reshape(-1, 1) == np.arange(CONTEXT_LENGTH)
).astype(np.float32)
_MAX_LOGIT = 30
# The float32 bit pattern of 1.0, and how much that pattern increases when the value is multiplied by e.
_FLOAT32_ONE_BITS = float(127 << 23)
_STEPS_PER_NAT = (1 << 23) / math.log(2)
_EMBEDDING_PAIR_INDICES = np.arange(VOCAB_SIZE * EMBEDDING_DIM // 2).reshape(
    VOCAB_SIZE, -1
)
_ONES = np.ones(max(CONTEXT_LENGTH, BAND_SIZE, EMBEDDING_DIM), np.float32)
_BAND_AND_OFFSET = np.column_stack(np.divmod(np.arange(VOCAB_SIZE), BAND_SIZE))


def init_weights(seed: int) -> np.ndarray:
    """Return random weights with a zero-initialised output layer, so the untrained model predicts its prior."""
    weights = (
        np.random.default_rng(seed)
        .normal(0, 0.15, _PARAM_OFFSETS[-1])
        .astype(np.float32)
    )
    weights[_PARAM_OFFSETS[-2] :] = 0
    return weights


def prior_logits(frequencies: np.ndarray) -> np.ndarray:
    """Compute fixed output biases from frequencies. Each band's row holds all band logits, then its symbol logits."""
    symbol_probs = frequencies.reshape(BAND_SIZE, BAND_SIZE) / frequencies.sum()
    band_probs = symbol_probs.sum(axis=1)
    return np.log(
        np.hstack(
            [np.tile(band_probs, (BAND_SIZE, 1)), symbol_probs / band_probs[:, None]]
        )
    ).astype(np.float32)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum over the last axis with a matrix-vector product, since NumPy's reduction is slow on short rows."""
    return matrix.reshape(-1, matrix.shape[-1]) @ _ONES[: matrix.shape[-1]]


def _fast_exp(logits: np.ndarray, bias: np.ndarray | float) -> np.ndarray:
    """Exponentiate ``logits + bias``, both scaled by ``_STEPS_PER_NAT`` and the bias offset by ``_FLOAT32_ONE_BITS``.

    For float32, the sum is reinterpreted as a float's bit pattern (Schraudolph, 1999), which is many times faster
    than ``np.exp`` on CPUs where NumPy does not vectorise it. This interpolates linearly between powers of two and
    overestimates by up to 6%, but softmax normalises by the sum of the same values, so it still sums to 1.

    Logits are clipped to prevent overflow and to keep an entire softmax row from underflowing to zero.
    """
    limit = _MAX_LOGIT * _STEPS_PER_NAT
    if max(logits.max(), -logits.min()) > limit:
        logits.clip(-limit, limit, out=logits)
    logits += bias
    if logits.dtype != np.float32:
        return np.exp((logits - _FLOAT32_ONE_BITS) / _STEPS_PER_NAT)
    flat = logits.reshape(-1)
    np.copyto(flat.view(np.int32), flat, casting="unsafe")
    return logits


def _to_fast_exp_bias(log_probs: np.ndarray) -> np.ndarray:
    """Return the bias for which ``_fast_exp`` maps zero logits to the true ``exp(log_probs)``."""
    if log_probs.dtype != np.float32:
        return log_probs * _STEPS_PER_NAT + _FLOAT32_ONE_BITS
    return np.exp(log_probs).view(np.int32).astype(np.float32)


def _sum_by_symbol(pair_indices: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Scatter-add ``rows`` at their symbols' ``_EMBEDDING_PAIR_INDICES``, using a complex view to halve the updates."""
    sums = np.zeros((VOCAB_SIZE, EMBEDDING_DIM), rows.dtype)
    complex_dtype = np.result_type(rows.dtype, np.complex64)
    np.add.at(
        sums.view(complex_dtype).ravel(),
        pair_indices.ravel(),
        rows.view(complex_dtype).ravel(),
    )
    return sums


def _reshape_to_windows(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(-1, STRIDE, rows.shape[-1])


class _ProjectionTables(NamedTuple):
    """Tables that depend only on the weights, precomputed because there are fewer symbols than input positions."""

    queries: np.ndarray
    values: np.ndarray
    distance_odds: np.ndarray
    output: np.ndarray


class _Activations(NamedTuple):
    queries: np.ndarray
    keys: np.ndarray
    values: np.ndarray
    attention: np.ndarray
    attention_scales: np.ndarray
    context: np.ndarray
    final: np.ndarray
    odds: np.ndarray
    odds_sums: np.ndarray
    picks: np.ndarray


class Transformer:
    """A language model whose layers are views into one flat weight vector, which an optimiser may update in place."""

    def __init__(self, weights: np.ndarray, prior: np.ndarray) -> None:
        self.weights, self.prior = weights, prior
        self.biases = _to_fast_exp_bias(prior.clip(-_MAX_LOGIT).astype(weights.dtype))
        params = np.split(weights, _PARAM_OFFSETS[1:-1])
        self.layers = {
            name: param.reshape(shape)
            for (name, shape), param in zip(_PARAM_SHAPES.items(), params)
        }

    def _tables(self) -> _ProjectionTables:
        layers = self.layers
        embedding = self.layers["embedding"]
        queries = embedding @ (layers["query_key"] * (_STEPS_PER_NAT / EMBEDDING_DIM))
        values = embedding @ layers["value"]
        exp_position_bias = _RELATIVE_POSITION_ONE_HOT @ np.exp(
            layers["distance"].clip(-_MAX_LOGIT, _MAX_LOGIT)
        )
        return _ProjectionTables(
            queries,
            values,
            exp_position_bias.reshape(STRIDE, CONTEXT_LENGTH),
            layers["output"] * _STEPS_PER_NAT,
        )

    def _forward(self, windows: np.ndarray, tables: _ProjectionTables) -> _Activations:
        input_ids = np.ascontiguousarray(windows[:, :-1], np.intp)
        queries = tables.queries.take(input_ids[:, OVERLAP:], axis=0)
        keys = self.layers["embedding"].take(input_ids, axis=0)
        attention = _fast_exp(queries @ keys.swapaxes(1, 2), _FLOAT32_ONE_BITS)
        attention *= tables.distance_odds
        scales = 1 / _row_sums(attention)[:, None]
        values = tables.values.take(input_ids, axis=0)
        context = (attention @ values).reshape(-1, EMBEDDING_DIM)
        context *= scales
        hidden_states = (_reshape_to_windows(context) + keys[:, OVERLAP:]).reshape(
            -1, EMBEDDING_DIM
        )

        target_indices = _BAND_AND_OFFSET.take(
            windows[:, OVERLAP + 1 :], axis=0
        ).ravel()
        exp_logits = _fast_exp(
            hidden_states @ tables.output, self.biases.take(target_indices[::2], axis=0)
        ).reshape(-1, BAND_SIZE)
        target_indices += np.arange(0, exp_logits.size, BAND_SIZE)
        return _Activations(
            queries,
            keys,
            values,
            attention,
            scales,
            context,
            hidden_states,
            exp_logits,
            _row_sums(exp_logits),
            target_indices,
        )

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log probabilities of each window's last ``STRIDE`` symbols, computed in batches."""
        tables = self._tables()

        def score_batch(start: int) -> np.ndarray:
            activations = self._forward(windows[start : start + BATCH_SIZE], tables)
            log_probs = np.log(
                activations.odds.take(activations.picks) / activations.odds_sums
            )
            return log_probs[::2] + log_probs[1::2]

        return np.concatenate(
            [score_batch(start) for start in range(0, len(windows), BATCH_SIZE)]
        ).reshape(-1, STRIDE)

    def gradient(self, windows: np.ndarray, loss_mask: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood over the targets selected by ``loss_mask``."""
        layers = self.layers
        activations = self._forward(windows, self._tables())
        grads = {}
        loss_weights = np.empty_like(activations.odds_sums)
        loss_weights[::2] = loss_weights[1::2] = (
            loss_mask.ravel() / self.weights.dtype.type(np.count_nonzero(loss_mask))
        )
        d_logits = np.multiply(
            activations.odds,
            (loss_weights / activations.odds_sums)[:, None],
            out=activations.odds,
        ).reshape(-1, 2 * BAND_SIZE)
        np.subtract.at(d_logits.ravel(), activations.picks, loss_weights)
        grads["output"] = activations.final.T @ d_logits

        d_hidden = d_logits @ layers["output"].T
        d_context = d_hidden * activations.attention_scales
        d_scores = _reshape_to_windows(d_context) @ activations.values.swapaxes(1, 2)
        d_scores -= _row_sums(d_context * activations.context).reshape(-1, STRIDE, 1)
        d_scores *= activations.attention

        d_keys = d_scores.swapaxes(1, 2) @ activations.queries
        d_keys *= 1 / _STEPS_PER_NAT
        d_keys[:, OVERLAP:] += _reshape_to_windows(d_hidden)
        pair_indices = _EMBEDDING_PAIR_INDICES.take(windows[:, :-1], axis=0)
        embedding = layers["embedding"]
        d_queries = (
            _sum_by_symbol(pair_indices[:, OVERLAP:], d_scores @ activations.keys)
            / EMBEDDING_DIM
        )
        d_values = _sum_by_symbol(
            pair_indices,
            activations.attention.swapaxes(1, 2) @ _reshape_to_windows(d_context),
        )
        grads["query_key"], grads["value"] = (
            embedding.T @ d_queries,
            embedding.T @ d_values,
        )
        d_projection_inputs = (
            d_queries @ layers["query_key"].T + d_values @ layers["value"].T
        )
        grads["embedding"] = _sum_by_symbol(pair_indices, d_keys) + d_projection_inputs
        grads["distance"] = d_scores.sum(axis=0).ravel() @ _RELATIVE_POSITION_ONE_HOT
        return np.concatenate(
            [grads[name].ravel() for name in _PARAM_SHAPES], dtype=self.weights.dtype
        )

    def learn(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], learning_rate: float
    ) -> int:
        """Run one Adam step per batch with a slowly decaying learning rate, and return the number of predictions."""
        first_moment = np.zeros_like(self.weights)
        second_moment = np.zeros_like(self.weights)
        num_predictions = 0
        for step, (windows, loss_mask) in enumerate(batches, 1):
            # The epsilon keeps the moment estimates of unused embeddings from decaying into slow subnormal floats.
            grad = self.gradient(windows, loss_mask) + 1e-15
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            step_size = (
                learning_rate
                / math.sqrt(1 + step / 200)
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            self.weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
            num_predictions += int(np.count_nonzero(loss_mask))
        return num_predictions
