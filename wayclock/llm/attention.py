"""A small causal self-attention language model in NumPy, with backpropagation and an Adam optimiser.

The network embeds subword ids and applies single-head masked self-attention with a learned relative position
bias and a residual connection. Its output is factored by class (Brown et al., 1992): a softmax predicts the next
token's class, and within a class tokens keep their relative frequencies from the training corpus. Classes group
tokens with similar preceding tokens. This keeps the per-token cost low enough to train on and score a full corpus.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wayclock.llm import ragged

Weights = dict[str, np.ndarray]

# Exponentials are clipped to [2**-40, 2**40], so softmax can skip the pass that finds the maximum logit.
_EXPONENT_BITS = np.float32((127 - 40) << 23), np.float32((127 + 40) << 23)

# Preceding tokens are hashed into this many buckets, keeping the count matrix linear in the vocabulary size.
CONTEXT_BUCKETS = 64


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. ``width`` must be even. Consecutive windows share ``overlap`` tokens of context."""

    width: int = 12
    window: int = 16
    overlap: int = 4
    n_classes: int = 24


@dataclass(frozen=True)
class WindowBatch:
    """A batch of context windows, with ``targets`` for the trailing inputs. ``scored`` marks the valid targets."""

    docs: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    scored: np.ndarray


def count_contexts(ids: np.ndarray, n_ids: int) -> np.ndarray:
    """Return bigram counts with one row per token and one column per preceding-token bucket."""
    flat_indices = (
        ids.astype(np.int32) * CONTEXT_BUCKETS + np.roll(ids, 1) % CONTEXT_BUCKETS
    )
    counts = np.zeros((n_ids, CONTEXT_BUCKETS))
    np.add.at(counts.ravel(), flat_indices, 1.0)
    return counts


def iter_context_windows(
    ids: np.ndarray,
    offsets: np.ndarray,
    window: int,
    overlap: int,
    batch_size: int,
    shuffle_rng: np.random.Generator | None = None,
) -> Iterator[WindowBatch]:
    """Yield batches of windows that score every token exactly once, using only its own document as context.

    Every document must end with the end token, which also serves as the input preceding its first token.
    """
    stride = window - overlap
    lengths = np.diff(offsets)
    window_counts = np.maximum(-(-(lengths - overlap) // stride), 1)
    docs = np.repeat(np.arange(len(lengths)), window_counts)
    window_indices = ragged.positions_in_rows(window_counts)
    order = shuffle_rng.permutation(len(docs)) if shuffle_rng else np.arange(len(docs))
    padded = np.concatenate([ids[-1:], ids, np.zeros(window, ids.dtype)])
    spans = np.lib.stride_tricks.sliding_window_view(padded, window + 1)
    overlaps = overlap * (window_indices[order] > 0)
    for n_overlap in {0, overlap}:
        group = order[overlaps == n_overlap]
        positions = np.arange(n_overlap, window)
        for batch_start in range(0, len(group), batch_size):
            batch_indices = group[batch_start : batch_start + batch_size]
            doc = docs[batch_indices]
            start = window_indices[batch_indices] * stride
            tokens = spans[offsets[doc] + start]
            yield WindowBatch(
                doc,
                tokens[:, :-1],
                tokens[:, n_overlap + 1 :],
                positions < (lengths[doc] - start)[:, None],
            )


class AttentionModel:
    """A self-attention model over a fixed vocabulary. Trainable ``parameters`` are stored in one flat vector."""

    def __init__(self, counts: np.ndarray, architecture: Architecture, seed: int = 0):
        """Initialise the model to the smoothed unigram distribution of ``counts``, the output of ``count_contexts``."""
        self.architecture = architecture
        token_counts = counts.sum(axis=1)
        unigram_probs = (token_counts + 0.5) / (token_counts + 0.5).sum()
        self.classes = _cluster_tokens(counts, architecture.n_classes)
        class_priors = np.bincount(self.classes, unigram_probs)
        self.log_share_in_class = np.log(unigram_probs / class_priors[self.classes])
        # Tokens unseen in training share embedding row 0.
        self.rows = np.cumsum(token_counts > 0) * (token_counts > 0)

        width = architecture.width
        rng = np.random.default_rng(seed)
        initial = {
            "embedding": rng.normal(0, 0.3, (self.rows.max() + 1, width)),
            "query_key": rng.normal(0, 0.1, (width, width)),
            "value": rng.normal(0, 0.1, (width, width)),
            "distance": -0.5 * np.arange(architecture.window),
            "output": np.zeros((len(class_priors), width)),
            "output_bias": np.log(class_priors)[:, None],
        }
        self.parameters = np.concatenate(
            [values.ravel() for values in initial.values()]
        ).astype(np.float32)
        ranges = itertools.pairwise(
            ragged.lengths_to_offsets(
                [values.size for values in initial.values()]
            ).tolist()
        )
        self._layout = {
            name: (slice(*span), values.shape)
            for (name, values), span in zip(initial.items(), ranges)
        }

    def log_probabilities(self, windows: WindowBatch) -> np.ndarray:
        """Return each target's natural log probability given the preceding inputs in its window, or 0 if unscored."""
        exp_logits = self._forward(self._named(self.parameters), windows).odds
        targets = windows.targets.ravel()
        class_probs = exp_logits.take(self._class_cells(targets)) / exp_logits.sum(
            axis=0
        )
        return (np.log(class_probs) + self.log_share_in_class[targets]).reshape(
            windows.scored.shape
        ) * windows.scored

    def gradient(self, parameters: np.ndarray, windows: WindowBatch) -> np.ndarray:
        """Return the gradient of the negative log-likelihood summed over scored targets. Windows must not overlap."""
        weights = self._named(parameters)
        gradient = np.zeros_like(parameters)
        grads = self._named(gradient)
        width = self.architecture.width
        inputs, queries, attention, context, state, d_logits = self._forward(
            weights, windows
        )

        loss_mask = windows.scored.ravel()
        d_logits *= loss_mask / d_logits.sum(axis=0)
        d_logits.ravel()[self._class_cells(windows.targets.ravel())] -= loss_mask
        grads["output"][:] = d_logits @ state
        grads["output_bias"][:] = _sum_rows(d_logits)[:, None]
        # From here on, overwrite buffers that are no longer needed so that results stay in the CPU cache.
        d_state = np.matmul(d_logits.T, weights["output"], out=state)
        grads["value"][:] = context.T @ d_state

        d_context = d_state @ weights["value"].T
        d_scores = d_context.reshape(inputs.shape) @ inputs.mT
        d_scores -= _sum_rows(d_context * context).reshape(*inputs.shape[:2], 1)
        d_scores *= attention
        distances = np.abs(_relative_positions(*attention.shape[1:]))
        grads["distance"][:] = np.bincount(distances, d_scores.sum(axis=0).ravel())
        scratch = context.reshape(inputs.shape)
        d_queries = np.matmul(d_scores, inputs, out=scratch).reshape(-1, width)
        grads["query_key"][:] = inputs.reshape(-1, width).T @ d_queries

        d_state += np.matmul(
            d_queries, weights["query_key"].T, out=inputs.reshape(-1, width)
        )
        d_state += np.matmul(
            attention.mT, d_context.reshape(inputs.shape), out=scratch
        ).reshape(-1, width)
        d_state += np.matmul(d_scores.mT, queries, out=scratch).reshape(-1, width)
        embedding_rows = self.rows.take(windows.inputs).ravel()
        # View column pairs as complex numbers to scatter-add two columns per pass.
        complex_dtype = np.result_type(d_state, np.complex64)
        for grad_pair, d_pair in zip(
            grads["embedding"].view(complex_dtype).T, d_state.view(complex_dtype).T
        ):
            np.add.at(grad_pair, embedding_rows, d_pair)
        return gradient

    def _forward(self, weights: Weights, windows: WindowBatch) -> "_Pass":
        (n_windows, n_targets), width = windows.targets.shape, self.architecture.width
        inputs = weights["embedding"].take(self.rows.take(windows.inputs), axis=0)
        query_inputs = inputs[:, -n_targets:].reshape(-1, width)
        # With a single head, the query and key projections can be fused into one matrix.
        queries = (query_inputs @ weights["query_key"]).reshape(
            n_windows, n_targets, width
        )
        scores = (queries @ inputs.mT).reshape(n_windows, -1)
        distances = _relative_positions(n_targets, inputs.shape[1])
        exp_scores = _exp(scores, weights["distance"][np.abs(distances)])

        attention = np.multiply(
            exp_scores, np.float32(distances >= 0), out=exp_scores
        ).reshape(len(query_inputs), -1)
        attention *= (1 / _sum_rows(attention))[:, None]
        attention = attention.reshape(n_windows, n_targets, -1)
        context = (attention @ inputs).reshape(-1, width)
        state = context @ weights["value"]
        state += query_inputs
        exp_logits = _exp(weights["output"] @ state.T, weights["output_bias"])
        return _Pass(inputs, queries, attention, context, state, exp_logits)

    def _named(self, parameters: np.ndarray) -> Weights:
        return {
            name: parameters[span].reshape(shape)
            for name, (span, shape) in self._layout.items()
        }

    def _class_cells(self, targets: np.ndarray) -> np.ndarray:
        return self.classes.take(targets) * len(targets) + np.arange(len(targets))


class _Pass(NamedTuple):
    """Forward-pass activations. ``odds`` holds the exponentiated logits, one row per class and one column per target."""

    inputs: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    state: np.ndarray
    odds: np.ndarray


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates its own copy of the ``parameters`` vector."""

    def __init__(self, parameters: np.ndarray, rate: float):
        self.parameters = parameters.copy()
        self.rate = rate
        self.n_steps = 0
        self.mean = np.zeros_like(parameters)
        self.square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        """Update the moment estimates and take one descent step."""
        self.n_steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        step_size = (
            self.rate * (1 - 0.99**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        )
        self.parameters -= step_size * self.mean / (np.sqrt(self.square) + 1e-3)


def _cluster_tokens(counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Cluster tokens by iteratively assigning each to the class that maximises the likelihood of its contexts.

    Classes are initialised from frequency bins. Unseen tokens form one additional class.
    """
    totals = counts.sum(axis=1)
    seen_ids = np.argsort(-totals, kind="stable")[: np.count_nonzero(totals)]
    labels = (
        (np.cumsum(totals[seen_ids]) - totals[seen_ids])
        * n_classes
        // max(totals.sum(), 1)
    ).astype(int)
    for _ in range(20):
        class_counts = np.eye(n_classes)[labels].T @ counts[seen_ids] + 0.5
        labels = (
            counts[seen_ids]
            @ np.log(class_counts / class_counts.sum(axis=1, keepdims=True)).T
        ).argmax(axis=1)
    classes = np.full(len(counts), n_classes)
    classes[seen_ids] = labels
    return np.unique(classes, return_inverse=True)[1]


def _relative_positions(n_targets: int, window: int) -> np.ndarray:
    """Return flattened query-to-key distances for the last ``n_targets`` positions. Future keys are negative."""
    return np.subtract.outer(
        np.arange(window - n_targets, window), np.arange(window)
    ).ravel()


def _exp(logits: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Approximate ``exp(logits + bias)`` to within 4% by writing to the float exponent bits (Schraudolph, 1999).

    The approximation is positive and monotonic, so softmax still yields a valid distribution. Overwrites ``logits``.
    """
    scale = np.float32(2**23 / np.log(2))
    logits *= scale
    logits += bias * scale + np.float32((127 - 0.058) * 2**23)
    flat = logits.clip(*_EXPONENT_BITS, out=logits).ravel()
    flat.view(np.int32)[:] = flat
    return logits


def _sum_rows(matrix: np.ndarray) -> np.ndarray:
    """Sum each row with a matrix product, which is several times faster than ``sum`` for short rows."""
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)
