"""A small causal self-attention language model over subword ids, with manual backpropagation in NumPy.

The model has a single attention head with a learned relative position bias. It predicts the next token's class from
the current token's embedding and attention output; probabilities within a class come from corpus counts. This
two-level softmax (Goodman, 2001) is exact, and cheap enough to train on and score every token of a corpus on CPUs.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from assayline.llm.arrays import offsets, ragged_range, segment_sums
from assayline.llm.optimizer import Adam
from assayline.llm.softmax import softmax_parts

_WINDOWS_PER_STEP = 96
_WINDOWS_SCORED_AT_ONCE = 150
_REGROUPINGS = 6
_LN_2 = math.log(2)


@dataclass(frozen=True)
class WindowConfig:
    """Each window has ``context`` tokens. The last ``stride`` are scored and the rest overlap the previous window."""

    width: int = 16
    context: int = 32
    stride: int = 24
    classes: int = 48
    embeddings: int = 2048

    def __post_init__(self):
        if self.width % 2 or not 0 < self.stride <= self.context:
            raise ValueError(
                "the width must be even, and the stride from 1 to the context"
            )


class Windows(NamedTuple):
    """Per-window embedding indices (``rows``), target classes (``classes``) and non-padding mask (``real``)."""

    rows: np.ndarray
    classes: np.ndarray
    real: np.ndarray

    def batches(self, batch_size: int) -> Iterator["Windows"]:
        for start in range(0, len(self.rows), batch_size):
            yield Windows(*[field[start : start + batch_size] for field in self])


class _Weights(NamedTuple):
    """Model weights. Logits are base 2 because ``exp2`` is cheapest. The last column of ``output`` is the bias."""

    embedding: np.ndarray
    query: np.ndarray
    distance: np.ndarray
    output: np.ndarray


class _Activations(NamedTuple):
    """``tokens`` has one matrix per window. The other activations are wide, with one column per scored position."""

    tokens: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    state: np.ndarray
    odds: np.ndarray
    totals: np.ndarray


class AttentionModel:
    """Language model initialized from training token counts. The last id is both the end-of-text and padding token.

    With a single head, the key projection folds into the query projection and the value projection into the output
    layer. The untrained model is the smoothed unigram distribution. ``sample_texts`` refines the token classes.
    """

    def __init__(
        self,
        counts: np.ndarray,
        config: WindowConfig = WindowConfig(),
        sample_texts: Sequence[np.ndarray] = (),
    ):
        self.shape, self.end = config, len(counts) - 1
        probs = (counts + 0.5) / (counts + 0.5).sum()
        order = np.argsort(-counts, kind="stable")
        ranks = np.argsort(order)
        # Rare tokens share the last quarter of the embedding table.
        n_dedicated = config.embeddings - config.embeddings // 4
        n_shared = config.embeddings // 4
        self._row = np.where(
            ranks < n_dedicated, ranks, n_dedicated + ranks % n_shared
        ).astype(np.int32)
        self._cells = np.arange(config.embeddings * config.width // 2).reshape(
            config.embeddings, -1
        )

        frequency_bins = (
            (np.cumsum(probs[order]) - probs[order]) * config.classes
        ).astype(np.int64)[ranks]
        self._class = np.unique(
            self._regrouped(frequency_bins, sample_texts), return_inverse=True
        )[1].astype(np.int32)
        class_probs = np.bincount(self._class, probs)
        self._within_class = np.log(probs / class_probs[self._class])

        n_classes, width = len(class_probs), config.width
        shapes = [
            (config.embeddings, width),
            (width, width),
            (config.context,),
            (n_classes, 2 * width + 1),
        ]
        bounds = offsets(list(map(math.prod, shapes))).tolist()
        self._layout = list(zip(map(slice, bounds, bounds[1:]), shapes, strict=True))
        self.parameters = np.zeros(bounds[-1], np.float32)
        weights = self._named(self.parameters)
        rng = np.random.default_rng(0)
        weights.embedding[:] = rng.normal(0, 0.3, weights.embedding.shape)
        weights.query[:] = rng.normal(0, 1 / width, weights.query.shape)
        weights.output[:, -1] = np.log2(class_probs)
        distances = (
            np.arange(config.context - config.stride, config.context)
            - np.arange(config.context)[:, None]
        )
        self._distances = np.maximum(distances, 0)
        self._visible = (distances >= 0).astype(np.float32)

    def windows(self, texts: Sequence[np.ndarray]) -> Windows:
        """Split texts into sliding windows so that each token, including end-of-text, is a target exactly once."""
        context = self.shape.context
        stride = self.shape.stride
        lengths = np.array([len(ids) for ids in texts])
        window_counts = lengths // stride + 1
        left_padding = context - stride + 1
        bounds = offsets(window_counts * stride + left_padding)
        padded_ids = np.full(bounds[-1], self.end, np.int32)
        padded_ids[ragged_range(bounds[:-1] + left_padding, lengths)] = np.concatenate(
            texts
        )
        window_offsets = (
            ragged_range(np.zeros_like(window_counts), window_counts) * stride
        )
        starts = np.repeat(bounds[:-1], window_counts) + window_offsets
        return Windows(
            sliding_window_view(self._row.take(padded_ids), context)[starts],
            sliding_window_view(self._class.take(padded_ids), stride)[
                starts + left_padding
            ],
            np.arange(stride)
            <= (np.repeat(lengths, window_counts) - window_offsets)[:, None],
        )

    def log_probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the natural log probability of each text, including its end-of-text token."""
        weights = self._named(self.parameters)
        class_probs = []
        for batch in self.windows(texts).batches(_WINDOWS_SCORED_AT_ONCE):
            outputs = self._forward(weights, batch.rows)
            class_probs.append(
                (outputs.odds.take(_flat_target_indices(batch)) / outputs.totals)[
                    batch.real.ravel()
                ]
            )
        bounds = offsets([len(ids) + 1 for ids in texts])
        within_class_log_probs = [
            self._within_class.take(ids).sum() + self._within_class[self.end]
            for ids in texts
        ]
        return (
            segment_sums(np.log(np.concatenate(class_probs), dtype=np.float64), bounds)
            + within_class_log_probs
        )

    def train(
        self, texts: Sequence[np.ndarray], optimizer: Adam, rng: np.random.Generator
    ) -> None:
        """Train for one epoch over the shuffled windows of the texts."""
        windows = self.windows(texts)
        order = rng.permutation(len(windows.rows))
        for batch in Windows(*(field.take(order, axis=0) for field in windows)).batches(
            _WINDOWS_PER_STEP
        ):
            optimizer.descend(self.gradient(batch))

    def gradient(self, batch: Windows) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood over the batch's non-padding targets."""
        width = self.shape.width
        stride = self.shape.stride
        flat_grad = np.zeros(len(self.parameters), self.parameters.dtype)
        weights = self._named(self.parameters)
        grads = self._named(flat_grad)
        tokens, queries, attention, state, d_logits, normalizers = self._forward(
            weights, batch.rows, rough=True
        )

        loss_weights = batch.real.ravel() * flat_grad.dtype.type(
            _LN_2 / np.count_nonzero(batch.real)
        )
        d_logits *= loss_weights / normalizers
        np.subtract.at(d_logits.reshape(-1), _flat_target_indices(batch), loss_weights)
        np.matmul(d_logits, state.T, out=grads.output)
        d_state = weights.output[:, :-1].T @ d_logits
        d_input = d_state[:width]
        d_attn_output = d_state[width:]

        d_scores = _matmul_by_window(tokens, d_attn_output)
        d_scores -= np.einsum("fp,fp->p", d_attn_output, state[width:-1])
        d_scores *= attention
        d_scores *= _LN_2
        d_position_bias = np.ones(len(tokens), flat_grad.dtype) @ d_scores.reshape(
            len(d_scores), -1, stride
        )
        grads.distance[:] = np.bincount(
            self._distances.ravel(), d_position_bias.ravel()
        )
        d_queries = _matmul_by_window(tokens.mT, d_scores)
        np.matmul(state[:width], d_queries.T, out=grads.query)
        d_input += weights.query @ d_queries

        d_tokens = (
            _reshape_by_window(attention, stride)
            @ _reshape_by_window(d_attn_output, stride).mT
        )
        d_tokens += (
            _reshape_by_window(d_scores, stride)
            @ _reshape_by_window(queries, stride).mT
        )
        d_tokens[:, -stride:] += _reshape_by_window(d_input, stride).mT.copy()
        # Scatter-add cost is independent of element size, so pack each pair of floats into one complex number.
        pair_dtype = np.result_type(flat_grad.dtype, np.complex64)
        indices = self._cells.take(batch.rows, axis=0)
        np.add.at(
            grads.embedding.reshape(-1).view(pair_dtype),
            indices.ravel(),
            d_tokens.ravel().view(pair_dtype),
        )
        return flat_grad

    def _forward(
        self, weights: _Weights, embedding_ids: np.ndarray, rough: bool = False
    ) -> _Activations:
        """Run the causal attention forward pass over a batch of windows."""
        width = self.shape.width
        stride = self.shape.stride
        tokens = weights.embedding.take(embedding_ids, axis=0)
        state = np.empty((2 * width + 1, len(embedding_ids) * stride), tokens.dtype)
        state[:width], state[-1] = tokens[:, -stride:].reshape(-1, width).T, 1
        queries = weights.query.T @ state[:width]

        causal_mask = self._visible * np.exp2(weights.distance).take(self._distances)
        causal_mask = causal_mask.repeat(len(embedding_ids), axis=0).reshape(
            len(causal_mask), -1
        )
        attention, normalizers = softmax_parts(
            _matmul_by_window(tokens, queries), causal_mask, rough
        )
        attention *= 1 / normalizers
        np.matmul(
            tokens.mT,
            _reshape_by_window(attention, stride),
            out=_reshape_by_window(state[width:-1], stride),
        )
        return _Activations(
            tokens,
            queries,
            attention,
            state,
            *softmax_parts(weights.output @ state, rough=rough)
        )

    def _regrouped(
        self, classes: np.ndarray, sample_texts: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Iteratively reassign each sampled token to the class that best fits its preceding-token distribution."""
        ids = np.concatenate(
            [[self.end], *(np.append(text, self.end) for text in sample_texts)]
        ).astype(np.int64)
        bigrams, counts = np.unique(
            ids[1:] * self.shape.embeddings + self._row[ids[:-1]], return_counts=True
        )
        tokens, prev_embedding_ids = np.divmod(bigrams, self.shape.embeddings)
        unique_tokens, group_starts = np.unique(tokens, return_index=True)
        for _ in range(_REGROUPINGS if sample_texts else 0):
            cooccurrences = np.full(
                (self.shape.embeddings, self.shape.classes), 0.1, np.float32
            )
            np.add.at(cooccurrences, (prev_embedding_ids, classes[tokens]), counts)
            log_likelihoods = np.log(cooccurrences / cooccurrences.sum(axis=0))[
                prev_embedding_ids
            ]
            log_likelihoods *= counts[:, None]
            classes[unique_tokens] = np.add.reduceat(
                log_likelihoods, group_starts
            ).argmax(axis=1)
        return classes

    def _named(self, flat: np.ndarray) -> _Weights:
        return _Weights(
            *[flat[param_slice].reshape(shape) for param_slice, shape in self._layout]
        )


def _reshape_by_window(columns: np.ndarray, stride: int) -> np.ndarray:
    """View a matrix with one column per scored position as a stack of per-window matrices."""
    return columns.reshape(len(columns), -1, stride).transpose(1, 0, 2)


def _matmul_by_window(matrices: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Multiply each scored position's column by its window's matrix."""
    stride = columns.shape[1] // len(matrices)
    products = np.empty((matrices.shape[1], columns.shape[1]), columns.dtype)
    np.matmul(
        matrices,
        _reshape_by_window(columns, stride),
        out=_reshape_by_window(products, stride),
    )
    return products


def _flat_target_indices(batch: Windows) -> np.ndarray:
    """Return the index of each position's target class in the flattened ``odds`` array."""
    return batch.classes.ravel() * np.intp(batch.classes.size) + np.arange(
        batch.classes.size
    )
