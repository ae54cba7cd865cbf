"""Count tokens under a unigram model without segmenting the same text twice.

A pre-token's best (Viterbi) segmentation is derived from those of its prefixes. The distinct pre-tokens in a batch of
a few megabytes are inserted into a trie, so each forward score is computed once and shared by all words with that
prefix. A pre-token's terminal node stores its token count, and a document's count is a sum of lookups.

The trie is built one level at a time with vectorised operations. Unusually long words would produce levels with only
one or two nodes, so they go into a separate trie that is built node by node.
"""

import math
from array import array
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.arrays import (
    NOT_SPACE,
    TextBlock,
    Words,
    flags,
    offsets,
    ragged_range,
)
from assayline.llm.frames import BATCH_BYTES, with_text_annotations
from assayline.llm.vocabulary import Vocabulary

# Scores are fixed-point multiples of this unit, so sums are exact and ties do not depend on summation order.
_SCORE_UNIT = 2.0**-20
_UNKNOWN_PENALTY = 10.0
_UNFINISHED = 1
# Packed scores (``merits``) are score * _MAX_LEVELS - token count, where the count is below _MAX_LEVELS.
# Maximising them prefers the higher score, then fewer tokens.
_MAX_LEVELS = 256
_UNREACHABLE_SCORE = np.iinfo(np.int64).min // 2


class UnigramModel:
    """Pieces and their natural log probabilities. Missing bytes become pieces less likely than any other."""

    def __init__(self, log_probabilities: Mapping[bytes, float]):
        if any(score > 0 for score in log_probabilities.values()):
            raise ValueError("a log probability cannot be positive")
        unknown_score = min(log_probabilities.values(), default=0.0) - _UNKNOWN_PENALTY
        pieces = {bytes([value]): unknown_score for value in range(256)} | dict(
            log_probabilities
        )
        self.scores = {
            piece: round(score / _SCORE_UNIT) for piece, score in pieces.items()
        }

    @classmethod
    def from_ranks(cls, vocabulary: Vocabulary) -> "UnigramModel":
        """Build a model from a frequency-ranked vocabulary, assigning probabilities by Zipf's law."""
        weights = {
            piece: 1 / max(rank, 256) for piece, rank in vocabulary.ranks().items()
        }
        total = sum(weights.values())
        return cls(
            {piece: math.log(weight / total) for piece, weight in weights.items()}
        )

    @cached_property
    def prefixes(self) -> dict[bytes, int]:
        """Mapping from each piece prefix to its score, or to ``_UNFINISHED`` if it is not itself a piece."""
        return {
            piece[:end]: _UNFINISHED
            for piece in self.scores
            for end in range(1, len(piece))
        } | self.scores

    @cached_property
    def matcher(self) -> "PieceMatcher":
        return PieceMatcher(self.prefixes)


class PieceMatcher:
    """Vectorised automaton that matches pieces byte by byte. Each state is a piece prefix; 0 is the empty prefix."""

    def __init__(self, prefixes: Mapping[bytes, int]):
        sorted_prefixes = sorted(sorted(prefixes.keys() - {b""}), key=len)
        states = {prefix: state for state, prefix in enumerate([b"", *sorted_prefixes])}
        self._steps = np.array(
            [-1, *(states[prefix[:-1]] << 8 | prefix[-1] for prefix in sorted_prefixes)]
        )
        scores = np.array([_UNFINISHED, *map(prefixes.get, sorted_prefixes)])
        self.merits = np.where(
            scores == _UNFINISHED, _UNREACHABLE_SCORE, scores * _MAX_LEVELS - 1
        )

    def advance(
        self, states: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of states with a transition on their next byte, and the resulting states."""
        transitions = states << 8 | next_bytes
        next_states = np.searchsorted(self._steps, transitions)
        matched = np.flatnonzero(
            self._steps.take(next_states, mode="clip") == transitions
        )
        return matched, next_states[matched]


class _Level(NamedTuple):
    """Trie nodes at one depth. Entries ``bounds[i]:bounds[i + 1]`` are the partial piece matches of node ``i``.

    Each entry has a matcher state and the packed score of the preceding text. A node's first entry is the empty
    match, so it holds the node's own packed score.
    """

    bounds: np.ndarray
    states: np.ndarray
    merits: np.ndarray

    def children(
        self, parents: np.ndarray, next_bytes: np.ndarray, matcher: PieceMatcher
    ) -> "_Level":
        sizes = np.diff(self.bounds)[parents]
        nodes = np.arange(len(parents))
        parent_entries = ragged_range(self.bounds[parents], sizes)
        child_ids = np.repeat(nodes, sizes)
        matched, states = matcher.advance(
            self.states[parent_entries], next_bytes[child_ids]
        )
        packed_scores = self.merits[parent_entries[matched]]
        # Every byte is a piece, so at least one piece ends at each node.
        sizes = np.bincount(child_ids[matched])
        starts = offsets(sizes)[:-1]
        best_scores = np.maximum.reduceat(
            packed_scores + matcher.merits[states], starts
        )
        return _Level(
            offsets(sizes + 1),
            np.insert(states, starts, 0),
            np.insert(packed_scores, starts, best_scores),
        )


class SegmentationTrie:
    """Trie storing the score and token count of each prefix's best segmentation. Ties prefer fewer tokens."""

    def __init__(self, model: UnigramModel):
        self._prefixes = model.prefixes
        self._children: dict[int, int] = {}
        self.scores = array("q", [0])
        self.counts = array("q", [0])
        # Start offset of the longest partial piece match at each node.
        self._open_from = array("q", [0])

    def insert(self, word: bytes) -> int:
        """Insert ``word`` and return its terminal node, computing only nodes beyond the longest existing prefix."""
        children = self._children
        prefixes = self._prefixes
        scores = self.scores
        counts = self.counts
        node, path = 0, [0]
        for end, byte in enumerate(word, 1):
            parent = node
            node = children.setdefault(node << 8 | byte, len(scores))
            if node == len(scores):
                best_score = -math.inf
                best_count = 0
                match_start = end
                for start in range(end - 1, self._open_from[parent] - 1, -1):
                    piece_score = prefixes.get(word[start:end])
                    if piece_score is None:
                        continue
                    match_start = start
                    if piece_score != _UNFINISHED:
                        score = scores[path[start]] + piece_score
                        count = counts[path[start]] + 1
                        if score > best_score or (
                            score == best_score and count < best_count
                        ):
                            best_score, best_count = score, count
                scores.append(best_score)
                counts.append(best_count)
                self._open_from.append(match_start)
            path.append(node)
        return node


def find_best_segmentations(
    words: pa.Array, model: UnigramModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and token count of each word's best segmentation."""
    sizes = pc.binary_length(words).to_numpy()
    scores, counts = np.zeros((2, len(words)), np.int64)
    is_short = sizes < _MAX_LEVELS
    packed_scores = _score_by_trie_level(
        b"".join(words.filter(is_short).to_pylist()), sizes[is_short], model.matcher
    )
    scores[is_short], counts[is_short] = (
        -(-packed_scores // _MAX_LEVELS),
        -packed_scores % _MAX_LEVELS,
    )

    trie = SegmentationTrie(model)
    terminals = np.fromiter(
        map(trie.insert, words.filter(~is_short).to_pylist()), np.int64
    )
    scores[~is_short], counts[~is_short] = (
        np.asarray(trie.scores)[terminals],
        np.asarray(trie.counts)[terminals],
    )
    return scores, counts


def _score_by_trie_level(
    word_bytes: bytes, sizes: np.ndarray, matcher: PieceMatcher
) -> np.ndarray:
    """Traverse a trie of all words level by level and return the packed score at each word's terminal node."""
    content = np.frombuffer(word_bytes, np.uint8)
    starts = offsets(sizes)
    packed_scores = np.zeros(len(sizes), np.int64)
    active = np.flatnonzero(sizes)
    level = _Level(np.array([0, 1]), np.array([0]), np.array([0]))
    nodes = np.zeros_like(active)
    for depth in range(sizes.max(initial=0)):
        edges, nodes = np.unique(
            nodes << 8 | content[starts[active] + depth], return_inverse=True
        )
        level = level.children(edges >> 8, edges & 0xFF, matcher)
        is_terminal = sizes[active] == depth + 1
        packed_scores[active[is_terminal]] = level.merits[
            level.bounds[nodes[is_terminal]]
        ]
        active = active[~is_terminal]
        nodes = nodes[~is_terminal]
    return packed_scores


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add or replace ``n_pretokens``, ``n_tokens`` and ``log_probability``, using the best segmentation.

    A pre-token is a word with its optional leading space, or any other single ASCII whitespace byte.
    Null and empty texts count as zero, and long texts and words are not truncated. Counts depend only on the text,
    so duplicate rows and nulls in other columns are preserved. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_batch(texts: list[bytes]) -> list:
        pretokens = _pretokenize(TextBlock(texts))
        distinct, codes = pretokens.distinct()
        scores, token_counts = (
            pretokens.per_text(column[codes])
            for column in find_best_segmentations(distinct, broadcast_model.value)
        )
        return [pretokens.counts, token_counts, scores * _SCORE_UNIT]

    return with_text_annotations(
        docs,
        count_batch,
        "n_pretokens long, n_tokens long, log_probability double",
        BATCH_BYTES,
    )


def aggregate_token_counts(
    token_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return document and token totals per group of :func:`count_tokens` output. Null keys form their own group."""
    return token_counts.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )


def _pretokenize(block: TextBlock) -> Words:
    raw = block.raw[: block.bounds[-1]]
    in_word = flags(raw, NOT_SPACE)
    is_continuation = in_word[1:] & (
        in_word[:-1] | (np.frombuffer(raw, np.uint8)[:-1] == ord(" "))
    )
    bounds = np.concatenate([[0], np.flatnonzero(~is_continuation) + 1, [len(raw)]])
    separators = np.searchsorted(bounds, block.bounds[1:] - 1)
    return block.spans(
        np.delete(bounds[:-1], separators), np.delete(bounds[1:], separators)
    )
