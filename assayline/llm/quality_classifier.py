"""A weakly supervised document quality classifier.

Overlapping labelling functions vote on every document. A label model, fitted to the corpus-wide votes with
expectation-maximisation, estimates each function's accuracy and the probability that a document is good. These soft
labels train a linear model on hashed words and surface measures, which also covers documents where all of them abstain.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.arrays import Words, mix64, segment_sums
from assayline.llm.frames import (
    with_text_annotations,
    sample_labelled_texts,
    sample_texts,
    text_or_empty,
)
from assayline.llm.optimizer import Adam, sigmoid
from assayline.llm.surface import (
    isin_hashes,
    compute_surface_measures,
    extract_terms,
    hash_terms,
)
from assayline.llm.weak_labels import ABSTAIN, GOOD, JUNK, LabelModel, fit_label_model

_HASH_BITS = 16
_FEATURE_DTYPE = np.dtype([("slot", "<u2"), ("value", "<f4")])
_STEPS, _RATE, _DECAY = 80, 0.2, 1e-4
_BLOCKED_USES, _BLOCKED_SHARE = 2, 0.002


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes junk, votes good or abstains by comparing one surface measure with its thresholds."""

    measure: str
    is_beyond: Callable[[np.ndarray, float], np.ndarray]
    junk: float
    good: float | None = None
    min_words: int = 1

    def vote(self, measures: dict[str, np.ndarray]) -> np.ndarray:
        ratio = measures[self.measure]
        is_good = False if self.good is None else ~self.is_beyond(ratio, self.good)
        conditions = [
            measures["words"] < self.min_words,
            self.is_beyond(ratio, self.junk),
            is_good,
        ]
        return np.select(conditions, [ABSTAIN, JUNK, GOOD], ABSTAIN)


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", np.greater, junk=0.04),
    LabellingFunction("capitals", np.greater, junk=0.3, min_words=3),
    LabellingFunction("digits", np.greater, junk=0.3, min_words=10),
    LabellingFunction("exclamations", np.greater, junk=0.05, min_words=3),
    LabellingFunction("letters", np.less, junk=0.7, good=0.76, min_words=5),
    LabellingFunction("plain_words", np.less, junk=0.65, good=0.9, min_words=3),
    LabellingFunction("stop_words", np.less, junk=0.04, good=0.15, min_words=20),
    LabellingFunction("stutter", np.greater, junk=0.25, min_words=5),
    LabellingFunction("repeated_phrases", np.greater, junk=0.5, good=0.15, min_words=5),
    LabellingFunction("repeated_lines", np.greater, junk=0.4),
    LabellingFunction("finished_lines", np.less, junk=0.5, good=0.9),
)


@dataclass(frozen=True)
class QualityClassifier:
    labels: LabelModel
    weights: np.ndarray

    def labeller_accuracies(self) -> dict[str, float]:
        return dict(
            zip(
                (labeller.measure for labeller in LABELLING_FUNCTIONS),
                self.labels.accuracies().tolist(),
                strict=True,
            )
        )

    def classify(
        self,
        docs: DataFrame,
        threshold: float = 0.5,
        blocked_words: Collection[str] = (),
    ) -> DataFrame:
        """Add or replace ``quality_score`` (the predicted probability that the text is good), ``abusive`` and ``kept``.

        A text is abusive if ``blocked_words`` occur at least twice and at least once per 500 words. It is kept if it
        contains a word, scores at least ``threshold`` and is not abusive. Null and empty texts score 0, and long texts
        are not truncated. Only ``text`` is used, so nulls in other columns and duplicate rows are preserved. Empty
        input returns an empty DataFrame.
        """
        blocked_hashes = hash_terms(blocked_words)

        def classify_batch(texts: list[bytes]) -> list:
            words = extract_terms(texts)
            measures = compute_surface_measures(texts, words)
            word_logits = words.per_text(
                self.weights[_hash_feature_indices(words.hashes)]
            ) / np.maximum(words.counts, 1)
            has_words = measures["words"] > 0
            scores = (
                sigmoid(
                    word_logits
                    + self.weights[_measure_feature_indices(measures)].sum(axis=1)
                )
                * has_words
            )
            blocked_counts = words.per_text(isin_hashes(words.hashes, blocked_hashes))
            is_abusive = blocked_counts >= np.maximum(
                _BLOCKED_USES, _BLOCKED_SHARE * words.counts
            )
            return [scores, is_abusive, has_words & (scores >= threshold) & ~is_abusive]

        return with_text_annotations(
            docs, classify_batch, "quality_score double, abusive boolean, kept boolean"
        )


def fit_quality_classifier(
    docs: DataFrame, sample_size: int = 4000
) -> QualityClassifier:
    """Fit the label model on all distinct texts, and the scorer on up to ``sample_size`` of them.

    Texts are deduplicated so that a heavily duplicated text is not learned as a class of its own. If the input is
    empty, the scorer predicts 0.5.
    """
    votes_df = with_text_annotations(
        docs.select("text"), _compute_vote_codes, "ballot long"
    ).select(F.xxhash64(text_or_empty()), "ballot")
    # Safe to collect: there is at most one row for each combination of votes.
    vote_counts = np.array(
        sorted(votes_df.distinct().groupBy("ballot").count().collect()), np.int64
    ).reshape(-1, 2)
    label_model = fit_label_model(_decode_votes(vote_counts[:, 0]), vote_counts[:, 1])

    sample_df = with_text_annotations(
        sample_texts(docs, sample_size), _build_examples, "ballot long, features binary"
    )
    examples = sorted(sample_df.select("ballot", "features").collect())
    targets = label_model.posterior(
        _decode_votes(np.array([vote_code for vote_code, _ in examples], np.int64))
    )
    return QualityClassifier(
        label_model, _fit_scorer([features for _, features in examples], targets)
    )


def learn_blocked_words(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    min_texts: int = 8,
    list_size: int = 1000,
) -> list[str]:
    """Return a blocklist of words that occur almost exclusively in toxic texts, most frequent first.

    Samples up to ``sample_size`` documents labelled in ``labels`` (``doc_id``, ``toxic``). A word must occur in at
    least ``min_texts`` toxic documents to qualify.
    """
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    occurrences_df = sample_labelled_texts(docs, labels, "toxic", sample_size).select(
        "label", F.explode(words).alias("word")
    )
    counts_df = occurrences_df.groupBy("word").agg(
        F.count_if(F.col("label") == 1).alias("toxic"), F.count("*").alias("texts")
    )
    toxic_words_df = counts_df.filter(
        (F.col("toxic") >= min_texts) & (F.col("toxic") >= 0.9 * F.col("texts"))
    )
    return [
        row.word
        for row in toxic_words_df.orderBy(F.desc("toxic"), "word")
        .limit(list_size)
        .collect()
    ]


def _compute_vote_codes(texts: list[bytes]) -> list:
    return [_encode_votes(compute_surface_measures(texts, extract_terms(texts)))]


def _encode_votes(measures: dict[str, np.ndarray]) -> np.ndarray:
    """Encode each text's votes as a base-3 integer with one digit per labelling function."""
    return sum(
        labeller.vote(measures) * 3**index
        for index, labeller in enumerate(LABELLING_FUNCTIONS)
    )


def _decode_votes(vote_codes: np.ndarray) -> np.ndarray:
    return vote_codes[:, None] // 3 ** np.arange(len(LABELLING_FUNCTIONS)) % 3


def _hash_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _HASH_BITS)).view(np.int64)


def _measure_feature_indices(measures: dict[str, np.ndarray]) -> np.ndarray:
    """Return feature indices for the bias and each ratio's coarse and fine bins. Bins are narrower near zero."""
    sqrt_ratios = np.sqrt(
        [values for name, values in measures.items() if name != "words"]
    ).T
    bins = np.hstack(
        [
            np.zeros((len(sqrt_ratios), 1)),
            np.rint(sqrt_ratios * 3),
            np.rint(sqrt_ratios * 10),
        ]
    ).astype(np.int64)
    return _hash_feature_indices(mix64(bins + 16 * np.arange(bins.shape[1]) + 1))


def _build_examples(texts: list[bytes]) -> list:
    words = extract_terms(texts)
    measures = compute_surface_measures(texts, words)
    return [
        _encode_votes(measures),
        [
            _build_feature_vector(words, i, indices)
            for i, indices in enumerate(_measure_feature_indices(measures))
        ],
    ]


def _build_feature_vector(
    words: Words, text_index: int, measure_indices: np.ndarray
) -> bytes:
    """Serialise a text's sparse feature vector. Its size is bounded by the feature space, regardless of text length."""
    word_indices, counts = np.unique(
        _hash_feature_indices(
            words.hashes[words.bounds[text_index] : words.bounds[text_index + 1]]
        ),
        return_counts=True,
    )
    features = np.ones(len(word_indices) + len(measure_indices), _FEATURE_DTYPE)
    features["slot"] = np.concatenate([word_indices, measure_indices])
    features["value"][: len(word_indices)] = counts / max(counts.sum(), 1)
    return features.tobytes()


def _fit_scorer(examples: list[bytes], targets: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on soft labels and return its weights."""
    weights = np.zeros(1 << _HASH_BITS)
    if not examples:
        return weights
    features = np.frombuffer(b"".join(examples), _FEATURE_DTYPE)
    indices = features["slot"].astype(np.int64)
    values = features["value"].astype(np.float64)
    sizes = np.array([len(example) // _FEATURE_DTYPE.itemsize for example in examples])
    bounds = np.append(0, np.cumsum(sizes))
    optimizer = Adam(weights, _RATE, damping=1e-5)
    for _ in range(_STEPS):
        errors = (
            sigmoid(segment_sums(weights[indices] * values, bounds)) - targets
        ) / len(examples)
        optimizer.descend(
            np.bincount(indices, np.repeat(errors, sizes) * values, len(weights))
            + _DECAY * weights
        )
    return weights
