import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayline.llm.attention import AttentionModel, WindowConfig
from assayline.llm.lm_scoring import TrainingConfig, score_documents
from assayline.llm.optimizer import Adam
from assayline.llm.softmax import softmax_parts
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_rows

SHAPE = WindowConfig(width=4, context=5, stride=3, classes=1000, embeddings=12)
COUNTS = np.array([60, 50, 40, 30, 20, 10])
TEXTS = [
    np.array(ids, np.int32)
    for ids in ([], [3], [0, 1, 2], [4, 0, 0, 1, 3, 2, 2, 4, 1, 0])
]


def make_random_model(scale: float = 0.7) -> AttentionModel:
    """Build a model with random parameters where each token has its own class and embedding, ordered by token ID."""
    model = AttentionModel(COUNTS, SHAPE)
    model.parameters = np.random.default_rng(0).normal(0, scale, len(model.parameters))
    return model


@pytest.mark.parametrize("scale", [0.7, 3.0])
def test_sliding_windows_score_each_token_once_with_causal_context(scale):
    model = make_random_model(scale)
    embedding, query, position_bias, output = np.split(
        model.parameters, np.cumsum([48, 16, 5])
    )
    embedding, query, output = (
        embedding.reshape(12, 4),
        query.reshape(4, 4),
        output.reshape(6, 9),
    )

    def log_softmax(logits: np.ndarray) -> np.ndarray:
        return (logits - np.logaddexp2.reduce(logits)) * math.log(2)

    def reference_log_prob(ids: list[int]) -> float:
        total = 0.0
        for position, target in enumerate([*ids, model.end]):
            context = embedding[
                ([model.end] * 3 + ids[:position])[-(3 + position % 3) :]
            ]
            attention = np.exp(
                log_softmax(
                    context @ (context[-1] @ query)
                    + position_bias[: len(context)][::-1]
                )
            )
            total += log_softmax(
                output @ np.concatenate([context[-1], attention @ context, [1]])
            )[target]
        return total

    assert model.log_probabilities(TEXTS) == pytest.approx(
        [reference_log_prob(ids.tolist()) for ids in TEXTS]
    )


def test_gradient_matches_finite_differences():
    model = make_random_model()
    numerical_gradient = []
    gradient = model.gradient(model.windows(TEXTS))
    initial_params = model.parameters
    for step in np.eye(len(initial_params)) * 1e-6:
        model.parameters = initial_params + step
        log_prob_plus = model.log_probabilities(TEXTS).sum()
        model.parameters = initial_params - step
        numerical_gradient.append(
            (model.log_probabilities(TEXTS).sum() - log_prob_plus)
            / 2e-6
            / sum(len(ids) + 1 for ids in TEXTS)
        )
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize(("rough", "error"), [(False, 2e-5), (True, 0.062)])
@pytest.mark.parametrize("largest", [1, 59, 900])
def test_float32_softmax_stays_within_error_bound(rough, error, largest):
    logits = (
        np.random.default_rng(0)
        .uniform(-largest, largest, (6, 2000))
        .astype(np.float32)
    )
    mask = np.triu(np.ones_like(logits))
    masked = np.where(mask > 0, logits.astype(np.float64), -np.inf)
    numerators, sums = softmax_parts(logits, mask, rough)
    np.testing.assert_allclose(
        numerators / sums, np.exp2(masked - np.logaddexp2.reduce(masked)), error, 1e-37
    )


def test_float32_scores_and_gradients_match_float64():
    model_fp64 = make_random_model()
    model_fp32 = make_random_model()
    model_fp32.parameters = model_fp32.parameters.astype(np.float32)
    assert model_fp32.log_probabilities(TEXTS) == pytest.approx(
        model_fp64.log_probabilities(TEXTS), rel=1e-5
    )
    grad_fp64, grad_fp32 = (
        model.gradient(model.windows(TEXTS)) for model in (model_fp64, model_fp32)
    )
    assert np.linalg.norm(grad_fp32 - grad_fp64) < 0.03 * np.linalg.norm(grad_fp64)


def test_shared_classes_initialize_to_unigram_distribution():
    log_probs = np.log((COUNTS + 0.5) / (COUNTS + 0.5).sum())
    scores = AttentionModel(COUNTS, WindowConfig(classes=2)).log_probabilities(TEXTS)
    assert scores == pytest.approx(
        [log_probs[ids].sum() + log_probs[-1] for ids in TEXTS]
    )


def test_attention_learns_dependencies_beyond_previous_token():
    rng = np.random.default_rng(0)
    model = AttentionModel(np.full(9, 100))
    texts = [np.tile(rng.integers(0, 8, 3), 15) for _ in range(2000)]
    optimizer = Adam(model.parameters, 0.03)
    for _ in range(5):
        model.train(texts[100:], optimizer, rng)
    assert -model.log_probabilities(texts[:100]).mean() / 46 < 0.3 * math.log(8)


@pytest.mark.parametrize("common_words", [3, 1 << 18], ids=["joined", "broadcast"])
def test_unigram_baseline_matches_brute_force_on_edge_cases(
    spark, vocabulary, common_words
):
    rows = [*EDGE_CASE_ROWS, (10, "The THE É é unseen"), (11, "the É")]
    docs = documents(spark, rows, ["score", "row", "ids", "held_out", "word"])
    scored_rows = score_documents(
        docs, F.col("doc_id") % 2 == 0, vocabulary, common_words=common_words
    ).collect()
    rows_with_split = [
        (doc_id, text, doc_id is not None and doc_id % 2 == 0) for doc_id, text in rows
    ]
    assert_rows(
        (row[:6] for row in scored_rows),
        brute_force.compute_unigram_scores(rows_with_split),
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_training_improves_held_out_score(corpus, vocabulary):
    def score_held_out(config: TrainingConfig) -> float:
        scored_df = score_documents(
            corpus, F.col("doc_id") % 5 == 0, vocabulary, training=config
        )
        return (
            scored_df.filter("held_out")
            .agg(F.sum("score") / F.sum("n_subwords"))
            .first()[0]
        )

    unigram_score, warmup_score, trained_score = map(
        score_held_out,
        [TrainingConfig(warm_up_texts=0), TrainingConfig(epochs=0), TrainingConfig()],
    )
    assert unigram_score + 0.1 < warmup_score < trained_score


def test_held_out_documents_are_excluded_from_training(spark, vocabulary):
    (row,) = score_documents(
        documents(spark, [(1, "a a a")]), F.lit(True), vocabulary
    ).collect()
    assert (row.train_tokens, row.n_known, row.base_score) == (0, 0, 0.0)
    assert row.score == pytest.approx(-4 * math.log10(len(vocabulary) + 1))
    assert score_documents(documents(spark, []), F.lit(False), vocabulary).isEmpty()
