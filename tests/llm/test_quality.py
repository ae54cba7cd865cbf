from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayline.llm.crf import BinaryChainCRF, fit_crf
from assayline.llm.quality_classifier import fit_quality_classifier, learn_blocked_words
from assayline.llm.quality_rules import fit_line_labeller, build_labelled_passages
from assayline.llm.weak_labels import ABSTAIN, GOOD, JUNK, fit_label_model
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, table

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture(scope="module")
def classifier(corpus):
    return fit_quality_classifier(corpus.filter("doc_id % 2 = 0"))


@pytest.fixture(scope="module")
def labeller(corpus, labels):
    return fit_line_labeller(
        build_labelled_passages(corpus, labels.filter("doc_id % 2 = 0"))
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    is_good = rng.random((20_000, 1)) < 0.7
    votes = np.where((rng.random((20_000, 5)) < accuracies) == is_good, GOOD, JUNK)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    assert model.good_share == pytest.approx(0.7, abs=0.03)


def test_classifier_matches_held_out_labels(classifier, corpus, labels):
    predictions_df = classifier.classify(corpus.filter("doc_id % 2 = 1")).join(
        labels, "doc_id"
    )
    keep_rates = dict(
        predictions_df.groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.97
    assert keep_rates[0] < 0.1


def test_duplicate_training_texts_do_not_change_classifier_weights(classifier, corpus):
    train_df = corpus.filter("doc_id % 2 = 0")
    duplicates_df = train_df.filter("doc_id = 0").withColumn(
        "doc_id", F.explode(F.sequence(F.lit(1), F.lit(500)))
    )
    assert np.array_equal(
        fit_quality_classifier(train_df.union(duplicates_df)).weights,
        classifier.weights,
    )


def test_learned_blocklist_flags_toxic_documents_with_few_false_positives(
    classifier, corpus, labels
):
    blocklist = learn_blocked_words(
        corpus, labels.filter("doc_id % 2 = 0"), min_texts=3
    )
    predictions_df = classifier.classify(
        corpus.filter("doc_id % 2 = 1"), blocked_words=blocklist
    ).join(labels, "doc_id")
    flag_rates = dict(
        predictions_df.groupBy("toxic")
        .agg(F.avg(F.col("abusive").cast("int")))
        .collect()
    )
    assert flag_rates[0] < 0.02
    assert flag_rates[1] > 0.4
    assert predictions_df.filter("abusive AND kept").isEmpty()


def test_classifier_handles_edge_cases_and_empty_input(spark):
    docs = documents(spark, EDGE_CASE_ROWS, ["KEPT", "result", "ballot", "draw"])
    rows = fit_quality_classifier(docs).classify(docs).collect()
    assert [row.result for row in rows] == ["mine"] * len(EDGE_CASE_ROWS)
    assert {
        (row.quality_score, row.kept) for row in rows if row.doc_id in (1, 2, 3)
    } == {(0.0, False)}
    assert [row.kept for row in rows if row.doc_id in (5, 6, -7)] == [True] * 5
    empty_df = documents(spark, [])
    assert fit_quality_classifier(empty_df).classify(empty_df).isEmpty()


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([5, 0, 1, 7])
    crf = BinaryChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(13, 3))
    expected_labels, expected_marginals = [], []
    for sequence in np.split(features, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product([0, 1], repeat=len(sequence))), int)
        scores = paths @ sequence @ crf.weights + crf.transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        expected_labels += paths[scores.argmax()].tolist()
        expected_marginals += (np.exp(scores) @ paths / np.exp(scores).sum()).tolist()
    assert crf.viterbi(features, lengths).tolist() == expected_labels
    assert crf.marginals(features, lengths)[0] == pytest.approx(expected_marginals)


def test_crf_infers_label_from_neighbours_when_features_are_zero():
    features = np.tile([[1.0], [0], [1], [-1], [0], [-1]], (30, 1))
    labels = np.tile([1, 1, 1, 0, 0, 0], 30)
    crf = fit_crf(features, labels, np.full(60, 3))
    assert crf.viterbi(features[:6], np.array([3, 3])).tolist() == labels[:6].tolist()


def test_documents_are_filtered_by_content_share(spark, labeller):
    # Synthetic test data: navigation menus around generated prose.
    menus = [" | ".join(generate_text(n, 30).split()[1::3]) for n in range(6)]
    rows = [
        (1, "\n".join([menus[0], generate_text(1, 90), menus[1]])),
        (2, "\n".join([*menus, generate_text(2, 60)])),
    ]
    first, second = labeller.apply(documents(spark, rows)).orderBy("doc_id").collect()
    assert (first.is_content, first.content_share, first.kept) == (
        [False, True, True, True, False],
        90 / 128,
        True,
    )
    assert (second.base_failed, second.kept) == (False, False)


def test_line_labeller_separates_held_out_documents_by_quality(
    labeller, corpus, labels
):
    predictions_df = (
        labeller.apply(corpus)
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    keep_rates = dict(
        predictions_df.groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.98
    assert keep_rates[0] < 0.1


def test_quality_counts_match_brute_force_on_edge_cases(spark, labeller):
    ngram = "a b c d e f g h"
    texts = [
        f"{ngram} x {ngram}",
        "a " * 9,
        "a " * 8,
        "x\nx\r\n \n \nx",
        "#*$%&|<>@",
        generate_text(1, 19),
        generate_text(1, 20),
    ]
    texts += [
        f"{ngram} i {generate_text(2, n_filler_words)} {ngram} i"
        for n_filler_words in (41, 42)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 10)]
    result_df = labeller.apply(documents(spark, rows, ["kept", "n_words", "result"]))
    assert_rows(
        result_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *brute_force.compute_quality_counts(text)) for doc_id, text in rows],
    )
    assert result_df.filter("base_failed AND kept").isEmpty()
    assert labeller.apply(documents(spark, [])).isEmpty()


def test_all_lines_default_to_content_without_usable_labels(spark):
    docs = documents(spark, EDGE_CASE_ROWS[:6], ["label"])
    unusable_labels_df = table(
        spark, "doc_id long, quality int", [(5, None), (None, 0), (1, 0), (1, 0)]
    )
    predictions_df = fit_line_labeller(
        build_labelled_passages(docs, unusable_labels_df)
    ).apply(docs)
    assert_rows(
        predictions_df.filter("kept").select("doc_id", "content_share"), [(5, 1.0)] * 2
    )
