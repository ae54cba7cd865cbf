import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayline.llm.alignment import banded_distance
from assayline.llm.components import connected_components
from assayline.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from assayline.llm.order_minhash import OrderMinHash
from tests.llm import brute_force
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_text,
)
from tests.support import assert_rows, table

SEQUENCES = st.lists(st.integers(0, 2), max_size=14)


@settings(deadline=None, max_examples=1000)
@given(SEQUENCES, SEQUENCES, st.integers(0, 15))
def test_banded_distance_is_exact_within_limit(left, right, limit):
    distance = brute_force.edit_distance(left, right)
    assert banded_distance(np.array(left), np.array(right), limit) == (
        distance if distance <= limit else None
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(sketches=400)
    shingles = np.random.default_rng(0).integers(0, 2**63, 300).astype(np.uint64)

    def estimate_similarity(other: np.ndarray) -> float:
        return np.mean(minhash.sketch(shingles) == minhash.sketch(other))

    assert estimate_similarity(shingles[:270]) == pytest.approx(0.9**4, abs=0.08)
    assert estimate_similarity(np.roll(shingles, 150)) == pytest.approx(
        2 * 0.5**4, abs=0.05
    )
    assert estimate_similarity(np.tile(shingles, 3)) < 0.05


@pytest.mark.parametrize("block_words", [1 << 18, 2500], ids=["roomy", "crowded"])
def test_clusters_match_brute_force_connected_components(
    spark, as_if_large, block_words
):
    words = generate_text("chain", 400).split()
    passage = generate_text("passage", 70)
    texts = [edited(generate_text("group", 100), n, n % 7) for n in range(60)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 15)]
    texts += [
        f"{passage} {generate_text(n // 2 * 2 if n < 6 else n, 30)} {n}"
        for n in range(50)
    ]
    texts += [
        " ".join(words[50:100] + words[:50]),
        generate_text("group", 100).upper(),
        "two words",
        "Two  words",
        "two",
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), block_words=block_words
    )
    assert_rows(
        clusters_df,
        [
            (doc_id, cluster_id, doc_id == cluster_id)
            for doc_id, cluster_id in brute_force.find_duplicate_clusters(rows).items()
        ],
    )


def test_finds_connected_components_across_tasks(spark):
    rng = random.Random(2)
    path = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((100, leaf) for leaf in range(90, 130)),
        (200, 201),
        (201, 200),
    ]
    components_df = connected_components(
        table(spark, "node long, label long", edges), links_per_task=25
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert_rows(
        components_df,
        [(node, label) for node, label in expected.items() if node != label],
    )


def test_deduplication_keeps_one_row_per_cluster_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9, edited(LONG_TEXT, 1, 300)),
        (None, generate_text("one id", 60) + " more"),
    ]
    docs = documents(spark, rows, ["key", "place", "kept", "node", "label", "buckets"])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "key"),
        [(doc_id, "mine") for doc_id in (1, 4, 5, 6, 6, None, -7, 8)],
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
