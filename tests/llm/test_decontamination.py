import math
from collections import Counter

import numpy as np
import pytest

from assayline.llm.decontamination import (
    BenchmarkIndex,
    MatchConfig,
    find_contamination,
)
from assayline.llm.hamming import HammingIndex
from tests.llm import brute_force
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_text,
)
from tests.support import assert_rows, table

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [(n, generate_text(f"item {n}", 12 + 6 * n)) for n in range(10)]


@pytest.mark.parametrize("radius", [0, 7, 19])
def test_hamming_search_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    queries = fingerprints ^ np.packbits(rng.random((200, 64)) < radius / 64).view(
        np.uint64
    )
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        HammingIndex(fingerprints, radius).search(queries)[:2], expected
    )


def test_benchmark_index_matches_brute_force():
    def max_similarity(text: str, item: str) -> float:
        doc_shingles, item_shingles = (
            brute_force.shingles(value.replace(".", "")) for value in (text, item)
        )
        windows = (
            doc_shingles[max(start, 0) : start + len(item_shingles)]
            for start in range(1 - len(item_shingles), len(doc_shingles))
        )
        return max(
            (Counter(w) & Counter(item_shingles)).total()
            / math.sqrt(len(w) * len(item_shingles))
            for w in windows
        )

    texts = [
        f"{generate_text(n, n % 9)} {edited(BENCHMARK_ITEMS[n % 10][1], n, n % 3)} {generate_text(-n, n % 5)}"
        for n in range(90)
    ]
    pairs = (
        (n, item_id, max_similarity(text, item))
        for n, text in enumerate(texts)
        for item_id, item in BENCHMARK_ITEMS
    )
    expected = {
        (n, item_id): similarity
        for n, item_id, similarity in pairs
        if similarity >= 0.8
    }

    def find_matches(radius: int) -> dict:
        index = BenchmarkIndex(
            [(item_id, text.encode()) for item_id, text in BENCHMARK_ITEMS],
            MatchConfig(radius=radius),
        )
        matches = index.match([text.encode() for text in texts])
        return {
            (n, match[0]): match[1]
            for n, doc_matches in enumerate(matches)
            for match in doc_matches
        }

    assert find_matches(radius=40) == pytest.approx(expected)
    assert len(find_matches(MatchConfig.radius)) >= 0.95 * len(expected)
    assert min(expected.values()) < 0.9


def test_shared_instruction_prefix_does_not_match():
    instruction = generate_text("instruction", 50)
    index = BenchmarkIndex(
        [(n, f"{instruction} {generate_text(n, 10)}".encode()) for n in range(50)],
        MatchConfig(),
    )
    clean_matches, contaminated_matches = index.match(
        [f"{instruction} {generate_text(seed, 10)}".encode() for seed in ("other", 7)]
    )
    assert (clean_matches, [match[0] for match in contaminated_matches]) == ([], [7])


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 1500], ids=["one block", "several blocks"]
)
def test_finds_contamination_at_any_position_in_edge_case_rows(spark, block_bytes):
    benchmark_df = table(
        spark,
        BENCHMARK_SCHEMA,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[2],
            (20, None),
            (21, "the of"),
            (None, generate_text("nameless", 20)),
        ],
    )
    contaminated_docs = {
        10: (f"{LONG_TEXT} {BENCHMARK_ITEMS[2][1]}", [2]),
        11: (
            f"“{BENCHMARK_ITEMS[0][1].upper().replace(' ', '!! ')}”{BENCHMARK_ITEMS[9][1]}",
            [0, 9],
        ),
        12: (BENCHMARK_ITEMS[8][1].rsplit(maxsplit=4)[0], [8]),
        13: (generate_text("nameless", 20), [None]),
    }
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, text) for doc_id, (text, _) in contaminated_docs.items()),
    ]
    docs = documents(spark, rows, ["matches", "found", "contaminated"])
    result_df = find_contamination(docs, benchmark_df, block_bytes=block_bytes)
    expected = [
        (
            doc_id,
            doc_id in contaminated_docs,
            contaminated_docs.get(doc_id, ("", []))[1],
            "mine",
        )
        for doc_id, _ in rows
    ]
    assert_rows(
        result_df.select("doc_id", "contaminated", "matches.item_id", "found"), expected
    )


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), table(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    ).isEmpty()
    unmatched_df = find_contamination(
        documents(spark, BENCHMARK_ITEMS), table(spark, BENCHMARK_SCHEMA, [])
    )
    assert_rows(unmatched_df.select("contaminated"), [(False,)] * len(BENCHMARK_ITEMS))
