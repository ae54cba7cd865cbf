import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayline.llm.multikey_sort import multikey_quicksort
from assayline.llm.repeats import remove_duplicate_substrings
from assayline.llm.suffixes import WindowLayout, Splitters, Suffixes
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_ROWS, documents, edited, generate_text


def collect_results_by_doc(result_df) -> dict:
    return {
        row.doc_id: (list(map(tuple, row.removed)), row.kept)
        for row in result_df.collect()
    }


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([bytes(8), b"\0" * 7 + b"a", b"\xff" * 8]),
            min_size=3,
            max_size=3,
        )
    )
)
def test_multikey_quicksort_returns_sort_order_and_common_prefix_lengths(strings):
    matrix = np.frombuffer(b"".join(map(b"".join, strings)), np.uint8).reshape(-1, 24)
    order, prefix_lengths = multikey_quicksort(matrix)
    sorted_strings = [strings[i] for i in order]
    assert sorted_strings == sorted(strings)
    for previous, current, length in zip(
        sorted_strings, sorted_strings[1:], prefix_lengths[1:], strict=False
    ):
        assert length == 8 * max(
            n_keys for n_keys in range(4) if previous[:n_keys] == current[:n_keys]
        )


@pytest.mark.parametrize("length", [1, 11, 100])
def test_substring_deduplication_matches_brute_force(spark, length):
    rng = random.Random(length)
    passage = generate_text("passage", 40)
    texts = [
        generate_text(n, 10) + passage + generate_text(-n, 10) for n in range(40)
    ] + [passage] * 30
    texts += [edited(generate_text("base", 120), n, 2) for n in range(10)] + [
        "ab" * 200,
        "a" * 100,
        "a" * 101,
        "\0" * 150,
    ]
    texts += ["".join(rng.choices("ab", k=400)) for _ in range(5)] + [
        passage[:60],
        passage[60:120],
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))
    result_df = remove_duplicate_substrings(
        documents(spark, rows), length, bucket_bytes=2000
    )
    assert collect_results_by_doc(result_df) == brute_force.repeats(rows, length)


def test_keeps_duplicate_substring_one_byte_below_min_length(spark):
    substring = "".join(random.Random(1).choices("abcdefgh", k=100))
    rows = [(1, f"<{substring}>"), (2, f"({substring[:99]})"), (3, f"[{substring}]")]
    results = collect_results_by_doc(
        remove_duplicate_substrings(documents(spark, rows))
    )
    assert (results[1][0], results[2][0], results[3]) == ([], [], ([(1, 101)], b"[]"))


def test_hot_key_is_partitioned_evenly_across_buckets():
    layout = WindowLayout(100)
    windows = [
        (doc_id, 0, 0, generate_text("hot", 40).encode()[:100]) for doc_id in range(800)
    ]
    _, buckets = Suffixes.of(windows, layout).partitioned(
        Splitters(windows[::10], 8, layout)
    )
    assert np.bincount(buckets).tolist() == pytest.approx([100] * 8, abs=1)


def test_substring_deduplication_handles_edge_cases_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (None, generate_text("one id", 60))]
    result_rows = remove_duplicate_substrings(
        documents(spark, rows, ["doc", "variant", "kept", "packed", "ranges"])
    ).collect()
    expected_per_doc = [
        (doc_id, brute_force.repeats([(0, text)], 100)[0][1])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(((row.doc_id, row.kept) for row in result_rows), key=repr) == sorted(
        [*expected_per_doc, (None, b"")], key=repr
    )
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
