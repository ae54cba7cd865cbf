import json
import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayline.llm.bpe import (
    split_into_chunks,
    decode_documents,
    encode_documents,
    merge_encodings,
)
from assayline.llm.token_counts import (
    SegmentationTrie,
    UnigramModel,
    find_best_segmentations,
    count_tokens,
    aggregate_token_counts,
)
from assayline.llm.vocabulary import Vocabulary
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, table

FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0\u3000'!1é漢\U0001f39f",
    "  ",
    "'s",
    "re",
    "the",
    "ing",
    "<|endof",
    "text|>",
    "'ll",
]


def best_segmentation(
    word: bytes, scores: dict[bytes, int], max_piece_length: int
) -> tuple[int, int]:
    """Return the score and negated token count of the word's best segmentation."""
    best = [(0, 0)]
    for end in range(1, len(word) + 1):
        starts = (
            start
            for start in range(max(0, end - max_piece_length), end)
            if word[start:end] in scores
        )
        best.append(
            max(
                (best[start][0] + scores[word[start:end]], best[start][1] - 1)
                for start in starts
            )
        )
    return best[-1]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=25).map("".join),
        max_size=6,
    )
)
def test_merged_chunk_encodings_match_full_text_for_any_split(
    vocabulary, tokenizer, chunks
):
    merged_ids = merge_encodings(
        [vocabulary.encode(chunk.encode()) for chunk in chunks], vocabulary
    )
    assert (
        merged_ids.tolist()
        == tokenizer.encode("".join(chunks), add_special_tokens=False).ids
    )


def test_encoding_matches_reference_tokenizer_for_all_tokens(vocabulary, tokenizer):
    text = "\n".join(token.decode(errors="ignore") for token in vocabulary.tokens)
    assert vocabulary.encode(text.encode()).tolist() == tokenizer.encode(text).ids


def test_chunk_boundaries_are_shift_resistant():
    passage = generate_text("passage", 2000).encode()
    chunks = split_into_chunks(passage, 256)
    shifted_chunks = split_into_chunks(b"Before it: " + passage, 256)
    assert b"".join(chunks) == passage
    assert len(set(chunks) - set(shifted_chunks)) <= 2 < len(chunks)


def test_round_trip_matches_tokenizer_on_shared_passages_and_edge_cases(
    spark, vocabulary, tokenizer
):
    passage = generate_text("passage", 200) + " <|endoftext|>\n\n " + "漢字" * 100
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, n) + passage) for n in range(10, 20)),
        (20, " " * 1_100_000 + "a"),
    ]
    docs = documents(spark, rows, ["ids", "key", "chunks", "known"])
    result_rows = decode_documents(
        encode_documents(docs, vocabulary, chunk_bytes=128), vocabulary
    ).collect()
    expected = [
        (doc_id, tokenizer.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert sorted(
        json.dumps([row.doc_id, row.ids, row.text]) for row in result_rows
    ) == sorted(map(json.dumps, expected))
    assert all(
        row.shared_bytes > 1000 for row in result_rows if row.doc_id in range(10, 20)
    )
    assert encode_documents(documents(spark, []), vocabulary).isEmpty()


def test_texts_are_shuffled_only_once(corpus, vocabulary, as_if_large, capsys):
    encoded_df = encode_documents(corpus, vocabulary).select("doc_id")
    encoded_df.collect()
    encoded_df.explain()
    shuffles = re.findall(
        r"Exchange.*REPARTITION_BY_COL",
        capsys.readouterr().out.partition("== Initial Plan ==")[0],
    )
    assert [shuffle.startswith("Exchange hash") for shuffle in shuffles].count(
        True
    ) == 1


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, vocabulary, tokenizer
):
    partial_char_ids = tokenizer.encode("\U0001f39f").ids[:1]
    encoded_df = table(
        spark,
        "ids array<int>",
        [(None,), ([],), ([64, None, -1, 10**6, 50256],), (partial_char_ids,)],
    )
    expected = [
        ("",),
        ("",),
        ("a<|endoftext|>",),
        (tokenizer.decode(partial_char_ids),),
    ]
    assert_rows(decode_documents(encoded_df, vocabulary).select("text"), expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4).map(str.encode), st.integers(-4, 0)
    ),
    st.lists(st.text("abc", max_size=12).map(str.encode)),
)
def test_trie_stores_best_segmentation_with_one_node_per_prefix(piece_scores, words):
    model = UnigramModel(piece_scores)
    trie = SegmentationTrie(model)
    for word, node in [(word, trie.insert(word)) for word in words]:
        assert (trie.scores[node], -trie.counts[node]) == best_segmentation(
            word, model.scores, 4
        )
    assert len(trie.scores) == 1 + len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4).map(str.encode), st.integers(-4, 0)
    ),
    st.lists(st.text("abcé\0", max_size=12).map(str.encode)),
    st.lists(st.integers(253, 258), max_size=2),
)
def test_batch_segmentation_is_optimal_for_any_word_length(
    piece_scores, words, long_word_lengths
):
    model, words = UnigramModel(piece_scores), words + [
        (b"abca" * length)[:length] for length in long_word_lengths
    ]
    scores, counts = find_best_segmentations(pa.array(words, pa.binary()), model)
    assert list(zip(scores, -counts, strict=True)) == [
        best_segmentation(word, model.scores, 4) for word in words
    ]


def test_token_counts_match_per_document_segmentation(spark):
    piece_scores = {
        b"zz": -3.0,
        b"z": -2.0,
        b" the": -1.0,
        b" ": -2.0,
        b"ka": -2.5,
        b"kalo": -5.0,
        b"lo": -2.5,
    }
    model, expected = UnigramModel(piece_scores), []
    for doc_id, text in [*EDGE_CASE_ROWS, (9, "  the  kalo ")]:
        pretokens = re.findall(rb" ?\S+|\s", (text or "").encode())
        best = np.array(
            [best_segmentation(word, model.scores, 4) for word in pretokens], np.int64
        ).reshape(-1, 2)
        expected.append(
            (
                doc_id,
                len(pretokens),
                -int(best[:, 1].sum()),
                int(best[:, 0].sum()) / 2**20,
            )
        )
    counts_df = count_tokens(
        documents(
            spark, [*EDGE_CASE_ROWS, (9, "  the  kalo ")], ["n_tokens", "source"]
        ),
        model,
    )
    assert_rows(
        counts_df.select("doc_id", "n_pretokens", "n_tokens", "log_probability"),
        expected,
    )
    assert_rows(
        aggregate_token_counts(counts_df, ["source"]),
        [("mine", len(expected), sum(row[2] for row in expected))],
    )
    assert count_tokens(documents(spark, []), model).isEmpty()


def test_unigram_model_from_ranks_is_normalized_and_keeps_common_words_whole(
    vocabulary,
):
    model = UnigramModel.from_ranks(vocabulary)
    trie = SegmentationTrie(model)
    assert sum(
        math.exp(score / 2**20) for score in model.scores.values()
    ) == pytest.approx(1)
    assert trie.counts[trie.insert(b" information")] == 1
