"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def repeats(
    docs: list[tuple[int, str | None]], min_length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Remove repeated substrings and return each document's removed byte ranges and remaining bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        text_bytes = (text or "").encode()
        removed_mask = bytearray(len(text_bytes))
        for start in range(len(text_bytes) - min_length + 1):
            if text_bytes[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = b"\1" * min_length
            seen.add(text_bytes[start : start + min_length])
        remaining_bytes = bytes(
            byte
            for byte, is_removed in zip(text_bytes, removed_mask, strict=True)
            if not is_removed
        )
        result[doc_id] = [
            match.span() for match in re.finditer(b"\1+", removed_mask)
        ], remaining_bytes
    return result


def find_base_secrets(
    text: str | None, values_only: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span(group if values_only else 0))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_quality_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def compute_unigram_scores(docs: list[tuple[int, str | None, bool]]) -> list[tuple]:
    """Return (doc_id, held_out, n_tokens, n_known, train_tokens, base_score) for each (doc_id, text, held_out)."""
    tokenized_docs = [
        [*(text or "").encode().lower().split(), None] for _, text, _ in docs
    ]
    counts = Counter(
        token
        for tokens, doc in zip(tokenized_docs, docs, strict=True)
        if not doc[2]
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scores = [
        sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        for tokens in tokenized_docs
    ]
    train_token_count = counts.total()
    return [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            train_token_count,
            score,
        )
        for tokens, score, (doc_id, _, held_out) in zip(
            tokenized_docs, scores, docs, strict=True
        )
    ]


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def shingles(text: str | None, width: int = 5) -> list[tuple]:
    words = WORD_PATTERN.findall((text or "").casefold())
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    ]


def components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for left, right in edges:
        min_label, max_label = sorted((labels[left], labels[right]))
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return labels


def find_duplicate_clusters(docs: list[tuple[int, str | None]]) -> dict[int, int]:
    """Return the connected components of document pairs whose shingle sequences have edit similarity >= 0.8."""
    sequences = {doc_id: shingles(text) for doc_id, text in docs}

    def is_near_duplicate(left: list, right: list) -> bool:
        max_length = max(len(left), len(right))
        is_candidate = 5 * (Counter(left) & Counter(right)).total() >= 4 * max_length
        return is_candidate and 5 * edit_distance(left, right) <= max_length

    return components(
        sequences,
        (
            pair
            for pair in combinations(sequences, 2)
            if is_near_duplicate(*map(sequences.get, pair))
        ),
    )
