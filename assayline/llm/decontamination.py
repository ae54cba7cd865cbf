"""Detect documents that contain an exact or near-duplicate copy of a benchmark item.

Each sliding window with as many word shingles as an item is fingerprinted with SimHash. A multi-index over the item
fingerprints returns all candidates within a Hamming radius, which are then verified by exact weighted shingle
similarity. Windows with too few benchmark shingles to reach the threshold are pruned first, with no loss of recall.

Shingles are weighted by inverse document frequency across items, so shared instructions do not cause false matches
between items. Similarity is the weight of the shared shingles divided by the geometric mean of both sides' total
weights, which is the cosine similarity that SimHash estimates.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.expressions import sum_or_zero
from assayline.llm.arrays import (
    TextBlock,
    lower_case,
    merge_ranges,
    ragged_range,
    window_hashes,
)
from assayline.llm.frames import with_text_annotations, text_bytes, unique_column_name
from assayline.llm.hamming import HammingIndex, simhashes
from assayline.llm.surface import LETTER_OR_DIGIT, isin_hashes
from assayline.sources.scratch import store

MATCHES_SCHEMA = "array<struct<item_id: long, similarity: double, distance: int, first_word: long, n_words: long>>"

# No-break space, Latin-1 quotation and inverted marks, and the General Punctuation block, in UTF-8.
_UNICODE_PUNCTUATION = re.compile(
    rb"\xc2[\xa0\xa1\xab\xbb\xbf]|\xe2[\x80\x81].", re.DOTALL
)
_WINDOWS_PER_SEARCH = 64


@dataclass(frozen=True)
class MatchConfig:
    """At the default threshold, the Hamming distance averages 13 bits and is within ``radius`` 97% of the time."""

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 19


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add or replace ``contaminated`` and ``matches``, the earliest best window per matched item, sorted by id.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Its size is computed eagerly, and it is
    broadcast in blocks of about ``block_bytes``. Each block takes one pass over the documents, with no shuffle of
    them. Words are case-insensitive runs of letters and digits. Null texts and texts shorter than one shingle never
    match, and long texts are not truncated. Items that share an id, including null, are reported once. Duplicate
    rows and nulls in other columns pass through. Empty input produces empty output, and an empty benchmark flags
    no documents.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_bytes().alias("content")
    ).distinct()
    n_blocks = max(
        1,
        math.ceil(
            items.agg(sum_or_zero(F.length("content") + 64)).first()[0] / block_bytes
        ),
    )
    temp_col = unique_column_name(docs, "found")
    result = docs.withColumn("matches", F.array().cast(MATCHES_SCHEMA))
    for block in range(n_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block
        ).collect()
        index = docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(block_items, config)
        )
        # Materialize between passes so that workers hold only one block in memory at a time.
        result = with_text_annotations(
            store(result) if block else result,
            partial(_match_texts, index),
            f"{temp_col} {MATCHES_SCHEMA}",
        )
        result = result.withColumn(
            "matches", F.sort_array(F.concat("matches", temp_col))
        ).drop(temp_col)
    return result.withColumn("contaminated", F.size("matches") > 0)


class BenchmarkIndex:
    """Index of shingle weights and SimHash fingerprints for benchmark items, given as (id, UTF-8 text) pairs."""

    def __init__(self, items: Sequence[tuple[int | None, bytes]], config: MatchConfig):
        self._matching = config
        hashes, starts, sizes = _hash_shingles(
            [text for _, text in items], config.shingle_words
        )
        non_empty = np.flatnonzero(sizes)
        self._ids = [items[item_idx][0] for item_idx in non_empty]
        self._sizes = sizes[non_empty]
        self._items = [
            hashes[starts[item_idx] : starts[item_idx] + sizes[item_idx]]
            for item_idx in non_empty
        ]

        self._known, shingle_ids = np.unique(
            hashes[ragged_range(starts, sizes)], return_inverse=True
        )
        item_indices = np.repeat(np.arange(len(non_empty)), self._sizes)
        doc_freqs = np.bincount(np.unique(shingle_ids << 32 | item_indices) >> 32)
        # A shingle's amplitude is the square root of its IDF weight. The last entry is for unknown shingles.
        self._amplitudes = np.rint(
            16 * np.sqrt(np.log1p(len(non_empty) / np.append(doc_freqs, 1)))
        ).astype(np.int64)
        # Inverted index from each shingle to the sizes of the items containing it, packed as ``shingle << 32 | size``.
        self._sizes_with = np.unique(shingle_ids << 32 | self._sizes[item_indices])

        fingerprints, self._needed = [], {}
        for shingles in self._items:
            amplitudes = self._amplitude(shingles)
            size = len(shingles)
            fingerprints.append(
                simhashes(shingles, amplitudes, np.array([0]), np.array([size]))[0]
            )
            # A matching window must share at least threshold**2 of the item's weight.
            min_hits = (
                config.threshold**2 * (amplitudes**2).sum() / self._amplitudes[-1] ** 2
            )
            self._needed[size] = min(
                self._needed.get(size, size), max(1, math.floor(min_hits))
            )
        self._fingerprints = HammingIndex(
            np.array(fingerprints, np.uint64), config.radius
        )

    def match(self, texts: list[bytes]) -> list[list[tuple]]:
        hashes, starts, sizes = _hash_shingles(texts, self._matching.shingle_words)
        hits = np.flatnonzero(isin_hashes(hashes, self._known))
        hit_starts, hit_ends = np.searchsorted(hits, [starts, starts + sizes])
        matches = [[] for _ in texts]
        for text_idx in np.flatnonzero(
            hit_ends - hit_starts >= min(self._needed.values(), default=1)
        ):
            shingles = hashes[starts[text_idx] : starts[text_idx] + sizes[text_idx]]
            best_by_id = {}
            for match in self._matches(
                shingles,
                hits[hit_starts[text_idx] : hit_ends[text_idx]] - starts[text_idx],
            ):
                best_by_id[match[0]] = min(
                    best_by_id.get(match[0], match),
                    match,
                    key=lambda m: (-m[1], m[3], m[4], m[2]),
                )
            matches[text_idx] = list(best_by_id.values())
        return matches

    def similarity(self, left: np.ndarray, right: np.ndarray) -> float:
        shared = np.fromiter(
            (Counter(left.tolist()) & Counter(right.tolist())).elements(), np.uint64
        )
        shared_weight, left_weight, right_weight = (
            int((self._amplitude(x) ** 2).sum()) for x in (shared, left, right)
        )
        return shared_weight / math.sqrt(left_weight * right_weight)

    def _matches(self, shingles: np.ndarray, hits: np.ndarray) -> Iterator[tuple]:
        seen_keys = set()
        for size, positions in self._windows(shingles, hits):
            # Clip windows that extend past either end of the document, which then contains only part of the item.
            starts = np.maximum(positions, 0)
            ends = np.minimum(positions + size, len(shingles))
            span = shingles[starts[0] : ends[-1]]
            # Deduplicate windows in repetitive text, since only the first occurrence can be the best match.
            dedup_key = (
                size,
                len(positions),
                positions[0] - starts[0],
                xxhash.xxh3_128_digest(span.tobytes()),
            )
            if dedup_key in seen_keys:
                continue
            seen_keys.add(dedup_key)
            fingerprints = simhashes(
                span, self._amplitude(span), starts - starts[0], ends - starts[0]
            )
            for window_idx, item_idx, distance in zip(
                *self._fingerprints.search(fingerprints), strict=True
            ):
                if self._sizes[item_idx] != size:
                    continue
                start = int(starts[window_idx])
                end = int(ends[window_idx])
                similarity = self.similarity(shingles[start:end], self._items[item_idx])
                if similarity >= self._matching.threshold:
                    n_words = end - start + self._matching.shingle_words - 1
                    yield self._ids[item_idx], similarity, int(distance), start, n_words

    def _windows(
        self, shingles: np.ndarray, hits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (item size, consecutive starts) for candidate windows with enough shingles from items of that size."""
        shingle_ids = np.searchsorted(self._known, shingles[hits])
        posting_starts, posting_ends = np.searchsorted(
            self._sizes_with, [shingle_ids << 32, (shingle_ids + 1) << 32]
        )
        sizes = (
            self._sizes_with[
                ragged_range(posting_starts, posting_ends - posting_starts)
            ]
            & 0xFFFFFFFF
        )
        hits = np.repeat(hits, posting_ends - posting_starts)
        for size in np.unique(sizes).tolist():
            positions = hits[sizes == size]
            min_starts = positions[self._needed[size] - 1 :] - size + 1
            max_starts = positions[: len(min_starts)]
            is_candidate = min_starts <= max_starts
            for start, end in zip(
                *merge_ranges(min_starts[is_candidate], max_starts[is_candidate] + 1),
                strict=True,
            ):
                for batch_start in range(start, end, _WINDOWS_PER_SEARCH):
                    yield size, np.arange(
                        batch_start, min(batch_start + _WINDOWS_PER_SEARCH, end)
                    )

    def _amplitude(self, shingles: np.ndarray) -> np.ndarray:
        shingle_ids = np.searchsorted(self._known, shingles)
        return self._amplitudes[
            np.where(
                self._known.take(shingle_ids, mode="clip") == shingles, shingle_ids, -1
            )
        ]


def _hash_shingles(
    texts: list[bytes], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shingle hashes for a batch of texts, with each text's start offset and shingle count."""
    cleaned = [
        (
            _UNICODE_PUNCTUATION.sub(b" ", text)
            if b"\xc2" in text or b"\xe2" in text
            else text
        )
        for text in texts
    ]
    words = TextBlock(list(map(lower_case, cleaned))).words(LETTER_OR_DIGIT)
    return (
        window_hashes(words.hashes, width),
        words.bounds[:-1],
        np.maximum(words.counts - width + 1, 0),
    )


def _match_texts(index: Broadcast, texts: list[bytes]) -> list:
    return [index.value.match(texts)]
