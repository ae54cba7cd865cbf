"""Order MinHash sketching (Marçais et al., 2019) and exact match verification, run within a single task."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

from assayline.llm.alignment import banded_distance
from assayline.llm.arrays import (
    TextBlock,
    lower_case,
    mix64,
    cumulative_counts,
    offsets,
    segment_sums,
    window_hashes,
)

_RANKS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """Compares texts as sequences of shingles of ``shingle_words`` case-folded words; a shorter text is one shingle.

    Two texts are *linked* if their edit similarity (1 - edit distance / longer length) is at least ``threshold``.
    Each of the ``sketches`` selects the first ``sampled`` shingles under a random permutation and keeps them in text
    order. With the defaults, two long texts right at the threshold share a sketch with probability 0.999, and two
    with a Jaccard similarity of 0.8 are missed only once in ten million.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sampled: int = 4
    sketches: int = 32

    def shingles(self, words: bytes) -> np.ndarray:
        """Return the shingle hashes of a sequence from :func:`encode_word_sequences`."""
        hashes = np.frombuffer(words, np.uint32).astype(np.uint64)
        return window_hashes(hashes, min(self.shingle_words, len(hashes)))

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return one bucket key per sketch."""
        occurrence_hashes = _hash_with_occurrence(shingles)
        k = min(self.sampled, len(shingles))
        batch_size = max(1, _RANKS_PER_BATCH // len(shingles))
        perm_batches = (
            self._orders[start : start + batch_size, None]
            for start in range(0, self.sketches, batch_size)
        )
        positions = [
            np.sort(np.argpartition(occurrence_hashes * perms, k - 1)[:, :k])
            for perms in perm_batches
        ]
        return mix64(
            shingles[np.vstack(positions)] @ self._places[:k] ^ self._orders
        ).view(np.int64)

    def describe(self, texts: list[bytes]) -> list:
        """Return the word sequence digest and bucket keys of each text."""
        hashes = _hash_words(texts)
        digests = [xxhash.xxh3_128_digest(words.tobytes()) for words in hashes]
        return [
            digests,
            [
                self.sketch(self.shingles(words.astype(np.uint32).tobytes()))
                for words in hashes
            ],
        ]

    def allowed_edits(self, length: int) -> int:
        return math.floor((1 - self.threshold) * length + 1e-9)

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        max_edits = self.allowed_edits(max(len(left), len(right)))
        min_length = min(len(left), len(right))
        # Fast path: the main diagonal (the narrowest band) is enough for duplicates with only word substitutions.
        if (
            np.count_nonzero(left[:min_length] != right[:min_length])
            + abs(len(left) - len(right))
            <= max_edits
        ):
            return True
        return banded_distance(left, right, max_edits) is not None

    def spanning_links(
        self, sequences: Sequence[np.ndarray], labels: Sequence[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield enough edges between labels to connect all linked sequences. Equal labels are already connected.

        Each unshared shingle in the longer sequence costs an edit, so an overlap filter prunes most pairs.
        """
        labels = np.array(labels)
        sizes = np.array([len(sequence) for sequence in sequences])
        min_overlap = sizes - [self.allowed_edits(size) for size in sizes]
        bounds = offsets(sizes)
        occurrence_hashes = np.concatenate(list(map(_hash_with_occurrence, sequences)))
        _, codes, counts = np.unique(
            occurrence_hashes, return_inverse=True, return_counts=True
        )
        is_candidate = segment_sums(counts[codes] > 1, bounds) >= min_overlap
        # Process the smallest clusters first, so members of the largest one have no comparisons left to make.
        _, cluster_idx, cluster_sizes = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        for i in np.lexsort([labels, cluster_sizes[cluster_idx]]):
            was_candidate, is_candidate[i] = is_candidate[i], False
            if not was_candidate or not (is_candidate & (labels != labels[i])).any():
                continue
            shingle_mask = np.zeros(len(counts), bool)
            shingle_mask[codes[bounds[i] : bounds[i + 1]]] = True
            overlap = segment_sums(shingle_mask[codes], bounds)
            candidates = np.flatnonzero(
                is_candidate & (overlap >= np.maximum(min_overlap, min_overlap[i]))
            )
            for j in candidates[np.argsort(-overlap[candidates])]:
                if labels[j] != labels[i] and self.are_linked(
                    sequences[i], sequences[j]
                ):
                    yield int(labels[i]), int(labels[j])
                    labels[labels == labels[i]] = labels[j]

    @cached_property
    def _orders(self) -> np.ndarray:
        """One odd multiplier per sketch. Multiplying by an odd number permutes the hash space."""
        return mix64(np.arange(1, self.sketches + 1)) | 1

    @cached_property
    def _places(self) -> np.ndarray:
        return mix64(-np.arange(1, self.sampled + 1)) | 1


def encode_word_sequences(texts: list[bytes]) -> list[bytes]:
    """Encode each text as a sequence of 32-bit word hashes, the format used to shuffle candidates."""
    return [words.astype(np.uint32).tobytes() for words in _hash_words(texts)]


def _hash_words(texts: list[bytes]) -> list[np.ndarray]:
    words = TextBlock(list(map(lower_case, texts))).words()
    return np.split(words.hashes, words.bounds[1:-1])


def _hash_with_occurrence(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index, turning the multiset of shingles into a set."""
    return mix64(shingles + cumulative_counts(shingles).view(np.uint64))
