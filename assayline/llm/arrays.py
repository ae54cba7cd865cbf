"""Vectorized task-local utilities for tokenizing, hashing and ragged indexing over batches of texts."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash

Item = TypeVar("Item")

# SplitMix64 multipliers.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_THRESHOLD = 32


def byte_class(predicate: Callable[[bytes], bool]) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``predicate`` to 1 and all others to 0."""
    return bytes(bool(predicate(bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(lambda byte: not byte.isspace())


def flags(raw: bytes, class_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
    return np.frombuffer(raw.translate(class_table), bool)


def lower_case(text: bytes) -> bytes:
    return (
        text.lower()
        if text.isascii()
        else text.decode(errors="replace").casefold().encode()
    )


def batch_by_size(
    items: Iterable[Item], limit: int, size_fn: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total size (plus one per item) reaches ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item) + 1
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_range(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of adjacent bounds. Empty segments sum to 0."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(
        values[: bounds[-1]], bounds[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] > ends[:-1]
    return starts[is_new_range], ends[np.roll(is_new_range, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = np.ones(n_windows, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN
        hashes ^= values[offset : offset + n_windows]
    return mix64(hashes)


def sliding_hashes(raw: bytes, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` bytes. Only the high bits are well mixed."""
    n_windows = max(len(raw) - width + 1, 0)
    uint64_view = _sliding_uint64_view(raw + bytes(8))
    hashes = np.full(n_windows, GOLDEN)
    for offset in range(0, width, 8):
        hashes ^= (
            uint64_view[offset : offset + n_windows]
            & _LOW_BYTE_MASKS[min(width - offset, 8)]
        )
        hashes ^= hashes >> 32
        hashes *= _MIX_1
    return hashes


def cumulative_counts(keys: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each key."""
    counts = np.zeros(len(keys), np.int64)
    indices = np.flatnonzero(is_duplicated(keys))
    if len(indices):
        indices = indices[np.argsort(keys[indices], kind="stable")]
        counts[indices] = np.arange(len(indices)) - np.searchsorted(
            keys[indices], keys[indices]
        )
    return counts


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    duplicate_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    mask = np.zeros(len(keys), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask


class TextBlock:
    """A batch of newline-terminated texts stored in one buffer for vectorized processing."""

    def __init__(self, texts: Sequence[bytes]):
        self.raw = b"\n".join([*texts, b"\n" * 8])
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.bounds = offsets(self.sizes + 1)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a :func:`byte_class`. The class must exclude newlines."""
        return segment_sums(flags(self.raw, class_table), self.bounds)

    def words(self, class_table: bytes = NOT_SPACE) -> "Words":
        """Tokenize into maximal runs of bytes in the given class. Splits on ASCII whitespace by default."""
        return self.spans(*find_true_runs(flags(self.raw, class_table)))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> "Words":
        return Words(self.raw, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Sorted, disjoint spans of a buffer. Spans ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        uint64_view = _sliding_uint64_view(self.raw)
        sizes = self.ends - self.starts
        hashes = mix64(
            (uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * GOLDEN
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_THRESHOLD, 8):
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[sizes[pending] > offset + 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.raw[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index into them."""
        value_offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        buffers = [None, pa.py_buffer(value_offsets), pa.py_buffer(self.raw)]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(value_offsets) - 1, buffers
        )
        encoded = gaps_and_words.take(
            np.arange(1, len(gaps_and_words), 2)
        ).dictionary_encode()
        return encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy()

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return segment_sums(values, self.bounds)

    def in_repeated_windows(self, width: int) -> np.ndarray:
        """Flag words covered by a ``width``-word n-gram that repeats within its text, compared by 64-bit hash."""
        hashes = window_hashes(self.hashes, width)
        ngram_starts = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[width - 1 :]
        )
        ngram_starts = ngram_starts[
            is_duplicated(hashes[ngram_starts] ^ mix64(self.owners[ngram_starts]))
        ]
        starts, ends = merge_ranges(ngram_starts, ngram_starts + width)
        covered = np.zeros(len(self.starts), bool)
        covered[ragged_range(starts, ends - starts)] = True
        return covered


def _sliding_uint64_view(raw: bytes) -> np.ndarray:
    """Return a zero-copy view that reads a little-endian uint64 at each byte offset."""
    return np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
