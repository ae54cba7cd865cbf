"""Task-local sparse suffix array used by :mod:`assayline.llm.repeats`.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the position whose next few bytes,
the *leading tokens*, have the smallest hash. Its *lead* is the anchor's offset within the window. Both depend only on
the window's content, so they match for equal windows. Dozens of adjacent windows share an anchor, so only suffixes
starting at anchors are stored, each with just enough context on either side to reconstruct its windows.

Windows are sorted by leading tokens, lead, content and location, so duplicates are adjacent, earliest first.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from assayline.llm.arrays import (
    mix64,
    offsets,
    ragged_range,
    sliding_hashes,
    find_true_runs,
)
from assayline.llm.multikey_sort import multikey_quicksort

# A suffix's start location, and the minimum and maximum lead of its windows.
LOCATION_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("variant", "<i8"),
        ("position", "<i4"),
        ("low", "<i2"),
        ("high", "<i2"),
    ]
)

_WINDOWS_PER_SORT = 1 << 17


@dataclass(frozen=True)
class WindowLayout:
    """Sizes derived from the window length."""

    length: int

    @property
    def leading(self) -> int:
        """Number of leading bytes to hash. Smaller values give fewer anchors but more chance matches."""
        return max(1, min(24, self.length // 4))

    @property
    def reach(self) -> int:
        """Maximum lead, which is also the column where a suffix starts in its context row."""
        return self.length - self.leading

    @property
    def width(self) -> int:
        return -(-(self.reach + self.length) // 8) * 8


@dataclass(frozen=True)
class Suffixes:
    """Suffixes starting at anchors. Each ``context`` row holds the zero-padded bytes of one suffix's windows."""

    layout: WindowLayout
    places: np.ndarray
    context: np.ndarray

    @classmethod
    def of(
        cls, chunks: Sequence[tuple[int, int, int, bytes]], layout: WindowLayout
    ) -> "Suffixes":
        """Build suffixes covering all windows of (doc, variant, offset, bytes) chunks, each at least a window long."""
        docs, variants, chunk_offsets, texts = zip(*chunks, strict=True)
        raw = b"".join(texts)
        sizes = np.array([len(text) for text in texts])
        bounds = offsets(sizes)
        windows = ragged_range(bounds[:-1], sizes - layout.length + 1)
        anchors = _find_minimizers(raw, layout)[windows]
        run_starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        anchors = anchors[run_starts]
        chunk_ids = np.searchsorted(bounds, anchors, "right") - 1

        locations = np.empty(len(anchors), LOCATION_DTYPE)
        locations["doc"], locations["variant"] = (
            np.array(docs)[chunk_ids],
            np.array(variants)[chunk_ids],
        )
        locations["position"] = (
            anchors + (np.array(chunk_offsets) - bounds[:-1])[chunk_ids]
        )
        locations["high"], locations["low"] = (
            anchors - windows[run_starts],
            anchors - windows[np.roll(run_starts, -1) - 1],
        )
        padded = np.frombuffer(
            bytes(layout.reach) + raw + bytes(layout.width), np.uint8
        )
        return cls(
            layout, locations, sliding_window_view(padded, layout.width)[anchors]
        )._trimmed()

    @classmethod
    def joined(cls, parts: Sequence["Suffixes"]) -> "Suffixes":
        locations, context = zip(
            *((part.places, part.context) for part in parts), strict=True
        )
        return cls(parts[0].layout, np.concatenate(locations), np.concatenate(context))

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, index: np.ndarray | slice) -> "Suffixes":
        return Suffixes(self.layout, self.places[index], self.context[index])

    def leading_tokens(self) -> np.ndarray:
        return self.context[:, self.layout.reach : self.layout.length]

    def window_keys(self) -> np.ndarray:
        """Return a byte-string sort key for each window. Each suffix must have exactly one window."""
        leads = self.places["low"]
        location_keys = (
            _to_sortable_bytes(self.places[field])
            for field in ("doc", "variant", "position")
        )
        content = self._windows(np.arange(len(self)), leads)
        return _to_byte_strings(
            np.hstack(
                [
                    self.leading_tokens(),
                    _to_sortable_bytes(leads),
                    content,
                    *location_keys,
                ]
            )
        )

    def partitioned(self, splitters: "Splitters") -> tuple["Suffixes", np.ndarray]:
        """Return the suffixes and their bucket ids, splitting any suffix whose windows span a bucket boundary."""
        tokens = _to_byte_strings(self.leading_tokens())
        buckets = np.searchsorted(splitters.tokens, tokens)
        tied = np.flatnonzero(buckets < len(splitters.tokens))
        tied = tied[splitters.tokens[buckets[tied]] == tokens[tied]]
        if not len(tied):
            return self, buckets

        rows, leads = self._each_window(tied, 0, self.layout.reach)
        window_buckets = np.searchsorted(
            splitters.keys, self._narrowed(rows, leads, leads).window_keys()
        )
        run_starts = np.flatnonzero(
            np.diff(rows, prepend=-1) | np.diff(window_buckets, prepend=-1)
        )
        split_suffixes = self._narrowed(
            rows[run_starts], leads[run_starts], leads[np.roll(run_starts, -1) - 1]
        )._trimmed()
        others = np.delete(np.arange(len(self)), tied)
        return Suffixes.joined([self[others], split_suffixes]), np.concatenate(
            [buckets[others], window_buckets[run_starts]]
        )

    def are_copies(self) -> np.ndarray:
        """Flag suffixes whose windows exactly duplicate those of an earlier one in this batch. These need no sorting."""
        words = self.context.view(np.uint64)
        lead_range = self.places["low"].astype(np.uint64) << 16 | self.places[
            "high"
        ].astype(np.uint64)
        order = np.argsort(
            (words ^ words >> 32) @ (mix64(np.arange(1, words.shape[1] + 1)) | 1)
            + lead_range
        )
        words = words[order]
        lead_range = lead_range[order]
        is_run_start = np.ones(len(self), bool)
        is_run_start[1:] = (words[1:] != words[:-1]).any(axis=1) | (
            lead_range[1:] != lead_range[:-1]
        )
        is_duplicate = np.empty(len(self), bool)
        is_duplicate[order] = _has_lower_rank_in_run(self._ranks()[order], is_run_start)
        return is_duplicate

    def repeats(self) -> Iterator[np.ndarray]:
        """Sort the suffixes and yield the locations of windows that duplicate an earlier window."""
        tokens = _concat_padded_keys([self.leading_tokens()])
        order, lcp = multikey_quicksort(tokens)
        group_ids = np.cumsum(lcp < tokens.shape[1])
        is_candidate = _has_duplicates(group_ids)
        if is_candidate.any():
            yield from self[order[is_candidate]]._repeats_within(
                group_ids[is_candidate].astype(np.int32)
            )

    def _repeats_within(self, group_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Find duplicates within groups of equal leading tokens by sorting whole suffixes, then individual windows."""
        ranks = self._ranks()
        num_leads = self.layout.reach + 1
        keys = _concat_padded_keys(
            [
                *map(
                    _to_sortable_bytes,
                    (group_ids, self.places["low"], self.places["high"]),
                ),
                self.context,
            ]
        )
        order, lcp = multikey_quicksort(keys)
        duplicates = _has_lower_rank_in_run(ranks[order], lcp < keys.shape[1])
        yield self.places[order[duplicates]]

        candidates = order[~duplicates]
        candidates = candidates[_has_duplicates(group_ids[candidates])]
        # The extra column stops a run of True values from continuing into the next row once flattened.
        duplicate_mask = np.zeros((len(self), num_leads + 1), bool)
        step = max(1, _WINDOWS_PER_SORT // max(1, len(candidates)))
        for low in range(0, num_leads, step):
            rows, leads = self._each_window(
                candidates, low, min(low + step, num_leads) - 1
            )
            keys = _concat_padded_keys(
                [
                    _to_sortable_bytes(group_ids[rows]),
                    _to_sortable_bytes(leads.astype(np.int16)),
                    self._windows(rows, leads),
                ]
            )
            order, lcp = multikey_quicksort(keys)
            duplicates = order[
                _has_lower_rank_in_run(ranks[rows[order]], lcp < keys.shape[1])
            ]
            duplicate_mask[rows[duplicates], leads[duplicates]] = True
        starts, ends = find_true_runs(duplicate_mask.ravel())
        rows, lows = np.divmod(starts, duplicate_mask.shape[1])
        yield self._narrowed(rows, lows, lows + ends - starts - 1).places

    def _each_window(
        self, rows: np.ndarray, low: int, high: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and lead of each window in ``rows`` with a lead from ``low`` to ``high``, inclusive."""
        lows = np.maximum(self.places["low"][rows], low)
        highs = np.minimum(self.places["high"][rows], high)
        counts = np.maximum(highs - lows + 1, 0)
        return np.repeat(rows, counts), ragged_range(lows, counts)

    def _windows(self, rows: np.ndarray, leads: np.ndarray) -> np.ndarray:
        return sliding_window_view(self.context, self.layout.length, axis=1)[
            rows, self.layout.reach - leads
        ]

    def _narrowed(
        self, rows: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> "Suffixes":
        subset = self[rows]
        subset.places["low"], subset.places["high"] = lows, highs
        return subset

    def _trimmed(self) -> "Suffixes":
        columns = np.arange(self.layout.width, dtype=np.int16) - self.layout.reach
        in_window = (columns >= -self.places["high"][:, None]) & (
            columns < self.layout.length - self.places["low"][:, None]
        )
        return Suffixes(self.layout, self.places, self.context * in_window)

    def _ranks(self) -> np.ndarray:
        """Return each suffix's dense rank by location. Equal locations share a rank."""
        fields = [self.places[field] for field in ("position", "variant", "doc")]
        order = np.lexsort(fields)
        ranks = np.zeros(len(self), np.int64)
        ranks[order[1:]] = np.cumsum(
            np.any([field[order[1:]] != field[order[:-1]] for field in fields], axis=0)
        )
        return ranks


class Splitters:
    """Range partition bounds: evenly spaced windows of a sorted corpus sample. Bucket ``b`` ends with splitter ``b``."""

    def __init__(
        self,
        sample: Sequence[tuple[int, int, int, bytes]],
        num_buckets: int,
        layout: WindowLayout,
    ):
        self.windows = Suffixes(
            layout, np.empty(0, LOCATION_DTYPE), np.empty((0, layout.width), np.uint8)
        )
        if sample:
            windows = Suffixes.of(sample, layout)
            self.windows = windows[
                np.argsort(windows.window_keys())[
                    np.arange(1, num_buckets) * len(windows) // num_buckets
                ]
            ]
        self.keys, self.tokens = self.windows.window_keys(), _to_byte_strings(
            self.windows.leading_tokens()
        )

    def before(self, bucket: int) -> Suffixes:
        """Return the last window of the previous bucket, or an empty result for the first bucket."""
        return self.windows[max(bucket - 1, 0) : bucket]


def _find_minimizers(raw: bytes, layout: WindowLayout) -> np.ndarray:
    """Return each window's anchor using a sliding minimum of position-tagged hashes, computed by doubling."""
    hashes = sliding_hashes(raw, layout.leading)
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span <= layout.reach:
        step = min(span, layout.reach + 1 - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _has_lower_rank_in_run(ranks: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Flag elements whose run contains a lower rank. Runs begin wherever ``is_run_start`` is true."""
    return (
        ranks
        > np.minimum.reduceat(ranks, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
    )


def _has_duplicates(group_ids: np.ndarray) -> np.ndarray:
    return np.bincount(group_ids)[group_ids] > 1


def _to_sortable_bytes(numbers: np.ndarray) -> np.ndarray:
    """Encode signed integers as byte rows whose lexicographic order matches their numeric order."""
    rows = (
        numbers.astype(numbers.dtype.newbyteorder(">"))
        .view(np.uint8)
        .reshape(-1, numbers.dtype.itemsize)
    )
    rows[:, 0] ^= 0x80
    return rows


def _concat_padded_keys(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate byte matrices horizontally and zero-pad to a multiple of 8 columns."""
    parts = list(parts)
    pad_width = -sum(part.shape[1] for part in parts) % 8
    return np.hstack([*parts, np.zeros((len(parts[0]), pad_width), np.uint8)])


def _to_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
