"""SimHash fingerprints (Charikar, 2002) and exact Hamming search by multi-index hashing (Norouzi et al., 2012)."""

import numpy as np

from assayline.llm.arrays import offsets, ragged_range

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16


def simhashes(
    features: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit SimHash for each ``[start, end)`` range of integer-weighted feature hashes."""
    bits = np.unpackbits(np.ascontiguousarray(features).view(np.uint8)).reshape(-1, 64)
    prefix_sums = np.zeros((len(features) + 1, 64), np.int64)
    np.cumsum(
        (2 * bits.astype(np.int64) - 1) * weights[:, None], axis=0, out=prefix_sums[1:]
    )
    return np.packbits(prefix_sums[ends] > prefix_sums[starts]).view(np.uint64)


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance ``radius`` of a query.

    Fingerprints are split into four blocks. If two differ in at most ``radius`` bits, some block differs in at most
    ``radius // 4`` bits, so it is enough to probe each query block with up to that many bits flipped.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._flips = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        buckets = self._cells(fingerprints).ravel()
        self._sizes = np.bincount(buckets, minlength=_BLOCKS * _BLOCK_VALUES).astype(
            np.int32
        )
        self._starts = offsets(self._sizes).astype(np.int32)
        self._occupied = self._sizes > 0
        self._members = np.argsort(buckets) // _BLOCKS

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, stored fingerprint index and distance of every pair within the radius."""
        probes = (self._cells(queries)[:, :, None] ^ self._flips).ravel()
        hits = np.flatnonzero(self._occupied[probes])
        bucket_sizes = self._sizes[probes[hits]]
        query_idx = np.repeat(hits // (_BLOCKS * len(self._flips)), bucket_sizes)
        stored_idx = self._members[
            ragged_range(self._starts[probes[hits]], bucket_sizes)
        ]
        distances = np.bitwise_count(
            queries[query_idx] ^ self._fingerprints[stored_idx]
        )
        matches = np.flatnonzero(distances <= self._radius)
        matches = matches[
            np.unique(
                query_idx[matches] * len(self._fingerprints) + stored_idx[matches],
                return_index=True,
            )[1]
        ]
        return query_idx[matches], stored_idx[matches], distances[matches]

    @staticmethod
    def _cells(fingerprints: np.ndarray) -> np.ndarray:
        return (
            fingerprints.view(np.uint16).reshape(-1, _BLOCKS)
            + np.arange(_BLOCKS) * _BLOCK_VALUES
        )
