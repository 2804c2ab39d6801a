"""NumPy helpers for processing batches within a task: hashing, ragged arrays and key lookups."""

from __future__ import annotations

import numpy as np

# Masks that keep the lowest 0 to 8 bytes of a 64-bit word.
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view whose element i is the little-endian word at byte i of zero-padded `data`."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def search_sorted_keys(
    keys: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search ascending, non-empty `keys`, returning an index and match flag per probe."""
    indices = np.minimum(np.searchsorted(keys, probes), len(keys) - 1)
    return indices, keys[indices] == probes


class HashLookup:
    """Lookup index for 64-bit hashes. A prefilter on the low bits rejects most misses early."""

    def __init__(self, keys: np.ndarray) -> None:
        self._order = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._order]
        self._mask = np.uint64(2 ** max(19, (8 * len(keys)).bit_length()) - 1)
        self._present = np.zeros(int(self._mask) + 1, bool)
        self._present[keys & self._mask] = True

    def may_hold(self, probes: np.ndarray) -> np.ndarray:
        """Test membership with no false negatives and a false positive rate of at most 1/8."""
        return self._present[(probes & self._mask).view(np.int64)]

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matching pairs as indices into `probes` and into the original keys."""
        candidates = np.flatnonzero(self.may_hold(probes))
        starts = np.searchsorted(self._keys, probes[candidates])
        counts = np.searchsorted(self._keys, probes[candidates], side="right") - starts
        return np.repeat(candidates, counts), self._order[ragged_range(starts, counts)]
