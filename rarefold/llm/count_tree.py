"""An R-tree over count vectors that bounds set overlap without comparing the sets themselves.

A set's tokens are hashed into buckets, and each bucket count is one coordinate of its point. The
overlap of two sets is at most the sum of their element-wise minima. Each node stores the upper
corner of its bounding box, so the same sum over two corners can prune all pairs under two nodes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

FAN_OUT = 8
MIN_GROUPS = 128
_SATURATED_COUNT = np.iinfo(np.uint8).max
# Limits the number of coordinates compared per batch.
_BATCH_CELLS = 1 << 21


@dataclass(frozen=True)
class JaccardThreshold:
    """The minimum Jaccard similarity, in `percent`, for `shingle_words`-word shingle sets to match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Need at least one word per shingle and 0 < percent <= 100"
            )

    def reached(self, overlap, left_size, right_size):
        """Check if `overlap` meets the threshold for these sizes. Accepts scalars, arrays or columns."""
        return (100 + self.percent) * overlap >= self.percent * (left_size + right_size)

    def least_partner(self, size: int) -> int:
        """Return the minimum size of a matching set, which is also the minimum overlap."""
        return -(-self.percent * size // 100)

    def scales(self, size: int) -> range:
        """Return the size classes to search for a set. A pair is compared in its smaller set's class."""
        return range(self.least_partner(size).bit_length(), size.bit_length() + 1)

    def point(self, tokens: np.ndarray, size_class: int) -> np.ndarray:
        """Return a set's count vector for a size class. Counts saturate, so 255 means 255 or more."""
        # Unrelated sets of n tokens in g buckets differ by about 1.13 sqrt(n g). Use enough
        # buckets for that to be 25% above the maximum difference between matching sets.
        max_diff_ratio = 2 * (100 - self.percent) / (100 + self.percent)
        num_buckets = max(
            math.ceil(2**size_class * (1.25 * max_diff_ratio / 1.13) ** 2), MIN_GROUPS
        )
        counts = np.bincount(
            tokens.astype(np.uint32) % num_buckets, minlength=num_buckets
        )
        return np.minimum(counts, _SATURATED_COUNT).astype(np.uint8)


class _BoundingBoxes(NamedTuple):
    """The nodes of one tree level. `excess` bounds the number of tokens lost to count saturation."""

    corner: np.ndarray
    excess: np.ndarray
    least_size: np.ndarray
    most_size: np.ndarray
    first_block: np.ndarray
    last_block: np.ndarray

    def parents(self) -> _BoundingBoxes:
        starts = np.arange(0, len(self.corner), FAN_OUT)
        min_op, max_op = np.minimum, np.maximum
        reductions = zip(
            (max_op, max_op, min_op, max_op, min_op, max_op), self, strict=True
        )
        return _BoundingBoxes(
            *(op.reduceat(values, starts) for op, values in reductions)
        )


class CountTree:
    """A packed R-tree over the `points` of sets that can only match within their `blocks`.

    The blocking key is an extra dimension, so one traversal searches thousands of small blocks.
    """

    def __init__(
        self,
        points: np.ndarray,
        sizes: np.ndarray,
        blocks: np.ndarray,
        threshold: JaccardThreshold,
    ) -> None:
        self._similarity = threshold
        self._order = np.lexsort((sizes, blocks))
        points = points[self._order]
        sizes = sizes[self._order]
        blocks = blocks[self._order]
        excess = sizes - points.sum(axis=1, dtype=np.int64)
        self._levels = [_BoundingBoxes(points, excess, sizes, sizes, blocks, blocks)]
        while len(self._levels) == 1 or len(self._levels[-1].corner) > 1:
            self._levels.append(self._levels[-1].parents())

    def surviving_pairs(
        self, should_compare: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> Iterator[tuple[int, int]]:
        """Lazily yield candidate pairs of points whose overlap bound meets the threshold.

        `should_compare` selects the pairs still of interest; no bound is computed for the rest.
        """
        stack = [(len(self._levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        batch_size = max(
            _BATCH_CELLS // (FAN_OUT**2 * self._levels[0].corner.shape[1]), 1
        )
        while stack:
            level, left, right = stack.pop()
            boxes = self._levels[level - 1]
            left, right = _child_pairs(left, right, boxes)
            if level == 1:
                mask = (left != right) & should_compare(
                    self._order[left], self._order[right]
                )
                left, right = self._within_bound(left[mask], right[mask], boxes)
                yield from zip(
                    self._order[left].tolist(), self._order[right].tolist(), strict=True
                )
            else:
                left, right = self._within_bound(left, right, boxes)
                batches = (
                    slice(start, start + batch_size)
                    for start in range(0, len(left), batch_size)
                )
                stack += [(level - 1, left[batch], right[batch]) for batch in batches]

    def _within_bound(
        self, left: np.ndarray, right: np.ndarray, boxes: _BoundingBoxes
    ) -> tuple[np.ndarray, np.ndarray]:
        minima_sum = np.minimum(boxes.corner[left], boxes.corner[right]).sum(
            axis=1, dtype=np.uint32
        )
        max_overlap = np.minimum(
            minima_sum + np.minimum(boxes.excess[left], boxes.excess[right]),
            np.minimum(boxes.most_size[left], boxes.most_size[right]),
        )
        can_match = self._similarity.reached(
            max_overlap, boxes.least_size[left], boxes.least_size[right]
        )
        return left[can_match], right[can_match]


class DisjointSets:
    """Union-find over `count` members. `label` always maps each member directly to its root."""

    def __init__(self, count: int) -> None:
        self.label = np.arange(count)
        self._members: dict[int, list[int]] = {}

    def are_apart(self, left, right):
        """Check whether two members are in different sets. Works element-wise on arrays."""
        return self.label[left] != self.label[right]

    def unite(self, left: int, right: int) -> None:
        """Merge the sets of two members by relabelling the smaller set (union by size)."""
        roots = {int(self.label[left]), int(self.label[right])}
        if len(roots) == 2:
            smaller, larger = sorted(
                (self._members.pop(root, [root]) for root in roots), key=len
            )
            self.label[smaller] = larger[0]
            larger += smaller
            self._members[larger[0]] = larger

    def least(self, ids: np.ndarray) -> np.ndarray:
        """Return, for each member, the minimum of the `ids` in its set."""
        min_ids = ids.copy()
        np.minimum.at(min_ids, self.label, ids)
        return min_ids[self.label]


def _child_pairs(
    left: np.ndarray, right: np.ndarray, boxes: _BoundingBoxes
) -> tuple[np.ndarray, np.ndarray]:
    """Expand node pairs into the distinct unordered child pairs whose block ranges overlap."""
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    left = (left[:, None] * FAN_OUT + left_offsets).ravel()
    right = (right[:, None] * FAN_OUT + right_offsets).ravel()
    is_valid = (left <= right) & (right < len(boxes.corner))
    left, right = left[is_valid], right[is_valid]
    shares_block = boxes.last_block[left] >= boxes.first_block[right]
    return left[shares_block], right[shares_block]
