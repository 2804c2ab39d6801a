"""Process Spark vector columns with NumPy in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rarefold.functions.columns import column
from rarefold.runtime.shipping import ship_package

# A matrix block with this many elements fits in the CPU cache.
CACHED_CELLS = 16_000


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def map_vectors(
    vectors: str | Column,
    func: Callable[[np.ndarray], np.ndarray | pa.Array],
    result_type: str,
) -> Column:
    """Apply `func` as an Arrow UDF. It takes a matrix of vectors and returns one value per row."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.array(func(to_matrix(batch)))

    ship_package(SparkSession.active())
    return F.arrow_udf(process_batch, result_type)(column(vectors))


@dataclass(frozen=True)
class SparseRows:
    """Rows of standardised numeric and one-hot features, storing only the active indicators.

    For each categorical column, `codes` holds the feature index of the active indicator, numbered
    after the columns of `numbers`, and `shares` holds its relative frequency. The frequency is 0
    if no indicator is active.
    """

    numbers: np.ndarray
    codes: np.ndarray
    shares: np.ndarray

    @classmethod
    def unpack(cls, vectors: np.ndarray, num_categorical: int) -> SparseRows:
        """Unpack vectors laid out as numeric features, category codes, then frequencies."""
        num_numeric = vectors.shape[1] - 2 * num_categorical
        numbers, codes, shares = np.hsplit(
            vectors, [num_numeric, num_numeric + num_categorical]
        )
        return cls(numbers, codes.astype(np.int64), shares)

    def __len__(self) -> int:
        return len(self.numbers)

    def __getitem__(self, rows: np.ndarray | slice | tuple | None) -> SparseRows:
        return SparseRows(self.numbers[rows], self.codes[rows], self.shares[rows])

    @cached_property
    def heights(self) -> np.ndarray:
        """The inverse standard deviation of each active indicator, or 0 if it is constant."""
        std = np.sqrt(self.shares * (1 - self.shares))
        return np.divide(1, std, out=np.zeros_like(std), where=std > 0)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a weight matrix with one row per feature. Indicators are not centred."""
        product = self.numbers @ weights[: self.numbers.shape[1]]
        for codes, scales in zip(self.codes.T, self.heights.T, strict=True):
            product += scales[:, None] * weights[codes]
        return product

    def all_gaps(self, other: SparseRows, power: int) -> np.ndarray:
        """Compute pairwise distances to the rows of `other` as `sum(abs(x - y) ** power)`.

        Nearby rows share values in many columns, so constant columns are skipped. Categorical
        distances are computed once per distinct value.
        """
        pairs = zip(self.numbers.T, other.numbers.T.copy(), strict=True)
        varying_pairs = [pair for pair in pairs if np.diff(np.concatenate(pair)).any()]
        lookups = [
            (dists, idx)
            for dists, idx in self._gaps_by_value(other, power)
            if dists.any()
        ]
        total = np.zeros((len(self), len(other)))
        block_size = max(CACHED_CELLS // max(len(other), 1), 1)
        for start in range(0, len(self), block_size):
            rows = slice(start, start + block_size)
            block = total[rows]
            for left, right in varying_pairs:
                dists = left[rows, None] - right
                np.abs(dists, out=dists)
                block += dists if power == 1 else dists**power
            for dists, idx in lookups:
                block += dists.take(idx[rows], axis=0)
        return total

    def _gaps_by_value(
        self, other: SparseRows, power: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield a distance lookup table and each row's index into it, per categorical column.

        The table holds the distance from each distinct value to each row of `other`.
        """
        arrays = (
            self.codes.T,
            other.codes.T,
            self.heights.T**power,
            other.heights.T**power,
        )
        for left, right, left_scale, right_scale in zip(*arrays, strict=True):
            keys = 2 * left + (left_scale > 0)
            _, index, inverse = np.unique(keys, return_index=True, return_inverse=True)
            yield (left[index, None] != right) * (
                left_scale[index, None] + right_scale
            ), inverse
