"""Column expression helpers for per-row array operations that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., `count` - 1, or an empty array if `count` is not positive."""
    empty_array = F.array().cast("array<int>")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(empty_array)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative `combine` function.

    The stride doubles each pass, so this takes O(n log n); appending to an array would be O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    return F.aggregate(
        index_range(F.ceil(F.log2(F.size(values) + 1)).cast("int")), values, scan_step
    )


def running_sum(values: Column) -> Column:
    """Return the inclusive cumulative sum of an array."""
    return prefix_scan(values, lambda acc, x: acc + x)
