"""Exact-size random splits: holdout sets, folds and samples.

Rows are ordered by a seeded hash of their ID, so the selection is deterministic regardless of
input order, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarefold.functions.columns import column, null_as_false
from rarefold.operators.ranking import running_totals, totals_at_ranks
from rarefold.runtime.scratch import materialize
from rarefold.runtime.session import shuffle_partitions
from rarefold.runtime.sizing import collect_bounded

MAX_CLASSES = 100
ROWS_PER_HASH_RANGE = 1_000_000
MAX_HASH_RANGES = 32_768

_HELPER_COLUMNS = ("_class", "_draw")


def assign_holdout(
    df: DataFrame, id_col: str, fraction: float, seed: int, stratify: str | None = None
) -> DataFrame:
    """Add `is_test`, true for exactly `fraction` of the rows, rounded up. IDs must be unique.

    With `stratify`, test rows are allocated proportionally across classes. Only each class's
    cutoff row is looked up, so the full dataset is not shuffled.
    """
    hashed_df = _with_class_and_hash(df, id_col, seed, stratify)
    class_counts = _aggregate_by_class(hashed_df, F.count("*"))
    test_count = _lookup_by_class(_allocate_test_counts(class_counts, fraction)).cast(
        "long"
    )
    cutoffs_df = totals_at_ranks(
        hashed_df,
        ["_draw", id_col],
        lambda _: F.array(F.struct(test_count.alias("rank"))),
        ["_class"],
        range_no=_hash_range_id(hashed_df, class_counts),
    )
    id_hash = F.col("_draw")
    test_conditions = {
        cutoff["_class"]: (id_hash < cutoff["_draw"])
        | ((id_hash == cutoff["_draw"]) & (column(id_col) <= cutoff[id_col]))
        for cutoff in collect_bounded(cutoffs_df, MAX_CLASSES, "classes")
    }
    return hashed_df.withColumn(
        "is_test", null_as_false(_lookup_by_class(test_conditions))
    ).drop(*_HELPER_COLUMNS)


def assign_folds(
    df: DataFrame, id_col: str, num_folds: int, seed: int, stratify: str | None = None
) -> DataFrame:
    """Add a 0-based `fold`. Fold sizes differ by at most one, overall and within each class."""
    hashed_df = _with_class_and_hash(df, id_col, f"folds {seed}", stratify)
    class_counts = _aggregate_by_class(hashed_df, F.count("*"))
    # Assign folds round-robin, with each class continuing where the previous class ended.
    class_offset = _lookup_by_class(
        dict(
            zip(
                class_counts, accumulate(class_counts.values(), initial=0), strict=False
            )
        )
    )
    ranked_df = running_totals(
        hashed_df,
        ["_draw", id_col],
        ["_class"],
        range_no=_hash_range_id(hashed_df, class_counts),
    )
    fold = ((F.col("rank") - 1 + class_offset) % num_folds).cast("int")
    return ranked_df.withColumn("fold", fold).drop("rank", "n", *_HELPER_COLUMNS)


def sample_exactly(
    df: DataFrame, id_col: str, size: int, seed: int, per: str | None = None
) -> DataFrame:
    """Uniformly sample `size` distinct rows (or all if fewer exist), per class if `per` is given.

    Rows sharing an ID must be exact duplicates. `draw_no` numbers each sample's rows from 1. A hash
    filter first reduces the input to about twice the sample size, so only those rows are shuffled.
    """
    hashed_df = _with_class_and_hash(df, id_col, seed, per)
    approx_counts = _aggregate_by_class(
        hashed_df, F.approx_count_distinct(column(id_col))
    )
    normalized_hash = F.col("_draw") / 2.0**64 + 0.5
    class_window = Window.partitionBy("_class").orderBy("_draw", column(id_col))
    target_size = 2 * size + 100
    while True:
        fractions = {
            label: target_size / max(count, 1) for label, count in approx_counts.items()
        }
        candidates_df = materialize(
            hashed_df.filter(normalized_hash <= _lookup_by_class(fractions)).distinct(),
            "sample",
        )
        candidate_counts = _aggregate_by_class(candidates_df, F.count("*"))
        if all(
            fraction >= 1 or candidate_counts.get(label, 0) >= size
            for label, fraction in fractions.items()
        ):
            numbered_df = candidates_df.withColumn(
                "draw_no", F.row_number().over(class_window)
            )
            return numbered_df.filter(F.col("draw_no") <= size).drop(*_HELPER_COLUMNS)
        target_size *= 2


def _with_class_and_hash(
    df: DataFrame, id_col: str, seed: int | str, class_col: str | None
) -> DataFrame:
    class_expr = column(class_col) if class_col else F.lit(0)
    return df.withColumns(
        {"_class": class_expr, "_draw": F.xxhash64(F.lit(seed), column(id_col))}
    )


def _aggregate_by_class(df: DataFrame, agg_expr: Column) -> dict[object, int]:
    rows = collect_bounded(df.groupBy("_class").agg(agg_expr), MAX_CLASSES, "classes")
    return dict(sorted(rows, key=lambda row: (row[0] is not None, row[0])))


def _lookup_by_class(values_by_class: Mapping[object, object]) -> Column:
    lookup_expr = F.lit(None)
    for label, value in values_by_class.items():
        lookup_expr = F.when(F.col("_class").eqNullSafe(label), value).otherwise(
            lookup_expr
        )
    return lookup_expr


def _allocate_test_counts(
    class_counts: Mapping[object, int], fraction: float
) -> dict[object, int]:
    """Allocate test rows across classes using the largest remainder method."""
    total = sum(class_counts.values())
    test_size = math.ceil(Fraction(str(fraction)) * total)
    test_counts = {
        label: test_size * count // total for label, count in class_counts.items()
    }
    by_remainder = sorted(
        class_counts,
        key=lambda label: test_size * class_counts[label] % total,
        reverse=True,
    )
    for label in by_remainder[: test_size - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def _hash_range_id(df: DataFrame, class_counts: Mapping[object, int]) -> Column:
    """Derive a range ID from the hash's high bits. Hashes are uniform, so ranges are balanced."""
    ranges_by_size = min(
        sum(class_counts.values()) // ROWS_PER_HASH_RANGE, MAX_HASH_RANGES
    )
    num_ranges = max(ranges_by_size, 4 * shuffle_partitions(df.sparkSession))
    return F.shiftright("_draw", 64 - (num_ranges - 1).bit_length())
