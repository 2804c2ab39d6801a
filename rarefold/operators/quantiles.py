"""Distributed quantiles that never collect a group's values into a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rarefold.functions.columns import column, columns, named_struct
from rarefold.functions.numbers import as_double, decimal_literal
from rarefold.operators.ranges import with_range_no
from rarefold.operators.ranking import RANGE, totals_at_ranks
from rarefold.operators.shape import unpivot_numeric_columns


def quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    range_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles for each group.

    Returns `by`, the value count `n` and one column per quantile. Nulls are ignored. Decimals are
    interpolated as decimals and all other types as doubles. Spark's built-in `percentile` holds
    all distinct values of a group in one task; this looks up the two ranks around each quantile
    instead. An existing `RANGE` column in `df` is reused, in which case `range_counts_df` may
    supply precomputed `ROWS` for each group and range.
    """
    is_decimal = isinstance(df.schema[value_col].dataType, DecimalType)
    numeric_value = column(value_col) if is_decimal else as_double(value_col)
    values_df = df.withColumn("_value", numeric_value).dropna(subset="_value")
    range_no = F.col(RANGE) if RANGE in df.columns else None

    def fractional_rank(probability: float, n: Column) -> Column:
        return decimal_literal(probability) * (n - 1) + 1

    def bounding_ranks(n: Column) -> Column:
        ranks = [
            fractional_rank(probability, n) for probability in probabilities.values()
        ]
        return F.array(
            *(
                named_struct(rank=round_fn(rank))
                for rank in ranks
                for round_fn in (F.floor, F.ceil)
            )
        )

    def interpolate(probability: float) -> Column:
        rank = fractional_rank(probability, F.col("n"))
        low, high = (
            F.max(F.when(F.col("rank") == round_fn(rank), F.col("_value")))
            for round_fn in (F.floor, F.ceil)
        )
        return low + (high - low) * (rank % 1)

    return (
        totals_at_ranks(
            values_df,
            ["_value"],
            bounding_ranks,
            by,
            range_no=range_no,
            counted=range_counts_df,
        )
        .groupBy(*columns(by), "n")
        .agg(
            *(
                interpolate(probability).alias(name)
                for name, probability in probabilities.items()
            )
        )
    )


def unpivot_with_ranges(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Apply `unpivot_numeric_columns` and add each value's `RANGE`.

    The number of values is estimated from the input row count, without counting unpivoted rows.
    """
    return with_range_no(
        unpivot_numeric_columns(df, cols, by), ["value"], RANGE, df.count() * len(cols)
    )


def medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None for a column with no values."""
    medians_df = quantiles(
        unpivot_with_ranges(df, cols), "value", {"median": 0.5}, ["column_name"]
    )
    return dict.fromkeys(cols) | {
        row.column_name: row.median for row in medians_df.collect()
    }


def approximate_quantiles(
    df: DataFrame,
    value_col: str,
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles in a single pass using a mergeable sketch.

    Returns `by`, `percentile`, `n` and `estimate`. Each estimate is a value from the group whose
    rank differs from the exact rank by at most `rank_error * n`.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates_df = df.groupBy(*columns(by)).agg(
        F.count(column(value_col)).alias("n"),
        F.percentile_approx(
            column(value_col), probabilities, int(1 / rank_error)
        ).alias("estimate"),
    )
    percentile_estimates = F.arrays_zip(
        F.lit(list(percentiles)).alias("percentile"), "estimate"
    )
    return estimates_df.select(
        *columns(by), "n", F.inline(percentile_estimates)
    ).select(*columns(by), "percentile", "n", "estimate")
