"""Row selection: range filters, first and last N, top rows and first non-null values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefold.functions.columns import column, columns


def filter_by_range(
    df: DataFrame,
    measure_col: str,
    low: float | None = None,
    high: float | None = None,
    key_col: str | None = None,
    value: object = None,
) -> DataFrame:
    """Keep rows with `measure_col` in [low, high] and, if `value` is given, `key_col` equal to it.

    A bound of None leaves that side unbounded. Rows with a null measure are always excluded.
    """
    df = df.filter(column(measure_col).isNotNull())
    if low is not None:
        df = df.filter(column(measure_col) >= low)
    if high is not None:
        df = df.filter(column(measure_col) <= high)
    return df if value is None else df.filter(column(key_col) == value)


def first_rows(df: DataFrame, count: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first `count` rows by `order_by`."""
    return df.orderBy(*columns(order_by)).limit(count)


def last_rows(df: DataFrame, count: int, order_by: Sequence[str]) -> DataFrame:
    """Return the last `count` rows by `order_by`, in descending order."""
    return df.orderBy(*(key.desc() for key in columns(order_by))).limit(count)


def rows_at_max(df: DataFrame, measure_col: str) -> DataFrame:
    """Return all rows tied for the maximum of `measure_col`."""
    return df.filter(column(measure_col) == df.agg(F.max(column(measure_col))).scalar())


def top_row_per_group(
    df: DataFrame,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
    lowest: bool = False,
) -> DataFrame:
    """Return each group's highest (or lowest) row by `order_by`; later sort keys break ties.

    Uses an aggregation, so each task shuffles only one row per group regardless of group size.
    """
    payload = F.struct(*columns(name for name in df.columns if name not in by))
    agg_fn = F.min_by if lowest else F.max_by
    top_df = df.groupBy(*columns(by)).agg(
        agg_fn(payload, F.struct(*columns(order_by))).alias("_best")
    )
    non_null_df = top_df.filter(F.col("_best").isNotNull())
    return non_null_df.select(*columns(by), "_best.*").select(*columns(df.columns))


def first_non_null(name: str, order_by: str) -> Column:
    """Build an aggregate expression for a column's first non-null value by `order_by`."""
    value = column(name)
    return F.min_by(value, F.when(value.isNotNull(), column(order_by))).alias(name)


def first_non_null_per_group(
    df: DataFrame, by: Sequence[str], order_by: str
) -> DataFrame:
    """Return each non-key column's first non-null value per group, possibly from different rows."""
    value_cols = [name for name in df.columns if name not in (*by, order_by)]
    return df.groupBy(*columns(by)).agg(
        *(first_non_null(name, order_by) for name in value_cols)
    )
