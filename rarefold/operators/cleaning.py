"""Data cleaning transformations that never drop rows.

Statistics are fitted and applied in separate steps, so they can be computed on training data only
and saved with a model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefold.functions.columns import column, null_as_false, indicator
from rarefold.functions.numbers import as_double
from rarefold.operators.quantiles import medians


def flag_sentinels(
    df: DataFrame, name: str, codes: Sequence[int], into: str
) -> DataFrame:
    """Add a 0/1 flag for rows where the column holds a sentinel code instead of a measurement."""
    return df.withColumn(into, indicator(column(name).isin(list(codes))))


def flag_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add a 0/1 flag `<column>_missing` for each column."""
    return df.withColumns(
        {f"{name}_missing": indicator(column(name).isNull()) for name in cols}
    )


def max_excluding_sentinels(
    df: DataFrame, cols: Sequence[str], codes: Sequence[int]
) -> dict[str, int | None]:
    """Return the maximum of each column, ignoring sentinel codes."""
    valid_values = {
        name: F.when(~column(name).isin(list(codes)), column(name)) for name in cols
    }
    return (
        df.agg(*(F.max(value).alias(name) for name, value in valid_values.items()))
        .first()
        .asDict()
    )


def replace_sentinels(
    df: DataFrame, codes: Sequence[int], replacements: Mapping[str, object]
) -> DataFrame:
    """Replace sentinel codes in each column with that column's replacement, which may be None."""
    return df.withColumns(
        {
            name: F.when(column(name).isin(list(codes)), F.lit(value)).otherwise(
                column(name)
            )
            for name, value in replacements.items()
        }
    )


def nullify(df: DataFrame, name: str, impossible: Sequence[int]) -> DataFrame:
    """Replace the values listed in `impossible` with null."""
    return replace_sentinels(df, impossible, {name: None})


def clip(df: DataFrame, name: str, upper: float | Column) -> DataFrame:
    """Cap a column at `upper`. Unlike `least`, this preserves nulls."""
    return df.withColumn(
        name, F.when(as_double(name) > upper, upper).otherwise(column(name))
    )


def split_mixed(
    df: DataFrame, name: str, other_meaning: Column, into: str
) -> DataFrame:
    """Split a column that mixes two variables.

    Where `other_meaning` is true, move the value to `into`, leaving a null. Elsewhere `into` is 0.
    """
    should_move = null_as_false(other_meaning)
    return df.withColumns(
        {
            into: F.when(should_move, column(name)).otherwise(0),
            name: F.when(~should_move, column(name)),
        }
    )


def fill_numeric_nulls(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Fill nulls with per-column values, casting to double so that fractions are not truncated."""
    return df.withColumns(
        {
            name: F.coalesce(as_double(name), F.lit(value))
            for name, value in values.items()
        }
    )


def impute(
    df: DataFrame,
    cols: Sequence[str],
    statistic: Literal["mean", "median"],
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Impute missing values with each column's mean or exact median, from `fit_on` if given."""
    fit_df = df if fit_on is None else fit_on
    return fill_numeric_nulls(
        df, {"mean": _column_means, "median": medians}[statistic](fit_df, cols)
    )


def cleaning_audit(
    before: DataFrame, after: DataFrame, audit_cols: Sequence[str]
) -> DataFrame:
    """Summarize a cleaning step in one row.

    Reports both row counts, remaining nulls, added columns and `max_<column>` for `audit_cols`.
    """
    added_cols = ", ".join(name for name in after.columns if name not in before.columns)
    stats = after.agg(
        F.count("*").alias("rows_after"),
        sum(F.count_if(column(name).isNull()) for name in after.columns).alias(
            "remaining_nulls"
        ),
        *(F.max(column(name)).alias(f"max_{name}") for name in audit_cols),
    )
    rows_before = before.agg(F.count("*")).scalar().alias("rows_before")
    return stats.select(rows_before, "*", F.lit(added_cols).alias("added_columns"))


def _column_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    return (
        df.agg(*(F.avg(as_double(name)).alias(name) for name in cols)).first().asDict()
    )
