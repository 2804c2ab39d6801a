"""Frequency tables and their rankings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefold.functions.columns import column, columns, null_as_false, named_struct
from rarefold.functions.numbers import ratio
from rarefold.operators.joins import salted_join
from rarefold.operators.ranking import running_totals
from rarefold.operators.shape import aggregate_to_rows, unpivot_columns
from rarefold.runtime.scratch import materialize


def value_counts(df: DataFrame, cols: Sequence[str], count_col: str = "n") -> DataFrame:
    """Count rows per combination of `cols`, excluding rows with a null in any of them."""
    for name in cols:
        df = df.filter(column(name).isNotNull())
    return df.groupBy(*columns(cols)).agg(F.count("*").alias(count_col))


def frequency_rank(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the count `n` and zero-based `frequency_rank` per `column_name` and `value`.

    Values are ranked by descending count, with ties broken by value.
    """
    counts = value_counts(unpivot_columns(df, cols), ["column_name", "value"], "count")
    counts = materialize(counts, "value-counts").withColumn("rarity", -F.col("count"))
    return running_totals(counts, ["rarity", "value"], ["column_name"]).select(
        "column_name",
        "value",
        F.col("count").alias("n"),
        (F.col("rank") - 1).alias("frequency_rank"),
    )


def ranked_counts(df: DataFrame, name: str) -> DataFrame:
    """Return each value's `count` and `rank` (1 plus the number of more frequent values)."""
    counts = materialize(value_counts(df, [name], "count"), "value-counts")
    tie_groups = value_counts(counts, ["count"], "tied").withColumn(
        "rarity", -F.col("count")
    )
    group_ranks = running_totals(tie_groups, ["rarity"], sums=["tied"]).select(
        "count", (F.col("cum_tied") - F.col("tied") + 1).alias("rank")
    )
    return salted_join(counts, group_ranks, "count").select(
        column(name), "count", "rank"
    )


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Build the 2x2 contingency table of two boolean columns, treating null as false.

    Returns all four cells, each with its count `n` and `row_share`.
    """
    row_flag = null_as_false(column(row))
    col_flag = null_as_false(column(col))
    cells = []
    for row_value, col_value in product((False, True), repeat=2):
        n = F.count_if((row_flag == row_value) & (col_flag == col_value))
        share = ratio(n, F.count_if(row_flag == row_value))
        cells.append(
            named_struct(**{row: row_value, col: col_value}, n=n, row_share=share)
        )
    return aggregate_to_rows(df, cells)
