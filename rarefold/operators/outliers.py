"""Outlier counts, event rates and lift. Each operator evaluates all its conditions in one scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefold.functions.columns import column, null_as_false, named_struct
from rarefold.functions.numbers import as_double, ratio
from rarefold.operators.shape import aggregate_to_rows


def anomaly_share(df: DataFrame, cutoffs: Mapping[str, float]) -> DataFrame:
    """Return the count and share of each column's non-null values at or above its cutoff."""
    counts_df = aggregate_to_rows(
        df,
        (
            named_struct(
                column_name=name,
                cutoff=float(cutoff),
                non_null=F.count(as_double(name)),
                anomalies=F.count_if(as_double(name) >= cutoff),
            )
            for name, cutoff in cutoffs.items()
        ),
    )
    return counts_df.withColumn("anomaly_share", ratio("anomalies", "non_null"))


def outlier_lift(
    df: DataFrame, cutoffs: Mapping[str, float], label_col: str
) -> DataFrame:
    """Compare the event rate above each column's cutoff with the rate at or below it.

    `lift` is the event rate above the cutoff divided by the base rate.
    """

    def build_outlier_stats(name: str, cutoff: float) -> Column:
        is_outlier = as_double(name) > cutoff
        return named_struct(
            column_name=name,
            cutoff=float(cutoff),
            outliers=F.count_if(is_outlier),
            normal_rate=_event_rate(~is_outlier, label_col),
            outlier_rate=_event_rate(is_outlier, label_col),
            lift=_lift(is_outlier, label_col),
        )

    return aggregate_to_rows(
        df, (build_outlier_stats(name, cutoff) for name, cutoff in cutoffs.items())
    )


def tail_lift(
    df: DataFrame, cutoffs: Mapping[str, Sequence[float]], label_col: str
) -> DataFrame:
    """Return the row count `n`, event `rate` and `lift` above each cutoff of each column."""

    def build_tail_stats(name: str, cutoff: float) -> Column:
        in_tail = as_double(name) > cutoff
        return named_struct(
            column_name=name,
            cutoff=cutoff,
            n=F.count_if(in_tail),
            rate=_event_rate(in_tail, label_col),
            lift=_lift(in_tail, label_col),
        )

    return aggregate_to_rows(
        df,
        (
            build_tail_stats(name, cutoff)
            for name, col_cutoffs in cutoffs.items()
            for cutoff in col_cutoffs
        ),
    )


def band_rates(
    df: DataFrame, value_col: str, edges: Sequence[float], label_col: str
) -> DataFrame:
    """Return the row count `n`, event `rate` and `base_rate` per band (`band_low`, `band_high`]."""

    def build_band_stats(low: float, high: float) -> Column:
        in_band = (as_double(value_col) > low) & (as_double(value_col) <= high)
        return named_struct(
            band_low=low,
            band_high=high,
            n=F.count_if(in_band),
            rate=_event_rate(in_band, label_col),
            base_rate=F.avg(column(label_col)),
        )

    return aggregate_to_rows(
        df, (build_band_stats(low, high) for low, high in pairwise(edges))
    )


def flag_lift(df: DataFrame, flags: Mapping[str, Column], label_col: str) -> DataFrame:
    """Return each flag's lift and the counts and event rates of flagged and unflagged rows."""

    def build_flag_stats(name: str, is_flagged: Column) -> Column:
        return named_struct(
            flag=name,
            flagged=F.count_if(is_flagged),
            unflagged=F.count_if(~is_flagged),
            flagged_rate=_event_rate(is_flagged, label_col),
            unflagged_rate=_event_rate(~is_flagged, label_col),
            lift=_lift(is_flagged, label_col),
        )

    return aggregate_to_rows(
        df,
        (build_flag_stats(name, null_as_false(flag)) for name, flag in flags.items()),
    )


def _event_rate(condition: Column, label_col: str) -> Column:
    return F.avg(F.when(condition, column(label_col)))


def _lift(condition: Column, label_col: str) -> Column:
    return ratio(_event_rate(condition, label_col), F.avg(column(label_col)))
