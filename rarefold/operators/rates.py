"""Event rates and monetary losses by segment for a binary label."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarefold.functions.columns import column, columns
from rarefold.functions.dates import HOURS_PER_DAY, cycle_position
from rarefold.functions.numbers import as_double, as_money, money_sum, percent, ratio


def event_rate_by(
    df: DataFrame, by: Sequence[str], label_col: str, drop_null_keys: bool = True
) -> DataFrame:
    """Return the `labelled` count, `events` and `rate` per group, or the base rate if `by` is empty."""
    if drop_null_keys:
        for key_col in by:
            df = df.filter(column(key_col).isNotNull())
    counts_df = df.groupBy(*columns(by)).agg(
        F.count(column(label_col)).alias("labelled"),
        F.count_if(column(label_col) == 1).alias("events"),
    )
    return counts_df.withColumn("rate", ratio("events", "labelled"))


def loss_by_segment(
    df: DataFrame, by: Sequence[str], label_col: str, amount_col: str
) -> DataFrame:
    """Return the event count and amount per group, each also as a percentage of the group total."""
    is_event = column(label_col) == 1
    totals_df = df.groupBy(*columns(by)).agg(
        F.count("*").alias("rows"),
        F.count_if(is_event).alias("events"),
        money_sum(as_money(amount_col)).alias("total_amount"),
        money_sum(F.when(is_event, as_money(amount_col))).alias("event_amount"),
    )
    return totals_df.select(
        *columns(by),
        "rows",
        "events",
        percent("events", "rows").alias("event_pct"),
        "total_amount",
        "event_amount",
        percent("event_amount", "total_amount").alias("loss_pct"),
    )


def portfolio_loss(df: DataFrame, label_col: str, amount_col: str) -> DataFrame:
    """Return total event and non-event amounts, and the former as a percentage of the latter."""
    totals_df = df.agg(
        money_sum(F.when(column(label_col) == 1, as_money(amount_col))).alias(
            "event_amount"
        ),
        money_sum(F.when(column(label_col) == 0, as_money(amount_col))).alias(
            "other_amount"
        ),
    )
    return totals_df.withColumn("loss_pct", percent("event_amount", "other_amount"))


def event_rate_by_cycle(
    df: DataFrame, time_col: str, label_col: str, period: int = HOURS_PER_DAY
) -> DataFrame:
    """Return `rows`, `events` and `event_pct` by a time counter's `position` within its cycle."""
    counts_df = df.groupBy(cycle_position(time_col, period).alias("position")).agg(
        F.count("*").alias("rows"), F.count_if(column(label_col) == 1).alias("events")
    )
    return counts_df.withColumn("event_pct", percent("events", "rows"))


def audit_rule(
    df: DataFrame, flag_col: str, label_col: str, amount_col: str, scope: Column
) -> DataFrame:
    """Return the row count and amount range by rule flag and true label for rows in `scope`."""
    return (
        df.filter(scope)
        .groupBy(*columns([flag_col, label_col]))
        .agg(
            F.count("*").alias("rows"),
            F.min(column(amount_col)).alias("min_amount"),
            F.max(column(amount_col)).alias("max_amount"),
        )
    )


def yearly_event_rate(
    df: DataFrame, date_col: str, label_col: str, confidence: float = 0.95
) -> DataFrame:
    """Return the event rate per calendar `year` with a bootstrap interval, `band_low` to `band_high`.

    Resampling binary labels gives a binomial count, so no actual sampling is needed: the interval
    uses the Cornish-Fisher expansion of that distribution's quantiles.
    """
    yearly_df = event_rate_by(
        df.withColumn("year", F.year(column(date_col))), ["year"], label_col
    )
    rate, n = F.col("rate"), F.col("labelled")
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    margin = z * F.sqrt(ratio(rate * (1 - rate), n))
    skew_correction = F.when(
        margin > 0, (z * z - 1) * (1 - 2 * rate) / (6 * n)
    ).otherwise(0.0)
    low = F.greatest(F.lit(0.0), F.least(rate, rate + skew_correction - margin))
    high = F.least(F.lit(1.0), F.greatest(rate, rate + skew_correction + margin))
    return yearly_df.withColumns(
        {"band_low": F.when(n > 0, low), "band_high": F.when(n > 0, high)}
    )


def event_share(df: DataFrame, key_col: str, label_col: str) -> DataFrame:
    """Return each key's `events` count and its `share` of all events."""
    rates_df = event_rate_by(
        df.filter(column(label_col).isNotNull()), [key_col], label_col
    )
    total_events = rates_df.agg(F.sum("events")).scalar()
    return rates_df.select(
        column(key_col), "events", ratio("events", total_events).alias("share")
    )


def label_distribution(df: DataFrame, key_col: str, label_col: str) -> DataFrame:
    """Count `rows` per key and label, with their `share` of that key's labelled rows."""
    non_null_df = df.filter(column(key_col).isNotNull() & column(label_col).isNotNull())
    counts_df = non_null_df.groupBy(*columns([key_col, label_col])).agg(
        F.count("*").alias("rows")
    )
    key_window = Window.partitionBy(column(key_col))
    return counts_df.withColumn("share", ratio("rows", F.sum("rows").over(key_window)))


def class_means(df: DataFrame, label_col: str, cols: Sequence[str]) -> DataFrame:
    """Return the mean of each column per class."""
    return df.groupBy(column(label_col)).agg(
        *(F.avg(as_double(name)).alias(name) for name in cols)
    )


def count_matching(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each condition in a single scan, returning one row."""
    return df.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
