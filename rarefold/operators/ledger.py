"""Payment ledger checks: onward payment detection and balance reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rarefold.functions.columns import column, columns
from rarefold.functions.numbers import as_money, percent, rounded_ratio
from rarefold.operators.joins import (
    salted_join,
    salted_many_to_many_join,
    null_safe_join,
)
from rarefold.operators.quantiles import quantiles
from rarefold.runtime.scratch import materialize, release
from rarefold.runtime.sizing import materialize_for_join

DISCREPANCY_TYPE = DecimalType(20, 2)


def event_parties(
    df: DataFrame,
    label_col: str,
    sender_col: str,
    recipient_col: str,
    exclude_prefix: str,
) -> DataFrame:
    """Return the distinct sender-recipient pairs in events.

    Pairs are dropped if either party is null or starts with `exclude_prefix`.
    """
    has_prefix = [
        party.startswith(exclude_prefix)
        for party in columns([sender_col, recipient_col])
    ]
    events_df = df.filter((column(label_col) == 1) & ~has_prefix[0] & ~has_prefix[1])
    return events_df.select(*columns([label_col, sender_col, recipient_col])).distinct()


def onward_payment_pairs(
    df: DataFrame, sender_col: str, recipient_col: str, time_col: str, is_seed: Column
) -> DataFrame:
    """Pair each payment matching `is_seed` with those its recipient sends at or after that time.

    The result has the shared `account` and the columns of both payments, prefixed with
    `received_` and `resent_`. Select only the columns you need beforehand.
    """
    detail_cols = [
        name for name in df.columns if name not in (sender_col, recipient_col)
    ]

    def prepare_join_side(
        payments_df: DataFrame, account_col: str, prefix: str
    ) -> DataFrame:
        prefixed_cols = (column(name).alias(prefix + name) for name in detail_cols)
        return payments_df.select(
            column(account_col).alias("account"), *prefixed_cols
        ).dropna(subset="account")

    sent_df = prepare_join_side(df, sender_col, "resent_")
    received_df = prepare_join_side(df.filter(is_seed), recipient_col, "received_")
    pairs_df = salted_many_to_many_join(sent_df, received_df, "account")
    return pairs_df.filter(
        column(f"resent_{time_col}") >= column(f"received_{time_col}")
    )


def summarize_onward_payments(
    df: DataFrame, sender_col: str, recipient_col: str, time_col: str, label_col: str
) -> DataFrame:
    """Count the `onward_payment_pairs` of events without running the many-to-many join.

    Returns `pairs`, their distinct `accounts`, and `onward_events`, the sum of the onward
    payments' labels. Outgoing payments are filtered to accounts that received an event, aggregated
    by account and time step, and multiplied by the running count of events received.
    """
    events_df = df.filter(column(label_col) == 1).select(
        *columns([recipient_col, time_col])
    )
    received_df = (
        events_df.toDF("account", "time").dropna().groupBy("account", "time").count()
    )
    received_df = materialize(
        received_df.withColumnRenamed("count", "receipts"), "receipts"
    )
    sent_df = df.select(*columns([sender_col, time_col, label_col]), F.lit(1))
    sent_df = sent_df.toDF("account", "time", "labels", "sends").dropna(
        subset=["account", "time"]
    )
    timeline_df = (
        salted_join(
            sent_df, received_df.select("account").distinct(), "account", "left_semi"
        )
        .unionByName(received_df, allowMissingColumns=True)
        .groupBy("account", "time")
        .agg(*(F.sum(name).alias(name) for name in ("sends", "labels", "receipts")))
    )
    cumulative_window = Window.partitionBy("account").orderBy("time")
    account_totals_df = (
        timeline_df.withColumn("receipts", F.sum("receipts").over(cumulative_window))
        .filter((F.col("receipts") > 0) & (F.col("sends") > 0))
        .groupBy("account")
        .agg(
            F.sum(F.col("sends") * F.col("receipts")).alias("pairs"),
            F.sum(F.col("labels") * F.col("receipts")).alias("onward_events"),
        )
    )
    return account_totals_df.agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).alias("pairs"),
        F.count("*").alias("accounts"),
        F.sum("onward_events").alias("onward_events"),
    )


def balance_discrepancy(before_col: str, delta_col: str, after_col: str) -> Column:
    """Return `abs(before_col - delta_col - after_col)`, exact to the cent."""
    return F.abs(as_money(before_col) - as_money(delta_col) - as_money(after_col))


def reconcile(df: DataFrame, discrepancy: Column, by: Sequence[str]) -> DataFrame:
    """Summarize balance discrepancies for each group.

    Returns `rows`, `matches`, `mismatches`, `mismatch_pct` and the mean discrepancy of the
    mismatches (`mean_gap`). A row with a null discrepancy is neither a match nor a mismatch.
    """
    counts_df = df.groupBy(*columns(by)).agg(
        F.count("*").alias("rows"),
        F.count_if(discrepancy == 0).alias("matches"),
        F.count_if(discrepancy > 0).alias("mismatches"),
        F.sum(discrepancy).alias("gap_total"),
    )
    return counts_df.withColumns(
        {
            "mismatch_pct": percent("mismatches", "rows", DecimalType(5, 2)),
            "mean_gap": rounded_ratio("gap_total", "mismatches", DISCREPANCY_TYPE),
        }
    ).drop("gap_total")


def reconcile_quantiles(
    df: DataFrame,
    discrepancy: Column,
    by: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Count `mismatches` per group and compute exact quantiles of their discrepancies.

    The quantiles are null for a group with no mismatches.
    """
    mismatches_df = materialize(
        df.select(*columns(by), discrepancy.alias("gap")).filter("gap > 0"), "gaps"
    )
    quantiles_df = materialize_for_join(
        quantiles(mismatches_df, "gap", probabilities, by)
    )
    release(mismatches_df)
    if by:
        quantiles_df = null_safe_join(
            df.select(*columns(by)).distinct(), quantiles_df, by, "left"
        )
    return quantiles_df.select(
        *columns(by),
        F.coalesce("n", F.lit(0)).alias("mismatches"),
        *(column(name).cast(DISCREPANCY_TYPE) for name in probabilities),
    )
