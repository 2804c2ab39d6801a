"""Ledger analysis: fraud distribution, financial losses and target leakage checks."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefold.operators import ledger, rates
from rarefold.operators.shape import union_with_tag
from rarefold.plans.fraud.features import fraud_bearing, publish_features
from rarefold.runtime.session import run_concurrently
from rarefold.sources.catalog import LoadResult, load_table, publish_persistent_view
from rarefold.sources.csv_files import scan_csv
from rarefold.sources.outputs import write_parquet
from rarefold.sources.tables import SCHEMAS

MERCHANT_PREFIX = "M"
# The payment operator's legacy rule is meant to flag transfers above this amount.
LEGACY_RULE_THRESHOLD = 200_000
BALANCE_ERROR_QUANTILES = {
    "min_error": 0.0,
    "p25_error": 0.25,
    "median_error": 0.5,
    "p75_error": 0.75,
    "p95_error": 0.95,
    "max_error": 1.0,
}


def load_payment_log(
    spark: SparkSession,
    input_dir: str,
    table: str,
    location: str | None = None,
    multiline: bool = False,
) -> LoadResult:
    """Overwrite `table` with the payment CSV files in `input_dir`, quarantining malformed lines."""
    lines = scan_csv(spark, input_dir, SCHEMAS["wallet_txns"], multiline=multiline)
    return load_table(lines, table, location)


def loss_by_type(txns: DataFrame) -> DataFrame:
    """Return fraud counts and losses per transaction type, sorted by descending fraud count."""
    losses = rates.loss_by_segment(txns, ["txn_type"], "is_fraud", "amount")
    return losses.orderBy(F.desc("events")).withColumnsRenamed(
        {
            "rows": "total_transactions",
            "events": "fraud_count",
            "event_pct": "fraud_pct",
            "event_amount": "total_fraud_amount",
            "loss_pct": "amount_loss_pct",
        }
    )


def portfolio_loss(txns: DataFrame) -> DataFrame:
    """Compare total fraud losses with legitimate transaction volume."""
    return rates.portfolio_loss(txns, "is_fraud", "amount").withColumnsRenamed(
        {
            "event_amount": "total_fraud_loss",
            "other_amount": "total_legit_volume",
            "loss_pct": "pct_lost_to_fraud",
        }
    )


def rate_by_hour(txns: DataFrame) -> DataFrame:
    """Return the fraud rate by hour of day, highest first."""
    hourly = rates.event_rate_by_cycle(txns, "step", "is_fraud")
    return hourly.orderBy(F.desc("event_pct")).withColumnsRenamed(
        {
            "position": "hour_of_day",
            "rows": "total_transactions",
            "events": "fraud_count",
            "event_pct": "fraud_pct",
        }
    )


def customer_pairs(txns: DataFrame) -> DataFrame:
    """Return the sender-recipient pairs of fraudulent payments, excluding merchants."""
    return ledger.event_parties(
        txns, "is_fraud", "name_orig", "name_dest", MERCHANT_PREFIX
    )


def relay_pairs(txns: DataFrame) -> DataFrame:
    """Pair each fraudulent payment with those its recipient sends in the same hour or later."""
    payments = txns.select(
        "name_orig", "name_dest", "step", "txn_id", "amount", "txn_type", "is_fraud"
    )
    pairs = ledger.onward_payment_pairs(
        payments, "name_orig", "name_dest", "step", F.col("is_fraud") == 1
    )
    return pairs.select(
        F.col("account").alias("mule_account"),
        "received_txn_id",
        F.col("received_amount").alias("amount_received"),
        "resent_txn_id",
        F.col("resent_amount").alias("amount_resent"),
        F.col("resent_txn_type").alias("resend_type"),
        F.col("resent_is_fraud").alias("resend_is_fraud"),
    )


def relay_summary(txns: DataFrame) -> DataFrame:
    """Count the pairs, distinct accounts and fraudulent onward payments in `relay_pairs`."""
    summary = ledger.summarize_onward_payments(
        txns, "name_orig", "name_dest", "step", "is_fraud"
    )
    return summary.withColumnsRenamed(
        {
            "pairs": "total_resends",
            "accounts": "unique_mule_accounts",
            "onward_events": "resends_that_are_fraud",
        }
    )


def rule_audit(txns: DataFrame) -> DataFrame:
    """Compare the legacy rule's flag with the fraud label for transfers above its threshold."""
    is_large_transfer = (F.col("txn_type") == "TRANSFER") & (
        F.col("amount") > LEGACY_RULE_THRESHOLD
    )
    audit = rates.audit_rule(
        txns, "is_flagged", "is_fraud", "amount", is_large_transfer
    )
    return audit.withColumnRenamed("rows", "total_tx")


def reconciliation(txns: DataFrame) -> DataFrame:
    """Return the sender balance mismatch rate and mean discrepancy per fraud label."""
    discrepancy = ledger.balance_discrepancy(
        "old_balance_orig", "amount", "new_balance_orig"
    )
    return ledger.reconcile(
        fraud_bearing(txns), discrepancy, ["is_fraud"]
    ).withColumnsRenamed(
        {
            "rows": "total_transactions",
            "matches": "orig_exact_match_count",
            "mismatches": "orig_mismatch_count",
            "mismatch_pct": "orig_mismatch_pct",
            "mean_gap": "avg_inconsistency_amount",
        }
    )


def gap_quantiles(txns: DataFrame) -> DataFrame:
    """Return exact quantiles of sender balance discrepancies per fraud label."""
    discrepancy = ledger.balance_discrepancy(
        "old_balance_orig", "amount", "new_balance_orig"
    )
    quantiles = ledger.reconcile_quantiles(
        fraud_bearing(txns), discrepancy, ["is_fraud"], BALANCE_ERROR_QUANTILES
    )
    return quantiles.withColumnRenamed("mismatches", "total_mismatches")


STUDY_QUERIES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "fraud_loss_by_type": loss_by_type,
    "fraud_portfolio_loss": portfolio_loss,
    "fraud_rate_by_hour": rate_by_hour,
    "fraud_customer_pairs": customer_pairs,
    "mule_relay_pairs": relay_pairs,
    "mule_relay_summary": relay_summary,
    "fraud_rule_audit": rule_audit,
    "balance_reconciliation": reconciliation,
    "balance_gap_quantiles": gap_quantiles,
    "fraud_feature_view": publish_features,
}


def run_ledger_study(
    txns: DataFrame, out_dir: str, persistent_view: str | None = None
) -> DataFrame:
    """Write each study query's result under its name and recreate the feature view.

    Each result is fully overwritten, so an interrupted run can safely be rerun.
    The view is session-scoped; set `persistent_view` to also register one in the catalog.
    Returns the `row_count` read back for each `result_name`.
    """

    def write_and_count(name: str) -> DataFrame:
        return write_parquet(STUDY_QUERIES[name](txns), out_dir, name).agg(
            F.count("*").alias("row_count")
        )

    counts = run_concurrently(
        txns.sparkSession,
        {name: partial(write_and_count, name) for name in STUDY_QUERIES},
    )
    if persistent_view:
        publish_persistent_view(
            txns.sparkSession, out_dir, "fraud_feature_view", persistent_view
        )
    return union_with_tag(counts, "result_name")
