"""Payment log queries. Queries that persist results write to a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefold.operators.rates import count_matching
from rarefold.plans.fraud import ledger, network, raw_files, report
from rarefold.runtime.scratch import create_scratch_folder
from rarefold.sources.tables import read_table

DATABASE_URL_KEY = "spark.rarefold.database.url"


def fraud_loss_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud counts and losses by transaction type; models only need types with fraud."""
    return ledger.loss_by_type(_read_payments(spark, data_dir))


def fraud_portfolio_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total fraud losses as a percentage of legitimate volume."""
    return ledger.portfolio_loss(_read_payments(spark, data_dir))


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate by hour of day, which motivates the nighttime feature."""
    return ledger.rate_by_hour(_read_payments(spark, data_dir))


def fraud_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sender-recipient pairs of fraudulent payments between customers."""
    return ledger.customer_pairs(_read_payments(spark, data_dir))


def fraud_merchant_involvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent payments excluded from customer pairs due to a merchant or unknown party."""
    sender = F.col("name_orig")
    recipient = F.col("name_dest")
    return count_matching(
        _read_payments(spark, data_dir).filter(F.col("is_fraud") == 1),
        {
            "frauds": F.lit(True),
            "from_merchants": sender.startswith(ledger.MERCHANT_PREFIX),
            "to_merchants": recipient.startswith(ledger.MERCHANT_PREFIX),
            "with_unknown_party": sender.isNull() | recipient.isNull(),
        },
    )


def mule_relay_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each fraudulent payment with its recipient's onward payments (first laundering hop)."""
    return ledger.relay_pairs(_read_payments(spark, data_dir))


def mule_relay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and fraudulent onward payments made by recipients of stolen funds."""
    return ledger.relay_summary(_read_payments(spark, data_dir))


def mule_chain_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace stolen funds forward in time; return the earliest step and minimum hops per account."""
    return network.trace_stolen_money(_read_payments(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by fraudulent payments into fraud rings."""
    return network.find_fraud_rings(_read_payments(spark, data_dir))


def fraud_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the payment operator's legacy flag against the fraud label on large transfers."""
    return ledger.rule_audit(_read_payments(spark, data_dir))


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sender balances. A difference between the labels indicates target leakage."""
    return ledger.reconciliation(_read_payments(spark, data_dir))


def balance_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quantiles of balance discrepancies for fraudulent and legitimate payments."""
    return ledger.gap_quantiles(_read_payments(spark, data_dir))


def fraud_sql_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ledger study, write its results and return their row counts."""
    return ledger.run_ledger_study(
        _read_payments(spark, data_dir), create_scratch_folder(spark, "study")
    )


def fraud_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four stakeholder report tables and return all metrics as read back."""
    scored = read_table(spark, data_dir, "scored_cases")
    out_dir = create_scratch_folder(spark, "report")
    return report.combine_report_metrics(
        report.export_report(_read_payments(spark, data_dir), scored, out_dir)
    )


def fraud_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw payment files and return rejected lines with their location and reason."""
    files = read_table(spark, data_dir, "payment_files")
    return raw_files.load_raw_log(files, create_scratch_folder(spark, "raw-load"))


def payment_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw files into the payments table and return line counts by file and status."""
    files = read_table(spark, data_dir, "payment_files")
    return raw_files.merge_files(files, create_scratch_folder(spark, "ingest"))


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wallet_txns")
