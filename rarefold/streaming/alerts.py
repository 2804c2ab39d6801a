"""Alerts on payments sent by mule accounts, i.e. accounts that received a fraudulent payment."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rarefold.operators.joins import salted_join
from rarefold.runtime import folders
from rarefold.sources.incremental import BATCH
from rarefold.sources.outputs import stored_stage
from rarefold.sources.run_log import RunLog
from rarefold.streaming.batches import start_batches

SENDS_SCHEMA = "txn_id BIGINT, mule_account STRING, step INT, amount DECIMAL(18,2)"
ALERTS_SCHEMA = f"{SENDS_SCHEMA}, first_fraud_step INT"
MULES_SCHEMA = "mule_account STRING, first_fraud_step INT"


def start_mule_alerts_stream(
    payments_df: DataFrame, out_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Stream to `alerts` every payment sent at or after its sender's first fraudulent receipt.

    `mules` has one row per account and `sends` has all payments, both sorted by account. Each
    micro-batch looks up its senders in `mules`. If it finds a new mule, or an earlier first fraud
    for a known one, it backfills alerts from that account's past payments. `alert_changes` logs
    each batch's new and corrected alerts for downstream consumers. `staging` holds the latest
    batch's intermediate results.
    """

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        mules_log, sends_log = (
            RunLog(
                spark,
                folders.join_path(out_dir, name),
                schema,
                "mule_account",
                merge_fn,
            )
            for name, schema, merge_fn in (
                ("mules", MULES_SCHEMA, _deduplicate_by_earliest_fraud),
                ("sends", SENDS_SCHEMA, None),
            )
        )
        alerts_log = _alerts_log(spark, out_dir)
        sends_df = rows.select(
            "txn_id", F.col("name_orig").alias("mule_account"), "step", "amount"
        )
        sends_df = sends_df.dropna(subset="mule_account")
        frauds_df = (
            rows.filter(F.col("is_fraud") == 1).select("name_dest", "step").dropna()
        )
        batch_mules_df = _deduplicate_by_earliest_fraud(
            frauds_df.toDF("mule_account", "first_fraud_step")
        )

        def materialize(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
            """Materialize a result shared by a lookup and a join, except in batch 0 (no lookups)."""
            staging_dir = folders.join_path(out_dir, "staging")
            return (
                stored_stage(spark, staging_dir, name, compute, batch_id)
                if batch_id
                else compute()
            )

        def find_candidate_alerts() -> DataFrame:
            # `mules_log` already includes this batch's frauds, and only those in the first batch.
            known_mules_df = mules_log.near(sends_df) if batch_id else mules_log.read()
            # A hot account's stored payments are co-located, so rebalance before deduplicating.
            backfill_df = _match_mule_payments(
                sends_log.near(mule_updates_df), mule_updates_df
            ).hint("rebalance", "txn_id")
            return _deduplicate_by_earliest_fraud(
                _match_mule_payments(sends_df, known_mules_df).unionByName(backfill_df)
            )

        def compute_alert_changes() -> DataFrame:
            candidates_df = materialize("raised", find_candidate_alerts)
            return _filter_new_or_earlier(
                candidates_df, alerts_log.near(candidates_df), "txn_id"
            )

        # Write changes out before appending them to their table, so a replay still sees them as new.
        mule_updates_df = materialize(
            "exposed",
            lambda: _filter_new_or_earlier(
                batch_mules_df, mules_log.near(batch_mules_df), "mule_account"
            ),
        )
        mules_log.append(mule_updates_df, batch_id)
        changelog_dir = folders.join_path(out_dir, "alert_changes")
        alerts_log.append(
            stored_stage(
                spark, changelog_dir, f"{BATCH}={batch_id}", compute_alert_changes
            ),
            batch_id,
        )
        sends_log.append(sends_df, batch_id)

    projected_df = payments_df.select(
        "txn_id", "step", "name_orig", "name_dest", "amount", "is_fraud"
    )
    return start_batches(projected_df, process_batch, out_dir, trigger_interval)


def read_mule_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table maintained by `start_mule_alerts_stream`."""
    return _alerts_log(spark, out_dir).read()


def _alerts_log(spark: SparkSession, out_dir: str) -> RunLog:
    return RunLog(
        spark,
        folders.join_path(out_dir, "alerts"),
        ALERTS_SCHEMA,
        "step",
        _deduplicate_by_earliest_fraud,
    )


def _deduplicate_by_earliest_fraud(rows: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in `first_fraud_step`, keeping the earliest."""
    grouped = rows.groupBy(*rows.drop("first_fraud_step").columns)
    return grouped.agg(F.min("first_fraud_step").alias("first_fraud_step"))


def _filter_new_or_earlier(
    rows: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return rows whose `key` is new or whose `first_fraud_step` precedes the existing one."""
    known_steps_df = existing_df.select(
        key, F.col("first_fraud_step").alias("known_step")
    )
    is_new_or_earlier = F.col("known_step").isNull() | (
        F.col("first_fraud_step") < F.col("known_step")
    )
    return (
        rows.join(known_steps_df, key, "left")
        .filter(is_new_or_earlier)
        .select(rows.columns)
    )


def _match_mule_payments(sends_df: DataFrame, mules_df: DataFrame) -> DataFrame:
    matched_df = salted_join(sends_df, mules_df, "mule_account")
    return matched_df.filter(F.col("step") >= F.col("first_fraud_step"))
