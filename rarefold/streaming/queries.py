"""Run each streaming job on all available data in a directory and return its result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from rarefold.runtime.scratch import create_scratch_folder
from rarefold.sources.tables import read_table, stream_table
from rarefold.streaming import alerts, launches, sweeps


def stream_mule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each payment sent by an account that had received fraudulent funds."""
    out_dir = create_scratch_folder(spark, "alert-stream")
    payments_df = stream_table(spark, data_dir, "wallet_txns")
    alerts.start_mule_alerts_stream(payments_df, out_dir).awaitTermination()
    return alerts.read_mule_alerts(spark, out_dir)


def stream_money_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return money saved versus review workload, aggregated from a stream of scored cases."""
    out_dir = create_scratch_folder(spark, "sweep-stream")
    cases_df = stream_table(spark, data_dir, "scored_cases")
    sweeps.start_money_sweep_stream(cases_df, out_dir).awaitTermination()
    return sweeps.read_money_sweep(spark, out_dir)


def stream_launch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each launch, upserted from a stream of API responses."""
    out_dir = create_scratch_folder(spark, "launch-stream")
    responses_df = stream_table(spark, data_dir, "launch_responses")
    launches.start_launch_upsert_stream(responses_df, out_dir).awaitTermination()
    return launches.read_launches(spark, out_dir)
