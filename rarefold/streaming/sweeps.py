"""Threshold sweep of money saved versus review workload, updated as scored cases arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rarefold.operators.thresholds import (
    all_thresholds,
    on_own_grid,
    sweep_tallies,
    tally_scores,
)
from rarefold.plans.scores.decisions import FRAUD_GRIDS, MONEY_SWEEP_COLUMNS
from rarefold.runtime import folders
from rarefold.sources.incremental import publish_version, read_version
from rarefold.streaming.batches import start_batches

SWEEP_SCHEMA = """
    model_name STRING, threshold DOUBLE, money_lost DECIMAL(28,2), saved_pct DOUBLE,
    flagged BIGINT, flagged_pct DOUBLE, recall DOUBLE"""


def start_money_sweep_stream(
    cases_df: DataFrame, out_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that writes the fraud models' cumulative threshold sweep to `money_sweep`.

    State is one aggregate row per model and threshold, so it does not grow with the input.
    """
    thresholds = all_thresholds(FRAUD_GRIDS)
    group_cols = ["model_name"]

    def publish_sweep(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only if the batch is evaluated, so force it even if already published.
        batch_df.count()
        sweep_df = on_own_grid(
            sweep_tallies(batch_df, thresholds, group_cols), FRAUD_GRIDS
        )
        table_path = folders.join_path(out_dir, "money_sweep")
        publish_version(sweep_df.select(*MONEY_SWEEP_COLUMNS), table_path, batch_id)

    fraud_cases_df = cases_df.filter(F.col("model_name").isin(list(FRAUD_GRIDS)))
    aggregates_df = tally_scores(fraud_cases_df, thresholds, group_cols)
    return start_batches(
        aggregates_df, publish_sweep, out_dir, trigger_interval, output_mode="complete"
    )


def read_money_sweep(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table maintained by `start_money_sweep_stream`."""
    return read_version(spark, folders.join_path(out_dir, "money_sweep"), SWEEP_SCHEMA)
