"""Partition sizing and the size checks that guard every collect and broadcast."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rarefold.runtime.scratch import materialize
from rarefold.runtime.session import task_slots

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 * 1024 * 1024


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df`, raising `ValueError` instead of truncating if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more")
    return rows


def materialize_for_join(summary: DataFrame) -> DataFrame:
    """Materialize an aggregate so it can be joined back to its source rows.

    A result within the broadcast limits gets a broadcast hint. A larger one is written to a scratch
    table for a shuffle join.
    """
    head = summary.limit(BROADCAST_ROWS + 1).toArrow()
    if head.num_rows <= BROADCAST_ROWS and head.nbytes <= BROADCAST_BYTES:
        return F.broadcast(summary.sparkSession.createDataFrame(head, summary.schema))
    return materialize(summary, "summary")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the auto-broadcast join threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave half the cluster idle during expensive per-row work.

    The split count is estimated from the input files without executing the plan. Large inputs,
    which already have enough splits, and inputs that read no files are returned unchanged.
    """
    num_slots = task_slots(df.sparkSession)
    conf = df.sparkSession._jconf
    min_split_bytes = min(conf.filesOpenCostInBytes(), conf.filesMaxPartitionBytes())
    max_files = num_slots / 2 - _input_bytes(df) // max(min_split_bytes, 1)
    # Check the size first to avoid listing the files of a large input.
    needs_repartition = max_files >= 1 and 0 < len(df.inputFiles()) <= max_files
    return df.repartition(num_slots) if needs_repartition else df


def choose_partition_count(
    spark: SparkSession, rows: int, least_rows: int, most_rows: int
) -> int:
    """Choose a partition count for iterative jobs, filling task slots within task size limits."""
    target_parallelism = min(task_slots(spark), math.ceil(rows / least_rows))
    return max(2, target_parallelism, math.ceil(rows / most_rows))


def _input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
