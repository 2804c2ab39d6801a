"""Maintain the latest record per launch from duplicated and out-of-order API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rarefold.plans.launches.service import (
    RECENCY_COLUMNS,
    newest_copies,
    parse_launch_responses,
)
from rarefold.runtime import folders
from rarefold.sources.incremental import write_batch
from rarefold.sources.responses import rejected_responses, explode_response_elements
from rarefold.sources.run_log import RunLog
from rarefold.streaming.batches import start_batches

LAUNCHES_SCHEMA = """
    flight_number BIGINT, response_id BIGINT, fetched_at TIMESTAMP_NTZ, name STRING,
    date_utc STRING, rocket STRING, launchpad STRING, payloads ARRAY<STRING>, core_count INT,
    landed_cores INT"""
COPIED_FIELDS = ("name", "date_utc", "rocket", "launchpad", "payloads")


def start_launch_upsert_stream(
    responses_df: DataFrame, out_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each launch into `launches`, keyed by flight number.

    Each micro-batch writes only its own launches; older versions are removed during compaction.
    Failed and malformed responses are appended to `rejected_responses`.
    """

    def upsert_batch(parsed_df: DataFrame, batch_id: int) -> None:
        write_batch(
            rejected_responses(parsed_df),
            folders.join_path(out_dir, "rejected_responses"),
            batch_id,
        )
        _launches_log(parsed_df.sparkSession, out_dir).append(
            _extract_launch_rows(parsed_df), batch_id
        )

    selected_fields = ("flight_number", *COPIED_FIELDS, "cores")
    return start_batches(
        parse_launch_responses(responses_df, selected_fields),
        upsert_batch,
        out_dir,
        trigger_interval,
    )


def read_launches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table maintained by `start_launch_upsert_stream`."""
    return _launches_log(spark, out_dir).read().drop("element_no")


def _launches_log(spark: SparkSession, out_dir: str) -> RunLog:
    schema = f"{LAUNCHES_SCHEMA}, element_no INT"
    return RunLog(
        spark,
        folders.join_path(out_dir, "launches"),
        schema,
        "flight_number",
        newest_copies,
    )


def _extract_launch_rows(parsed_df: DataFrame) -> DataFrame:
    def size_or_zero(array_col: Column) -> Column:
        return F.coalesce(F.array_size(array_col), F.lit(0))

    launches_df = explode_response_elements(parsed_df).filter(
        F.col("flight_number").isNotNull()
    )
    return launches_df.select(
        "flight_number",
        *RECENCY_COLUMNS,
        *COPIED_FIELDS,
        size_or_zero(F.col("cores")).alias("core_count"),
        size_or_zero(F.filter("cores", lambda core: core["landing_success"])).alias(
            "landed_cores"
        ),
    )
