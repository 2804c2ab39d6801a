"""Ingest raw payment CSV files, which may contain malformed, duplicate or corrected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarefold.functions.numbers import money_sum_or_zero
from rarefold.operators.rows import top_row_per_group
from rarefold.runtime import folders
from rarefold.runtime.reporting import log_summary
from rarefold.runtime.scratch import materialize, release
from rarefold.runtime.sizing import repartition_small_scan
from rarefold.sources.csv_lines import parse_lines
from rarefold.sources.incremental import (
    BATCH,
    partition_folder,
    partition_numbers,
    write_batch,
)
from rarefold.sources.outputs import stored_stage, write_parquet
from rarefold.sources.run_log import RunLog
from rarefold.sources.tables import SCHEMAS

# Possible ingestion statuses of a data line.
LINE_STATUSES = ("rejected", "unkeyed", "inserted", "repeated", "corrected")

_PAYMENTS_SCHEMA = SCHEMAS["wallet_txns"]
_FILE_AUDIT_SCHEMA = f"""
    file_id BIGINT, delivered_at TIMESTAMP_NTZ, data_lines BIGINT,
    {" ".join(f"{status} BIGINT," for status in LINE_STATUSES)} fraud_change DECIMAL(28,2)"""
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_QUARANTINE_COLUMNS = ("file_id", "line_no", "raw_line", "reason", "bad_column")


def load_raw_log(files: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite `payments` with the valid lines; write the rest to `quarantine` and return them."""
    lines = materialize(_parse_payment_lines(files), "lines")
    outcome = F.coalesce("reason", F.lit("loaded")).alias("outcome")
    line_outcomes = lines.select(
        F.explode(F.array(F.lit("read"), outcome)).alias("lines")
    )
    log_summary("Lines of the raw files", line_outcomes.groupBy("lines").count())
    is_valid = F.col("reason").isNull()
    write_parquet(lines.filter(is_valid).select("entry.*"), out_dir, "payments")
    rejected = lines.filter(~is_valid).select(*_QUARANTINE_COLUMNS)
    quarantine = write_parquet(rejected, out_dir, "quarantine")
    release(lines)
    return quarantine


def merge_files(files: DataFrame, state_dir: str) -> DataFrame:
    """Upsert records from unprocessed files and return the audit log of all files.

    Within a call, lines are applied in order of delivery time, file ID and line number. Each line's
    status is recorded in a write-ahead `journal` before any table changes. Each call first replays
    the last batch, if complete, so an interruption never loses or duplicates a file. Rejected and
    unkeyed lines go to `quarantine`. Use `read_current_payments` to read the merged table.
    """
    spark = files.sparkSession
    journal_dir = folders.join_path(state_dir, "journal")
    batch_id = max(partition_numbers(spark, journal_dir, BATCH), default=0)
    if folders.is_complete(
        spark, last_batch_dir := partition_folder(journal_dir, BATCH, batch_id)
    ):
        _apply_journal_batch(spark.read.parquet(last_batch_dir), state_dir, batch_id)
        batch_id += 1
    audit_log = _file_audit_log(spark, state_dir)
    new_files = files.join(audit_log.near(files), "file_id", "left_anti")
    if not new_files.isEmpty():
        lines = materialize(_parse_payment_lines(new_files), "lines")
        # Add a marker row (null `fate`) per file so that empty files are also recorded.
        entries = _classify_lines(lines, _payments_log(spark, state_dir)).unionByName(
            new_files.select("file_id", "delivered_at"), allowMissingColumns=True
        )
        _apply_journal_batch(
            write_batch(entries, journal_dir, batch_id), state_dir, batch_id
        )
        release(lines)
    return audit_log.read()


def read_current_payments(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the payments table maintained by `merge_files`, with one row per `txn_id`."""
    return (
        _payments_log(spark, state_dir)
        .read()
        .select(*StructType.fromDDL(_PAYMENTS_SCHEMA).names)
    )


def _parse_payment_lines(files: DataFrame) -> DataFrame:
    """Parse payment lines, retaining the raw text only for lines that will be quarantined."""
    file_contents = repartition_small_scan(
        files.select("file_id", "delivered_at", "content")
    )
    lines = parse_lines(file_contents, "content", StructType.fromDDL(_PAYMENTS_SCHEMA))
    txn_id = F.col("entry.txn_id")
    return lines.withColumns(
        {"txn_id": txn_id, "raw_line": F.when(txn_id.isNull(), F.col("raw_line"))}
    )


def _classify_lines(lines: DataFrame, payments_log: RunLog) -> DataFrame:
    """Compute each line's status (`fate`) and `fraud_change`.

    One line per transaction also carries the latest record in `last`. Each line is compared with
    the previous version in its file, falling back to the last version in an earlier file, then to
    the stored record. This bounds each window partition to one file's lines or one row per file,
    even for heavily skewed transaction IDs.
    """
    keyed_lines = lines.filter(F.col("txn_id").isNotNull())
    entry = F.col("entry")
    file_window = Window.partitionBy("txn_id", "file_id").orderBy("line_no")
    ordered = keyed_lines.withColumns(
        {
            "before": F.lag(entry).over(file_window),
            "closing": F.last(entry).over(file_window.rowsBetween(*_UNBOUNDED_FRAME)),
            "repeat_in_file": F.when(
                F.row_number().over(file_window) > 1, F.col("file_id")
            ),
        }
    )
    cross_file_window = Window.partitionBy("txn_id", "repeat_in_file").orderBy(
        "delivered_at", "file_id"
    )
    is_first_in_file = F.col("repeat_in_file").isNull()
    ordered = ordered.withColumns(
        {
            "before": F.coalesce("before", F.lag("closing").over(cross_file_window)),
            "last": F.when(
                is_first_in_file & F.lead("file_id").over(cross_file_window).isNull(),
                F.col("closing"),
            ),
        }
    )
    existing = payments_log.near(keyed_lines).drop(BATCH)
    existing = existing.select(
        F.col("txn_id").alias("stored_id"), F.struct("*").alias("stored")
    )
    joined = ordered.join(existing, F.col("txn_id") == F.col("stored_id"), "left")

    previous_entry = F.coalesce("before", "stored")
    matched_status = F.when(previous_entry == entry, "repeated").otherwise("corrected")
    status = F.when(previous_entry.isNull(), "inserted").otherwise(matched_status)
    classified = joined.select(
        *("file_id", "delivered_at", "line_no", "last"),
        status.alias("fate"),
        (_fraud_amount(entry) - _fraud_amount(previous_entry)).alias("fraud_change"),
    )
    quarantined = lines.filter(F.col("txn_id").isNull()).select(
        "delivered_at",
        *_QUARANTINE_COLUMNS,
        F.when(F.col("reason").isNull(), "unkeyed").otherwise("rejected").alias("fate"),
    )
    return classified.unionByName(quarantined, allowMissingColumns=True)


def _apply_journal_batch(entries: DataFrame, state_dir: str, batch_id: int) -> None:
    """Idempotently apply one journal batch to the quarantine, payments and audit tables."""
    spark = entries.sparkSession
    status = F.col("fate")
    quarantined = entries.filter(status.isin("rejected", "unkeyed")).select(
        *_QUARANTINE_COLUMNS, status
    )
    quarantine_dir = folders.join_path(state_dir, "quarantine")
    stored_stage(spark, quarantine_dir, f"{BATCH}={batch_id}", lambda: quarantined)
    upserts = entries.filter(F.col("last").isNotNull()).select(
        "last.*", F.lit(batch_id).alias(BATCH)
    )
    _payments_log(spark, state_dir).append(upserts, batch_id)
    file_stats = entries.groupBy("file_id", "delivered_at").agg(
        F.count(status).alias("data_lines"),
        *(F.count_if(status == name).alias(name) for name in LINE_STATUSES),
        money_sum_or_zero("fraud_change").alias("fraud_change"),
    )
    _file_audit_log(spark, state_dir).append(file_stats, batch_id)


def _fraud_amount(entry: Column) -> Column:
    return F.coalesce(F.when(entry["is_fraud"] == 1, entry["amount"]), F.lit(0))


def _payments_log(spark: SparkSession, state_dir: str) -> RunLog:
    def get_latest_records(df: DataFrame) -> DataFrame:
        return top_row_per_group(df, [BATCH], ["txn_id"]).select(df.columns)

    schema = f"{_PAYMENTS_SCHEMA}, {BATCH} INT"
    return RunLog(
        spark,
        folders.join_path(state_dir, "payments"),
        schema,
        "txn_id",
        get_latest_records,
    )


def _file_audit_log(spark: SparkSession, state_dir: str) -> RunLog:
    return RunLog(
        spark, folders.join_path(state_dir, "accounts"), _FILE_AUDIT_SCHEMA, "file_id"
    )
