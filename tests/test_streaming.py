"""Tests that streams match batch results regardless of order, batching, duplicates and restarts."""

from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType
from rarefold.sources.outputs import stored_stage
from rarefold.sources.tables import read_table, stream_table
from rarefold.streaming import alerts, launches
from tests.support import make_df, collect_sorted


def split_into_batches(data_dir, table_name, num_duplicates):
    """Split a table into three random batches, duplicating some rows of the first in the last."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    shuffled_indices = np.random.default_rng(0).permutation(len(table))
    first, second, third = (
        table.take(indices) for indices in np.array_split(shuffled_indices, 3)
    )
    return [first, second, pa.concat_tables([third, first.slice(0, num_duplicates)])]


def run_with_restarts(spark, start_stream, batches, table_name, tmp_path):
    """Restart the stream for each batch, and replay the second by deleting its checkpoint commit."""
    input_dir = tmp_path / "data" / f"{table_name}.parquet"
    out_dir = tmp_path / "out"
    input_dir.mkdir(parents=True)
    for batch_id, batch in enumerate(batches):
        pq.write_table(batch, input_dir / f"{batch_id}.parquet")
        start_stream(
            stream_table(spark, str(input_dir.parent), table_name), str(out_dir)
        ).awaitTermination()
        if batch_id == 1:
            for commit_file in ("1", ".1.crc"):
                (out_dir / "checkpoint" / "commits" / commit_file).unlink()
            start_stream(
                stream_table(spark, str(input_dir.parent), table_name), str(out_dir)
            ).awaitTermination()
    return str(out_dir)


def run_alert_stream(spark, tmp_path, rows=None):
    """Append synthetic payments, if given, and run the alert stream on all available input."""
    columns = ("txn_id", "step", "name_orig", "name_dest", "is_fraud", "amount")
    if rows is not None:
        batch_df = make_df(
            spark, "wallet_txns", [dict(zip(columns, row)) for row in rows]
        )
        batch_df.coalesce(1).write.parquet(
            str(tmp_path / "wallet_txns.parquet"), mode="append"
        )
    stream_df = stream_table(spark, str(tmp_path), "wallet_txns")
    alerts.start_mule_alerts_stream(stream_df, str(tmp_path / "out")).awaitTermination()


def test_alerts_recover_from_failure_in_each_batch_with_dirty_and_late_data(
    spark, tmp_path, monkeypatch
):
    def fail_on_alert_changes(spark, out_dir, name, *args):
        if out_dir.endswith("alert_changes"):
            raise InterruptedError
        return stored_stage(spark, out_dir, name, *args)

    amount = Decimal(10)
    outgoing_txns = [
        (1, 9, "A", "X", 0, amount),
        *[(2, 4, "A", "X", None, None)] * 2,
        (3, 9, None, "B", 0),
    ]
    fraud_txns = [(4, 7, "a", "A", 1), (5, 1, "B", None, 1), (6, 1, "B", "a", None)]
    batch_cases = [
        ([*outgoing_txns, *fraud_txns], [(1, "A", 9, amount, 7)]),
        (
            [(7, 4, "X", "A", 1), outgoing_txns[0]],
            [(1, "A", 9, amount, 4), (2, "A", 4, None, 4)],
        ),
        ([], []),
        (
            [(8, 6, "A", "A", 1), (9, 3, "A", "X", 0), *fraud_txns],
            [(8, "A", 6, None, 4)],
        ),
    ]
    for batch_id, (rows, expected_changes) in enumerate(batch_cases):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(alerts, "stored_stage", fail_on_alert_changes)
            run_alert_stream(spark, tmp_path, rows)
        run_alert_stream(spark, tmp_path)
        changes_df = spark.read.parquet(
            str(tmp_path / "out" / "alert_changes" / f"batch={batch_id}")
        )
        assert (
            collect_sorted(changes_df.to(StructType.fromDDL(alerts.ALERTS_SCHEMA)))
            == expected_changes
        )
    assert collect_sorted(alerts.read_mule_alerts(spark, str(tmp_path / "out"))) == [
        (1, "A", 9, amount, 4),
        (2, "A", 4, None, 4),
        (8, "A", 6, None, 4),
    ]


def test_read_mule_alerts_is_empty_before_first_batch(spark, tmp_path):
    assert alerts.read_mule_alerts(spark, str(tmp_path)).collect() == []
