"""Tests for scratch storage, size checks and the CLI."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from rarefold import cli
from rarefold.runtime import scratch, sizing
from rarefold.runtime.session import task_slots
from rarefold.sources.tables import read_table
from tests.support import settings


def test_scratch_tables_persist_in_checkpoint_dir_until_released(spark):
    df = scratch.materialize(spark.range(3), "numbers")
    file_path = Path(urlparse(df.inputFiles()[0]).path)
    assert (
        file_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        and file_path.exists()
    )
    scratch.release(df)
    assert not file_path.exists()


def test_release_does_not_delete_non_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    scratch.release(spark.read.parquet(str(tmp_path / "input")))
    assert spark.read.parquet(str(tmp_path / "input")).count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_local_checkpoint_dir_on_cluster_requires_shared_storage(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_single_machine", lambda _: False)
    with monkeypatch.context() as patch:
        patch.setattr(scratch.folders, "entries", lambda *_: ["_SUCCESS"])
        with pytest.raises(RuntimeError, match="Only 0 of"):
            scratch.checkpoint_root(spark)
    assert scratch.checkpoint_root(spark).endswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(sizing.collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="at most 2 ids"):
        sizing.collect_bounded(spark.range(3), 2, "ids")


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(10, numPartitions=1000)
    assert sizing.repartition_small_scan(df) is df


def test_repartitions_only_scans_with_few_splits_without_triggering_jobs(spark):
    num_slots = task_slots(spark)
    single_file_df, multi_file_df = (
        scratch.materialize(
            spark.range(1000 * num_slots, numPartitions=num_files), "numbers"
        )
        for num_files in (1, num_slots)
    )
    assert (
        sizing.repartition_small_scan(single_file_df).rdd.getNumPartitions()
        == num_slots
    )
    assert sizing.repartition_small_scan(multi_file_df) is multi_file_df
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert sizing.repartition_small_scan(single_file_df) is single_file_df
    fail_on_action_df = single_file_df.filter(
        "raise_error('was run') IS NULL"
    ).distinct()
    assert sizing.repartition_small_scan(fail_on_action_df).columns == ["id"]


def test_cli_lists_queries_with_descriptions(capsys):
    cli.main(["queries"])
    assert "fraud_rings: Accounts grouped" in capsys.readouterr().out


def test_cli_runs_query_by_name_and_writes_result(spark, tiny_dir, tmp_path, capsys):
    cli.main(["query", "fraud_rate_by_hour", tiny_dir, "--out-dir", str(tmp_path)])
    assert "fraud_pct" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "fraud_rate_by_hour")).count() > 0


@pytest.mark.usefixtures("spark")
def test_cli_passes_options_to_job(tiny_dir, capsys):
    missions_path = f"{tiny_dir}/mission_log.parquet"
    cli.main(["success-pie", missions_path, "--site", "KORVA LP-7"])
    assert capsys.readouterr().out.count("KORVA LP-7") == 2
    cli.main(["payload-scatter", missions_path, "--low-kg", "1e9"])
    assert "v1" not in capsys.readouterr().out
