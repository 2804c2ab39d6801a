"""Store intermediate tables in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rarefold.runtime import folders
from rarefold.runtime.session import is_single_machine, task_slots

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, which MLlib then uses as well.

    Only a session on a single machine may leave it unset; it then gets a temporary folder. On a
    cluster, a `file:` path is accepted once it has proved to be a mount that the executors share.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = "file://" + tempfile.mkdtemp(prefix="rarefold-")
    root = folders.qualify_path(spark, root)
    if root.startswith("file:") and not is_single_machine(spark):
        _check_shared_storage(spark, root)
    if not (sc.getCheckpointDir() or "").startswith(root):
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch directory that is deleted when the application exits."""
    return _create_folder(spark, checkpoint_root(spark), purpose)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    This truncates the lineage and, unlike caching, provides accurate sizes for join planning.
    """
    spark = df.sparkSession
    path = folders.join_path(create_scratch_folder(spark, purpose), "rows")
    df.write.parquet(path)
    materialized = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def release(df: DataFrame) -> None:
    """Unpersist a `materialize` result and delete its files. It must no longer be in use."""
    df.unpersist()
    if path := _materialized_paths.pop(df, None):
        file_system, hadoop_path = folders.resolve(df.sparkSession, path)
        file_system.delete(hadoop_path, True)


def _create_folder(spark: SparkSession, root: str, purpose: str) -> str:
    folder = folders.join_path(root, f"{purpose}-{uuid.uuid4().hex}")
    file_system, path = folders.resolve(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@lru_cache(maxsize=1)
def _check_shared_storage(spark: SparkSession, root: str) -> None:
    """Write one file per task slot and verify that the driver can see them all.

    Spark reports a successful write even if executors write to unshared local disks.
    """
    num_slots = task_slots(spark)
    path = folders.join_path(_create_folder(spark, root, "probe"), "rows")
    spark.range(num_slots, numPartitions=num_slots).write.parquet(path)
    num_visible = sum(name.startswith("part-") for name in folders.entries(spark, path))
    if num_visible < num_slots:
        raise RuntimeError(
            f"Only {num_visible} of {num_slots} files written to {root} can be seen from here; "
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
