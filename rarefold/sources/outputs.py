"""Writers for named outputs in a job's output directory. A write overwrites only its own output."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from rarefold.functions.columns import columns
from rarefold.operators.shape import union_with_tag
from rarefold.runtime import folders
from rarefold.runtime.sizing import collect_bounded


def write_parquet(
    df: DataFrame, out_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back."""
    path = folders.join_path(out_dir, name)
    safe_overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a DataFrame as CSV with a header and RFC 4180 quoting, and read it back."""
    path = folders.join_path(out_dir, name)
    csv_options = {"header": True, "escape": '"'}
    safe_overwrite_writer(df, path).csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **csv_options,
    )
    # With a sentinel nullValue, only unquoted empty fields are null and "" stays an empty string.
    return df.sparkSession.read.csv(
        path, df.schema, multiLine=True, nullValue="\0\0", **csv_options
    )


def write_report(summary_df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a sorted, human-readable report with `write_csv`. Small reports produce one file."""
    return write_csv(summary_df.orderBy(*columns(summary_df.columns)), out_dir, name)


def write_model(model: PipelineModel, out_dir: str, name: str) -> None:
    """Save a fitted pipeline."""
    path = folders.join_path(out_dir, name)
    _check_replaceable(
        SparkSession.active(), path, lambda entry: entry in ("metadata", "stages")
    )
    model.write().overwrite().save(path)


def stored_stage(
    spark: SparkSession,
    out_dir: str,
    name: str,
    compute: Callable[[], DataFrame],
    cache_key: object = None,
) -> DataFrame:
    """Materialize the output `name`, or reuse it if a run completed it with the same cache key.

    `cache_key` must cover everything the result depends on, and is compared by its `repr`.
    """
    path = folders.join_path(out_dir, name)
    marker_path = folders.join_path(
        path, f"_made-from-{sha256(repr(cache_key).encode()).hexdigest()}"
    )
    if folders.is_complete(spark, path) and folders.exists(spark, marker_path):
        return spark.read.parquet(path)
    result_df = write_parquet(compute(), out_dir, name)
    folders.make_dirs(spark, marker_path)
    return result_df


def fingerprint(*dfs: DataFrame) -> list[tuple]:
    """Return a row count and an order-independent checksum for each DataFrame."""
    hashed_dfs = {
        str(i): df.select(F.xxhash64(F.to_json(F.struct("*"))).alias("hash"))
        for i, df in enumerate(dfs)
    }
    checksum = F.sum(F.col("hash").cast("decimal(38,0)"))
    checksums_df = (
        union_with_tag(hashed_dfs, "table").groupBy("table").agg(F.count("*"), checksum)
    )
    return sorted(map(tuple, collect_bounded(checksums_df, len(dfs), "tables")))


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that `path` contains only Spark output."""
    _check_replaceable(
        df.sparkSession, path, lambda name: name.startswith("part-") or "=" in name
    )
    success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    return df.write.mode("overwrite").option(success_marker_option, True)


def _check_replaceable(
    spark: SparkSession, path: str, is_output_entry: Callable[[str], bool]
) -> None:
    for entry in folders.entries(spark, path):
        if not (is_output_entry(entry) or entry.startswith("_")):
            raise FileExistsError(
                f"{path} holds '{entry}', which is not part of an earlier result"
            )
