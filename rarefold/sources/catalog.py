"""Manage tables and views in the Spark catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rarefold.functions.columns import column, quoted
from rarefold.runtime import folders
from rarefold.runtime.reporting import log, log_summary
from rarefold.sources.outputs import safe_overwrite_writer


@dataclass(frozen=True)
class LoadResult:
    """A loaded table with its row count, per-column null counts and rejected records."""

    table: DataFrame
    rows: int
    nulls: dict[str, int]
    rejects: DataFrame
    rejected: int


def publish_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session-scoped temporary view and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_persistent_view(
    spark: SparkSession, out_dir: str, output_name: str, name: str
) -> None:
    """Create or replace a persistent view over a Parquet output so other sessions can query it."""
    path = folders.qualify_path(spark, folders.join_path(out_dir, output_name))
    view = ".".join(map(quoted, name.split(".")))
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{quoted(path)}")


def replace_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Create or replace a table from `df` and return it.

    Creates an external table at `<location>/<name>` if `location` is set, otherwise a managed one.
    """
    if location is None:
        writer = df.write.mode("overwrite")
    else:
        path = folders.join_path(location, name)
        writer = safe_overwrite_writer(df, path).option("path", path)
    writer.saveAsTable(name, format="parquet")
    return df.sparkSession.table(name)


def load_table(
    records: DataFrame, name: str, location: str | None = None
) -> LoadResult:
    """Overwrite a table with valid `scan_csv` records and write invalid ones to `<name>_rejects`.

    Row and null counts are collected during the write, so fully valid input is read only once.
    """
    is_valid = F.col("problem").isNull()
    fields = [field for field in records.columns if field != "problem"]
    observation = Observation()
    observed = records.observe(
        observation,
        F.count_if(is_valid).alias("rows"),
        F.count_if(~is_valid).alias("rejected"),
        *(
            F.count_if(is_valid & column(field).isNull()).alias(f"nulls {field}")
            for field in fields
        ),
    )
    table = replace_table(observed.filter(is_valid).drop("problem"), name, location)
    metrics = observation.get
    null_counts = {field: metrics[f"nulls {field}"] for field in fields}
    log.info(
        "Loaded %d rows into %s; nulls per column: %s",
        metrics["rows"],
        name,
        null_counts,
    )

    invalid_records = records.filter(~is_valid & F.lit(metrics["rejected"] > 0)).select(
        "problem.*"
    )
    rejects = replace_table(invalid_records, f"{name}_rejects", location)
    if metrics["rejected"]:
        log_summary(
            f"Lines set aside in {name}_rejects", rejects.groupBy("reason").count()
        )
    return LoadResult(table, metrics["rows"], null_counts, rejects, metrics["rejected"])
