"""Load the mission log from CSV into catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefold.sources.catalog import load_table, replace_table
from rarefold.sources.csv_files import scan_csv
from rarefold.sources.tables import SCHEMAS


def drop_undated_rows(missions: DataFrame) -> DataFrame:
    """Drop rows with a null launch date, which correspond to blank lines in the source file."""
    return missions.filter(F.col("launch_date").isNotNull())


def load_missions(
    spark: SparkSession, input_dir: str, table: str, location: str | None = None
) -> DataFrame:
    """Overwrite `<table>_raw` with the CSV records, then rebuild `table` without blank rows."""
    records = scan_csv(spark, input_dir, SCHEMAS["mission_log"], multiline=True)
    raw = load_table(records, f"{table}_raw", location).table
    return replace_table(drop_undated_rows(raw), table, location)
