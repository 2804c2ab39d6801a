"""Input table schemas and readers. A data directory stores each table as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rarefold.runtime import folders
from rarefold.sources.csv_files import read_csv
from rarefold.sources.responses import read_json

SCHEMAS = {
    "wallet_txns": """
        txn_id BIGINT, step INT, txn_type STRING, amount DECIMAL(18,2),
        name_orig STRING, old_balance_orig DECIMAL(18,2), new_balance_orig DECIMAL(18,2),
        name_dest STRING, old_balance_dest DECIMAL(18,2), new_balance_dest DECIMAL(18,2),
        is_fraud INT, is_flagged INT""",
    "borrowers": """
        borrower_id BIGINT, defaulted INT, utilization DOUBLE, age INT, late_30 INT,
        debt_ratio DOUBLE, income DOUBLE, open_lines INT, late_90 INT, property_loans INT,
        late_60 INT, dependents INT""",
    "scored_cases": """
        case_id BIGINT, model_name STRING, is_event INT, score DOUBLE, amount DECIMAL(18,2)""",
    "launch_responses": """
        response_id BIGINT, fetched_at TIMESTAMP_NTZ, status_code INT, body STRING""",
    "rockets": "rocket_id STRING, rocket_name STRING",
    "launchpads": "pad_id STRING, pad_name STRING, longitude DOUBLE, latitude DOUBLE",
    "payloads": "payload_id STRING, mass_kg DOUBLE, orbit STRING",
    "cores": "core_id STRING, block INT, reuse_count INT, serial STRING",
    "launch_pages": """
        page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, status_code INT, html STRING""",
    "flight_records": """
        flight_number BIGINT, launch_date DATE, booster_version STRING, payload_mass DOUBLE,
        orbit STRING, launch_site STRING, outcome STRING, flights INT, grid_fins BOOLEAN,
        reused BOOLEAN, legs BOOLEAN, landing_pad STRING, block INT, reused_count INT,
        serial STRING, longitude DOUBLE, latitude DOUBLE""",
    "mission_log": """
        mission_id BIGINT, launch_date STRING, booster_version STRING, booster_category STRING,
        launch_site STRING, payload_mass_kg INT, customer_name STRING, mission_outcome STRING,
        landing_outcome STRING, latitude DOUBLE, longitude DOUBLE, landed INT""",
    "landmarks": """
        landmark_id BIGINT, kind STRING, landmark_name STRING, latitude DOUBLE,
        longitude DOUBLE""",
    "payment_files": "file_id BIGINT, delivered_at TIMESTAMP_NTZ, content STRING",
}
# Tables whose string columns may contain line breaks.
FREE_TEXT_TABLES = ("launch_responses", "launch_pages", "mission_log", "payment_files")
# A larger backlog is split into several micro-batches, so a restart reprocesses only one.
MAX_BATCH_BYTES = 2**40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        folders.join_path(data_dir, f"{name}.parquet")
    )


def read_input(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the input `name` from a catalog table, or from a path if `source` contains a slash.

    A path is read as Parquet unless it ends in .csv or .json.
    """
    if "/" not in source:
        return spark.table(source)
    if source.endswith(".csv"):
        schema = StructType.fromDDL(SCHEMAS[name])
        return read_csv(
            spark, source, schema, schema.names[0], multiline=name in FREE_TEXT_TABLES
        )
    if source.endswith(".json"):
        return read_json(spark, source, SCHEMAS[name])
    return spark.read.parquet(source)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory as a stream that picks up new files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    # A plain path would have to be a directory; a glob pattern also matches a single file.
    return reader.parquet(folders.join_path(data_dir, f"{{{name}.parquet}}"))
