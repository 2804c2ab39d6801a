"""Build the denormalized launch table from stored launch API responses."""

from __future__ import annotations

import datetime
from collections.abc import Iterable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefold.functions.columns import named_struct
from rarefold.functions.dates import utc_date
from rarefold.functions.text import outcome_label
from rarefold.operators.cleaning import fill_numeric_nulls
from rarefold.operators.joins import Lookup, denormalize
from rarefold.operators.ranking import renumber
from rarefold.operators.rows import top_row_per_group
from rarefold.operators.shape import (
    flatten_structs,
    union_with_tag,
    unwrap_singleton_arrays,
)
from rarefold.runtime.reporting import log_summary
from rarefold.runtime.scratch import materialize, release
from rarefold.sources.outputs import write_csv, write_parquet
from rarefold.sources.responses import (
    parse_responses,
    rejected_responses,
    explode_response_elements,
)
from rarefold.sources.tables import read_table

# Fields read from the API's launch objects, with their Spark SQL types.
LAUNCH_FIELDS = {
    "flight_number": "BIGINT",
    "name": "STRING",
    "date_utc": "STRING",
    "rocket": "STRING",
    "launchpad": "STRING",
    "payloads": "ARRAY<STRING>",
    "cores": """ARRAY<STRUCT<
        core: STRING, flight: INT, gridfins: BOOLEAN, reused: BOOLEAN, legs: BOOLEAN,
        landpad: STRING, landing_success: BOOLEAN, landing_type: STRING>>""",
    "fairings": "STRUCT<reused: BOOLEAN, recovered: BOOLEAN>",
    "links": "STRUCT<patch: STRUCT<small: STRING>, webcast: STRING>",
    "details": "STRING",
}
ID_FIELDS = ("rocket", "launchpad", "payloads", "cores")

# Sort key for deduplicating launches: the record with the highest values is the latest.
RECENCY_COLUMNS = ("fetched_at", "response_id", "element_no")
# Inclusive cutoff date for launches in the study.
STUDY_END_DATE = datetime.date(2020, 11, 13)
# This small early rocket was not designed to land.
EXCLUDED_ROCKET = "Tavrin 1"


@dataclass(frozen=True)
class LookupTables:
    """Lookup tables that launches reference by ID. The ID is the first column of each table."""

    rockets: DataFrame
    launchpads: DataFrame
    payloads: DataFrame
    cores: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> LookupTables:
        """Read all four lookup tables from `data_dir`."""
        return cls(*(read_table(spark, data_dir, field.name) for field in fields(cls)))


def parse_launch_responses(
    responses: DataFrame, field_names: Iterable[str] = LAUNCH_FIELDS
) -> DataFrame:
    """Parse the given launch fields into `elements`, which is null if there is no launch array."""
    return parse_responses(
        responses, ", ".join(f"{name}: {LAUNCH_FIELDS[name]}" for name in field_names)
    )


def extract_launch_objects(
    responses: DataFrame, field_names: Iterable[str] = LAUNCH_FIELDS
) -> DataFrame:
    """Return one row per launch object in the valid responses, including duplicates."""
    return explode_response_elements(parse_launch_responses(responses, field_names))


def newest_copies(launches: DataFrame) -> DataFrame:
    """Deduplicate launches, keeping the entire latest record for each non-null flight number."""
    keyed_launches = launches.filter(F.col("flight_number").isNotNull())
    return top_row_per_group(keyed_launches, RECENCY_COLUMNS, ["flight_number"])


def flatten_launches(responses: DataFrame, out_dir: str) -> DataFrame:
    """Flatten each launch object into a row and write invalid responses to `rejected_responses`."""
    parsed = parse_launch_responses(responses, ["flight_number"])
    write_parquet(rejected_responses(parsed), out_dir, "rejected_responses")
    return flatten_structs(
        extract_launch_objects(responses).drop("fetched_at", "status_code"), "_"
    )


def collect_launches(
    responses: DataFrame, lookups: LookupTables, out_dir: str
) -> DataFrame:
    """Build the denormalized launch table, write it to the `launches` CSV and return it.

    Keeps the study's single-core, single-payload launches, renumbers them from 1 and imputes
    missing payload mass with the mean. Invalid responses are written to `rejected_responses`.
    """
    required_fields = ("flight_number", "date_utc", *ID_FIELDS)
    parsed = materialize(
        parse_launch_responses(responses, required_fields), "responses"
    )
    write_parquet(rejected_responses(parsed), out_dir, "rejected_responses")
    deduplicated = newest_copies(explode_response_elements(parsed))
    single_core_launches = materialize(
        _filter_single_core_launches(deduplicated), "launches"
    )
    enriched = materialize(
        _join_lookups(single_core_launches, lookups), "flat-launches"
    )
    release(parsed)
    release(single_core_launches)

    null_counts = (
        F.count_if(F.col(name).isNull()).alias(name) for name in enriched.columns
    )
    summary = enriched.agg(
        F.avg("payload_mass").alias("mean_mass"), F.struct(*null_counts).alias("nulls")
    )
    (stats,) = log_summary("Mean mass, and nulls before filling", summary)
    imputed = fill_numeric_nulls(enriched, {"payload_mass": stats.mean_mass})
    launches = write_csv(
        renumber(imputed, ["flight_number"], "flight_number"), out_dir, "launches"
    )
    release(enriched)
    return launches


def find_missing_lookup_keys(responses: DataFrame, lookups: LookupTables) -> DataFrame:
    """Return IDs missing from their lookup table, with reference count and first response ID."""
    id_arrays = {
        "rockets": F.array("rocket"),
        "launchpads": F.array("launchpad"),
        "payloads": F.col("payloads"),
        "cores": F.col("cores.core"),
    }
    ids_by_table = F.array(
        *(named_struct(lookup_table=name, ids=ids) for name, ids in id_arrays.items())
    )
    referenced_ids = (
        extract_launch_objects(responses, ID_FIELDS)
        .select("response_id", F.inline(ids_by_table))
        .withColumn("missing_id", F.explode("ids"))
        .filter(F.col("missing_id") != "")
        .groupBy("lookup_table", "missing_id")
        .agg(
            F.count("*").alias("reference_count"),
            F.min("response_id").alias("first_response_id"),
        )
    )
    tables = {name: getattr(lookups, name) for name in id_arrays}
    existing_ids = {
        name: table.select(table[0].alias("missing_id"))
        for name, table in tables.items()
    }
    return referenced_ids.join(
        union_with_tag(existing_ids, "lookup_table"),
        ["lookup_table", "missing_id"],
        "left_anti",
    )


def _filter_single_core_launches(launches: DataFrame) -> DataFrame:
    single_core_launches = unwrap_singleton_arrays(
        launches, ["payloads", "cores"]
    ).select(
        "flight_number",
        utc_date("date_utc").alias("launch_date"),
        "rocket",
        "launchpad",
        F.col("payloads").alias("payload"),
        "cores.*",
    )
    return single_core_launches.filter(F.col("launch_date") <= STUDY_END_DATE)


def _join_lookups(launches: DataFrame, tables: LookupTables) -> DataFrame:
    pad_fields = {
        "pad_name": "launch_site",
        "longitude": "longitude",
        "latitude": "latitude",
    }
    payload_fields = {"mass_kg": "payload_mass", "orbit": "orbit"}
    core_fields = {"block": "block", "reuse_count": "reused_count", "serial": "serial"}
    lookups = [
        Lookup(
            "rocket", tables.rockets, "rocket_id", {"rocket_name": "booster_version"}
        ),
        Lookup("launchpad", tables.launchpads, "pad_id", pad_fields),
        Lookup("payload", tables.payloads, "payload_id", payload_fields),
        Lookup("core", tables.cores, "core_id", core_fields),
    ]
    enriched = denormalize(launches, lookups)
    return enriched.filter(
        ~F.col("booster_version").eqNullSafe(EXCLUDED_ROCKET)
    ).select(
        "flight_number",
        "launch_date",
        "booster_version",
        "payload_mass",
        "orbit",
        "launch_site",
        outcome_label("landing_success", "landing_type").alias("outcome"),
        F.col("flight").alias("flights"),
        F.col("gridfins").alias("grid_fins"),
        "reused",
        "legs",
        F.col("landpad").alias("landing_pad"),
        "block",
        "reused_count",
        "serial",
        "longitude",
        "latitude",
    )
