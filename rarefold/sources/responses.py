"""Parse stored API responses whose body is expected to be a JSON array of objects."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarefold.functions.columns import column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def has_success_status() -> Column:
    """Check whether the `status_code` of a stored response or page is HTTP 200."""
    return F.col("status_code") == HTTPStatus.OK.value


def parse_json_array(json_col: str | Column, element_schema: str) -> Column:
    """Parse a JSON array of objects, returning null unless the entire string is one valid array.

    On its own, `from_json` accepts a single object as an array and ignores trailing text. Wrapping
    the string in an envelope object with a trailing sentinel field detects both cases.
    """
    envelope = F.concat(
        F.lit('{"elements":'), column(json_col), F.lit(',"closed":true}')
    )
    element_type = f"STRUCT<{element_schema}>"
    parsed = F.from_json(
        envelope,
        f"elements ARRAY<{element_type}>, closed BOOLEAN",
        _STRICT_JSON_OPTIONS,
    )
    # A single non-object element makes the typed array null; fall back to per-element parsing.
    raw_elements = F.from_json(column(json_col), "ARRAY<STRING>")
    fallback = F.transform(
        raw_elements, lambda element: F.from_json(element, element_type)
    )

    def extract_elements(struct_col: Column) -> Column:
        return F.when(
            struct_col["closed"], F.coalesce(struct_col["elements"], fallback)
        )

    # Bind the struct to a lambda variable so it is parsed once, even though two fields are read.
    return F.transform(F.array(parsed), extract_elements)[0]


def parse_responses(responses_df: DataFrame, element_schema: str) -> DataFrame:
    """Replace `body` with its parsed `elements`, or null for a failed or malformed response."""
    elements = F.when(has_success_status(), parse_json_array("body", element_schema))
    return responses_df.withColumn("elements", elements).drop("body")


def explode_response_elements(parsed_df: DataFrame) -> DataFrame:
    """Explode `parse_responses` output into one row per object, with a 0-based `element_no`."""
    # posexplode_outer keeps Spark from inferring a filter that would parse every body twice.
    exploded_df = parsed_df.select(
        "*", F.posexplode_outer("elements").alias("element_no", "element")
    )
    elements_df = exploded_df.filter(F.col("element_no").isNotNull())
    return elements_df.select("*", "element.*").drop("elements", "element")


def rejected_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the `parse_responses` rows that have no parsed array, with a rejection `reason`."""
    reason = F.when(has_success_status(), "unreadable body").otherwise("failed request")
    return (
        parsed_df.filter(F.col("elements").isNull())
        .drop("elements")
        .withColumn("reason", reason)
    )


def read_json(spark: SparkSession, path: str, element_schema: str) -> DataFrame:
    """Read JSON array files into one row per object. A malformed file fails the job."""
    reader = spark.read.options(multiLine=True, mode="FAILFAST", **_STRICT_JSON_OPTIONS)
    return reader.json(path, StructType.fromDDL(element_schema))
