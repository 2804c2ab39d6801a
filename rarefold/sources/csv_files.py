"""Read CSV files with a header row and RFC 4180 quoting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from rarefold.functions.columns import column, columns, named_struct
from rarefold.functions.numbers import as_double, parse_exact_decimal
from rarefold.operators.shape import normalize_column_names

NULL_TOKENS = ("", "NA")

_CORRUPT_RECORD_COLUMN = "_ragged_line"
_RAW_PREFIX = "_given_"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    id_col: str | None = None,
    multiline: bool = False,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read CSV files, failing the job on any malformed record.

    Takes the same arguments as `scan_csv`. If `schema` is omitted, it is inferred in an extra pass.
    """
    if schema is None:
        inferred = _csv_reader(spark, multiline).csv(
            path, inferSchema=True, nullValue=null_tokens[-1]
        )
        schema = _normalize_header(inferred, id_col).schema
    records = scan_csv(spark, path, schema, id_col, multiline, null_tokens)
    validity_check = F.assert_true(F.col("problem").isNull(), F.to_json("problem"))
    return records.filter(validity_check.isNull()).drop("problem")


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    id_col: str | None = None,
    multiline: bool = False,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Parse all records against `schema`, adding a `problem` struct that is null for valid ones.

    Columns are matched to the header by name, with spaces normalized to underscores. `id_col`
    renames the first column regardless of its header. Strings keep their case and whitespace.
    `problem` contains the `reason`, `file` and `line`. Decimals that need rounding are invalid.

    Set `multiline` if quoted fields may contain line breaks, which are then preserved. In this mode
    files are not splittable, and a record's trailing CR is treated as part of the line terminator.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw = _normalize_header(_read_as_text(spark, path, multiline), id_col)
    if missing_cols := [
        name for name in target_schema.names if name not in raw.columns
    ]:
        raise ValueError(f"The header of {path} lacks the columns {missing_cols}")

    # Parsing expressions reference their input repeatedly, so replace null tokens in a prior step.
    tokens = list(null_tokens)
    cleaned = raw.withColumns(
        {
            _RAW_PREFIX + name: F.when(~column(name).isin(tokens), column(name))
            for name in target_schema.names
        }
    )

    def get_raw_value(field: StructField) -> Column:
        return column(_RAW_PREFIX + field.name)

    def parse_field(field: StructField) -> Column:
        if isinstance(field.dataType, DecimalType):
            return parse_exact_decimal(get_raw_value(field), field.dataType)
        return get_raw_value(field).try_cast(field.dataType)

    error_conditions = {
        "wrong number of fields": F.col(_CORRUPT_RECORD_COLUMN).isNotNull()
    }
    for field in target_schema:
        if not isinstance(field.dataType, StringType):
            error_conditions[f"unreadable {field.name}"] = (
                get_raw_value(field).isNotNull() & parse_field(field).isNull()
            )
    reason = F.coalesce(
        *(F.when(condition, message) for message, condition in error_conditions.items())
    )
    # Subexpression elimination reuses parsed values here, but not in the `reason` branches alone.
    is_invalid = reduce(or_, error_conditions.values())
    # Rebuilding the full line also prevents column pruning, which skips Spark's field count check.
    fields = F.array(*columns(raw.columns[:-1]))
    line = F.coalesce(_CORRUPT_RECORD_COLUMN, F.array_join(fields, ",", ""))
    problem = named_struct(reason=reason, file=F.col("_metadata.file_path"), line=line)
    parsed_cols = (
        (
            as_double(parse_field(f))
            if isinstance(f.dataType, DoubleType)
            else parse_field(f)
        ).alias(f.name)
        for f in target_schema
    )
    return cleaned.select(*parsed_cols, F.when(is_invalid, problem).alias("problem"))


def _csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(header=True, escape='"', multiLine=multiline)


def _read_as_text(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Read all fields as strings, failing the job if any header differs from the first file's."""
    header = _csv_reader(spark, multiline).csv(path).columns
    raw_header = [
        "" if name == f"_c{position}" else name for position, name in enumerate(header)
    ]
    string_schema = StructType(
        [
            StructField(name, StringType())
            for name in [*raw_header, _CORRUPT_RECORD_COLUMN]
        ]
    )
    options = {
        "schema": string_schema,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    header_checked = _csv_reader(spark, multiline).csv(
        path, enforceSchema=False, **options
    )
    if not multiline:
        return header_checked
    # When the parser detects CRLF line endings, it also rewrites them inside quoted fields. Use
    # that read only to validate headers, then read the rows with an explicit LF separator.
    if len(header_checked.inputFiles()) > 1:
        header_checked.write.format("noop").mode("overwrite").save()
    raw = _csv_reader(spark, multiline).csv(path, lineSep="\n", **options)
    trailing_cols = (raw_header[-1], _CORRUPT_RECORD_COLUMN)
    return raw.withColumns(
        {name: F.regexp_replace(column(name), r"\r\z", "") for name in trailing_cols}
    )


def _normalize_header(df: DataFrame, id_col: str | None) -> DataFrame:
    return normalize_column_names(df.toDF(id_col, *df.columns[1:]) if id_col else df)
