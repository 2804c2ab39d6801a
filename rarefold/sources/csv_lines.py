"""Strict line-by-line parsing of a CSV text column using Spark expressions.

Spark's built-in reader is lenient about stray quotes. This parser flags malformed lines instead,
and because a line break always ends a record, a malformed line cannot corrupt the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructType

from rarefold.functions.columns import named_struct
from rarefold.functions.numbers import parse_exact_decimal
from rarefold.sources.csv_files import NULL_TOKENS

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"


def parse_lines(files_df: DataFrame, content_col: str, schema: StructType) -> DataFrame:
    """Parse each file's content into one row per line, skipping empty lines and headers.

    Each row has a 1-based `line_no`, `raw_line`, and the typed fields in the `entry` struct. For a
    malformed line, `entry` is null and `reason` is 'quoting', 'field_count' or 'bad_number'. For
    'bad_number', `bad_column` names the first invalid column. A number is valid only if its type
    can represent it exactly.
    """
    lines = F.split(F.regexp_replace(content_col, "\\A\ufeff", ""), "\r?\n")
    line = F.col("raw_line")
    raw_fields = F.col("texts")
    passthrough_cols = files_df.drop(content_col).columns
    typed_fields = {
        field.name: _cast_field(F.get(raw_fields, i), field.dataType)
        for i, field in enumerate(schema)
    }
    parsed_df = (
        files_df.select(
            *passthrough_cols, F.posexplode(lines).alias("place", "raw_line")
        )
        .filter(~line.isin("", ",".join(schema.names)))
        .withColumn("texts", F.explode(F.array(_split_fields(line))))
        .withColumn("entry", F.explode(F.array(named_struct(**typed_fields))))
    )
    bad_column = F.coalesce(
        *(
            F.when(
                F.get(raw_fields, i).isNotNull() & F.col("entry")[name].isNull(), name
            )
            for i, name in enumerate(schema.names)
        )
    )
    reason = (
        F.when(raw_fields.isNull(), "quoting")
        .when(F.size(raw_fields) != len(schema), "field_count")
        .when(bad_column.isNotNull(), "bad_number")
    )
    return parsed_df.select(
        *passthrough_cols,
        (F.col("place").cast("long") + 1).alias("line_no"),
        line,
        reason.alias("reason"),
        F.when(F.size(raw_fields) == len(schema), bad_column).alias("bad_column"),
        F.when(reason.isNull(), F.col("entry")).alias("entry"),
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, with null tokens as nulls; null if quoting is invalid."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.transform(raw_fields, unquote),
    )
    return F.transform(fields, lambda text: F.when(~text.isin(*NULL_TOKENS), text))


def _cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        return F.when(
            text.rlike(_DECIMAL_PATTERN), parse_exact_decimal(text, data_type)
        )
    return text.try_cast(data_type)
