"""String expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarefold.functions.columns import column

_SPACE = r"\p{IsWhite_Space}"
# The lookbehind prevents long runs of internal whitespace from being rescanned at every position.
_OUTER_SPACE = rf"\A{_SPACE}+|(?<!{_SPACE}){_SPACE}++\z"


def strip(text: str | Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only removes ASCII spaces."""
    return F.regexp_replace(column(text), _OUTER_SPACE, "")


def is_digits(text: str | Column) -> Column:
    """Check whether the string is non-empty and contains only ASCII digits."""
    return column(text).rlike(r"\A[0-9]+\z")


def ascii_like(text: str | Column, pattern: str) -> Column:
    """Match a SQL LIKE pattern, ignoring case for ASCII letters only."""
    regex = re.escape(pattern).replace("%", ".*").replace("_", ".")
    return column(text).rlike(rf"(?is)\A{regex}\z")


def outcome_label(succeeded: str | Column, outcome_type: str | Column) -> Column:
    """Combine a nullable success flag and type into a label, such as 'True ASDS' or 'None None'."""
    parts = (F.initcap(column(succeeded).cast("string")), column(outcome_type))
    return F.concat_ws(" ", *(F.coalesce(part, F.lit("None")) for part in parts))
