"""Date and cyclical time expressions.

Results are independent of the session time zone, and malformed input parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarefold.functions.columns import column, named_struct

HOURS_PER_DAY = 24
SECONDS_PER_DAY = 86_400

ENGLISH_MONTHS = (
    "january february march april may june july august september october november december"
).split()

_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
_ZONE = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)"
_DAY_MONTH_YEAR = r"\A([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})\z"


def cycle_position(counter: str | Column, period: int = HOURS_PER_DAY) -> Column:
    """Return `counter` modulo `period`, for example to get the hour of the day."""
    return F.pmod(column(counter), F.lit(period))


def is_iso_date(text: str | Column) -> Column:
    """Check whether the string matches YYYY-MM-DD and therefore sorts chronologically."""
    return column(text).rlike(rf"\A{_DATE}\z")


def date_parts(text: str | Column) -> Column:
    """Extract a struct of zero-padded `year` and `month` strings from a YYYY-MM-DD string."""
    return named_struct(
        year=F.substring(column(text), 1, 4), month=F.substring(column(text), 6, 2)
    )


def utc_date(text: str | Column) -> Column:
    """Return the UTC date of an ISO 8601 timestamp, assuming UTC if it has no offset."""
    text = column(text)
    with_seconds = F.regexp_replace(text, r"\A(.{16})(?=[Z+-])", "$1:00")
    epoch_day = F.floor(
        F.unix_seconds(with_seconds.try_cast("timestamp")) / SECONDS_PER_DAY
    )
    return F.when(
        text.rlike(rf"\A{_DATE}{_TIME}{_ZONE}\z"),
        F.date_from_unix_date(epoch_day.cast("int")),
    ).when(
        text.rlike(rf"\A{_DATE}({_TIME})?\z"),
        text.try_cast("timestamp_ntz").cast("date"),
    )


def english_date(text: str | Column) -> Column:
    """Parse a date written as day, full English month name and year, such as '9 March 2018'."""
    day, month, year = (
        F.regexp_extract(column(text), _DAY_MONTH_YEAR, n) for n in (1, 2, 3)
    )
    month_no = F.array_position(F.lit(ENGLISH_MONTHS), F.lower(month))
    return F.when(month_no > 0, F.concat_ws("-", year, month_no, day)).try_cast("date")
