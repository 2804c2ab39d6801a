"""Extract values from parsed table cells. A missing cell, text node or link yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarefold.functions.text import strip


def cell_text(cell: Column) -> Column:
    """Return the cell's full text, trimmed."""
    return strip(F.array_join(cell["texts"], ""))


def first_text(cell: Column) -> Column:
    """Return the first text node, untrimmed."""
    return F.get(cell["texts"], 0)


def link_text(cell: Column) -> Column:
    """Return the text of the first link."""
    return cell["link_text"]


def date_text(cell: Column) -> Column:
    """Extract the date from a datetime cell's first text node, trimming whitespace and commas."""
    return F.btrim(strip(first_text(cell)), F.lit(","))


def time_text(cell: Column) -> Column:
    """Extract the time from a datetime cell's second text node, trimming whitespace."""
    return strip(F.get(cell["texts"], 1))


def alternate_text(cell: Column) -> Column:
    """Extract a name that is interleaved with footnote markers.

    Joins all even-indexed text nodes except the last. Falls back to the text of the first link if
    the result is empty.
    """
    nodes = cell["texts"]
    name_parts = F.filter(
        nodes, lambda _, index: (index % 2 == 0) & (index + 2 < F.size(nodes))
    )
    name = F.array_join(name_parts, "")
    return F.when(name != "", name).otherwise(link_text(cell))


def quantity_text(cell: Column, unit: str = "kg") -> Column:
    """Return the normalised text up to and including the first occurrence of `unit`."""
    text = strip(cell["plain_text"])
    return F.when(
        text.contains(unit), F.concat(F.substring_index(text, unit, 1), F.lit(unit))
    )


def header_text(cell: Column) -> Column:
    """Build a column name by space-joining the text outside the first link and first footnote."""
    return strip(F.array_join(cell["own_texts"], " "))
