"""Helpers for quoting column names and building null-safe conditions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Reference a column by its exact name, even if it contains dots, spaces or brackets."""
    return name if isinstance(name, Column) else F.col(quoted(name))


def columns(names: Iterable[str | Column]) -> list[Column]:
    """Apply `column` to each name."""
    return [column(name) for name in names]


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return F.when(condition, 1).otherwise(0)


def named_struct(**fields: object) -> Column:
    """Build a struct from named columns or literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
