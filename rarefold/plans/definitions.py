"""Discover the library's queries and the reference SQL used to test them."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rarefold.plans.credit import queries as credit
from rarefold.plans.fraud import queries as fraud
from rarefold.plans.landing import queries as landing
from rarefold.plans.launches import queries as launches
from rarefold.plans.missions import queries as missions
from rarefold.plans.profiles import queries as profiles
from rarefold.plans.scores import queries as scores
from rarefold.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def library_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            fraud,
            scores,
            profiles,
            credit,
            launches,
            missions,
            landing,
            streaming,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Read a query's equivalent DuckDB SQL file, or return None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
