"""Shared test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rarefold.plans.definitions import get_reference_sql
from rarefold.sources.tables import SCHEMAS


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        r if isinstance(r, Mapping) else dict(zip(struct_type.names, r)) for r in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, with nulls first."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_duckdb_query(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result: DataFrame, query: Callable, data_dir: str) -> None:
    """Assert that `result` matches the output of the reference SQL for `query`."""
    columns, expected = run_duckdb_query(get_reference_sql(query), data_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two multisets of rows are equal, allowing rounding error only for doubles."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_close, got, wanted)
        ), f"{got} != {wanted}"


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of all (positive, negative) pairs ranked correctly."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float(((score_diffs > 0) + (score_diffs == 0) / 2).mean())


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute mean precision, using each positive example's score as an inclusive threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, Mapping):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return (True, [_sort_key(item) for item in value])
    return (
        value is not None,
        float(f"{value:.9g}") if isinstance(value, float) else value,
    )


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted and type(got) is type(wanted)
