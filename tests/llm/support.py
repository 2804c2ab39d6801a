"""Corpus test helpers for generating synthetic documents and comparing against reference SQL."""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefold.llm.tables import SCHEMAS
from tests.support import assert_same_rows, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "İ ẞ Ünï 星 🙂 x y \0 z",
    "w" * 30_000,
]
# Names that the operators use for output or internal columns.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "row",
    "start",
    "spans",
    "label",
    "fits",
    "item",
    "host",
    "a.b",
)


def generate_words(rng: Random, num_words: int, vocabulary: int = 2000) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    word_ids = (
        int(vocabulary ** rng.random()) + 50 * rng.randrange(8)
        for _ in range(num_words)
    )
    syllables = "ba do fi gu ke la mo ni pu ra".split()
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a documents DataFrame with 0-based IDs and extra columns with conflicting names."""
    return with_conflicting_columns(
        make_df(spark, "doc_id BIGINT, text STRING", enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the columns listed in `CONFLICTING_COLUMNS`."""
    return df.select("*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def assert_matches_sql_file(actual_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that `actual_df` matches the named SQL file's result on the columns it returns."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        expected = conn.sql(
            files("rarefold.llm").joinpath("sql", f"{name}.sql").read_text()
        )
        assert_same_rows(
            actual_df.select(expected.columns).collect(), expected.fetchall()
        )
