"""Corpus table schemas and helpers. Each table is stored as `<name>.parquet` in a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefold.functions.columns import column
from rarefold.runtime import folders
from rarefold.runtime.scratch import materialize
from rarefold.runtime.sizing import materialize_for_join

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        folders.join_path(data_dir, f"{table_name}.parquet")
    )


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only `doc_id` and `text`, so other columns are pruned and cannot clash with outputs."""
    return docs.select(
        column(id_col).cast("long").alias("doc_id"),
        F.coalesce(column(text_col), F.lit("")).alias("text"),
    )


def exclude_ids(
    docs: DataFrame, rejected: DataFrame, id_col: str | Column
) -> DataFrame:
    """Drop rows whose id matches a `doc_id` in `rejected`, using a null-safe anti join.

    The ids are broadcast if their measured size is small; otherwise the documents are shuffled.
    """
    keyed_docs = docs.select(column(id_col).alias("own_id"), F.struct("*").alias("row"))
    ids = materialize_for_join(
        materialize(rejected.select("doc_id").distinct(), "rejected")
    )
    return keyed_docs.join(
        ids, F.col("own_id").eqNullSafe(F.col("doc_id")), "left_anti"
    ).select("row.*")


def deduplicate_for_ids(
    docs: DataFrame, duplicate_ids: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Deduplicate by id and text for each `doc_id` in `duplicate_ids`, keeping all other rows.

    Only matching rows are grouped by text. If `duplicate_ids` is empty, `docs` is returned as is.
    """
    ids = materialize_for_join(duplicate_ids.select("doc_id"))
    if ids.isEmpty():
        return docs
    keyed_docs = docs.select(column(id_col), column(text_col), F.struct("*"))
    keyed_docs = keyed_docs.toDF("doc_id", "text", "row")
    deduplicated = keyed_docs.join(ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        keyed_docs.join(ids, "doc_id", "left_anti").union(deduplicated).select("row.*")
    )
