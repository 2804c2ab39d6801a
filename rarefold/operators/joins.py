"""Equi-joins that handle data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefold.functions.columns import column, columns
from rarefold.runtime.scratch import materialize
from rarefold.runtime.session import shuffle_partitions
from rarefold.runtime.sizing import fits_broadcast

MAX_SALTS = 1024
MIN_HOT_ROWS = 1024


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping columns using null-safe equality, so null keys match each other."""
    if not keys:
        raise ValueError("At least one grouping column is needed")
    right_aliases = {key: f"_their_{position}" for position, key in enumerate(keys)}
    join_conditions = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of `key` that are frequent enough to overload a shuffle partition.

    Uses a single-pass frequent-items sketch and returns at most `MAX_SALTS` values.
    """
    num_salts = _salt_count(df)
    sketch = F.call_function(
        "approx_top_k", column(key), F.lit(num_salts), F.lit(8 * num_salts)
    )
    row_count, frequent_items = df.agg(F.count("*"), sketch).first()
    threshold = max(row_count / num_salts, MIN_HOT_ROWS)
    return [
        value
        for value, count in frequent_items
        if value is not None and count >= threshold
    ]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    hot: Sequence | None = None,
) -> DataFrame:
    """Join a possibly skewed `left` to a `right` that has few rows per key.

    Supports inner, left, left_semi and left_anti joins. If `right` is too large to broadcast, each
    hot key's left rows are salted across partitions and its right rows are replicated for every
    salt. Pass `hot` if the hot keys are already known.
    """
    if fits_broadcast(right):
        return left.join(right, key, how)
    hot = find_hot_keys(left, key) if hot is None else hot
    left = _assign_salts(left, key, hot, "_salt")
    right = _replicate_hot_keys(right, key, hot, "_salt")
    return left.join(right, [key, "_salt"], how).drop("_salt")


@contextmanager
def repeated_join(
    left: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that runs an inner `salted_join` against `left`, shuffling it only once."""
    hot = find_hot_keys(left, key)
    join_keys = columns([key, "_salt"])
    salted_df = _assign_salts(left, key, hot, "_salt")
    partitioned_df = salted_df.repartition(
        shuffle_partitions(left.sparkSession), *join_keys
    )
    partitioned_df = partitioned_df.sortWithinPartitions(*join_keys).persist()

    def join(right: DataFrame) -> DataFrame:
        return partitioned_df.join(
            _replicate_hot_keys(right, key, hot, "_salt"), [key, "_salt"]
        ).drop("_salt")

    try:
        # The planner only reuses a cached DataFrame's partitioning once the cache is materialized.
        partitioned_df.count()
        yield join
    finally:
        partitioned_df.unpersist()


def salted_many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join `left` to a smaller `right`, handling hot keys on either or both sides."""
    if not fits_broadcast(right):
        # Spark's size estimate ignores filters, so materialize the input to get its actual size.
        right = materialize(right, "join-side")
    if fits_broadcast(right):
        return left.join(right, key)
    hot_left = find_hot_keys(left, key)
    hot_right = find_hot_keys(right, key)
    left = _replicate_hot_keys(
        _assign_salts(left, key, hot_left, "_left_salt"), key, hot_right, "_right_salt"
    )
    right = _replicate_hot_keys(
        _assign_salts(right, key, hot_right, "_right_salt"), key, hot_left, "_left_salt"
    )
    return left.join(right, [key, "_left_salt", "_right_salt"]).drop(
        "_left_salt", "_right_salt"
    )


@dataclass(frozen=True)
class Lookup:
    """A dimension lookup that joins the fact column `key` to `table_key` in `table`.

    `fields` maps each source column in `table` to its output name.
    """

    key: str
    table: DataFrame
    table_key: str
    fields: Mapping[str, str]

    def rows(self) -> DataFrame:
        """Select the join key and lookup fields, aliased to the names the fact table uses."""
        aliased_cols = (
            column(source).alias(name) for source, name in self.fields.items()
        )
        return self.table.select(column(self.table_key).alias(self.key), *aliased_cols)


def denormalize(facts_df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left join each lookup onto the fact table. Null or unmatched keys produce null fields."""
    joined_df = facts_df
    for lookup in lookups:
        lookup_df = lookup.rows()
        hot = () if fits_broadcast(lookup_df) else find_hot_keys(facts_df, lookup.key)
        joined_df = salted_join(joined_df, lookup_df, lookup.key, "left", hot)
    return joined_df


def join_columns_by_id(
    df: DataFrame, other_df: DataFrame, id_col: str, cols: Sequence[str]
) -> DataFrame:
    """Left join `cols` from `other_df` on `id_col`, which must be unique on both sides."""
    return df.join(other_df.select(*columns([id_col, *cols])), id_col, "left")


def _salt_count(df: DataFrame) -> int:
    return min(4 * shuffle_partitions(df.sparkSession), MAX_SALTS)


def _assign_salts(df: DataFrame, key: str, hot: Sequence, salt_col: str) -> DataFrame:
    """Assign a hash-based salt to rows with a hot or null key, and salt 0 to all other rows."""
    # Hashing the row position spreads out duplicate rows and, unlike a random number, is
    # deterministic across task retries.
    row_hash = F.hash(F.spark_partition_id(), _file_row_index(df), *columns(df.columns))
    needs_salt = column(key).isin(list(hot)) | column(key).isNull()
    return df.withColumn(
        salt_col,
        F.when(needs_salt, F.pmod(row_hash, F.lit(_salt_count(df)))).otherwise(0),
    )


def _file_row_index(df: DataFrame) -> Column:
    """Return each row's index in its Parquet file, or 0 if it was not read directly from one."""
    try:
        row_index = df.metadataColumn("_metadata")["row_index"]
        df.select(row_index)
    except AnalysisException:
        return F.lit(0)
    return row_index


def _replicate_hot_keys(
    df: DataFrame, key: str, hot: Sequence, salt_col: str
) -> DataFrame:
    """Replicate each hot-key row once per salt, so it matches any salt from `_assign_salts`."""
    max_salt = F.when(column(key).isin(list(hot)), _salt_count(df) - 1).otherwise(0)
    return df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), max_salt)))
