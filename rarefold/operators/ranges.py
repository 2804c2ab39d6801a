"""Split a sort order into ranges of roughly equal size.

Range boundaries are sampled and embedded in the query plan as literals. They affect how balanced
the ranges are but never the result. Retried tasks see the same boundaries, which
`repartitionByRange` does not guarantee.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

from rarefold.functions.columns import column, columns
from rarefold.runtime.session import shuffle_partitions

# The range count grows with sqrt(row count) up to this cap, or the shuffle partition count if larger.
USUAL_MAX_RANGES = 16_384
SAMPLES_PER_RANGE = 16


def with_range_no(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add an integer range ID that is non-decreasing in `order_by` order, nulls first.

    If the first column has many ties, the second column splits them further. Pass an approximate
    `row_count` to avoid counting the rows.
    """
    primary, *remaining = _sample_boundaries(
        df, order_by[:2], df.count() if row_count is None else row_count
    )
    bucketed_df = primary.with_place(df, output_col)
    if not remaining or len(primary.distinct) == len(primary.values):
        return bucketed_df

    # Index the cells of the 2D grid defined by the boundaries, then bucket the cells into ranges.
    secondary = remaining[0]
    grid_width = len(secondary.distinct) + 2
    primary_col = column(primary.name)
    boundary = F.get(primary.constant, F.col(output_col) - 1)
    tie_offset = F.when(primary_col < boundary, 0).when(
        primary_col == boundary, F.col("_minor")
    )
    cell_id = F.col(output_col).cast("long") * grid_width + tie_offset.otherwise(
        grid_width - 1
    )
    boundary_cells = [
        bisect_right(primary.distinct, major) * grid_width
        + bisect_right(secondary.distinct, minor)
        for major, minor in zip(primary.values, secondary.values, strict=True)
    ]
    bucketed_df = secondary.with_place(bucketed_df, "_minor")
    return _with_bucket(bucketed_df, cell_id, boundary_cells, output_col).drop("_minor")


@dataclass(frozen=True)
class _Boundaries:
    """Range boundary values for one column; `constant` is `distinct` as a Spark array."""

    name: str
    values: list
    distinct: list
    constant: Column

    def with_place(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the number of distinct boundary values at or below each row's value."""
        value = column(self.name)
        if isinstance(df.schema[self.name].dataType, NumericType):
            return _with_bucket(df, value, self.distinct, output_col)

        def binary_search_step(index: Column, stride: Column) -> Column:
            is_at_or_above = value >= F.get(self.constant, index + stride - 1)
            return F.when(is_at_or_above, index + stride).otherwise(index)

        strides = [
            2**power for power in reversed(range(len(self.distinct).bit_length() + 1))
        ]
        return df.withColumn(
            output_col, F.aggregate(F.lit(strides), F.lit(0), binary_search_step)
        )


def _sample_boundaries(
    df: DataFrame, cols: Sequence[str], row_count: int
) -> list[_Boundaries]:
    keys_df = df.select(*columns(cols)).toDF(
        *(f"k{index}" for index in range(len(cols)))
    )
    safe_row_count = max(row_count, 1)
    ranges_by_size = min(math.isqrt(safe_row_count) // 4, USUAL_MAX_RANGES)
    num_ranges = max(ranges_by_size, 64, shuffle_partitions(df.sparkSession))
    sample_df = keys_df.sample(
        min(1.0, SAMPLES_PER_RANGE * num_ranges / safe_row_count), seed=0
    ).dropna()
    sorted_keys = F.sort_array(F.collect_list(F.struct("*")))
    boundaries = F.filter(sorted_keys, lambda _, index: index % SAMPLES_PER_RANGE == 0)

    def build_boundary_struct(key: str) -> Column:
        distinct = F.sort_array(F.array_distinct(F.col("picked")[key]))
        return F.struct(F.col("picked")[key], distinct, F.to_json(distinct))

    boundary_row = (
        sample_df.agg(boundaries.alias("picked"))
        .select(*map(build_boundary_struct, keys_df.columns))
        .first()
    )
    return [
        _Boundaries(
            name, values, distinct, F.from_json(F.lit(json), ArrayType(field.dataType))
        )
        for name, field, (values, distinct, json) in zip(
            cols, keys_df.schema, boundary_row, strict=True
        )
    ]


def _with_bucket(
    df: DataFrame, value: Column, edges: Sequence, output_col: str
) -> DataFrame:
    """Add a bucket index. MLlib's compiled binary search is much faster than a higher-order function."""
    # Adding 0.0 normalizes -0.0 to 0.0: Spark sorts them as equal, but the binary search does not.
    inner_splits = sorted(
        {float(edge) + 0.0 for edge in edges if math.isfinite(edge)}
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *inner_splits, math.inf],
        inputCol="_number",
        outputCol="_bucket",
        handleInvalid="keep",
    )
    bucketed_df = bucketizer.transform(
        df.withColumn("_number", value.cast("double") + 0.0)
    )
    bucket = F.coalesce(F.col("_bucket").cast("int"), F.lit(0))
    return bucketed_df.withColumn(output_col, bucket).drop("_number", "_bucket")
