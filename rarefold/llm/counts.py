"""Collect the most frequent rows of a count table to the driver, up to a fixed row limit."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefold.runtime.scratch import materialize, release
from rarefold.runtime.sizing import collect_bounded

_BANDS_PER_DOUBLING = 4


def filter_frequent_rows(
    materialized: DataFrame, count: Column, limit: int
) -> DataFrame:
    """Return all rows if they fit in `limit`, otherwise those above the lowest count cutoff that fits.

    `count` must be positive. The cutoff comes from a log-scale histogram, which avoids a full sort.
    """
    bucket = F.floor(F.log2(count) * _BANDS_PER_DOUBLING)
    histogram = collect_bounded(
        materialized.groupBy(bucket).count(), 64 * _BANDS_PER_DOUBLING, "bands"
    )
    for bucket_id, num_rows in sorted(histogram, reverse=True):
        if (limit := limit - num_rows) < 0:
            return materialized.filter(bucket > bucket_id)
    return materialized


def collect_most_frequent(counts: DataFrame, count: Column, limit: int) -> pa.Table:
    """Materialize `counts` once and collect the result of `filter_frequent_rows` as an Arrow table."""
    materialized = materialize(counts, "counts")
    table = filter_frequent_rows(materialized, count, limit).toArrow()
    release(materialized)
    return table
