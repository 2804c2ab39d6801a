"""Equal-width histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefold.functions.columns import columns
from rarefold.functions.numbers import ratio
from rarefold.operators.joins import null_safe_join
from rarefold.operators.shape import unpivot_numeric_columns
from rarefold.runtime.sizing import materialize_for_join


def histogram(
    df: DataFrame, cols: Sequence[str], bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute one histogram per `column_name` and group, each over its own value range.

    Returns one row per bin, including empty bins: `bin_no`, `bin_low`, `bin_high`, the count `n`,
    its `fraction` of the total and the `density`. The last bin includes the maximum, a zero-width
    range is padded by 0.5 on each side, and nulls are ignored.
    """
    values_df = unpivot_numeric_columns(df, cols, by)
    keys = ["column_name", *by]
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = materialize_for_join(
        values_df.groupBy(*columns(keys)).agg(
            (F.min("value") - padding).alias("_low"),
            (F.max("value") + padding).alias("_high"),
            F.count("*").alias("_total"),
        )
    )
    low = F.col("_low")
    span = F.col("_high") - F.col("_low")
    bin_no = F.col("bin_no")
    assigned_bin = F.least(
        F.floor(ratio((F.col("value") - low) * bins, span)), F.lit(bins - 1)
    )
    counts_df = (
        null_safe_join(values_df, ranges_df, keys)
        .groupBy(*columns(keys), assigned_bin.cast("int").alias("bin_no"))
        .agg(F.count("*").alias("n"))
    )
    all_bins_df = ranges_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    zero_filled_df = (
        all_bins_df.withColumn("n", F.lit(0))
        .unionByName(counts_df, allowMissingColumns=True)
        .groupBy(*columns(keys), "bin_no")
        .agg(*(F.max(name).alias(name) for name in ("_low", "_high", "_total", "n")))
    )
    fraction = ratio("n", "_total")
    return zero_filled_df.select(
        *columns(keys),
        bin_no,
        (low + bin_no * span / bins).alias("bin_low"),
        (low + (bin_no + 1) * span / bins).alias("bin_high"),
        "n",
        fraction.alias("fraction"),
        ratio(fraction, span / bins).alias("density"),
    )
