"""Data profiling: null counts, distributions and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
)

from rarefold.functions.columns import column, columns, named_struct
from rarefold.functions.numbers import as_double, ratio
from rarefold.operators.joins import null_safe_join
from rarefold.operators.quantiles import quantiles, unpivot_with_ranges
from rarefold.operators.ranking import RANGE, ROWS
from rarefold.operators.shape import aggregate_to_rows
from rarefold.runtime.sizing import materialize_for_join

WHISKER_IQR_FACTOR = 1.5

_TYPE_CATEGORIES = (
    (IntegralType, "integer"),
    (DecimalType, "decimal"),
    (FractionalType, "float"),
    (StringType, "text"),
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return `kind`, `row_count`, `non_null`, `nulls` and `null_share` for each column."""
    column_stats = []
    for field in df.schema:
        kind = _type_category(field.dataType)
        non_null_count = F.count(
            as_double(field.name) if kind == "float" else column(field.name)
        )
        column_stats.append(
            named_struct(
                column_name=field.name,
                kind=kind,
                row_count=F.count("*"),
                non_null=non_null_count,
            )
        )
    return (
        aggregate_to_rows(df, column_stats)
        .withColumn("nulls", F.col("row_count") - F.col("non_null"))
        .withColumn("null_share", ratio("nulls", "row_count"))
    )


def describe(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), total: str | None = None
) -> DataFrame:
    """Compute `n`, `mean`, sample `std`, min, max and quartiles per `column_name` and group.

    Groups with no values are omitted. The data is scanned three times: to find range boundaries,
    to aggregate each range, and to read the few ranges that contain a quartile. Moments are pooled
    from the per-range moments. `total` adds a rollup group of that name, pooled from the other
    groups, to the last `by` column, which must be a string column.
    """

    def with_total(input_df: DataFrame) -> DataFrame:
        if total is None:
            return input_df
        return input_df.withColumn(
            by[-1], F.explode(F.array(column(by[-1]), F.lit(total)))
        )

    values_df = unpivot_with_ranges(df, cols, by)
    keys = ["column_name", *by]
    range_stats_df = materialize_for_join(
        values_df.groupBy(*columns(keys), RANGE).agg(
            F.count("*").alias(ROWS),
            F.avg("value").alias("centre"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    row_count = F.col(ROWS)
    group_window = Window.partitionBy(*columns(keys))
    mean = F.sum(row_count * F.col("centre")).over(group_window) / F.sum(
        row_count
    ).over(group_window)
    sum_of_squares = F.sum(
        row_count * (F.col("variance") + (F.col("centre") - F.col("mean")) ** 2)
    )
    sum_of_squares = F.when(F.min("low") < F.max("high"), sum_of_squares).otherwise(0.0)
    moments_df = (
        with_total(range_stats_df)
        .withColumn("mean", mean)
        .groupBy(*columns(keys), "mean")
        .agg(
            F.sqrt(ratio(sum_of_squares, F.sum(row_count) - 1)).alias("std"),
            F.min("low").alias("minimum"),
            F.max("high").alias("maximum"),
        )
    )
    range_counts_df = (
        with_total(range_stats_df)
        .groupBy(*columns(keys), RANGE)
        .agg(F.sum(row_count).alias(ROWS))
    )
    probabilities = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    quartiles_df = quantiles(
        with_total(values_df), "value", probabilities, keys, range_counts_df
    )
    return null_safe_join(quartiles_df, moments_df, keys).select(
        *columns(keys), "n", "mean", "std", "minimum", "p25", "p50", "p75", "maximum"
    )


def box_stats(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Compute exact quartiles and box plot whiskers within 1.5 IQR per `column_name` and group."""
    values_df = unpivot_with_ranges(df, cols, by)
    keys = ["column_name", *by]
    quartiles_df = quantiles(
        values_df, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, keys
    )
    value, q1, q3 = columns(["value", "q1", "q3"])
    max_whisker_length = WHISKER_IQR_FACTOR * (q3 - q1)
    return (
        null_safe_join(values_df, materialize_for_join(quartiles_df), keys)
        .groupBy(*columns(quartiles_df.columns))
        .agg(
            F.least(F.min(F.when(value >= q1 - max_whisker_length, value)), q1).alias(
                "whisker_low"
            ),
            F.greatest(
                F.max(F.when(value <= q3 + max_whisker_length, value)), q3
            ).alias("whisker_high"),
        )
        .select(
            *columns(keys), "n", "whisker_low", "q1", "median", "q3", "whisker_high"
        )
    )


def correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the Pearson matrix in long format: `column_a`, `column_b`, `n` and `correlation`.

    Each column pair uses the rows where both are non-null, and its correlation is null if either
    is constant on those rows. A single scan aggregates rows by null pattern; each pair then pools
    the patterns in which both of its columns are non-null.
    """
    pair_stats_df = _null_pattern_pair_stats(_null_pattern_stats(df, cols))

    def pool_comoment(within_col: str, first_side: str, second_side: str) -> Column:
        between_term = F.col(f"shift_{first_side}") * F.col(f"shift_{second_side}")
        return F.sum(F.col("n") * (F.col(within_col) + between_term))

    denominator = F.sqrt(
        pool_comoment("x.variance", "x", "x") * pool_comoment("y.variance", "y", "y")
    )
    both_vary = (F.min("x.low") < F.max("x.high")) & (F.min("y.low") < F.max("y.high"))
    unclipped = ratio(pool_comoment("covariance", "x", "y"), denominator)
    pearson = F.when(both_vary, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), unclipped)))
    correlations_df = pair_stats_df.groupBy("cell").agg(
        F.sum("n").alias("n"), pearson.alias("correlation")
    )
    all_pairs_df = (
        df.sparkSession.range(1, numPartitions=1)
        .select(F.posexplode(F.lit(list(cols))).alias("a", "column_a"))
        .select("*", F.posexplode(F.lit(list(cols))).alias("b", "column_b"))
        .select("column_a", "column_b", _unordered_pair_key())
    )
    return (
        all_pairs_df.join(correlations_df, "cell", "left").drop("cell").fillna(0, "n")
    )


def _null_pattern_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute summary statistics and covariances per null pattern and non-null column `a`.

    Covariance is symmetric, so each column is paired only with itself and the next half of the
    columns, wrapping around at the end.
    """
    aliases = [f"c{i}" for i in range(len(cols))]
    null_pattern = F.concat(
        *(F.when(F.col(name).isNull(), "-").otherwise("+") for name in aliases)
    )
    column_stats = named_struct(
        mean=F.avg("v"), variance=F.covar_pop("v", "v"), low=F.min("v"), high=F.max("v")
    )
    offsets = range(1, len(cols) // 2 + 1)
    paired_values = [
        F.col("v"),
        *(F.col("row")[(F.col("a") + offset) % len(cols)] for offset in offsets),
    ]
    return (
        df.select(*map(as_double, cols))
        .toDF(*aliases)
        .select(null_pattern.alias("pattern"), F.array(*aliases).alias("row"))
        .select("*", F.posexplode("row").alias("a", "v"))
        .dropna(subset="v")
        .groupBy("pattern", "a")
        .agg(
            F.count("*").alias("n"),
            column_stats.alias("own"),
            F.array(*(F.covar_pop("v", other) for other in paired_values)).alias(
                "covariances"
            ),
        )
    )


def _null_pattern_pair_stats(pattern_stats_df: DataFrame) -> DataFrame:
    """Combine both columns' statistics for each null pattern and column pair.

    Also adds the deviation of each column's mean from its pooled mean for that pair.
    """
    covariance = F.get(
        "covariances", F.pmod(F.col("b") - F.col("a"), F.length("pattern"))
    )
    pair_stats_df = (
        pattern_stats_df.select(
            "*", F.posexplode(F.split("pattern", "")).alias("b", "known")
        )
        .filter(F.col("known") == "+")
        .groupBy("pattern", "n", _unordered_pair_key())
        .agg(
            F.min_by("own", "a").alias("x"),
            F.max_by("own", "a").alias("y"),
            F.max(covariance).alias("covariance"),
        )
    )
    n = F.col("n")
    pair_window = Window.partitionBy("cell")

    def subtract_pooled_mean(mean: Column) -> Column:
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    return pair_stats_df.withColumns(
        {f"shift_{side}": subtract_pooled_mean(F.col(f"{side}.mean")) for side in "xy"}
    )


def _unordered_pair_key() -> Column:
    return F.sort_array(F.array("a", "b")).alias("cell")


def _type_category(data_type: DataType) -> str:
    matches = (
        category
        for base_type, category in _TYPE_CATEGORIES
        if isinstance(data_type, base_type)
    )
    return next(matches, data_type.typeName())
