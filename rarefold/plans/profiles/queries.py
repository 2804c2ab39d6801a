"""Data profiling queries for the payment, borrower and flight tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefold.functions.columns import named_struct
from rarefold.functions.numbers import approx_distinct_count
from rarefold.operators import profile
from rarefold.operators.histograms import histogram
from rarefold.operators.quantiles import approximate_quantiles
from rarefold.operators.shape import unpivot_columns, numeric_columns, union_with_tag
from rarefold.operators.splits import sample_exactly
from rarefold.runtime.session import run_concurrently
from rarefold.runtime.sizing import repartition_small_scan
from rarefold.sources.tables import read_table

# Maps each classification table to its (ID column, label column).
LABELLED_TABLES = {
    "wallet_txns": ("txn_id", "is_fraud"),
    "borrowers": ("borrower_id", "defaulted"),
}
MONEY_COLUMNS = (
    "amount",
    "old_balance_orig",
    "new_balance_orig",
    "old_balance_dest",
    "new_balance_dest",
)
SCATTER_POINTS_PER_CLASS = 5000


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column types and missing values for the three main tables."""
    table_names = (*LABELLED_TABLES, "flight_records")
    profiles = {
        name: profile.profile_columns(read_table(spark, data_dir, name))
        for name in table_names
    }
    return union_with_tag(profiles, "table_name")


def numeric_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles of numeric columns, overall and per class."""

    def summarize(df: DataFrame, numeric_cols: list[str], label_col: str) -> DataFrame:
        segmented = df.withColumn("segment", F.col(label_col).cast("string"))
        stats = profile.describe(segmented, numeric_cols, ["segment"], total="all")
        key_structs = [
            named_struct(column_name=c, segment=s)
            for c in numeric_cols
            for s in ("all", "0", "1")
        ]
        all_keys = spark.range(1, numPartitions=1).select(
            F.inline(F.array(*key_structs))
        )
        return all_keys.join(stats, ["column_name", "segment"], "left").fillna(0, "n")

    return _analyse_labelled_tables(spark, data_dir, summarize)


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations per table to reveal target leakage and shared sentinel codes."""
    return _analyse_labelled_tables(
        spark,
        data_dir,
        lambda df, numeric_cols, _: profile.correlation(df, numeric_cols),
    )


def column_histograms(spark: SparkSession, data_dir: str, bins: int = 500) -> DataFrame:
    """Compute fine-grained numeric histograms to reveal long tails and sentinel code clusters."""

    def compute_histograms(df: DataFrame, numeric_cols: list[str], _: str) -> DataFrame:
        return histogram(df, numeric_cols, bins).drop("fraction", "density")

    return _analyse_labelled_tables(spark, data_dir, compute_histograms)


def txn_class_histograms(
    spark: SparkSession, data_dir: str, bins: int = 200
) -> DataFrame:
    """Compute time and amount histograms, scaled separately for fraud and legitimate payments."""
    payments = _read_labelled_payments(spark, data_dir)
    return histogram(payments, ["step", "amount"], bins, ["is_fraud"]).drop("bin_high")


def txn_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of amount vs. time, stratified by class to keep fraud visible."""
    points = _read_labelled_payments(spark, data_dir).select(
        "txn_id", "step", "amount", "is_fraud"
    )
    with_amount = points.filter(F.col("amount").isNotNull())
    sample = sample_exactly(
        with_amount, "txn_id", SCATTER_POINTS_PER_CLASS, seed=1, per="is_fraud"
    )
    return sample.drop("draw_no")


def txn_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of amounts and balances per class in a single pass."""
    unpivoted = unpivot_columns(
        _read_labelled_payments(spark, data_dir), MONEY_COLUMNS, ["is_fraud"]
    )
    return approximate_quantiles(
        unpivoted, "value", (25, 50, 75, 95), ["column_name", "is_fraud"]
    )


def txn_distinct_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders and recipients per payment type and class to show account reuse."""
    grouped = read_table(spark, data_dir, "wallet_txns").groupBy("txn_type", "is_fraud")
    return grouped.agg(
        F.count("*").alias("total_tx"),
        approx_distinct_count("name_orig").alias("senders"),
        approx_distinct_count("name_dest").alias("recipients"),
    )


def _read_labelled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wallet_txns").filter(
        F.col("is_fraud").isin(0, 1)
    )


def _analyse_labelled_tables(
    spark: SparkSession,
    data_dir: str,
    analyse: Callable[[DataFrame, list[str], str], DataFrame],
) -> DataFrame:
    """Run `analyse(df, numeric_cols, label_col)` on each labelled table and union the results.

    The ID column is dropped before the analysis.
    """

    def analyse_table(name: str) -> DataFrame:
        id_col, label_col = LABELLED_TABLES[name]
        df = read_table(spark, data_dir, name).drop(id_col)
        return analyse(repartition_small_scan(df), numeric_columns(df), label_col)

    results = run_concurrently(
        spark, {name: partial(analyse_table, name) for name in LABELLED_TABLES}
    )
    return union_with_tag(results, "table_name")
