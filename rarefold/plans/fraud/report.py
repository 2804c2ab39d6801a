"""Aggregate tables for the stakeholder report. Individual payments and cases are never exported."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefold.functions.dates import cycle_position
from rarefold.functions.numbers import as_double, money_sum_or_zero
from rarefold.operators.rates import event_rate_by
from rarefold.operators.shape import union_with_tag
from rarefold.plans.scores.decisions import (
    FRAUD_GRIDS,
    gains_with_baseline,
    money_sweep,
)
from rarefold.runtime.session import run_concurrently
from rarefold.sources.outputs import write_report


def type_stats(txns: DataFrame) -> DataFrame:
    """Return the labelled payment count, fraud count and fraud fraction per transaction type."""
    by_type = event_rate_by(txns, ["txn_type"], "is_fraud")
    return by_type.withColumnsRenamed(
        {"labelled": "total", "events": "fraud", "rate": "fraud_pct"}
    )


def hourly_stats(txns: DataFrame) -> DataFrame:
    """Return the labelled payment count, fraud count and fraud fraction per hour of day."""
    txns_with_hour = txns.withColumn("hour_of_day", cycle_position("step"))
    return event_rate_by(
        txns_with_hour, ["hour_of_day"], "is_fraud"
    ).withColumnsRenamed(
        {"labelled": "total_tx", "events": "fraud_tx", "rate": "fraud_pct"}
    )


def holdout_stats(scored: DataFrame) -> DataFrame:
    """Return the row count, fraud count and fraud amount of the holdout set all fraud models share."""
    is_fraud = F.col("is_event") == 1
    return scored.filter(F.col("model_name") == next(iter(FRAUD_GRIDS))).agg(
        F.count("*").alias("test_rows"),
        F.count_if(is_fraud).alias("test_frauds"),
        money_sum_or_zero(F.when(is_fraud, F.col("amount"))).alias("money_at_stake"),
    )


def validate_fraud_scores(scored: DataFrame) -> DataFrame:
    """Raise if no fraud model has scores, as the threshold sweep and gains curve would be empty."""
    if scored.filter(F.col("model_name").isin(list(FRAUD_GRIDS))).isEmpty():
        raise ValueError(f"The scores hold no case of the models {list(FRAUD_GRIDS)}")
    return scored


def export_report(
    txns: DataFrame, scored: DataFrame, out_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the four CSV report tables in `out_dir` and return them as read back."""
    fraud_scores = scored.filter(F.col("model_name").isin(list(FRAUD_GRIDS)))
    table_builders = {
        "type_stats": lambda: type_stats(txns),
        "hourly_stats": lambda: hourly_stats(txns),
        "threshold_sweep": lambda: money_sweep(fraud_scores).withColumnRenamed(
            "threshold", "thr"
        ),
        "gains_curve": lambda: gains_with_baseline(fraud_scores),
    }

    def export_table(name: str) -> DataFrame:
        return write_report(table_builders[name](), out_dir, name)

    return run_concurrently(
        txns.sparkSession,
        {name: partial(export_table, name) for name in table_builders},
    )


def combine_report_metrics(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the `export_report` tables in long format: report, series, point, measure, figure."""
    model = F.col("model_name")
    threshold_pct = F.round(F.col("thr") * 100)
    dimensions = {
        "type_stats": (F.col("txn_type"), F.lit(0)),
        "hourly_stats": (F.lit("all"), F.col("hour_of_day")),
        "threshold_sweep": (model, threshold_pct),
        "gains_curve": (model, F.col("point_no")),
        "holdout": (F.lit("all"), F.lit(0)),
    }
    return union_with_tag(
        {
            name: _unpivot_metrics(table, *dimensions[name])
            for name, table in tables.items()
        },
        "report",
    )


def _unpivot_metrics(table: DataFrame, series: Column, point: Column) -> DataFrame:
    metric_names = table.drop(
        "txn_type", "hour_of_day", "model_name", "point_no"
    ).columns
    value_cols = [as_double(name).alias(name) for name in metric_names]
    id_cols = [series.alias("series"), point.cast("int").alias("point")]
    return table.unpivot(id_cols, value_cols, "measure", "figure")
