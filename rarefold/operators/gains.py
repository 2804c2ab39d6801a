"""Ranking metrics: gains curves, capture at review budgets, ROC-AUC and average precision.

A scored DataFrame has a `case_id`, a `score` and the true 0/1 label `is_event`. Cases are ranked
by descending score with ties broken by ascending id, so every metric is exact and deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefold.functions.columns import columns, indicator, named_struct
from rarefold.functions.numbers import (
    MONEY_TOTAL,
    as_money,
    decimal_literal,
    floor_div,
    ratio,
)
from rarefold.operators.ranking import running_totals, totals_at_ranks
from rarefold.runtime.scratch import materialize

_RISK_DESC_ORDER = ["safety", "case_id"]


def gains_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each case's `score_rank` and the cumulative share of cases and events at that rank."""
    ranked_df = running_totals(
        _prepare_cases(scored_df, by), _RISK_DESC_ORDER, by, ["events"]
    )
    return ranked_df.select(
        *columns(by),
        "case_id",
        F.col("rank").alias("score_rank"),
        *_cumulative_shares(),
    )


def gains_points(
    scored_df: DataFrame, num_points: int = 200, by: Sequence[str] = ()
) -> DataFrame:
    """Sample the gains curve at evenly spaced ranks from the first case to the last."""

    def evenly_spaced_ranks(n: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(num_points - 1)),
            lambda i: named_struct(
                point_no=i, rank=floor_div(i * (n - 1), max(num_points - 1, 1)) + 1
            ),
        )

    totals_df = totals_at_ranks(
        _prepare_cases(scored_df, by),
        _RISK_DESC_ORDER,
        evenly_spaced_ranks,
        by,
        ["events"],
    )
    return totals_df.select(*columns(by), "point_no", *_cumulative_shares())


def random_baseline(spark: SparkSession, num_points: int = 50) -> DataFrame:
    """Return the expected `gains_points` when cases are reviewed in random order."""
    share = F.col("id") / (num_points - 1)
    return spark.range(num_points, numPartitions=1).select(
        F.col("id").cast("int").alias("point_no"),
        share.alias("population_pct"),
        share.alias("gain_pct"),
    )


def capture_at(
    scored_df: DataFrame, budgets: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute capture metrics for reviewing the top `budget` fraction of cases, rounded up.

    Returns the number of cases `reviewed` and events `caught`, the recall (`capture`), its `lift`
    over random review, and the caught events' amount (`money_saved`) and its share of the total
    event amount (`money_capture`).
    """
    amount = as_money("amount" if "amount" in scored_df.columns else F.lit(0))
    event_amount = F.coalesce(
        F.when(F.col("is_event") == 1, amount), as_money(F.lit(0))
    )

    def cutoff_ranks(n: Column) -> Column:
        ranks = {
            float(budget): F.ceil(decimal_literal(budget) * n).cast("long")
            for budget in budgets
        }
        return F.array(
            *(named_struct(budget=budget, rank=rank) for budget, rank in ranks.items())
        )

    cases_df = _prepare_cases(scored_df, by, event_amount.alias("money"))
    capture_rate = ratio("cum_events", "total_events")
    return totals_at_ranks(
        cases_df, _RISK_DESC_ORDER, cutoff_ranks, by, ["events", "money"]
    ).select(
        *columns(by),
        "budget",
        F.col("rank").alias("reviewed"),
        F.col("cum_events").alias("caught"),
        capture_rate.alias("capture"),
        ratio(capture_rate, ratio("rank", "n")).alias("lift"),
        F.col("cum_money").cast(MONEY_TOTAL).alias("money_saved"),
        ratio("cum_money", "total_money").alias("money_capture"),
    )


def review_queue(scored_df: DataFrame, budget: float) -> DataFrame:
    """Return the top `budget` fraction of cases, rounded up, each with its `queue_position`.

    The label column is not required.
    """
    cases_df = scored_df.select("case_id", "score", (-F.col("score")).alias("safety"))
    queue_df = running_totals(
        cases_df, _RISK_DESC_ORDER, up_to=lambda n: F.ceil(decimal_literal(budget) * n)
    )
    return queue_df.select("case_id", F.col("rank").alias("queue_position"), "score")


def ranking_quality(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `cases`, `events`, the no-skill `base_rate`, exact `roc_auc` and `average_precision`.

    Tied scores count as one half in the ROC-AUC. Average precision is the stepwise sum over
    distinct scores; MLlib's area under the precision-recall curve interpolates, so it is higher.
    """
    grouped_by_score = _prepare_cases(scored_df, by).groupBy(*columns(by), "safety")
    score_counts_df = grouped_by_score.agg(
        F.count("*").alias("cases"), F.sum("events").alias("events")
    )
    ranked_df = running_totals(
        materialize(score_counts_df, "score-levels"),
        ["safety"],
        by,
        ["cases", "events"],
    )
    cases, events, cum_events = columns(["cases", "events", "cum_events"])
    totals_df = ranked_df.groupBy(*columns(by)).agg(
        F.sum(cases).alias("cases"),
        F.sum(events).alias("events"),
        F.sum((cases - events) * (cum_events - events / 2)).alias("ordered_pairs"),
        F.sum(events * ratio(cum_events, "cum_cases")).alias("precision_sum"),
    )
    return totals_df.select(
        *columns(by),
        cases,
        events,
        ratio(events, cases).alias("base_rate"),
        ratio("ordered_pairs", events.cast("double") * (cases - events)).alias(
            "roc_auc"
        ),
        ratio("precision_sum", events).alias("average_precision"),
    )


def _prepare_cases(
    scored_df: DataFrame, by: Sequence[str], *extra_cols: Column
) -> DataFrame:
    events = indicator(F.col("is_event") == 1).alias("events")
    return scored_df.select(
        *columns(by), "case_id", (-F.col("score")).alias("safety"), events, *extra_cols
    )


def _cumulative_shares() -> list[Column]:
    return [
        ratio("rank", "n").alias("population_pct"),
        ratio("cum_events", "total_events").alias("gain_pct"),
    ]
