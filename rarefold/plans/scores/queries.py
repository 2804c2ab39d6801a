"""Queries on backtest scores, which have one row per case and model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefold.functions.columns import named_struct
from rarefold.functions.numbers import as_double
from rarefold.operators import gains
from rarefold.operators.calibration import calibrate
from rarefold.sources.tables import read_table

MODEL_KEYS = ("model_name",)
CAPTURE_BUDGETS = (0.005, 0.01, 0.02, 0.09, 0.10)
EXPECTED_LOSS_BUDGETS = (0.005, 0.02, 0.10)


def score_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC-AUC and average precision, with the no-skill baseline."""
    return gains.ranking_quality(_read_scored_cases(spark, data_dir), MODEL_KEYS)


def score_gains_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's risk rank and the cumulative share of events captured at that rank."""
    return gains.gains_curve(_read_scored_cases(spark, data_dir), MODEL_KEYS)


def score_capture_at_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event capture rate, by count and by amount, at each review budget."""
    capture_rates = gains.capture_at(
        _read_scored_cases(spark, data_dir), CAPTURE_BUDGETS, MODEL_KEYS
    )
    return capture_rates.drop("money_saved")


def score_expected_loss_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare savings per review budget when ranking by score vs. expected loss (score * amount)."""
    rankings = F.array(
        named_struct(ranking="score", score=F.col("score")),
        named_struct(
            ranking="expected_loss", score=F.col("score") * as_double("amount")
        ),
    )
    with_amount = _read_scored_cases(spark, data_dir).filter(
        F.col("amount").isNotNull()
    )
    scores_by_ranking = with_amount.select(
        "model_name", "case_id", "is_event", "amount", F.inline(rankings)
    )
    capture_rates = gains.capture_at(
        scores_by_ranking, EXPECTED_LOSS_BUDGETS, ["model_name", "ranking"]
    )
    saved_pct = F.coalesce("money_capture", F.lit(0.0)).alias("saved_pct")
    return capture_rates.select(
        "model_name",
        "ranking",
        "budget",
        "reviewed",
        "caught",
        "money_saved",
        saved_pct,
    )


def credit_review_queue(
    spark: SparkSession,
    data_dir: str,
    model: str = "credit_boosted",
    budget: float = 0.1,
) -> DataFrame:
    """Return the riskiest `budget` fraction of the credit portfolio, ranked by contact priority."""
    return gains.review_queue(
        _read_scored_cases(spark, data_dir).filter(F.col("model_name") == model), budget
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's scores to event probabilities that are comparable across models."""
    return calibrate(_read_scored_cases(spark, data_dir), MODEL_KEYS)


def _read_scored_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_cases")
