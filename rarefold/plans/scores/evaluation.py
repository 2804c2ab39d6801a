"""Evaluation reports that compare newly trained models on the held-out test set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefold.operators import gains, thresholds
from rarefold.plans.scores.decisions import gains_with_baseline
from rarefold.runtime.reporting import log_summary
from rarefold.runtime.session import run_concurrently
from rarefold.sources.outputs import write_model, write_parquet, write_report

REVIEW_BUDGET = 0.1

_MODEL_KEYS = ("model_name",)


def store_models_and_scores(
    models: Mapping[str, PipelineModel], test_scores: DataFrame, out_dir: str
) -> DataFrame:
    """Save each model as `<name>_model`, write `test_scores`, and return the saved scores."""
    write_jobs = {
        f"{name}_model": partial(write_model, model, out_dir, f"{name}_model")
        for name, model in models.items()
    }
    write_jobs["test_scores"] = partial(
        write_parquet, test_scores, out_dir, "test_scores"
    )
    return run_concurrently(test_scores.sparkSession, write_jobs)["test_scores"]


def evaluate_models(
    scored: DataFrame, threshold_grid: Sequence[float], out_dir: str
) -> DataFrame:
    """Return each model's ranking metrics, best-F1 grid threshold and top-decile capture rate.

    Writes the result as the `model_comparison` CSV, along with the `threshold_table` for the grid,
    the `classification_report` at the best threshold, and the `gains_curve`.
    """
    results = run_concurrently(
        scored.sparkSession,
        {
            "quality": lambda: gains.ranking_quality(scored, _MODEL_KEYS),
            "cut_off": lambda: _report_thresholds(scored, threshold_grid, out_dir),
            "capture": lambda: gains.capture_at(scored, [REVIEW_BUDGET], _MODEL_KEYS),
            "gains": lambda: write_report(
                gains_with_baseline(scored), out_dir, "gains_curve"
            ),
        },
    )
    joined = results["quality"].join(results["cut_off"], "model_name")
    comparison = joined.join(results["capture"], "model_name").select(
        "model_name",
        F.col("cases").alias("test_rows"),
        "base_rate",
        "roc_auc",
        "average_precision",
        F.col("threshold").alias("best_threshold"),
        "precision",
        "recall",
        F.col("capture").alias("top_tenth_capture"),
    )
    report = write_report(comparison, out_dir, "model_comparison")
    log_summary("Held-out quality; base_rate is the precision of no skill", report)
    return report


def _report_thresholds(
    scored: DataFrame, threshold_grid: Sequence[float], out_dir: str
) -> DataFrame:
    sweep = thresholds.threshold_sweep(scored, threshold_grid, _MODEL_KEYS)
    metrics = sweep.drop("money_at_stake", "money_lost", "saved_pct")
    best = thresholds.best_threshold(
        write_report(metrics, out_dir, "threshold_table"), _MODEL_KEYS
    )
    class_metrics = thresholds.classification_report(best, _MODEL_KEYS)
    write_report(class_metrics, out_dir, "classification_report")
    return best.select("model_name", "threshold", "precision", "recall")
