"""Train and compare credit default models, and score a portfolio."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefold.learning.pipelines import (
    ForestSize,
    RandomForest,
    boosted_trees,
    fit_pipelines,
    score_cases,
    with_score,
)
from rarefold.operators.rates import event_rate_by
from rarefold.operators.splits import assign_holdout
from rarefold.operators.thresholds import apply_threshold, threshold_sweep
from rarefold.plans.credit.cleaning import BorrowerCleaner, clean_borrowers
from rarefold.plans.scores import decisions
from rarefold.plans.scores.evaluation import evaluate_models, store_models_and_scores
from rarefold.runtime import folders
from rarefold.runtime.reporting import log_summary
from rarefold.runtime.scratch import materialize
from rarefold.sources.outputs import write_model

TEST_FRACTION = 0.3
SEED = 42


def split_borrowers(borrowers_df: DataFrame) -> DataFrame:
    """Add an `is_test` flag for a stratified train/test split."""
    split_df = assign_holdout(
        borrowers_df, "borrower_id", TEST_FRACTION, SEED, stratify="defaulted"
    )
    log_summary(
        "Size and default rate of the split",
        event_rate_by(split_df, ["is_test"], "defaulted"),
    )
    return split_df


def train_models(
    split_df: DataFrame,
    model_names: Sequence[str] = ("forest", "boosted"),
    forest: ForestSize = ForestSize(),
) -> dict[str, PipelineModel]:
    """Fit pipelines that score raw borrowers, computing all statistics from the training set."""
    estimators = {
        "forest": RandomForest(trees=100, seed=SEED, size=forest),
        "boosted": boosted_trees(
            trees=400, depth=4, rate=0.05, sampling=0.9, seed=SEED
        ),
    }
    train_df = split_df.filter(~F.col("is_test"))
    cleaner = BorrowerCleaner.learn(train_df)
    feature_cols = (
        clean_borrowers(split_df, cleaner)
        .drop("borrower_id", "defaulted", "is_test")
        .columns
    )
    selected_estimators = {name: estimators[name] for name in model_names}
    return fit_pipelines(
        train_df,
        "borrower_id",
        feature_cols,
        "defaulted",
        selected_estimators,
        [cleaner],
    )


def run_default_study(
    borrowers_df: DataFrame, out_dir: str, forest: ForestSize = ForestSize()
) -> DataFrame:
    """Train both models and return their comparison on the same test set.

    Writes the models, `test_scores` and the `evaluate_models` reports to `out_dir`.
    """
    split_df = split_borrowers(borrowers_df)
    models = train_models(split_df, forest=forest)
    test_scores_df = score_cases(
        split_df.filter("is_test"), models, "borrower_id", "defaulted"
    )
    scored_df = store_models_and_scores(models, test_scores_df, out_dir)
    return evaluate_models(scored_df, decisions.FINE_GRID, out_dir)


def train_and_score_forest(
    borrowers_df: DataFrame, forest: ForestSize = ForestSize()
) -> DataFrame:
    """Train the random forest and return `score` and `flagged` for every borrower."""
    split_df = split_borrowers(borrowers_df)
    threshold = decisions.OPERATING_THRESHOLDS["credit_forest"]
    scored_df = with_score(
        split_df, train_models(split_df, ["forest"], forest)["forest"]
    )
    scored_df = materialize(
        scored_df.select("borrower_id", "defaulted", "is_test", "score"), "scores"
    )
    test_df = scored_df.filter("is_test").withColumnRenamed("defaulted", "is_event")
    metrics_df = threshold_sweep(test_df, [threshold]).select(
        "flagged_pct", "precision", "recall"
    )
    log_summary(
        f"Review load and quality on held-out borrowers at {threshold}", metrics_df
    )
    return apply_threshold(scored_df, threshold)


def train_portfolio_model(split_df: DataFrame, model_dir: str) -> PipelineModel:
    """Fit and save the boosted model, including its cleaning stage, for `score_portfolio`."""
    model = train_models(split_df, ["boosted"])["boosted"]
    write_model(model, model_dir, "boosted_model")
    return model


def score_portfolio(borrowers_df: DataFrame, model_dir: str) -> DataFrame:
    """Add `score` and `flagged` to raw borrowers using the saved model. No label is required."""
    scored_df = with_score(
        borrowers_df, PipelineModel.load(folders.join_path(model_dir, "boosted_model"))
    )
    return apply_threshold(scored_df, decisions.OPERATING_THRESHOLDS["credit_boosted"])
