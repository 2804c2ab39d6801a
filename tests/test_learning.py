"""Tests for shared-pass learners against single-model reference implementations on synthetic data."""

import numpy as np
import pytest
from rarefold.learning.isolation import IsolationForest
from tests.support import make_df

FOLDS = 3


def collect_predictions(best_model, examples):
    return (
        best_model.predict(examples.rows)
        .toPandas()
        .sort_values("id")
        .predicted.to_numpy()
    )


def cross_val_accuracy(fit_and_predict, x, y):
    test_masks = (np.arange(len(x)) % FOLDS == fold for fold in range(FOLDS))
    return np.mean(
        [
            (fit_and_predict(x[~mask], y[~mask], x[mask]) == y[mask]).mean()
            for mask in test_masks
        ]
    )


def standardise(x):
    return (x - x.mean(axis=0)) / x.std(axis=0)


def recursive_tree(criterion, max_depth, min_leaf, min_split):
    """Return a fit-and-predict function for a recursively built, single-feature decision tree."""

    def impurity(labels):
        class_probs = np.array(
            [prob for prob in (labels.mean(), 1 - labels.mean()) if prob]
        )
        return (
            len(labels)
            * class_probs
            @ (-np.log2(class_probs) if criterion == "entropy" else 1 - class_probs)
        )

    def predict(x, y, x_test, depth=0):
        thresholds = [
            t for t in np.unique(x) if min((x <= t).sum(), (x > t).sum()) >= min_leaf
        ]
        if (
            depth == max_depth
            or len(y) < min_split
            or not thresholds
            or y.all()
            or not y.any()
        ):
            return np.full(len(x_test), y.mean() > 0.5)
        threshold = min(
            thresholds, key=lambda t: round(impurity(y[x <= t]) + impurity(y[x > t]), 9)
        )
        left, right = (
            predict(x[mask], y[mask], x_test, depth + 1)
            for mask in (x <= threshold, x > threshold)
        )
        return np.where(x_test <= threshold, left, right)

    return predict


def test_isolation_forest_scores_outlier_highest(spark):
    x = np.vstack([[8.0, -8.0], np.random.default_rng(9).normal(size=(150, 2))])
    df = make_df(spark, "id BIGINT, x ARRAY<DOUBLE>", enumerate(x))
    forest = IsolationForest.fit(df, "id", "x", seed=0, trees=30)
    scores = df.select(forest.score("x")).toPandas().iloc[:, 0]
    assert scores.argmax() == 0 and scores[0] > 0.75 and 0.35 < scores.median() < 0.5
