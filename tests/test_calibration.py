"""Test isotonic calibration against the min-max formula."""

import numpy as np

from rarefold.operators.calibration import calibrate
from rarefold.plans.scores.queries import score_calibration
from tests.support import assert_same_rows, make_df

SCHEMA = "model STRING, score DOUBLE, is_event INT"


def test_probabilities_match_min_max_formula(spark):
    rng = np.random.default_rng(0)
    rows = []
    expected = []
    for model, slope in (("rising", 1), ("falling", -1), (None, 0)):
        scores = rng.integers(300, size=900) / 300
        events = rng.random(900) < 0.5 + slope * (scores - 0.5)
        rows += zip([model] * 900, scores, events.astype(int))
        unique_scores, inverse, case_counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        event_counts = np.bincount(inverse, events).astype(int)
        cum_cases, cum_events = (
            np.r_[0, values.cumsum()] for values in (case_counts, event_counts)
        )
        for i, score in enumerate(unique_scores):
            low, high = slice(i + 1), slice(i + 1, None)
            means = (cum_events[high] - cum_events[low, None]) / (
                cum_cases[high] - cum_cases[low, None]
            )
            row_values = (
                score,
                case_counts[i],
                event_counts[i],
                means.min(axis=1).max(),
            )
            expected.append((model, *(value.item() for value in row_values)))
    assert_same_rows(
        calibrate(make_df(spark, SCHEMA, rows), ["model"]).collect(), expected
    )
    assert calibrate(make_df(spark, SCHEMA, []), ["model"]).collect() == []


def test_calibrated_probabilities_match_observed_event_rates(spark, rough_dir):
    calibrated = score_calibration(spark, rough_dir).toPandas().sort_values("score")
    pools = calibrated.groupby(["model_name", "probability"], as_index=False).sum()
    assert (pools.events / pools.cases == pools.probability).all()
    assert calibrated.groupby("model_name").probability.is_monotonic_increasing.all()
