"""Test decision and ranking metrics on ten cases with hand-computed expected values."""

from decimal import Decimal

import pytest

from rarefold.operators import gains
from tests.support import make_df, collect_sorted

SCORES = [0.9, 0.8, 0.8, 0.5, 0.5, 0.3, 0.1, 0.1, 0.0, 0.0]
LABELS = [1, 0, 1, 1, 0, 0, 1, 0, 0, 0]
AMOUNTS = [500, 40, 300, 100, 20, 10, 100, 30, 5, 15]
THRESHOLDS = [0.05, 0.2, 0.5, 0.9]


@pytest.fixture
def scored(spark):
    schema = "case_id INT, score DOUBLE, is_event INT, amount DECIMAL(18,2)"
    return make_df(
        spark, schema, zip(range(1, 11), SCORES, LABELS, map(Decimal, AMOUNTS))
    )


def test_average_precision_uses_stepwise_sum(scored):
    metrics = gains.ranking_quality(scored).first()
    assert tuple(metrics) == pytest.approx((10, 4, 0.4, 0.770833, 0.691667), abs=1e-6)


def test_ranking_metrics_are_null_for_single_class(scored):
    assert collect_sorted(gains.ranking_quality(scored.filter("is_event = 0"))) == [
        (6, 0, 0.0, None, None)
    ]


def test_gains_points_repeat_ranks_for_small_input(scored):
    points = collect_sorted(gains.gains_points(scored, 28))
    assert [point[1:] for point in points[::9]] == [
        (0.1, 0.25),
        (0.4, 0.75),
        (0.7, 1),
        (1, 1),
    ]
    assert [point[0] for point in points] == list(range(28))


def test_budgets_are_rounded_up_in_decimal_arithmetic(scored):
    captured = gains.capture_at(scored, [0.01, 0.7]).select(
        "budget", "reviewed", "money_saved"
    )
    assert collect_sorted(captured) == [(0.01, 1, 500), (0.7, 7, 1000)]


def test_review_queue_breaks_ties_by_id(scored):
    assert collect_sorted(gains.review_queue(scored.drop("is_event"), 0.2)) == [
        (1, 1, 0.9),
        (2, 2, 0.8),
    ]
