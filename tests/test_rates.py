"""Tests for rates, ledger checks and lift on small synthetic datasets with hand-computed results."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from rarefold.operators import frequencies, ledger, outliers, profile, rates
from rarefold.plans.fraud import ledger as study
from rarefold.plans.fraud import report
from tests.support import assert_same_rows, make_df


@pytest.fixture(scope="module")
def log(spark):
    schema = """step INT, txn_type STRING, amount DECIMAL(18,2), name_orig STRING, name_dest STRING,
        before DECIMAL(18,2), after DECIMAL(18,2), is_fraud INT, is_flagged INT"""
    rows = [
        (1, "TRANSFER", D(200_000), "C1", "C2", D(200_000), D(0), 1, 0),
        (25, "TRANSFER", D(400_000), "C2", "M1", D(400_000), D("0.01"), 1, 1),
        (24, "TRANSFER", D(300_000), "C2", "C3", D(300_000), D(4), 0, 0),
        (1, "PAYMENT", D(100_000), "C2", "M1", D(100_000), D(1), 0, 0),
        (0, "PAYMENT", None, "C2", None, D(1), D(1), None, 0),
    ]
    return make_df(spark, schema, rows)


@pytest.fixture(scope="module")
def values(spark):
    return make_df(
        spark, "x DOUBLE, y INT", [(0, 0), (1, 0), (2, 1), (2, 0), (5, 1), (None, 1)]
    )


def assert_rows(actual_df, *expected):
    assert_same_rows(actual_df.collect(), expected)


def test_loss_percentages_are_relative_to_segment_and_legitimate_volume(log):
    assert_rows(
        rates.loss_by_segment(log, ["txn_type"], "is_fraud", "amount"),
        ("PAYMENT", 2, 0, D(0), D(100_000), None, None),
        ("TRANSFER", 3, 2, D("66.6667"), D(900_000), D(600_000), D("66.6667")),
    )
    assert_rows(
        rates.portfolio_loss(log, "is_fraud", "amount"),
        (D(600_000), D(400_000), D(150)),
    )


def test_null_labels_are_counted_in_cycle_rates_but_not_in_report(log):
    hourly_df = rates.event_rate_by_cycle(log, "step", "is_fraud")
    assert_rows(hourly_df, (0, 2, 0, D(0)), (1, 3, 2, D("66.6667")))
    assert_rows(report.hourly_stats(log), (0, 1, 0, 0.0), (1, 3, 2, 2 / 3))
    assert_rows(
        report.type_stats(log), ("PAYMENT", 1, 0, 0.0), ("TRANSFER", 3, 2, 2 / 3)
    )


def test_excludes_merchants_and_transfers_at_threshold(log):
    parties_df = ledger.event_parties(log, "is_fraud", "name_orig", "name_dest", "M")
    assert_rows(parties_df, (1, "C1", "C2"))
    assert_rows(
        study.rule_audit(log),
        (0, 0, 1, D(300_000), D(300_000)),
        (1, 1, 1, D(400_000), D(400_000)),
    )


def test_relay_summary_counts_payments_in_fraud_hour_but_not_earlier(log):
    assert_rows(study.relay_summary(log), (3, 1, 1))


def test_reconcile_flags_one_cent_discrepancy_and_leaves_nulls_unclassified(log):
    discrepancy = ledger.balance_discrepancy("before", "amount", "after")
    assert_rows(
        ledger.reconcile(log, discrepancy, ["is_fraud"]),
        (None, 1, 0, 0, D(0), None),
        (0, 2, 0, 2, D(100), D("2.50")),
        (1, 2, 1, 1, D(50), D("0.01")),
    )
    quartile_df = ledger.reconcile_quantiles(
        log, discrepancy, ["is_fraud"], {"q1": 0.25}
    )
    assert_rows(quartile_df, (None, 0, None), (0, 2, D("1.75")), (1, 1, D("0.01")))


def test_means_and_shares_skip_nulls(log, values):
    assert_rows(rates.class_means(values, "y", ["x"]), (0, 1.0), (1, 3.5))
    assert_rows(
        rates.event_share(log, "name_orig", "is_fraud"), ("C1", 1, 0.5), ("C2", 1, 0.5)
    )
    distribution_df = rates.label_distribution(log, "name_orig", "is_fraud")
    assert_rows(
        distribution_df, ("C1", 1, 1, 1.0), ("C2", 0, 2, 2 / 3), ("C2", 1, 1, 1 / 3)
    )


def test_threshold_is_inclusive_for_anomalies_and_exclusive_for_outliers(values):
    assert_rows(outliers.anomaly_share(values, {"x": 2}), ("x", 2.0, 5, 3, 0.6))
    assert_rows(
        outliers.outlier_lift(values, {"x": 2}, "y"), ("x", 2.0, 1, 0.25, 1.0, 2.0)
    )
    tail_lift_df = outliers.tail_lift(values, {"x": [1, 5]}, "y")
    assert_rows(tail_lift_df, ("x", 1, 3, 2 / 3, 4 / 3), ("x", 5, 0, None, None))


def test_bands_are_right_closed_and_null_flags_count_as_false(values):
    band_rates_df = outliers.band_rates(values, "x", [0, 2, 5], "y")
    assert_rows(band_rates_df, (0, 2, 3, 1 / 3, 0.5), (2, 5, 1, 1.0, 0.5))
    flag_lift_df = outliers.flag_lift(values, {"big": F.col("x") > 2}, "y")
    assert_rows(flag_lift_df, ("big", 1, 5, 1.0, 0.4, 2.0))
    flags_df = values.select(
        (F.col("x") > 2).alias("big"), (F.col("y") == 1).alias("event")
    )
    assert_rows(
        frequencies.crosstab(flags_df, "big", "event"),
        *((False, False, 3, 0.6), (False, True, 2, 0.4)),
        *((True, False, 0, 0.0), (True, True, 1, 1.0)),
    )


def test_whiskers_end_at_observed_values_and_frequency_ties_rank_by_value(values):
    assert_rows(profile.box_stats(values, ["x"]), ("x", 5, 0.0, 1.0, 2.0, 2.0, 2.0))
    ranked_df = frequencies.frequency_rank(values, ["x"]).drop("column_name")
    assert_rows(ranked_df, (2.0, 2, 0), (0.0, 1, 1), (1.0, 1, 2), (5.0, 1, 3))
