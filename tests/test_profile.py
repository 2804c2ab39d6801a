"""Tests for profiling against pandas and NumPy, with nulls, constants and names that need quoting."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rarefold.functions.numbers import approx_distinct_count
from rarefold.operators import frequencies, outliers, profile, rates
from rarefold.operators.histograms import histogram
from rarefold.plans.landing.queries import landing_yearly_trend
from rarefold.plans.profiles import queries
from tests.support import make_df, collect_sorted

SCHEMA = "`Mass (kg)` DOUBLE, `No.` DOUBLE, flat DOUBLE, empty DOUBLE"
ROWS = [
    (1.0, 1.0, 0.1, None),
    (2.0, None, 0.1, None),
    (3.0, 4.0, 0.1, None),
    (4.0, 4.0, 0.1, None),
    (float("nan"), 9.0, 0.1, None),
]


@pytest.fixture
def awkward(spark):
    return make_df(spark, SCHEMA, ROWS).repartition(3)


@pytest.fixture(scope="module")
def payments(rough_dir):
    return pd.read_parquet(Path(rough_dir, "wallet_txns.parquet"))


def test_correlation_matches_pandas(awkward):
    expected = awkward.toPandas().astype(float).corr()
    actual_pdf = profile.correlation(awkward, awkward.columns).toPandas()
    matrix = actual_pdf.pivot(
        index="column_a", columns="column_b", values="correlation"
    )
    np.testing.assert_allclose(matrix.loc[expected.index, expected.columns], expected)


def test_describe_matches_pandas(awkward):
    expected = awkward.toPandas().astype(float).describe()
    actual_df = profile.describe(awkward, awkward.columns)
    stats_by_column = {name: stats for name, *stats in actual_df.collect()}
    assert stats_by_column == {
        name: pytest.approx(list(expected[name]))
        for name in ("Mass (kg)", "No.", "flat")
    }


def test_describe_total_includes_all_groups_and_null_keys(spark):
    df = make_df(
        spark,
        "part STRING, x INT",
        [("a", 1), ("a", 3), ("b", 3), (None, 9), ("b", None)],
    )
    actual_df = profile.describe(df, ["x"], ["part"], total="all")
    stats_by_group = {group: stats for _, group, *stats in actual_df.collect()}
    assert stats_by_group["all"] == pytest.approx(
        [4, 4, math.sqrt(12), 1, 2.5, 3, 4.5, 9]
    )
    assert stats_by_group["a"] == pytest.approx([2, 2, math.sqrt(2), 1, 1.5, 2, 2.5, 3])


def test_histogram_matches_numpy(awkward):
    actual_df = histogram(awkward, awkward.columns, 4)
    bins_by_column = dict(
        list(actual_df.toPandas().sort_values("bin_no").groupby("column_name"))
    )
    assert "empty" not in bins_by_column
    for name, bins in bins_by_column.items():
        values = awkward.toPandas()[name].dropna()
        density, edges = np.histogram(values, 4, density=True)
        assert list(bins.n) == list(np.histogram(values, 4)[0])
        np.testing.assert_allclose([bins.density, bins.bin_low], [density, edges[:-1]])


def test_empty_input_returns_zero_count_rows(spark):
    empty_df = make_df(spark, "x DOUBLE, y INT, a BOOLEAN, b BOOLEAN", [])
    assert collect_sorted(profile.profile_columns(empty_df.select("x"))) == [
        ("x", "float", 0, 0, 0, None)
    ]
    assert collect_sorted(outliers.outlier_lift(empty_df, {"x": 1}, "y")) == [
        ("x", 1.0, 0, None, None, None)
    ]
    assert [row.n for row in frequencies.crosstab(empty_df, "a", "b").collect()] == [
        0
    ] * 4


def test_event_rate_skips_null_labels_and_optionally_keeps_null_keys(spark):
    df = make_df(
        spark, "kind STRING, y INT", [("a", 1), ("a", 0), ("a", None), (None, None)]
    )
    assert collect_sorted(rates.event_rate_by(df, ["kind"], "y")) == [("a", 2, 1, 0.5)]
    with_null_keys_df = rates.event_rate_by(df, ["kind"], "y", drop_null_keys=False)
    assert collect_sorted(with_null_keys_df)[0] == (None, 0, 0, None)


def test_tied_counts_share_a_rank(spark):
    df = make_df(spark, "outcome STRING", [(value,) for value in [*"aaabbccd", None]])
    ranked_df = frequencies.ranked_counts(df, "outcome")
    assert collect_sorted(ranked_df) == [
        ("a", 3, 1),
        ("b", 2, 2),
        ("c", 2, 2),
        ("d", 1, 4),
    ]


def binomial_quantile(n, events, probability):
    pmf = (
        math.comb(n, k) * events**k * (n - events) ** (n - k) / n**n
        for k in range(n + 1)
    )
    return np.searchsorted(np.cumsum(list(pmf)), probability) / n


def assert_bootstrap_band(n, rate, low, high):
    assert 0 <= low <= rate <= high <= 1
    exact_bounds = [
        binomial_quantile(n, round(rate * n), probability)
        for probability in (0.025, 0.975)
    ]
    assert [low, high] == pytest.approx(exact_bounds, abs=1 / n)


def test_confidence_interval_matches_exact_bootstrap_at_extreme_rates(spark):
    counts_by_year = {
        2001: (1, 1),
        2002: (5, 0),
        2003: (7, 3),
        2004: (400, 1),
        2005: (400, 398),
    }
    rows = [
        (year, int(i < events))
        for year, (n, events) in counts_by_year.items()
        for i in range(n)
    ]
    df = make_df(spark, "y INT, landed INT", rows)
    dated_df = df.withColumn("day", F.make_date("y", F.lit(1), F.lit(1)))
    for row in rates.yearly_event_rate(dated_df, "day", "landed").collect():
        assert_bootstrap_band(row.labelled, row.rate, row.band_low, row.band_high)


def test_yearly_landing_trend_covers_every_dated_flight(spark, rough_dir):
    dates = pd.read_parquet(
        Path(rough_dir, "flight_records.parquet")
    ).launch_date.dropna()
    trend = landing_yearly_trend(spark, rough_dir).collect()
    assert {row.launch_year: row.launches for row in trend} == Counter(
        launch_date.year for launch_date in dates
    )
    for _, *stats in trend:
        assert_bootstrap_band(*stats)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, rough_dir, payments
):
    estimates = queries.txn_quantiles_approx(spark, rough_dir).collect()
    assert len(estimates) == 5 * 2 * 4
    for name, label, percentile, n, estimate in estimates:
        values = payments[name][payments.is_fraud == label].dropna()
        min_rank = (values < estimate).sum() + 1
        max_rank = (values <= estimate).sum()
        assert n == len(values) and min_rank <= max_rank
        assert (
            min_rank - 0.001 * n - 1 <= n * percentile / 100 <= max_rank + 0.001 * n + 1
        )


def test_approx_distinct_account_counts_are_within_tolerance(
    spark, rough_dir, payments
):
    groups = payments.fillna({"txn_type": "?", "is_fraud": -1}).groupby(
        ["txn_type", "is_fraud"]
    )
    actual_df = queries.txn_distinct_accounts_approx(spark, rough_dir)
    estimates = actual_df.fillna({"txn_type": "?", "is_fraud": -1}).collect()
    assert len(estimates) == len(groups)
    for txn_type, label, total, *approx_counts in estimates:
        group_pdf = groups.get_group((txn_type, label))
        exact_counts = [group_pdf.name_orig.nunique(), group_pdf.name_dest.nunique()]
        assert total == len(group_pdf) and approx_counts == pytest.approx(
            exact_counts, rel=0.03, abs=1
        )


def test_approx_distinct_count_ignores_row_order_and_duplicates(spark):
    base_df = spark.range(30_000, numPartitions=1)
    variants = (
        base_df,
        base_df.sortWithinPartitions(F.desc("id")),
        base_df.union(base_df).repartition(5),
    )
    assert len({df.agg(approx_distinct_count("id")).first()[0] for df in variants}) == 1


def test_scatter_sample_is_uniform_and_keeps_entire_minority_class(
    spark, rough_dir, payments
):
    candidates_pdf = payments.dropna(subset=["amount", "is_fraud"]).drop_duplicates(
        "txn_id"
    )
    sample_pdf = queries.txn_scatter_sample(spark, rough_dir).toPandas()
    assert sample_pdf.txn_id.is_unique
    assert dict(sample_pdf.is_fraud.value_counts()) == {
        0: 5000,
        1: candidates_pdf.is_fraud.sum(),
    }
    for step in range(50, 750, 50):
        assert (
            abs((sample_pdf.step <= step).mean() - (candidates_pdf.step <= step).mean())
            < 0.03
        )
