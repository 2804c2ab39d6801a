"""Tests for ranks, running totals and quantiles against an in-memory sort."""

from decimal import Decimal
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rarefold.operators.quantiles import medians, quantiles
from rarefold.operators.ranges import with_range_no
from rarefold.operators.ranking import renumber, running_totals
from rarefold.runtime import sizing
from tests.support import make_df, collect_sorted

SORT_KEYS_BY_TYPE = {
    "DOUBLE": [None, -0.0, 0.0, 0.0, 0.0, 1.5, -1e300, float("inf"), float("-inf")],
    "BIGINT": [None, -5, 2**62, 2**62 + 1, 2**62 + 2, 2**62 + 3],
    "STRING": [None, "", "a", "a ", "B", "é", "￿", "🛰", "a" * 40 + "x", "a" * 40 + "y"],
}


@pytest.mark.parametrize("key_type", SORT_KEYS_BY_TYPE)
def test_running_totals_match_in_memory_sort(spark, key_type):
    rng = np.random.default_rng(1)
    keys = SORT_KEYS_BY_TYPE[key_type]
    rows = [
        (
            ["x", "x", "y", None][i % 4],
            keys[rng.integers(len(keys))],
            int(row_id),
            i % 7,
        )
        for i, row_id in enumerate(rng.permutation(3000))
    ]
    df = make_df(spark, f"`the.group` STRING, key {key_type}, id INT, weight INT", rows)
    ranked_df = running_totals(df, ["key", "id"], ["the.group"], ["weight"])

    expected = []
    for group in ("x", "y", None):
        group_rows = [row for row in rows if row[0] == group]
        group_rows.sort(key=lambda row: (row[1] is not None, row[1], row[2]))
        cum_weights = list(accumulate(row[3] for row in group_rows))
        expected += [
            (row[2], i + 1, len(group_rows), cum_weights[i], cum_weights[-1])
            for i, row in enumerate(group_rows)
        ]
    actual_df = ranked_df.select("id", "rank", "n", "cum_weight", "total_weight")
    assert collect_sorted(actual_df) == sorted(expected)


def test_skewed_sort_key_is_distributed_across_ranges(spark):
    score = F.when(F.col("id") % 10 == 0, F.col("id") / 1e5).otherwise(0.0)
    df = with_range_no(
        spark.range(100_000).withColumn("score", score), ["score", "id"], "range"
    )
    assert df.groupBy("range").count().agg(F.max("count")).first()[0] < 5000


def test_renumber_is_correct_when_range_totals_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 3)
    df = spark.range(500).select(
        (1000 - 2 * F.col("id")).alias("n"), F.col("id").alias("rank")
    )
    assert collect_sorted(renumber(df, ["n"], "n")) == [
        (i + 1, 499 - i) for i in range(500)
    ]


def test_running_totals_returns_no_rows_for_empty_input(spark):
    assert (
        running_totals(make_df(spark, "a STRING, b INT", []), ["a", "b"]).collect()
        == []
    )


@search_settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.sampled_from([0.0, 1.0]) | st.floats(-1e9, 1e9), min_size=30
    )
)
def test_quantiles_match_numpy(spark, values):
    df = make_df(spark, "value DOUBLE", [(value,) for value in [*values, 5.0]])
    probabilities = {"least": 0, "low": 0.1, "middle": 0.5, "high": 0.95, "most": 1}
    non_null_values = [value for value in [*values, 5.0] if value is not None]
    expected = (
        len(non_null_values),
        *np.quantile(non_null_values, list(probabilities.values())),
    )
    assert tuple(quantiles(df, "value", probabilities).first()) == pytest.approx(
        expected
    )


def test_quantiles_preserve_decimal_precision(spark):
    rows = [(Decimal("9999999999999999.01"),), (Decimal("9999999999999999.02"),)]
    actual_df = quantiles(
        make_df(spark, "gap DECIMAL(20,2)", rows), "gap", {"median": 0.5}
    )
    assert actual_df.first().median == Decimal("9999999999999999.015")


def test_medians_interpolate_and_skip_missing_values(spark):
    rows = [
        (1.0, None),
        (2.0, None),
        (3.0, None),
        (10.0, None),
        (None, None),
        (float("nan"), None),
    ]
    df = make_df(spark, "`a b` DOUBLE, empty INT", rows)
    assert medians(df, ["a b", "empty"]) == {"a b": 2.5, "empty": None}
