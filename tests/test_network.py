"""Tests for relays, payment chains and fraud rings on synthetic data, without broadcast joins."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rarefold.operators.graph import connected_components
from rarefold.plans.fraud import ledger, network, queries
from tests.support import assert_matches_sql, make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("no_broadcast")


def make_payments(spark, *rows):
    """Build a payments DataFrame from (sender, recipient, step, is_fraud[, txn_type]) tuples."""
    columns = ("name_orig", "name_dest", "step", "is_fraud", "txn_type")
    defaults = {"txn_type": "TRANSFER", "amount": Decimal(10)}
    records = [
        {**defaults, "txn_id": txn_id, **dict(zip(columns, row))}
        for txn_id, row in enumerate(rows)
    ]
    return make_df(spark, "wallet_txns", records)


def test_relay_pairs_match_sql_with_skewed_account(spark, rough_dir):
    pairs_df = queries.mule_relay_pairs(spark, rough_dir)
    assert_matches_sql(pairs_df, queries.mule_relay_pairs, rough_dir)


def test_relay_summary_counts_self_payments_and_skips_null_labels(spark):
    txns_df = make_payments(
        spark,
        ("A", "A", 5, 1),
        ("A", "B", 4, 1),
        ("B", None, 4, None),
        (None, "C", 9, 0),
    )
    assert collect_sorted(ledger.relay_summary(txns_df)) == [(2, 2, 1)]
    assert collect_sorted(ledger.relay_summary(txns_df.filter("txn_id > 0"))) == [
        (1, 1, None)
    ]
    assert collect_sorted(ledger.relay_summary(txns_df.filter("txn_id > 1"))) == [
        (0, 0, None)
    ]


def test_trace_computes_earliest_step_and_min_hops_independently(spark):
    txns_df = make_payments(
        spark,
        (None, "A", 1, 1, "PAYMENT"),
        ("A", "C", 9, 0),
        ("A", "B", 1, None),
        ("B", "C", 2, 0),
        ("C", "D", 3, 0),
        ("D", "A", 3, 0),
        ("D", "too early", 2, 0),
        ("D", "shop", 5, 0, "PAYMENT"),
    )
    expected = [("A", 1, 0), ("B", 1, 1), ("C", 2, 1), ("D", 3, 3)]
    assert collect_sorted(network.trace_stolen_money(txns_df)) == expected


def test_chains_and_rings_are_empty_without_fraud(spark):
    legitimate_df = make_payments(spark, ("A", "B", 1, 0))
    assert (
        collect_sorted(network.trace_stolen_money(legitimate_df))
        == collect_sorted(network.find_fraud_rings(legitimate_df))
        == []
    )


def test_connected_components_handles_long_path_large_star_and_self_loop(spark):
    path_edges = spark.range(200).select("id", (F.col("id") + 1).alias("other"))
    star_edges = spark.range(1001, 4000).select("id", F.lit(1000))
    self_loop_edges = spark.range(9000, 9001).select("id", "id")
    components_df = connected_components(
        path_edges.union(star_edges).union(self_loop_edges), "id", "other"
    )
    stats_df = components_df.groupBy("component").agg(
        F.min("vertex"), F.max("vertex"), F.count("*")
    )
    assert collect_sorted(stats_df.drop("component")) == [
        (0, 200, 201),
        (1000, 3999, 3000),
        (9000, 9000, 1),
    ]
