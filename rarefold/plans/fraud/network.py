"""Graph analysis of accounts involved in fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefold.functions.numbers import money_sum, money_sum_or_zero
from rarefold.operators.graph import connected_components, temporal_reachability
from rarefold.operators.joins import salted_join
from rarefold.plans.fraud.features import fraud_bearing
from rarefold.runtime.scratch import materialize


def trace_stolen_money(txns: DataFrame) -> DataFrame:
    """Return each `account` stolen funds could have reached, with `first_step` and `min_hops`."""
    fraud_txns = txns.filter(F.col("is_fraud") == 1)
    reachable = temporal_reachability(
        fraud_txns, fraud_bearing(txns), "name_orig", "name_dest", "step"
    )
    return reachable.withColumnsRenamed(
        {"vertex": "account", "arrival": "first_step", "hops": "min_hops"}
    )


def find_fraud_rings(txns: DataFrame) -> DataFrame:
    """Assign accounts to fraud rings (connected components), with ring ID, size and fraud totals."""
    fraud_txns = txns.filter(F.col("is_fraud") == 1).dropna(
        subset=["name_orig", "name_dest"]
    )
    fraud_txns = fraud_txns.select(
        "txn_id", "name_orig", "name_dest", "amount"
    ).distinct()
    fraud_txns = materialize(fraud_txns, "frauds")
    members = materialize(
        connected_components(fraud_txns, "name_orig", "name_dest"), "ring-members"
    )
    sender_totals = fraud_txns.groupBy(F.col("name_orig").alias("vertex")).agg(
        F.count("*").alias("frauds"), money_sum("amount").alias("amount")
    )
    ring_totals = (
        members.join(sender_totals, "vertex", "left")
        .groupBy("component")
        .agg(
            F.min("vertex").alias("ring"),
            F.count("*").alias("ring_accounts"),
            F.sum("frauds").alias("ring_frauds"),
            money_sum_or_zero("amount").alias("ring_amount"),
        )
    )
    members_with_totals = salted_join(
        members, materialize(ring_totals, "ring-totals"), "component"
    )
    return members_with_totals.drop("component").withColumnRenamed("vertex", "account")
