"""Tests that salted joins match plain joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from rarefold.operators import joins
from rarefold.sources.outputs import write_parquet
from tests.support import make_df, settings, collect_sorted

pytestmark = pytest.mark.usefixtures("no_broadcast")


def make_skewed_df(spark, hot_keys, value_col):
    """Build 6,000 rows: a third per hot key, some with null keys, and the rest in small groups."""
    key = F.when(F.col("id") % 50 > 0, F.concat(F.lit("k"), F.col("id") % 700))
    for remainder, hot_key in enumerate(hot_keys):
        key = F.when(F.col("id") % 3 == remainder, hot_key).otherwise(key)
    return spark.range(6000).select(key.alias("key"), F.col("id").alias(value_col))


def test_find_hot_keys_returns_only_skewed_keys(spark):
    assert joins.find_hot_keys(make_skewed_df(spark, ["hub"], "a"), "key") == ["hub"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    left = make_skewed_df(spark, ["hub"], "a")
    right = make_df(
        spark, "key STRING, b INT", [("hub", 1), ("hub", 2), ("k5", 3), (None, 4)]
    )
    salted_df = joins.salted_join(left, right, "key", how)
    assert collect_sorted(salted_df) == collect_sorted(left.join(right, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    right = make_df(spark, "key STRING, b INT", [("hub", 1)])
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.salted_join(make_skewed_df(spark, ["hub"], "a"), right, "key")
        partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 1000


def test_salted_join_distributes_duplicate_rows_from_single_file(spark, tmp_path):
    duplicates_df = spark.range(4000, numPartitions=1).select(
        F.lit("hub").alias("name")
    )
    left = write_parquet(duplicates_df, str(tmp_path), "copies").select(
        F.col("name").alias("key")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.salted_join(
            left, make_df(spark, "key STRING, b INT", [("hub", 1)]), "key"
        )
        partition_counts = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        joined_df.columns == ["key", "b"]
        and sum(partition_counts) == 4000
        and max(partition_counts) < 2000
    )


def test_many_to_many_join_handles_skew_on_either_or_both_sides(spark):
    left = make_skewed_df(spark, ["both", "k1"], "a")
    right = make_skewed_df(spark, ["both", "k2"], "b")
    checksum_aggs = (F.count("*"), F.sum(F.hash("key", "a", "b")))
    salted_df = joins.salted_many_to_many_join(left, right, "key")
    assert (
        salted_df.agg(*checksum_aggs).first()
        == left.join(right, "key").agg(*checksum_aggs).first()
    )


def test_repeated_join_shuffles_only_small_side(spark, capsys):
    left = make_skewed_df(spark, ["hub"], "a")
    right = make_df(spark, "key STRING, b INT", [("hub", 1), ("k5", 3)])
    with joins.repeated_join(left, "key") as join:
        assert collect_sorted(join(right)) == collect_sorted(left.join(right, "key"))
        join(right).explain()
    assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1


def test_denormalize_keeps_rows_with_null_or_unmatched_keys(spark):
    facts_df = make_df(spark, "n INT, pad STRING", [(1, "p"), (2, "gone"), (3, None)])
    pads_df = make_df(spark, "id STRING, name STRING", [("p", "North")])
    denormalized_df = joins.denormalize(
        facts_df, [joins.Lookup("pad", pads_df, "id", {"name": "site"})]
    )
    assert collect_sorted(denormalized_df.select("n", "site")) == [
        (1, "North"),
        (2, None),
        (3, None),
    ]
