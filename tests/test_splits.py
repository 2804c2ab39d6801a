"""Tests that splits, folds and samples have exact sizes and are deterministic by row ID."""

import math

import pytest
from pyspark.sql import functions as F

from rarefold.operators.splits import assign_holdout, sample_exactly
from rarefold.plans.landing.queries import flight_holdout_folds, flight_scatter_sample
from tests.support import collect_sorted


@pytest.mark.parametrize(("rows", "wanted"), [(0, 0), (1, 1), (10, 3), (1001, 301)])
def test_stratified_holdout_has_exact_size_and_preserves_class_proportions(
    spark, rows, wanted
):
    label = F.when(F.col("id") % 7 == 0, 1).when(F.col("id") % 7 > 1, 0)
    split_df = assign_holdout(
        spark.range(rows).withColumn("y", label), "id", 0.3, seed=1, stratify="y"
    )
    class_counts = (
        split_df.groupBy("y").agg(F.count("*"), F.count_if("is_test")).collect()
    )
    assert sum(holdout_size for _, _, holdout_size in class_counts) == wanted
    assert all(
        abs(holdout_size - wanted * class_size / rows) < 1
        for _, class_size, holdout_size in class_counts
    )


def test_holdout_depends_on_seed_not_row_order_or_partitioning(spark):
    df = spark.range(400)
    assignments = collect_sorted(assign_holdout(df, "id", 0.2, seed=1))
    assert (
        collect_sorted(
            assign_holdout(df.orderBy(F.desc("id")).repartition(5), "id", 0.2, seed=1)
        )
        == assignments
    )
    assert collect_sorted(assign_holdout(df, "id", 0.2, seed=2)) != assignments
    assert 25 < sum(is_test for _, is_test in assignments[:200]) < 55


def test_duplicates_do_not_increase_sampling_probability(spark):
    df = spark.range(3000)
    duplicated_df = df.union(spark.range(50_000).select((F.col("id") % 5).alias("id")))
    sample = collect_sorted(sample_exactly(df, "id", 100, seed=3))
    assert len(sample) == 100
    assert collect_sorted(sample_exactly(duplicated_df, "id", 100, seed=3)) == sample


def test_flight_sample_has_the_same_size_for_each_label(spark, rough_dir):
    sample_df = flight_scatter_sample(spark, rough_dir, per_class=50)
    class_counts = sample_df.groupBy("landed").agg(
        F.count_distinct("flight_number"), F.count("*")
    )
    assert collect_sorted(class_counts) == [(0, 50, 50), (1, 50, 50)]


def test_folds_are_balanced_overall_and_within_each_class(spark, rough_dir):
    split_pdf = flight_holdout_folds(spark, rough_dir).toPandas()
    assert split_pdf.is_test.sum() == math.ceil(len(split_pdf) / 5)
    assert (split_pdf.fold.isna() == split_pdf.is_test).all()
    for subset in (
        split_pdf,
        split_pdf[split_pdf.landed == 0],
        split_pdf[split_pdf.landed == 1],
    ):
        fold_sizes = subset.fold.value_counts()
        assert (
            sorted(fold_sizes.index) == list(range(10))
            and fold_sizes.max() - fold_sizes.min() <= 1
        )
