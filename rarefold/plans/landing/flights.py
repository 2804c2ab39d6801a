"""Labelling and feature engineering for landing prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefold.operators.encoding import (
    label_from_set,
    one_hot,
    sparse_matrix,
    standardize,
)
from rarefold.operators.profile import profile_columns
from rarefold.operators.rates import event_rate_by
from rarefold.operators.shape import cast_columns
from rarefold.operators.splits import assign_folds, assign_holdout
from rarefold.runtime.reporting import log_summary
from rarefold.sources.outputs import write_csv, write_parquet, write_report

# The outcomes in which the first stage was not recovered.
FAILED_OUTCOMES = ("None None", "None ASDS", "False ASDS", "False RTLS", "False Ocean")
# The twelve landing model features: numeric and boolean first, then categorical.
NUMERIC_FEATURES = (
    "flight_number",
    "payload_mass",
    "flights",
    "grid_fins",
    "reused",
    "legs",
    "block",
    "reused_count",
)
CATEGORICAL_FEATURES = ("orbit", "launch_site", "landing_pad", "serial")
TEST_FRACTION = 0.2
FOLDS = 10
SEED = 2


def with_label(flights: DataFrame) -> DataFrame:
    """Add `landed`: 0 for a failed outcome and 1 for any other."""
    return flights.withColumn("landed", label_from_set("outcome", FAILED_OUTCOMES))


def label_flights(flights: DataFrame, out_dir: str) -> DataFrame:
    """Label the flights, write them to the `labelled_launches` CSV and return them."""
    log_summary(
        "Share of nulls", profile_columns(flights).select("column_name", "null_share")
    )
    labelled = with_label(flights)
    log_summary("Landing rate", event_rate_by(labelled, [], "landed"))
    write_csv(labelled, out_dir, "labelled_launches")
    return labelled


def encode_flights(flights: DataFrame, out_dir: str) -> DataFrame:
    """Write the sparse `feature_matrix` and its `feature_columns`, and return the matrix rows."""
    return write_parquet(
        build_sparse_matrix(flights, out_dir), out_dir, "feature_matrix"
    )


def build_sparse_matrix(flights: DataFrame, out_dir: str) -> DataFrame:
    """Build the sparse feature matrix, write its `feature_columns` and return its rows."""
    matrix = sparse_matrix(
        flights, "flight_number", NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    write_report(matrix.columns, out_dir, "feature_columns")
    return matrix.rows


def export_dense_matrix(flights: DataFrame, out_dir: str) -> DataFrame:
    """Write the feature matrix to the `dense_feature_matrix` CSV, with one column per feature.

    Intended for tools that need a flat table. Fails if categorical cardinality is too high.
    """
    features = flights.select(*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    dense = one_hot(features, CATEGORICAL_FEATURES).drop(*CATEGORICAL_FEATURES)
    return write_csv(cast_columns(dense, "double"), out_dir, "dense_feature_matrix")


def split_flights(labelled: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add `is_test` for a random 20% holdout and a stratified `fold` for the training rows."""
    split = assign_holdout(labelled, "flight_number", TEST_FRACTION, SEED)
    train = assign_folds(
        split.filter(~F.col("is_test")), "flight_number", num_folds, SEED, "landed"
    )
    return train.unionByName(split.filter("is_test"), allowMissingColumns=True)


def with_numeric_vector(flights: DataFrame) -> DataFrame:
    """Add the standardized numeric features as `vector`, imputing nulls with the mean."""
    z_scores = (F.coalesce(f"z_{name}", F.lit(0.0)) for name in NUMERIC_FEATURES)
    scaled = standardize(flights, NUMERIC_FEATURES)
    return scaled.select(*flights.columns, F.array(*z_scores).alias("vector"))
