"""Flight record queries. Queries that persist results write to a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefold.operators.encoding import standardize
from rarefold.operators.frequencies import frequency_rank
from rarefold.operators.rates import event_rate_by, yearly_event_rate
from rarefold.operators.splits import sample_exactly
from rarefold.plans.landing import flights
from rarefold.plans.launches.service import LookupTables
from rarefold.runtime.scratch import create_scratch_folder
from rarefold.runtime.sizing import repartition_small_scan
from rarefold.sources.tables import read_table


def launch_label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight with a binary landing label derived from its outcome text."""
    return flights.label_flights(
        _read_flights(spark, data_dir), create_scratch_folder(spark, "labels")
    )


def flight_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for launch site, orbit and outcome, ranked by frequency."""
    ranked = frequency_rank(
        _read_flights(spark, data_dir), ["launch_site", "orbit", "outcome"]
    )
    return ranked.withColumnRenamed("value", "category")


def landing_rate_by_orbit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing success rate for each target orbit."""
    return event_rate_by(
        _read_labelled_flights(spark, data_dir), ["orbit"], "landed"
    ).withColumnsRenamed(
        {"labelled": "launches", "events": "landings", "rate": "landing_rate"}
    )


def landing_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly landing rate with a 95% confidence interval to separate trend from noise."""
    yearly = yearly_event_rate(
        _read_labelled_flights(spark, data_dir), "launch_date", "landed"
    ).drop("events")
    return yearly.withColumnsRenamed(
        {"year": "launch_year", "labelled": "launches", "rate": "landing_rate"}
    )


def flight_scatter_sample(
    spark: SparkSession, data_dir: str, per_class: int = 5000
) -> DataFrame:
    """Draw a reproducible sample per label to plot flight number and mass against site and orbit."""
    plot_cols = ("flight_number", "payload_mass", "launch_site", "orbit", "landed")
    points = _read_labelled_flights(spark, data_dir).select(*plot_cols)
    sample = sample_exactly(points, "flight_number", per_class, seed=1, per="landed")
    return sample.drop("draw_no")


def launch_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the numeric feature matrix and return its cells, omitting zero one-hot indicators."""
    matrix = flights.encode_flights(
        _read_flights(spark, data_dir), create_scratch_folder(spark, "matrix")
    )
    return matrix.select("flight_number", F.inline("cells"))


def flight_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the numeric features to z-scores so that none dominates because of its scale."""
    scaled = standardize(_read_flights(spark, data_dir), flights.NUMERIC_FEATURES)
    return scaled.select(
        "flight_number", *(f"z_{name}" for name in flights.NUMERIC_FEATURES)
    )


def flight_holdout_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reproducible 20% holdout and ten stratified folds used to tune all landing models."""
    return flights.split_flights(
        _read_labelled_flights(spark, data_dir).select("flight_number", "landed")
    )


def _read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_records")


def _read_labelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return flights.with_label(_read_flights(spark, data_dir))
