"""Command-line interface: one command per job, with the job's paths and settings as arguments.

An input is a catalog table name, or a Parquet, .csv or .json path that contains a slash.
"""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rarefold.learning.pipelines import ForestSize
from rarefold.plans.credit import cleaning as credit_cleaning
from rarefold.plans.credit import models as credit_models
from rarefold.plans.definitions import library_queries
from rarefold.plans.fraud import deliveries, features, ledger, raw_files, report
from rarefold.plans.fraud import models as fraud_models
from rarefold.plans.landing import flights, study
from rarefold.plans.landing import models as landing_models
from rarefold.plans.launches import scraping, service
from rarefold.plans.missions import dashboard, log
from rarefold.runtime.commands import CommandLine
from rarefold.sources.database import Database
from rarefold.sources.outputs import write_parquet
from rarefold.sources.tables import read_input, read_table, stream_table
from rarefold.streaming import alerts, launches, payments, sweeps

_CLI = CommandLine("rarefold", __doc__)
command, main = _CLI.command, _CLI.run


@command
def queries() -> None:
    """List the named queries and their descriptions."""
    for name, query_fn in library_queries().items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


@command
def query(
    spark: SparkSession, name: str, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a named query on a data directory and optionally write the result as Parquet."""
    registry = library_queries()
    if name not in registry:
        raise SystemExit(f"Unknown query '{name}'; the command 'queries' lists them")
    result_df = registry[name](spark, data_dir)
    return write_parquet(result_df, out_dir, name) if out_dir else result_df


@command
def load_payments(
    spark: SparkSession, csv_dir: str, table: str, location: str | None = None
) -> None:
    """Load the payment log from CSV files into a table."""
    ledger.load_payment_log(spark, csv_dir, table, location)


@command
def load_raw_payments(spark: SparkSession, files: str, out_dir: str) -> DataFrame:
    """Load stored raw payment files and show the rejected lines."""
    return raw_files.load_raw_log(read_input(spark, files, "payment_files"), out_dir)


@command
def ingest_payments(spark: SparkSession, files: str, state_dir: str) -> DataFrame:
    """Merge new raw payment files into the current payment table and report on each file."""
    return raw_files.merge_files(read_input(spark, files, "payment_files"), state_dir)


@command
def ledger_study(
    spark: SparkSession, txns: str, out_dir: str, view: str = features.FEATURE_VIEW
) -> DataFrame:
    """Write the nine ledger analyses and publish the fraud features as a view."""
    return ledger.run_ledger_study(
        read_input(spark, txns, "wallet_txns"), out_dir, view
    )


@command
def copy_features(
    spark: SparkSession, txns: str, url: str, table: str, connections: int = 8
) -> None:
    """Overwrite a database table with the fraud features."""
    database = Database(url, connections=connections)
    features.copy_features_to_database(
        read_input(spark, txns, "wallet_txns"), database, table
    )


@command
def detect_fraud(
    spark: SparkSession, txns: str, out_dir: str, forest: ForestSize
) -> DataFrame:
    """Train both fraud models and report savings versus review workload."""
    return fraud_models.run_detection(
        read_input(spark, txns, "wallet_txns"), out_dir, forest
    )


@command
def report_on_models(
    spark: SparkSession, txns: str, out_dir: str, forest: ForestSize
) -> None:
    """Train both fraud models and export the stakeholder report from their held-out scores."""
    fraud_models.report_on_models(
        read_input(spark, txns, "wallet_txns"), out_dir, forest
    )


@command
def train_review_model(
    spark: SparkSession, txns: str, model_dir: str, forest: ForestSize
) -> None:
    """Train and save the model used by the scoring stream."""
    fraud_models.ReviewModel.train(read_input(spark, txns, "wallet_txns"), forest).save(
        model_dir
    )


@command
def export_report(spark: SparkSession, txns: str, scored: str, out_dir: str) -> None:
    """Export the four tables of the stakeholder report as CSV."""
    cases_df = report.validate_fraud_scores(read_input(spark, scored, "scored_cases"))
    report.export_report(read_input(spark, txns, "wallet_txns"), cases_df, out_dir)


@command
def merge_delivery(spark: SparkSession, delivery: str, state_dir: str) -> DataFrame:
    """Merge one batch of the payment log into the stored totals."""
    return deliveries.merge_delivery(
        read_input(spark, delivery, "wallet_txns"), state_dir
    )


@command
def load_borrowers(
    spark: SparkSession, csv_dir: str, table: str, location: str | None = None
) -> None:
    """Load the borrowers from CSV files into a table."""
    credit_cleaning.load_borrowers(spark, csv_dir, table, location)


@command
def credit_study(
    spark: SparkSession, borrowers: str, out_dir: str, forest: ForestSize
) -> DataFrame:
    """Train both credit default models and compare them on held-out borrowers."""
    borrowers_df = read_input(spark, borrowers, "borrowers")
    return credit_models.run_default_study(borrowers_df, out_dir, forest)


@command
def flag_borrowers(
    spark: SparkSession, borrowers: str, out_dir: str, forest: ForestSize
) -> None:
    """Train the credit default random forest and flag borrowers at its decision threshold."""
    scored_df = credit_models.train_and_score_forest(
        read_input(spark, borrowers, "borrowers"), forest
    )
    write_parquet(scored_df, out_dir, "forest_decisions")


@command
def train_credit_model(spark: SparkSession, borrowers: str, model_dir: str) -> None:
    """Train the boosted credit default model and save it with its preprocessing."""
    split = credit_models.split_borrowers(read_input(spark, borrowers, "borrowers"))
    credit_models.train_portfolio_model(split, model_dir)


@command
def score_portfolio(
    spark: SparkSession, borrowers: str, model_dir: str, out_dir: str
) -> None:
    """Score raw borrower records with the saved credit default model."""
    scored_df = credit_models.score_portfolio(
        read_input(spark, borrowers, "borrowers"), model_dir
    )
    write_parquet(scored_df, out_dir, "portfolio_scores")


@command
def collect_launches(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Build the denormalised launch table from stored responses and the lookup tables."""
    responses_df = read_table(spark, data_dir, "launch_responses")
    service.collect_launches(
        responses_df, service.LookupTables.read(spark, data_dir), out_dir
    )


@command
def scrape_launches(spark: SparkSession, pages: str, out_dir: str) -> None:
    """Extract launch records from stored web pages."""
    scraping.scrape_launches(read_input(spark, pages, "launch_pages"), out_dir)


@command
def label_flights(spark: SparkSession, records: str, out_dir: str) -> None:
    """Write the flights with their landing label."""
    flights.label_flights(read_input(spark, records, "flight_records"), out_dir)


@command
def encode_flights(spark: SparkSession, records: str, out_dir: str) -> None:
    """Write the numeric flight feature matrix in sparse format."""
    flights.encode_flights(read_input(spark, records, "flight_records"), out_dir)


@command
def export_matrix(spark: SparkSession, records: str, out_dir: str) -> None:
    """Export the feature matrix as CSV with one column per feature."""
    flights.export_dense_matrix(read_input(spark, records, "flight_records"), out_dir)


@command
def select_landing_model(
    spark: SparkSession,
    records: str,
    grids: str | None = None,
    folds: int = flights.FOLDS,
) -> DataFrame:
    """Compare tuned landing classifiers. Grids are JSON, as in {"knn": {"ks": [3, 5]}}."""
    overrides = json.loads(grids) if grids else dict.fromkeys(landing_models.GRIDS, {})
    param_grids = {
        name: replace(landing_models.GRIDS[name], **kw)
        for name, kw in overrides.items()
    }
    labelled_df = flights.with_label(read_input(spark, records, "flight_records"))
    return landing_models.select_model(labelled_df, param_grids, folds)


@command
def landing_study(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run or resume the landing pipeline, from stored responses through model selection."""
    responses_df = read_table(spark, data_dir, "launch_responses")
    return study.run_landing_study(
        responses_df, service.LookupTables.read(spark, data_dir), out_dir
    )


@command
def load_missions(
    spark: SparkSession, csv_dir: str, table: str, location: str | None = None
) -> None:
    """Load the mission file into a raw table and a working table."""
    log.load_missions(spark, csv_dir, table, location)


@command
def success_pie(
    spark: SparkSession, missions: str, site: str = dashboard.ALL_SITES
) -> DataFrame:
    """Show the dashboard's pie chart for one site or ALL."""
    return dashboard.success_pie(read_input(spark, missions, "mission_log"), site)


@command
def payload_scatter(
    spark: SparkSession,
    missions: str,
    site: str = dashboard.ALL_SITES,
    low_kg: float | None = None,
    high_kg: float | None = None,
) -> DataFrame:
    """Show the dashboard's scatter chart for a payload range and one site or ALL."""
    missions_df = read_input(spark, missions, "mission_log")
    return dashboard.payload_scatter(missions_df, site, low_kg, high_kg)


@command
def stream_features(
    spark: SparkSession, data_dir: str, out_dir: str, every: str | None = None
) -> None:
    """Stream updates to the fraud feature table."""
    stream_df = stream_table(spark, data_dir, "wallet_txns")
    payments.keep_features(stream_df, out_dir, every).awaitTermination()


@command
def stream_hourly(
    spark: SparkSession, data_dir: str, out_dir: str, every: str | None = None
) -> None:
    """Stream updates to the hourly fraud monitoring totals."""
    stream_df = stream_table(spark, data_dir, "wallet_txns")
    payments.keep_hourly_totals(stream_df, out_dir, every).awaitTermination()


@command
def stream_alerts(
    spark: SparkSession, data_dir: str, out_dir: str, every: str | None = None
) -> None:
    """Raise alerts on payments from accounts that received stolen money."""
    stream_df = stream_table(spark, data_dir, "wallet_txns")
    alerts.start_mule_alerts_stream(stream_df, out_dir, every).awaitTermination()


@command
def stream_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    out_dir: str,
    every: str | None = None,
) -> None:
    """Score incoming payments with the saved review model."""
    stream_df = stream_table(spark, data_dir, "wallet_txns")
    payments.keep_scores(stream_df, model_dir, out_dir, every).awaitTermination()


@command
def stream_sweep(
    spark: SparkSession, data_dir: str, out_dir: str, every: str | None = None
) -> None:
    """Stream updates to the table of savings versus review workload."""
    stream_df = stream_table(spark, data_dir, "scored_cases")
    sweeps.start_money_sweep_stream(stream_df, out_dir, every).awaitTermination()


@command
def stream_launches(
    spark: SparkSession, data_dir: str, out_dir: str, every: str | None = None
) -> None:
    """Upsert incoming launch records, keeping one current row per launch."""
    stream_df = stream_table(spark, data_dir, "launch_responses")
    launches.start_launch_upsert_stream(stream_df, out_dir, every).awaitTermination()
