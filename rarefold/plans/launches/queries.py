"""Queries on stored API responses and pages. Persisted results go to a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefold.functions.text import strip
from rarefold.operators import html_tables
from rarefold.plans.launches import scraping, service
from rarefold.plans.launches.service import LookupTables
from rarefold.runtime.scratch import create_scratch_folder
from rarefold.runtime.sizing import repartition_small_scan
from rarefold.sources.pages import parse_pages
from rarefold.sources.responses import rejected_responses
from rarefold.sources.tables import read_table


def launch_json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each launch object in the valid responses into a typed row."""
    return service.flatten_launches(
        _read_responses(spark, data_dir), create_scratch_folder(spark, "flatten")
    )


def launch_rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses with no launch array, and the rejection reason, so they can be refetched."""
    parsed = service.parse_launch_responses(
        _read_responses(spark, data_dir), ["flight_number"]
    )
    return rejected_responses(parsed)


def launch_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referenced rocket, launchpad, payload and core IDs that have not been fetched yet."""
    return service.find_missing_lookup_keys(
        _read_responses(spark, data_dir), LookupTables.read(spark, data_dir)
    )


def launch_api_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized, renumbered launch table from the latest record of each launch."""
    lookups = LookupTables.read(spark, data_dir)
    out_dir = create_scratch_folder(spark, "collection")
    return service.collect_launches(_read_responses(spark, data_dir), lookups, out_dir)


def page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's status, size, title and table counts to check a crawl before scraping."""
    pages = repartition_small_scan(
        _read_pages(spark, data_dir).select("page_id", "status_code", "html")
    )
    pages_with_length = pages.withColumn("html_length", F.length("html").cast("long"))
    parsed = parse_pages(pages_with_length, with_rows=lambda *_: False)
    launch_tables = html_tables.tables_of_class(scraping.LAUNCH_TABLE_CLASS)
    return parsed.select(
        "page_id",
        "status_code",
        "html_length",
        strip("title").alias("title"),
        F.size("tables").alias("table_count"),
        F.size(launch_tables).alias("launch_table_count"),
    )


def page_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all table cells from successfully fetched pages for downstream scraping."""
    cells = html_tables.table_cells(
        scraping.parse_successful_pages(_read_pages(spark, data_dir))
    )
    return cells.drop("place", "own_texts", "plain_text")


def page_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names of the table expected to be each page's first launch table."""
    target_table_no = scraping.FIRST_LAUNCH_TABLE_NO
    pages = scraping.parse_successful_pages(
        _read_pages(spark, data_dir), lambda table_no, _: table_no == target_table_no
    )
    return html_tables.header_names(pages, target_table_no)


def launch_page_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape the eleven-field records from the launch tables of successfully fetched pages."""
    return scraping.scrape_launches(
        _read_pages(spark, data_dir), create_scratch_folder(spark, "scrape")
    )


def launch_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile API and scraped launch dates for every flight in either source."""
    return scraping.reconcile_sources(
        _read_responses(spark, data_dir), _read_pages(spark, data_dir)
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "launch_responses")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "launch_pages")
