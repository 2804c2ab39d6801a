"""Extract launch records from stored web pages and reconcile them with the API data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefold.functions import cells
from rarefold.functions.dates import english_date, utc_date
from rarefold.operators.html_tables import RecordLayout, table_records
from rarefold.operators.shape import union_with_tag
from rarefold.plans.launches.service import extract_launch_objects
from rarefold.runtime.reporting import log_summary
from rarefold.runtime.sizing import repartition_small_scan
from rarefold.sources.outputs import write_csv
from rarefold.sources.pages import TableFilter, parse_pages
from rarefold.sources.responses import has_success_status

# The HTML class attribute that identifies a launch table.
LAUNCH_TABLE_CLASS = "wikitable plainrowheaders collapsible"
# A notice and a summary table come before the first launch table of a page.
FIRST_LAUNCH_TABLE_NO = 3

# Maps each launch record field to its 1-based data cell index and extractor function.
LAUNCH_ROW_LAYOUT: RecordLayout = {
    "launch_date": (1, cells.date_text),
    "launch_time": (1, cells.time_text),
    "booster_version": (2, cells.alternate_text),
    "launch_site": (3, cells.link_text),
    "payload": (4, cells.link_text),
    "payload_mass": (5, cells.quantity_text),
    "orbit": (6, cells.link_text),
    "customer_name": (7, cells.link_text),
    "launch_outcome": (8, cells.first_text),
    "booster_landing": (9, cells.first_text),
}


def parse_successful_pages(
    pages: DataFrame, table_filter: TableFilter | None = None
) -> DataFrame:
    """Parse successfully fetched pages. Error pages may contain stale tables and are skipped."""
    return parse_pages(
        repartition_small_scan(
            pages.filter(has_success_status()).select("page_id", "html")
        ),
        table_filter,
    )


def extract_launch_records(pages: DataFrame) -> DataFrame:
    """Extract one record of string fields per numbered row of a launch table."""
    parsed = parse_successful_pages(
        pages, lambda _, css_class: css_class == LAUNCH_TABLE_CLASS
    )
    return table_records(parsed, LAUNCH_TABLE_CLASS, "flight_no", LAUNCH_ROW_LAYOUT)


def scrape_launches(pages: DataFrame, out_dir: str) -> DataFrame:
    """Write the extracted records to the `scraped_launches` CSV and return them as read back."""
    log_summary(
        "Pages by status", pages.groupBy(has_success_status().alias("served")).count()
    )
    return write_csv(extract_launch_records(pages), out_dir, "scraped_launches")


def reconcile_sources(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each flight's record count and earliest date per source, and match status (`verdict`)."""
    api_launches = extract_launch_objects(
        responses, ["flight_number", "date_utc"]
    ).select("flight_number", utc_date("date_utc").alias("date"))
    scraped_launches = extract_launch_records(pages).select(
        F.col("flight_no").try_cast("long").alias("flight_number"),
        english_date("launch_date").alias("date"),
    )
    sources = {"service": api_launches, "page": scraped_launches}
    source_filters = {name: F.col("source") == name for name in sources}
    flights = (
        union_with_tag(sources, "source")
        .dropna(subset="flight_number")
        .groupBy("flight_number")
        .agg(
            *(
                F.count_if(source_filters[name]).alias(f"{name}_copies")
                for name in sources
            ),
            *(
                F.min(F.when(source_filters[name], F.col("date"))).alias(f"{name}_date")
                for name in sources
            ),
        )
    )
    match_status = (
        F.when(F.col("page_copies") == 0, "service_only")
        .when(F.col("service_copies") == 0, "page_only")
        .when(F.col("service_date") == F.col("page_date"), "agree")
        .when(F.col("service_date") != F.col("page_date"), "differ")
        .otherwise("undated")
    )
    return flights.withColumn("verdict", match_status)
