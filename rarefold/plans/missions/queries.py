"""Queries on the mission log. Patterns are SQL LIKE patterns that ignore ASCII case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefold.functions.dates import date_parts, is_iso_date
from rarefold.functions.numbers import ratio
from rarefold.functions.text import ascii_like
from rarefold.operators import rows
from rarefold.operators.frequencies import ranked_counts, value_counts
from rarefold.operators.nearby import nearest_places
from rarefold.operators.shape import union_with_tag
from rarefold.plans.missions import dashboard
from rarefold.plans.missions.log import drop_undated_rows
from rarefold.sources.tables import read_table

BOOSTER_COLUMNS = ("mission_id", "booster_version", "payload_mass_kg")


def mission_launch_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct launch site names, as spelled in the log, for the dashboard's selector."""
    return (
        drop_undated_rows(_read_missions(spark, data_dir))
        .select("launch_site")
        .dropna()
        .distinct()
    )


def mission_site_preview(
    spark: SparkSession, data_dir: str, site: str = "KOR%"
) -> DataFrame:
    """Return the first five and last ten missions launched from the matching sites."""
    site_missions = drop_undated_rows(_read_missions(spark, data_dir)).filter(
        ascii_like("launch_site", site)
    )
    preview = site_missions.drop("booster_category", "latitude", "longitude", "landed")
    order_by = ["mission_id"]
    head_and_tail = {
        "head": rows.first_rows(preview, 5, order_by),
        "tail": rows.last_rows(preview, 10, order_by),
    }
    return union_with_tag(head_and_tail, "side")


def mission_key_figures(
    spark: SparkSession,
    data_dir: str,
    customer: str = "OVRA (CS%",
    booster: str = "T7 v1.1%",
    landing: str = "Success",
) -> DataFrame:
    """Compute mission summary metrics in a single scan.

    Returns the customer's total payload mass, the booster's mean payload mass, the first landing
    date, and the counts of successful and failed missions.
    """
    mass = F.col("payload_mass_kg")
    date = F.col("launch_date")
    is_dated_landing = ascii_like("landing_outcome", landing) & is_iso_date(date)
    return drop_undated_rows(_read_missions(spark, data_dir)).agg(
        F.sum(F.when(ascii_like("customer_name", customer), mass)).alias(
            "customer_mass_kg"
        ),
        F.avg(F.when(ascii_like("booster_version", booster), mass)).alias(
            "booster_mean_kg"
        ),
        F.min(F.when(is_dated_landing, date)).alias("first_landing_date"),
        F.count_if(ascii_like("mission_outcome", "Success")).alias("successes"),
        F.count_if(ascii_like("mission_outcome", "F%")).alias("failures"),
    )


def mission_midweight_boosters(
    spark: SparkSession,
    data_dir: str,
    low_kg: int = 4000,
    high_kg: int = 6000,
    landing: str = "Success",
) -> DataFrame:
    """Return boosters with a matching landing outcome and a payload mass in the given range."""
    landed = drop_undated_rows(_read_missions(spark, data_dir)).filter(
        ascii_like("landing_outcome", landing)
    )
    return rows.filter_by_range(landed, "payload_mass_kg", low_kg, high_kg).select(
        *BOOSTER_COLUMNS
    )


def mission_heaviest_boosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all boosters tied for the maximum payload mass."""
    missions = drop_undated_rows(_read_missions(spark, data_dir))
    return rows.rows_at_max(missions, "payload_mass_kg").select(*BOOSTER_COLUMNS)


def mission_failures_by_month(
    spark: SparkSession,
    data_dir: str,
    year: int = 2015,
    outcome: str = "Failure (drone ship)",
) -> DataFrame:
    """Return failed landings in `year` (drone ship by default) with month, booster and site."""
    in_year = F.col("launch_date").startswith(str(year))
    failures = _read_missions(spark, data_dir).filter(
        in_year & (F.col("landing_outcome") == outcome)
    )
    month = date_parts("launch_date")["month"].alias("launch_month")
    return failures.select(
        "mission_id", month, "landing_outcome", "booster_version", "launch_site"
    )


def mission_outcome_ranking(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2010-06-04",
    last_day: str = "2017-03-20",
) -> DataFrame:
    """Rank landing outcomes by frequency within an inclusive date range."""
    in_period = is_iso_date("launch_date") & F.col("launch_date").between(
        first_day, last_day
    )
    return ranked_counts(
        _read_missions(spark, data_dir).filter(in_period), "landing_outcome"
    ).select(
        "landing_outcome",
        F.col("count").alias("missions"),
        F.col("rank").cast("int").alias("outcome_rank"),
    )


def launch_site_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one map marker per site with its first non-null coordinates and landing statistics."""
    successes, failures = (F.count_if(F.col("landed") == value) for value in (1, 0))
    by_site = (
        _read_missions(spark, data_dir)
        .dropna(subset="launch_site")
        .groupBy("launch_site")
    )
    return by_site.agg(
        rows.first_non_null("latitude", "mission_id"),
        rows.first_non_null("longitude", "mission_id"),
        F.count("*").alias("launches"),
        successes.alias("successes"),
        failures.alias("failures"),
        ratio(successes, successes + failures).alias("success_rate"),
    )


def site_outcome_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count launches by coordinates and marker color: green for landed, red for failed."""
    color = F.when(F.col("landed") == 1, "green").when(F.col("landed") == 0, "red")
    markers = _read_missions(spark, data_dir).withColumn("marker_color", color)
    return value_counts(markers, ["latitude", "longitude", "marker_color"], "launches")


def site_nearest_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each launch pad's distance to the nearest coastline, city, railway and highway."""
    pads = read_table(spark, data_dir, "launchpads")
    landmarks = read_table(spark, data_dir, "landmarks")
    nearest = nearest_places(pads, landmarks, "pad_id", "landmark_id", "kind")
    return nearest.join(pads, "pad_id").select(
        "pad_id", "kind", "pad_name", "landmark_id", "distance_km"
    )


def dashboard_success_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the dashboard's pie chart data for every site selection."""
    missions = _read_missions(spark, data_dir)
    all_sites = dashboard.success_pie(missions)
    per_site = dashboard.success_pies_by_site(missions)
    return union_with_tag({"all_sites": all_sites, "one_site": per_site}, "chart")


def dashboard_payload_slice(
    spark: SparkSession,
    data_dir: str,
    site: str = "KORVA LP-7",
    low_kg: int = 2000,
    high_kg: int = 7000,
) -> DataFrame:
    """Return scatter chart data for the default view and for the given site and payload range."""
    missions = _read_missions(spark, data_dir)
    chart_data = {
        "initial": dashboard.payload_scatter(missions),
        "chosen": dashboard.payload_scatter(missions, site, low_kg, high_kg),
    }
    return union_with_tag(chart_data, "request")


def _read_missions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mission_log")
