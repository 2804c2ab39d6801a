"""Datasets for the launch dashboard's pie and scatter charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefold.operators.rates import event_share, label_distribution
from rarefold.operators.rows import filter_by_range

ALL_SITES = "ALL"


def success_pie(missions: DataFrame, site: str = ALL_SITES) -> DataFrame:
    """Return one site's landing outcome distribution, or each site's landing share for `ALL`."""
    if site != ALL_SITES:
        return success_pies_by_site(missions.filter(F.col("launch_site") == site))
    return event_share(missions, "launch_site", "landed").select(
        "launch_site",
        F.lit(1).alias("landed"),
        F.col("events").alias("launches"),
        "share",
    )


def success_pies_by_site(missions: DataFrame) -> DataFrame:
    """Return the landing outcome distribution for each launch site."""
    return label_distribution(missions, "launch_site", "landed").withColumnRenamed(
        "rows", "launches"
    )


def payload_scatter(
    missions: DataFrame,
    site: str = ALL_SITES,
    low_kg: float | None = None,
    high_kg: float | None = None,
) -> DataFrame:
    """Filter missions by site and payload range, defaulting to all sites and the full range."""
    site_filter = None if site == ALL_SITES else site
    filtered = filter_by_range(
        missions, "payload_mass_kg", low_kg, high_kg, "launch_site", site_filter
    )
    return filtered.select(
        "mission_id", "payload_mass_kg", "landed", "booster_category"
    )
