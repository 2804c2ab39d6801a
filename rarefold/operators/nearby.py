"""An exact nearest-neighbour join on the sphere that avoids a cross join of sites and places.

Places are indexed in a hierarchical grid around the unit sphere, with a bounding box per cell.
Starting from the eight octants, each site prunes the boxes that cannot contain its nearest place
and equi-joins the rest to the next level. Distances are computed only for the remaining places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarefold.functions.columns import column, columns
from rarefold.functions.geo import haversine_km, is_valid_coordinate, unit_vector
from rarefold.operators.joins import salted_join
from rarefold.operators.rows import top_row_per_group
from rarefold.runtime.scratch import materialize

# Cells per Earth radius at each level: octants, then cells about 200 km and 6 km wide.
GRID_LEVELS = (1, 32, 1024)
# Tolerance for comparing bounding box distances: about 6 m, well above rounding error.
TOLERANCE = 1e-6

_AXES = ("x", "y", "z")


def nearest_places(
    sites_df: DataFrame,
    places_df: DataFrame,
    site_id_col: str,
    place_id_col: str,
    kind_col: str,
) -> DataFrame:
    """Return the nearest place of each kind for every site, with its `distance_km`.

    Ties are broken by the lowest place id. Both inputs need `latitude` and `longitude` in degrees.
    Rows with invalid coordinates and places with a null `kind_col` are dropped.
    """
    has_valid_coords = is_valid_coordinate("latitude", "longitude")
    position = unit_vector("latitude", "longitude")
    valid_places_df = places_df.filter(
        has_valid_coords & column(kind_col).isNotNull()
    ).select(*columns([place_id_col, kind_col, "latitude", "longitude"]))
    valid_sites_df = sites_df.filter(has_valid_coords).select(
        column(site_id_col),
        F.col("latitude").alias("site_latitude"),
        F.col("longitude").alias("site_longitude"),
        *(position[axis].alias(axis) for axis in _AXES),
    )
    candidate_cells_df = _find_candidate_cells(
        valid_sites_df, valid_places_df.withColumns(position), site_id_col, kind_col
    )
    candidates_df = salted_join(
        valid_places_df.withColumn("cell", _grid_cell_id(position, GRID_LEVELS[-1])),
        materialize(
            candidate_cells_df.withColumnRenamed(kind_col, "_wanted").drop(*_AXES),
            "cells",
        ),
        "cell",
    )
    distance = haversine_km("site_latitude", "site_longitude", "latitude", "longitude")
    distances_df = candidates_df.filter(column(kind_col) == F.col("_wanted")).select(
        *columns([site_id_col, kind_col, place_id_col]), distance.alias("distance_km")
    )
    return top_row_per_group(
        distances_df,
        ["distance_km", place_id_col],
        [site_id_col, kind_col],
        lowest=True,
    )


def _find_candidate_cells(
    sites_df: DataFrame, places_df: DataFrame, site_id_col: str, kind_col: str
) -> DataFrame:
    """Return the finest-level cells that may contain the nearest place for each site and kind."""
    axes = {axis: F.col(axis) for axis in _AXES}
    cell_ids = [
        _grid_cell_id(axes, level).alias(f"cell_{level}") for level in GRID_LEVELS
    ]
    leaf_boxes_df = places_df.groupBy(column(kind_col), *cell_ids).agg(
        *_bounding_box_aggs("{}", "{}")
    )
    leaf_boxes_df = materialize(leaf_boxes_df, "boxes")

    candidates_df = sites_df.withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.lit(7)))
    )
    join_keys, parent_level = ["cell"], GRID_LEVELS[0]
    for level in GRID_LEVELS:
        boxes_df = leaf_boxes_df.groupBy(
            column(kind_col),
            F.col(f"cell_{parent_level}").alias("cell"),
            F.col(f"cell_{level}").alias("part"),
        ).agg(*_bounding_box_aggs("low_{}", "high_{}"))
        pruned_df = _prune_distant_boxes(
            candidates_df.join(boxes_df, join_keys), [site_id_col, kind_col]
        )
        candidates_df = pruned_df.select(
            *columns([*sites_df.columns, kind_col]), F.col("part").alias("cell")
        )
        join_keys = [kind_col, "cell"]
        parent_level = level
    return candidates_df


def _prune_distant_boxes(boxes_df: DataFrame, by: list[str]) -> DataFrame:
    """Drop boxes whose minimum distance exceeds the maximum distance of another in the group."""
    offsets = [
        (F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"))
        for axis in _AXES
    ]
    min_distance = F.sqrt(
        sum(F.greatest(low, high, F.lit(0.0)) ** 2 for low, high in offsets)
    )
    max_distance = F.sqrt(
        sum(F.greatest(F.abs(low), F.abs(high)) ** 2 for low, high in offsets)
    )
    upper_bound = F.min(max_distance).over(Window.partitionBy(*columns(by)))
    return boxes_df.withColumn("reach", upper_bound).filter(
        min_distance <= F.col("reach") + TOLERANCE
    )


def _bounding_box_aggs(low_template: str, high_template: str) -> list[Column]:
    """Build bounding box aggregates from column name templates for the lower and upper corners."""
    return [F.min(low_template.format(axis)).alias(f"low_{axis}") for axis in _AXES] + [
        F.max(high_template.format(axis)).alias(f"high_{axis}") for axis in _AXES
    ]


def _grid_cell_id(position: dict[str, Column], cells_per_radius: int) -> Column:
    """Return the id of the grid cell containing a point on the unit sphere."""
    cells_per_axis = 2 * cells_per_radius
    x, y, z = (
        F.least(
            F.floor((position[axis] + 1) * cells_per_radius), F.lit(cells_per_axis - 1)
        )
        for axis in _AXES
    )
    return (x * cells_per_axis + y) * cells_per_axis + z
