"""Tests for nearest-place and nearest-neighbour search against brute-force pairwise distances."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from rarefold.operators.nearby import nearest_places
from rarefold.plans.landing.flights import NUMERIC_FEATURES
from tests.support import make_df, collect_sorted

POINTS_SCHEMA = "id BIGINT, vector ARRAY<DOUBLE>, label INT"


def create_points_df(spark, vectors, labels=None):
    labels = [None] * len(vectors) if labels is None else labels
    return make_df(spark, POINTS_SCHEMA, zip(range(len(vectors)), vectors, labels))


def test_nearest_places_handles_antimeridian_pole_and_long_distances(spark):
    sites = [("line", 0.0, 179.9), ("pole", 89.9, 0.0), ("lost", None, 0.0)]
    places = [
        (7, "coast", 0.0, -179.9),
        (3, "coast", 0.0, -179.9),
        (4, "coast", 0.0, 179.0),
        (5, "coast", 89.9, 180.0),
        (6, "coast", 89.0, 0.0),
        (8, "city", -60.0, 0.0),
        (1, "city", 0.0, 539.9),
        (2, None, 0.0, 179.9),
    ]
    nearest_df = nearest_places(
        make_df(spark, "site STRING, latitude DOUBLE, longitude DOUBLE", sites),
        make_df(
            spark, "place INT, kind STRING, latitude DOUBLE, longitude DOUBLE", places
        ),
        *("site", "place", "kind"),
    )
    assert [row[:3] for row in collect_sorted(nearest_df)] == [
        ("line", "city", 8),
        ("line", "coast", 3),
        ("pole", "city", 8),
        ("pole", "coast", 5),
    ]
