"""Test column expressions on edge cases where a naive Spark call gives a different result."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rarefold.functions import dates, geo, numbers, text
from tests.support import make_df, settings


def evaluate(spark, schema, rows, expression):
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def evaluate_on_texts(spark, texts, function):
    return evaluate(
        spark, "value STRING", [(value,) for value in texts], function("value")
    )


def test_percent_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = {
        ("1", "2000000"): Decimal("0.0001"),
        ("-1", "2000000"): Decimal("-0.0001"),
        ("1", "2000000.01"): Decimal("0.0000"),
        ("2", "-3"): Decimal("-66.6667"),
        ("99999999999999999999999999", "99999999999999999999999999"): Decimal(100),
        ("1", "0"): None,
    }
    rows = [tuple(map(Decimal, pair)) for pair in cases]
    schema = "part DECIMAL(28,2), whole DECIMAL(28,2)"
    assert evaluate(spark, schema, rows, numbers.percent("part", "whole")) == [
        *cases.values()
    ]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
def test_utc_date_ignores_session_time_zone(spark, zone):
    cases = {
        "2020-11-13T23:59:59.999Z": date(2020, 11, 13),
        "2020-11-13T20:00:00-05:00": date(2020, 11, 14),
        "2020-11-14T05:16+09:00": date(2020, 11, 13),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
        "2020-11-13T23:00:00": date(2020, 11, 13),
        "2020-11-13": date(2020, 11, 13),
        "2020-02-30T00:00:00Z": None,
        "2020": None,
        "TBD": None,
        None: None,
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate_on_texts(spark, cases, dates.utc_date) == [*cases.values()]


def test_english_date_requires_full_month_name_and_valid_day(spark):
    texts = [
        "9 March 2018",
        "31 February 2018",
        "9 Mar 2018",
        "9 March 2018 x",
        "",
        None,
    ]
    assert evaluate_on_texts(spark, texts, dates.english_date) == [
        date(2018, 3, 9),
        *[None] * 5,
    ]


def test_strip_removes_leading_and_trailing_unicode_whitespace(spark):
    assert evaluate_on_texts(spark, ["  a  b\n\t", " \n", None], text.strip) == [
        "a  b",
        "",
        None,
    ]


def test_string_predicates_match_ascii_only(spark):
    assert evaluate_on_texts(spark, ["12", "12\n", "١٢", ""], text.is_digits) == [
        True,
        False,
        False,
        False,
    ]
    kelvin_sign = "K"
    sites = ["korva", "KORVA", f"{kelvin_sign}ORVA", " KORVA"]
    matched = evaluate_on_texts(
        spark, sites, lambda site: text.ascii_like(site, "KOR%")
    )
    assert matched == [True, True, False, False]


def test_outcome_label_formats_nulls_as_none(spark):
    rows = [(True, "ASDS"), (False, None), (None, None)]
    labels = evaluate(
        spark, "ok BOOLEAN, kind STRING", rows, text.outcome_label("ok", "kind")
    )
    assert labels == ["True ASDS", "False None", "None None"]


def test_great_circle_distances(spark):
    distance = geo.haversine_km(F.lit(0.0), F.lit(0.0), "lat", "lon")
    rows = [(0.0, 1.0), (90.0, 0.0), (0.0, 180.0), (None, 0.0)]
    assert evaluate(spark, "lat DOUBLE, lon DOUBLE", rows, distance) == pytest.approx(
        [111.229833, 10010.684991, 20021.369981, None]
    )
