"""Tests for reshaping, row selection, cleaning and encoding on small DataFrames."""

import pytest
from pyspark.sql import functions as F

from rarefold.operators import cleaning, encoding, rows, shape
from rarefold.plans.credit.cleaning import BorrowerCleaner, clean_borrowers
from rarefold.plans.landing import flights
from rarefold.sources.tables import read_table
from tests.support import make_df, collect_sorted


def test_flatten_structs_names_columns_by_path_and_preserves_arrays(spark):
    schema = "id INT, a STRUCT<b: STRUCT<c: INT>, list: ARRAY<INT>>"
    flattened_df = shape.flatten_structs(
        make_df(spark, schema, [(1, {"b": {"c": 2}, "list": [3]}), (2, None)])
    )
    assert flattened_df.columns == ["id", "a.b.c", "a.list"]
    assert collect_sorted(flattened_df) == [(1, 2, [3]), (2, None, None)]


def test_unwrap_singleton_arrays_drops_non_singleton_rows(spark):
    data = [([1], [2]), ([1], []), ([1, 2], [3]), (None, [4]), ([None], [5])]
    df = make_df(spark, "a ARRAY<INT>, b ARRAY<INT>", data)
    assert collect_sorted(shape.unwrap_singleton_arrays(df, ["a", "b"])) == [
        (None, 5),
        (1, 2),
    ]


def test_first_non_null_per_group_handles_columns_independently(spark):
    df = make_df(
        spark, "site STRING, n INT, a INT, b INT", [("s", 2, 2, 4), ("s", 1, None, 3)]
    )
    assert collect_sorted(rows.first_non_null_per_group(df, ["site"], "n")) == [
        ("s", 2, 3)
    ]


def test_rows_at_max_keeps_ties_and_ignores_nulls(spark):
    df = make_df(spark, "id INT, mass INT", [(1, 5), (2, None), (3, 5), (4, 1)])
    assert collect_sorted(rows.rows_at_max(df, "mass")) == [(1, 5), (3, 5)]
    assert collect_sorted(rows.rows_at_max(df.filter("id = 2"), "mass")) == []


def test_clip_preserves_nulls(spark):
    df = make_df(spark, "`debt.ratio` DOUBLE", [(None,), (9.0,), (1.0,)])
    assert collect_sorted(cleaning.clip(df, "debt.ratio", 3)) == [
        (None,),
        (1.0,),
        (3.0,),
    ]


@pytest.mark.parametrize(("statistic", "fill"), [("median", 2.5), ("mean", 4.0)])
def test_impute_fits_on_training_data_only(spark, statistic, fill):
    train_df = make_df(spark, "x INT", [(1,), (2,), (3,), (10,), (None,)])
    test_df = make_df(spark, "x INT", [(None,), (1000,)])
    assert collect_sorted(
        cleaning.impute(test_df, ["x"], statistic, fit_on=train_df)
    ) == [(fill,), (1000.0,)]


def test_clean_borrowers_keeps_rows_when_no_valid_values_to_fit(spark):
    invalid_records = [
        {
            "borrower_id": 1,
            "defaulted": 1,
            "age": 0,
            "late_90": 98,
            "debt_ratio": 500.0,
        },
        {"borrower_id": 2, "defaulted": 0},
    ]
    cleaned_df = clean_borrowers(make_df(spark, "borrowers", invalid_records))
    actual_df = cleaned_df.select(
        "borrower_id", "age", "late_90", "late_sentinel", "debt_amount"
    )
    assert collect_sorted(actual_df) == [
        (1, None, None, 1, 500.0),
        (2, None, None, 0, None),
    ]


def test_reloaded_cleaner_applies_fitted_statistics(spark, tmp_path):
    train_records = [{"age": age, "late_30": age // 10} for age in (30, 41)]
    BorrowerCleaner.learn(make_df(spark, "borrowers", train_records)).save(
        str(tmp_path / "cleaner")
    )
    test_df = make_df(spark, "borrowers", [{"age": 0, "late_30": 96}])
    cleaned_df = BorrowerCleaner.load(str(tmp_path / "cleaner")).transform(test_df)
    assert collect_sorted(cleaned_df.select("age", "late_30")) == [(35.5, 4)]


def test_one_hot_sorts_categories_and_supports_drop_first(spark):
    df = make_df(spark, "type STRING", [("TRANSFER",), ("CASH_OUT",), (None,)])
    encoded_df = encoding.one_hot(df, ["type"], drop_first=True)
    assert encoded_df.columns == ["type", "type_TRANSFER"]
    assert collect_sorted(encoded_df) == [(None, 0), ("CASH_OUT", 0), ("TRANSFER", 1)]


@pytest.mark.usefixtures("no_broadcast")
def test_sparse_matrix_categories_are_case_sensitive(spark):
    df = make_df(spark, "id INT, orbit STRING", [(1, "gto"), (2, "GTO"), (3, None)])
    matrix = encoding.sparse_matrix(df, "id", ["id"], ["orbit"])
    assert collect_sorted(matrix.columns) == [
        (0, "id"),
        (1, "orbit_GTO"),
        (2, "orbit_gto"),
    ]
    indices_df = matrix.rows.select("id", "cells.feature_no")
    assert collect_sorted(indices_df) == [(1, [0, 2]), (2, [0, 1]), (3, [0])]


def test_dense_matrix_matches_sparse_matrix(spark, tiny_dir, tmp_path):
    flights_df = read_table(spark, tiny_dir, "flight_records")
    dense_df = flights.export_dense_matrix(flights_df, str(tmp_path))
    densified_rows = []
    for flight in flights.encode_flights(flights_df, str(tmp_path)).collect():
        cells = {
            (cell.feature_no, cell.feature): cell.feature_value for cell in flight.cells
        }
        densified_rows.append(
            tuple(
                cells.get(feature_key, 0.0)
                for feature_key in enumerate(dense_df.columns)
            )
        )
    assert collect_sorted(dense_df) == sorted(densified_rows)


def test_standardize_uses_population_stddev(spark):
    data = [(1, 0.1), (2, 0.1), (3, 0.1), (10, None)]
    scaled_df = encoding.standardize(
        make_df(spark, "x INT, flat DOUBLE", data), ["x", "flat"]
    )
    assert [row.z_x for row in scaled_df.collect()] == pytest.approx(
        [(x - 4) / 3.535534 for x, _ in data]
    )
    assert [row.z_flat for row in scaled_df.collect()] == [0, 0, 0, None]


def test_class_weights_balance_classes(spark):
    df = make_df(spark, "y INT", [(0,)] * 9 + [(1,)] * 3)
    balance = encoding.ClassBalance.of(df, "y")
    weight_sums_df = df.groupBy("y").agg(
        F.sum(balance.balanced_weight()), F.sum(balance.ratio_weight())
    )
    assert [row[1:] for row in collect_sorted(weight_sums_df)] == [
        pytest.approx((6, 9))
    ] * 2
