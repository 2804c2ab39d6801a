"""Tests for file, table and JSON response sources. All malformed input is synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rarefold.functions.numbers import MONEY, parse_exact_decimal
from rarefold.plans.credit.cleaning import load_borrowers
from rarefold.plans.fraud.ledger import load_payment_log
from rarefold.plans.launches.service import extract_launch_objects, newest_copies
from rarefold.plans.missions.log import load_missions
from rarefold.sources import responses
from rarefold.sources.catalog import load_table
from rarefold.sources.csv_files import read_csv, scan_csv
from rarefold.sources.outputs import stored_stage, write_csv, write_parquet
from rarefold.sources.tables import read_input, read_table
from tests.support import make_df, collect_sorted

LEDGER_SCHEMA = "id INT, name STRING, amount DECIMAL(18,2)"
EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    "back\\slash\\",
    " padded ",
    "two\nlines",
    "cr\r\nlf",
    "星路",
    "#1",
]


def write_csv_files(tmp_path, *contents):
    input_dir = tmp_path / "input"
    input_dir.mkdir()
    for index, text in enumerate(contents):
        (input_dir / f"{index}.csv").write_text(text, encoding="utf-8")
    return str(input_dir)


def test_load_rejects_malformed_lines_and_keeps_valid_rows(spark, tmp_path):
    input_dir = write_csv_files(
        tmp_path,
        "id,name,amount\n1, Ann ,0.10\n1, Ann ,0.10\n2,NA,\n3,short\n",
        'id,name,amount\r\n4,"",NA\r\n5,x,ten\r\n6,x,1,extra\r\n7.5,x,1\r\n',
    )
    for _ in range(2):
        result = load_table(scan_csv(spark, input_dir, LEDGER_SCHEMA), "ledger")
    ann_row = (1, " Ann ", Decimal("0.10"))
    assert collect_sorted(spark.table("ledger")) == [
        ann_row,
        ann_row,
        (2, None, None),
        (4, None, None),
    ]
    assert (result.rows, result.rejected, result.nulls) == (
        4,
        4,
        {"id": 0, "name": 2, "amount": 2},
    )
    assert collect_sorted(result.rejects.select("line", "reason")) == [
        ("3,short", "wrong number of fields"),
        ("5,x,ten", "unreadable amount"),
        ("6,x,1,extra", "wrong number of fields"),
        ("7.5,x,1", "unreadable id"),
    ]


def test_multiline_csv_preserves_quoted_newlines_with_lf_and_crlf(spark, tmp_path):
    records = [
        "id,first,last",
        '1,"x\r\ny","x\ny\r\n"',
        '2,"\r", b ',
        "3,a,",
        "4,NA,NA",
        "",
    ]
    input_dir = write_csv_files(tmp_path, "\r\n".join(records), "\n".join(records))
    df = read_csv(spark, input_dir, "id INT, first STRING, last STRING", multiline=True)
    expected_rows = [
        (1, "x\r\ny", "x\ny\r\n"),
        (2, "\r", " b "),
        (3, "a", None),
        (4, None, None),
    ]
    assert collect_sorted(df) == [row for row in expected_rows for _ in range(2)]

    (tmp_path / "input" / "2.csv").write_text("id,last,first\n5,a,b\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|does not conform"):
        read_csv(spark, input_dir, "id INT", multiline=True).collect()


def test_scan_flags_amounts_that_cannot_be_parsed_exactly(spark, tmp_path):
    valid_amounts = {
        "12.340": "12.34",
        "1.0E7": "1e7",
        " +5e-2 ": "0.05",
        "0e999999999999": "0",
        ".5": ".5",
    }
    invalid_amounts = [
        "12.345",
        "1e-3",
        "1e16",
        "0." + "0" * 50 + "1",
        "1e" + "9" * 400,
        "e1",
        ".",
    ]
    lines = (
        f"{row_id},x,{amount}"
        for row_id, amount in enumerate([*valid_amounts, *invalid_amounts])
    )
    df = scan_csv(
        spark,
        write_csv_files(tmp_path, "\n".join(["id,name,amount", *lines])),
        LEDGER_SCHEMA,
    )
    assert [
        row[1:] for row in collect_sorted(df.select("id", "amount", "problem.reason"))
    ] == [
        *((Decimal(amount), None) for amount in valid_amounts.values()),
        *[(None, "unreadable amount")] * len(invalid_amounts),
    ]


def test_amount_is_parsed_once_for_conversion_and_validation(spark, tmp_path, capsys):
    def count_regex_calls(df):
        df.explain("codegen")
        return capsys.readouterr().out.count(".matcher(")

    input_dir = write_csv_files(tmp_path, "id,name,amount\n1,x,2.50\n")
    baseline_df = spark.read.csv(input_dir, header=True).select(
        parse_exact_decimal(F.col("amount"), MONEY)
    )
    assert (
        count_regex_calls(scan_csv(spark, input_dir, LEDGER_SCHEMA))
        == count_regex_calls(baseline_df)
        > 0
    )


def test_rejects_include_raw_line_and_first_error(spark, tmp_path):
    malformed_lines = ["one,NA,ten", "one,NA,ten", "one,x,ten,extra", "NA,,ten"]
    input_dir = write_csv_files(
        tmp_path, "\n".join(["id,name,amount", *malformed_lines, ",,", "", "NA,NA,NA"])
    )
    result = load_table(scan_csv(spark, input_dir, LEDGER_SCHEMA), "faulty")
    assert collect_sorted(result.table) == [(None, None, None)] * 2
    assert collect_sorted(result.rejects.select("line", "reason")) == [
        ("NA,,ten", "unreadable amount"),
        *[("one,NA,ten", "unreadable id")] * 2,
        ("one,x,ten,extra", "wrong number of fields"),
    ]
    assert result.rejects.filter(F.col("file").endswith("0.csv")).count() == len(
        malformed_lines
    )


def test_read_csv_supports_numeric_null_tokens(spark, tmp_path):
    input_dir = write_csv_files(tmp_path, "id,name,amount\n-1,-1,-1\n2,NA,3\n")
    df = read_csv(spark, input_dir, LEDGER_SCHEMA, null_tokens=["-1"])
    assert collect_sorted(df) == [(None, None, None), (2, "NA", Decimal(3))]


def test_header_only_file_loads_empty_table(spark, tmp_path):
    result = load_table(
        scan_csv(spark, write_csv_files(tmp_path, "id,name,amount\n"), LEDGER_SCHEMA),
        "nothing",
    )
    assert (result.rows, result.table.count(), result.rejects.count()) == (0, 0, 0)


def test_read_csv_fails_on_malformed_line_or_missing_column(spark, tmp_path):
    input_dir = write_csv_files(tmp_path, "id,name,amount\n1,x,2,3\n")
    with pytest.raises(Exception, match="wrong number of fields"):
        read_csv(spark, input_dir, LEDGER_SCHEMA).select("id").collect()
    with pytest.raises(ValueError, match="lacks the columns"):
        read_csv(spark, input_dir, "id INT, step INT")


def test_schema_inference_ignores_null_tokens(spark, tmp_path):
    df = read_csv(
        spark, write_csv_files(tmp_path, ",late 30\n1,NA\n2,\n3,98\n"), id_col="id"
    )
    assert df.dtypes == [("id", "int"), ("late_30", "int")]
    assert collect_sorted(df) == [(1, None), (2, None), (3, 98)]


def test_csv_round_trip_preserves_strings_and_nulls(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, "", "NA", None]
    df = make_df(spark, "n INT, text STRING", enumerate(texts))
    assert collect_sorted(write_csv(df, str(tmp_path), "texts")) == list(
        enumerate(texts)
    )


def test_payment_log_csv_round_trip_preserves_schema_and_rows(
    spark, tiny_dir, tmp_path
):
    txns = read_table(spark, tiny_dir, "wallet_txns")
    write_csv(txns.repartition(3), str(tmp_path), "log")
    result = load_payment_log(spark, str(tmp_path / "log"), "payments", str(tmp_path))
    assert result.table.dtypes == txns.dtypes and collect_sorted(
        result.table
    ) == collect_sorted(txns)


def test_load_borrowers_handles_unnamed_id_column(spark, tiny_dir, tmp_path):
    borrowers = read_table(spark, tiny_dir, "borrowers")
    header = ",".join(["", *borrowers.columns[1:]]).replace("_", " ")
    lines = (
        ",".join("NA" if v is None else str(v) for v in row)
        for row in borrowers.collect()
    )
    result = load_borrowers(
        spark, write_csv_files(tmp_path, "\n".join([header, *lines])), "people"
    )
    assert result.table.dtypes == borrowers.dtypes and collect_sorted(
        result.table
    ) == collect_sorted(borrowers)


def test_load_missions_preserves_special_characters_and_drops_blank_rows(
    spark, tmp_path
):
    valid_rows = [
        {"mission_id": n, "launch_date": "01-02-2015", "customer_name": text}
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    write_csv(
        make_df(spark, "mission_log", [*valid_rows, {"mission_id": 99}]),
        str(tmp_path),
        "file",
    )
    missions = load_missions(spark, str(tmp_path / "file"), "flown", str(tmp_path))
    assert collect_sorted(missions) == collect_sorted(
        make_df(spark, "mission_log", valid_rows)
    )
    assert spark.table("flown_raw").count() == len(valid_rows) + 1


def test_write_parquet_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_parquet(spark.range(1), str(tmp_path), "report")
    assert (tmp_path / "report" / "notes.txt").exists()


def test_stored_stage_is_reused_only_with_success_marker(spark, tmp_path):
    def count_stage_rows(num_rows):
        return stored_stage(
            spark, str(tmp_path), "stage", lambda: spark.range(num_rows)
        ).count()

    assert (count_stage_rows(2), count_stage_rows(3)) == (2, 2)
    (tmp_path / "stage" / "_SUCCESS").unlink()
    assert count_stage_rows(3) == 3


def test_parse_json_array_returns_null_unless_body_is_valid_array(spark):
    expected_by_body = {
        ' [{"a": 1, "other": [2]}, null, {}]\n': [1, None, None],
        '[7, {"a": 2}, "x"]': [None, 2, None],
        "[]": [],
        '{"a": 1}': None,
        '[{"a": 1}, {"a": 2': None,
        '[{"a": 1}] trailing': None,
        "[{'a': 1}]": None,
        "<html>Maintenance</html>": None,
        "null": None,
        "": None,
        None: None,
    }
    df = make_df(spark, "body STRING", [(body,) for body in expected_by_body])
    parsed_df = df.select(responses.parse_json_array("body", "a: INT")["a"])
    assert [row[0] for row in parsed_df.collect()] == [*expected_by_body.values()]


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("rockets.json", '[\n{"rocket_id": "a", "rocket_name": "One", "other": 1}\n]'),
        ("rockets.csv", ",rocket name\na,One\n"),
    ],
)
def test_read_input_detects_format_from_file_extension(spark, tmp_path, name, text):
    (tmp_path / name).write_text(text)
    assert collect_sorted(read_input(spark, str(tmp_path / name), "rockets")) == [
        ("a", "One")
    ]


def test_deduplication_keeps_latest_by_timestamp_then_response_id_then_position(spark):
    def make_body(*names):
        return json.dumps([{"flight_number": 1, "name": name} for name in names])

    earlier = datetime(2022, 1, 1)
    later = datetime(2022, 1, 2)
    response_rows = [
        (9, earlier, 200, make_body("old")),
        (1, later, 200, make_body("a", "b", "c")),
        (2, later, 200, make_body("d", None)),
        (3, later, 503, make_body("stale")),
    ]
    latest_df = newest_copies(
        extract_launch_objects(make_df(spark, "launch_responses", response_rows))
    )
    assert collect_sorted(latest_df.select("response_id", "element_no", "name")) == [
        (2, 1, None)
    ]
