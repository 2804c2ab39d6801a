"""Tests for raw payment ingestion against a line-by-line parser. Malformed lines are synthetic."""

import csv
import re
from fractions import Fraction

import pytest
from pyspark.sql.types import StructType

from rarefold.plans.fraud import queries
from rarefold.sources.tables import SCHEMAS, read_table
from tests.support import collect_sorted

CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^",]*)'


@pytest.fixture(scope="module")
def read_lines(spark):
    dtypes = {
        f.name: f.dataType.simpleString()
        for f in StructType.fromDDL(SCHEMAS["wallet_txns"])
    }

    def parse_number(text, dtype):
        suffix_pattern = r"(\.[0-9]+)?([eE][+-]?[0-9]+)?" if "decimal" in dtype else ""
        scale_factor, limit = {"int": (1, 2**31), "bigint": (1, 2**63)}.get(
            dtype, (100, 10**16)
        )
        if re.fullmatch(f" *[+-]?[0-9]+{suffix_pattern} *", text):
            value = Fraction(text)
            if (value * scale_factor).denominator == 1 and -limit - (
                scale_factor == 1
            ) < value < limit:
                return value
        return None

    def parse_line(line):
        if not re.fullmatch(f"{CSV_FIELD_PATTERN}(,{CSV_FIELD_PATTERN})*", line):
            return "quoting", None, None
        fields = next(csv.reader([line.replace("\r", "\1")]))
        if len(fields) != len(dtypes):
            return "field_count", None, None
        record = dict.fromkeys(dtypes)
        for (name, dtype), text in zip(dtypes.items(), fields):
            if text not in ("", "NA"):
                record[name] = (
                    text.replace("\1", "\r")
                    if dtype == "string"
                    else parse_number(text, dtype)
                )
                if record[name] is None:
                    return "bad_number", name, None
        return None, None, record

    def parse_file(content):
        numbered_lines = enumerate(
            re.split("\r?\n", (content or "").removeprefix("\ufeff")), start=1
        )
        return [
            (line_no, line, *parse_line(line))
            for line_no, line in numbered_lines
            if line not in ("", ",".join(dtypes))
        ]

    return parse_file


def test_rejected_lines_report_location_and_first_error(spark, rough_dir, read_lines):
    expected = [
        (file.file_id, *parsed_line[:4])
        for file in read_table(spark, rough_dir, "payment_files").collect()
        for parsed_line in read_lines(file.content)
        if parsed_line[2]
    ]
    assert collect_sorted(queries.fraud_log_rejects(spark, rough_dir)) == sorted(
        expected
    )
    assert {row[3] for row in expected} == {"quoting", "field_count", "bad_number"}
