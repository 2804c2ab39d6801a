"""Tests for HTML scraping, using synthetic pages and a regex-based reference parser."""

import html
import re
from collections import Counter
from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rarefold.operators import html_tables
from rarefold.plans.launches import queries, scraping
from rarefold.sources.pages import parse_pages
from tests.support import make_df, collect_sorted

LAUNCH_TABLE_TAG = f"<TABLE width=1 CLASS='{scraping.LAUNCH_TABLE_CLASS}'>"


def make_pages(spark, *html_pages, status=200):
    rows = [
        {"page_id": i, "status_code": status, "html": page_html}
        for i, page_html in enumerate(html_pages)
    ]
    return make_df(spark, "launch_pages", rows)


def collect_cells(spark, page_html, *fields):
    cells_df = html_tables.table_cells(parse_pages(make_pages(spark, page_html)))
    return collect_sorted(cells_df.select("table_no", "row_no", "cell_no", *fields))


@pytest.fixture(scope="module")
def markup(rough_dir):
    """Load pages by ID, adding a `visible` column without comments, scripts or title attributes."""
    pages_pdf = pd.read_parquet(Path(rough_dir, "launch_pages.parquet")).set_index(
        "page_id"
    )
    strip_pattern = re.compile(r'<!--.*?-->|<script>.*?</script>| title="[^"]*"', re.S)
    return pages_pdf.assign(
        visible=pages_pdf.html.fillna("").str.replace(strip_pattern, "", regex=True)
    )


def test_parses_unclosed_cells_and_nested_tables(spark):
    page_html = (
        "<table><tr><td>a<TD>b<table><td><a>in<td>c</table>d"
        "<tr></tr><tr><th>1 < 2 &amp; 3<!-- <td> -->e<script>'<td>'</script></table>after"
    )
    assert collect_cells(spark, page_html, "texts", "link_text") == [
        (1, 1, 1, ["a"], None),
        (1, 1, 2, ["b", "in", "c", "d"], "in"),
        (1, 3, 1, ["1 < 2 & 3", "e"], None),
        (2, 1, 1, ["in"], "in"),
        (2, 1, 2, ["c"], None),
    ]


def test_parse_pages_tolerates_malformed_html(spark):
    malformed_pages = [
        None,
        "",
        "</td></table><td>x",
        "<![bogus[ <table",
        "&#" + "9" * 5000,
        "<table><a h",
    ]
    invalid_utf8 = F.concat("html", F.unhex(F.lit("FF")).cast("string"))
    parsed_pages = parse_pages(
        make_pages(spark, *malformed_pages).withColumn("html", invalid_utf8)
    ).collect()
    assert [len(page.tables) for page in parsed_pages] == [0, 0, 0, 0, 0, 1]


def test_header_names_drop_first_link_and_footnote(spark):
    table_html = (
        "<table><tr><th>Lift-off<br>time (<a>UTC</a>)<th><a>Stage<sup>x</sup></a> <sup>y</sup>"
        "<th>Cargo&nbsp;mass<sup>1</sup><sup>2</sup>"
        "<tr><th> 12 <td><table><th>inner</table><th>last</table>"
    )
    parsed_df = parse_pages(
        make_pages(
            spark, "<table></table>" * 2 + table_html + "<table><th>no", table_html
        )
    )
    assert collect_sorted(html_tables.header_names(parsed_df, 3)) == [
        (0, 1, "Lift-off time ( )"),
        (0, 3, "Cargo mass 2"),
        (0, 5, "inner"),
        (0, 6, "last"),
    ]


def test_scrape_launches_extracts_all_fields(spark, tmp_path):
    complete_row = (
        "<tr><th>7\n</th><td> 4 June 2010,<br> 18:45\n<td>T7<sup>[1]</sup> K1<sup>[2]</sup>\n"
        "<td><a>North</a><td>Probe<sup><a>[3]</a></sup><td>\n2,720&#160;kg (6 kg)<td><a></a>"
        "<td>No link<td><b>Partial</b> failure<td>Success\n"
    )
    incomplete_rows = (
        "<tr><th>8<td><td><a>T7</a><td><td><td>Classified<tr><th>9a<td>x<tr><td>remark"
    )
    ok_pages_df = make_pages(
        spark,
        LAUNCH_TABLE_TAG + complete_row + incomplete_rows,
        "<table>" + complete_row,
    )
    error_pages_df = make_pages(spark, LAUNCH_TABLE_TAG + complete_row, status=503)
    assert collect_sorted(
        scraping.scrape_launches(ok_pages_df.union(error_pages_df), str(tmp_path))
    ) == [
        (0, "7", "4 June 2010", "18:45", "T7 K1", "North", "[3]", "2,720 kg", "", None)
        + ("Partial", "Success\n"),
        (0, "8", None, None, "T7", *[None] * 7),
    ]


def test_reconcile_sources_assigns_each_match_status(spark):
    api_dates = {
        1: "2018-03-09T23:00:00-05:00",
        2: "2018-03-09T00:00:00Z",
        3: "TBD",
        4: "TBD",
    }
    body = str(
        [
            {"flight_number": n, "date_utc": launch_date}
            for n, launch_date in api_dates.items()
        ]
    )
    response = {"response_id": 1, "status_code": 200, "body": body.replace("'", '"')}
    rows_html = "".join(
        f"<tr><th>{n}<td>10 March 2018" for n in ("1", "01", 2, 3, 5, "9" * 20)
    )
    reconciled_df = scraping.reconcile_sources(
        make_df(spark, "launch_responses", [response]),
        make_pages(spark, LAUNCH_TABLE_TAG + rows_html),
    )
    march_9 = date(2018, 3, 9)
    march_10 = date(2018, 3, 10)
    assert collect_sorted(reconciled_df) == [
        (1, 1, 2, march_10, march_10, "agree"),
        (2, 1, 1, march_9, march_10, "differ"),
        (3, 1, 1, None, march_10, "undated"),
        (4, 1, 0, None, None, "service_only"),
        (5, 0, 1, None, march_10, "page_only"),
    ]


def test_page_summary_matches_regex_reference(spark, rough_dir, markup):
    def build_expected_row(page):
        title_match = re.search("<title>(.*?)</title>", page.visible, re.S)
        return (
            page.Index,
            page.status_code,
            None if page.html is None else len(page.html),
            title_match and html.unescape(title_match[1]).strip(),
            page.visible.lower().count("<table"),
            page.visible.count(scraping.LAUNCH_TABLE_CLASS),
        )

    summary = collect_sorted(queries.page_summary(spark, rough_dir))
    assert summary == sorted(build_expected_row(page) for page in markup.itertuples())


def test_page_table_cells_extracts_all_cells(spark, rough_dir, markup):
    expected = markup.visible[markup.status_code == 200].str.count(r"(?i)<t[dh]\b")
    cell_counts_df = (
        queries.page_table_cells(spark, rough_dir).groupBy("page_id").count()
    )
    assert dict(cell_counts_df.collect()) == dict(expected[expected > 0])


def test_launch_tables_have_consistent_header_names(spark, rough_dir):
    headers_df = queries.page_header_names(spark, rough_dir).where(
        "header_no IN (2, 3, 5)"
    )
    distinct_headers = collect_sorted(
        headers_df.select("header_no", "header_name").distinct()
    )
    assert distinct_headers == [(2, "Lift-off moment ( )"), (5, "Cargo")]


def test_all_numbered_rows_are_scraped_and_reconciled(spark, rough_dir, markup):
    row_header_pattern = re.compile(
        r'<th scope="row"[^>]*>(.*?)<(?:/th|td)', re.I | re.S
    )
    expected = Counter(
        flight_no
        for page_html in markup.visible[markup.status_code == 200]
        for header in row_header_pattern.findall(page_html)
        if (flight_no := re.sub("<.*?>", "", header).strip()).isdigit()
    )
    scraped_rows = queries.launch_page_scrape(spark, rough_dir).collect()
    assert Counter(row.flight_no for row in scraped_rows) == expected
    reconciled_rows = (
        queries.launch_source_reconcile(spark, rough_dir)
        .where("page_copies > 0")
        .collect()
    )
    assert {
        str(row.flight_number): row.page_copies for row in reconciled_rows
    } == expected
