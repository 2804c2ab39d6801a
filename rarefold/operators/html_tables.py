"""Extract cells, column names and records from parsed HTML tables without a shuffle.

Every operator takes the output of `rarefold.sources.pages.parse_pages` with a `page_id`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefold.functions.cells import header_text, cell_text
from rarefold.functions.text import is_digits

RecordLayout = Mapping[str, tuple[int, Callable[[Column], Column]]]


def tables_of_class(css_class: str) -> Column:
    """Return a page's tables whose class attribute exactly matches `css_class`."""
    return F.filter("tables", lambda table: table["table_class"] == css_class)


def table_rows(
    pages_df: DataFrame, css_class: str | None = None, table_no: int | None = None
) -> DataFrame:
    """Explode tables into rows with their `cells`, optionally filtered by table class or number."""
    tables_df = pages_df.select("page_id", F.inline("tables"))
    if css_class is not None:
        tables_df = tables_df.filter(F.col("table_class") == css_class)
    if table_no is not None:
        tables_df = tables_df.filter(F.col("table_no") == table_no)
    exploded_rows = F.posexplode("rows").alias("row_no", "cells")
    rows_df = tables_df.select("page_id", "table_no", "table_class", exploded_rows)
    return rows_df.withColumn("row_no", F.col("row_no") + 1)


def table_cells(
    pages_df: DataFrame, css_class: str | None = None, table_no: int | None = None
) -> DataFrame:
    """Explode `table_rows` into one row per cell, numbered from 1 within its table row."""
    cells_df = table_rows(pages_df, css_class, table_no).select(
        "*", F.posexplode("cells")
    )
    cell_no = (F.col("pos") + 1).alias("cell_no")
    return cells_df.select(
        "page_id", "table_no", "row_no", cell_no, "table_class", "col.*"
    )


def header_names(pages_df: DataFrame, table_no: int) -> DataFrame:
    """Extract header names from a table and its nested tables, skipping empty or all-digit ones."""
    last_nested_no = F.get("tables", table_no - 1)["last_nested_no"]
    selected_tables = F.filter(
        "tables", lambda table: table["table_no"].between(table_no, last_nested_no)
    )
    cells = F.flatten(F.flatten(selected_tables["rows"]))
    headers_in_page_order = F.sort_array(
        F.filter(cells, lambda cell: cell["is_header"])
    )
    names_df = pages_df.select("page_id", F.posexplode(headers_in_page_order)).select(
        "page_id",
        (F.col("pos") + 1).alias("header_no"),
        header_text(F.col("col")).alias("header_name"),
    )
    return names_df.filter((F.col("header_name") != "") & ~is_digits("header_name"))


def numbered_rows(rows_df: DataFrame, key_col: str) -> DataFrame:
    """Keep the `table_rows` whose first header cell is a number, and add it as `key_col`."""
    first_header = F.get(F.filter("cells", lambda cell: cell["is_header"]), 0)
    return rows_df.withColumn(key_col, cell_text(first_header)).filter(
        is_digits(key_col)
    )


def table_records(
    pages_df: DataFrame, css_class: str, key_col: str, layout: RecordLayout
) -> DataFrame:
    """Parse each numbered row into a record.

    `layout` maps each field name to its 1-based data cell position and its parser.
    """
    rows_df = numbered_rows(table_rows(pages_df, css_class), key_col)
    data_cells_df = rows_df.withColumn(
        "cells", F.filter("cells", lambda cell: ~cell["is_header"])
    )
    fields = (
        parse(F.get("cells", position - 1)).alias(name)
        for name, (position, parse) in layout.items()
    )
    return data_cells_df.select("page_id", key_col, *fields)
