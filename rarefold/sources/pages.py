"""Parse the HTML tables of stored web pages into a nested column.

This is the only scraping step that needs Python: a single pass over each page's tags. The cells
are interpreted downstream using Spark expressions.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rarefold.runtime.shipping import ship_package

PAGE_SCHEMA = """
    title STRING,
    tables ARRAY<STRUCT<
        table_no: INT,
        last_nested_no: INT,
        table_class: STRING,
        rows: ARRAY<ARRAY<STRUCT<
            place: INT,
            is_header: BOOLEAN,
            texts: ARRAY<STRING>,
            own_texts: ARRAY<STRING>,
            link_text: STRING,
            plain_text: STRING>>>>>"""
# A page takes many times its raw size as Python objects, so limit how many are in memory at once.
PAGE_BATCH_SIZE = 64

_CELL_TAGS = ("td", "th")
_ROW_GROUP_TAGS = ("thead", "tbody", "tfoot")
_TRACKED_TAGS = frozenset(
    ("table", "tr", "a", "sup", "title", *_CELL_TAGS, *_ROW_GROUP_TAGS)
)

# Matches anything that ends a text node. Every branch accepts end of input to avoid backtracking.
_MARKUP_PATTERN = re.compile(
    r"""
      <!-- .*? (?: --> | \Z )
    | <(?P<code> script | style ) [\s/>] .*? (?: </(?P=code) [^>]*+ >? | \Z )
    | <(?P<closing> /? ) (?P<tag> [a-z] [^\s/>]*+ )
      (?P<attributes> (?: [^>=]++ | = \s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+ ) >?
    | <[!?] [^>]*+ >?
    | \Z
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Predicate on a table's number and CSS class that decides whether to parse its rows.
TableFilter = Callable[[int, str | None], bool]


def parse_pages(pages_df: DataFrame, with_rows: TableFilter | None = None) -> DataFrame:
    """Replace the `html` column with the page's `title` and `tables`.

    Tables are numbered from 1 in opening-tag order. Subsequent tables up to a table's
    `last_nested_no` are nested inside it. Each cell has its position among the page's cells
    (`place`), its text nodes (`texts`), those nodes excluding the first link and first footnote
    (`own_texts`), the first link's text (`link_text`), and its full NFKD-normalized text
    (`plain_text`). Comments and scripts are skipped.

    Cell parsing dominates the cost. `with_rows` limits it to selected tables and those nested
    inside them.
    """
    schema = StructType(
        [*pages_df.drop("html").schema, *StructType.fromDDL(PAGE_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(PAGE_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), PAGE_BATCH_SIZE):
                chunk = batch.slice(offset, PAGE_BATCH_SIZE)
                html_pages = chunk["html"].to_pylist()
                parsed_pages = [
                    _PageParser(with_rows).read(html or "") for html in html_pages
                ]
                parsed_cols = pa.RecordBatch.from_pylist(
                    parsed_pages, arrow_schema
                ).columns
                yield pa.record_batch(
                    chunk.drop_columns("html").columns + parsed_cols, names=schema.names
                )

    ship_package(pages_df.sparkSession)
    return pages_df.withColumn("html", F.make_valid_utf8("html")).mapInArrow(
        parse_batches, schema
    )


@dataclass(slots=True)
class _Element:
    """An HTML element, represented by the range of text nodes it spans."""

    tag: str
    start: int
    end: int | None = None
    facts: dict = field(default_factory=dict)
    link: _Element | None = None
    footnote: _Element | None = None
    wanted: bool = False


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects numeric character references with thousands of digits.
        return text


def _get_class_attribute(attributes: str) -> str | None:
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        if name.lower() == "class":
            return _decode_entities("".join(value_groups))
    return None


class _PageParser:
    """HTML parser that tracks table-related elements and implicitly closes unclosed ones."""

    def __init__(self, with_rows: TableFilter | None) -> None:
        self._with_rows = with_rows or (lambda *_: True)
        self._runs: list[str] = []
        self._open: list[_Element] = []
        self._cells_seen = 0
        self._page: dict = {"title": None, "tables": []}

    def read(self, html: str) -> dict:
        text_start = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            if text := _decode_entities(html[text_start : markup.start()]):
                self._runs.append(text)
            text_start = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in _TRACKED_TAGS and markup["closing"]:
                self._close(_CELL_TAGS if tag in _CELL_TAGS else (tag,))
            elif tag in _TRACKED_TAGS:
                self._start(tag, markup["attributes"])
        self._close_from(0)
        return self._page

    def _start(self, tag: str, attributes: str = "") -> None:
        element = _Element(tag, len(self._runs))
        if tag == "table":
            tables = self._page["tables"]
            css_class = _get_class_attribute(attributes)
            element.facts = {
                "table_no": len(tables) + 1,
                "table_class": css_class,
                "rows": [],
            }
            tables.append(element.facts)
            in_selected_table = any(ancestor.wanted for ancestor in self._open)
            element.wanted = in_selected_table or self._with_rows(
                len(tables), css_class
            )
        elif tag == "a":
            self._close(("a",))
            self._offer_to_cells(element)
        elif tag == "sup":
            self._offer_to_cells(element)
        elif tag != "title" and not self._place_in_table(element):
            return
        self._open.append(element)

    def _place_in_table(self, element: _Element) -> bool:
        """Start a cell, row or row group, closing any elements it implicitly ends.

        Return False if the element is not in a selected table.
        """
        depth = self._find(("table",))
        if depth is None or not self._open[depth].wanted:
            return False
        rows = self._open[depth].facts["rows"]
        if element.tag in _CELL_TAGS:
            self._close(_CELL_TAGS)
            if self._find(("tr",)) is None:
                self._start("tr")
            self._cells_seen += 1
            element.facts = {
                "place": self._cells_seen,
                "is_header": element.tag == "th",
            }
            rows[-1].append(element.facts)
        elif element.tag == "tr":
            self._close(("tr",))
            rows.append([])
        else:
            self._close_from(depth + 1)
        return True

    def _offer_to_cells(self, element: _Element) -> None:
        """Record each open cell's first link, and its first footnote outside that link."""
        for cell in self._open:
            if cell.tag not in _CELL_TAGS:
                continue
            if element.tag == "a":
                cell.link = cell.link or element
            elif cell.link is None or cell.link.end is not None:
                cell.footnote = cell.footnote or element

    def _find(self, tags: tuple[str, ...]) -> int | None:
        """Return the stack depth of the innermost matching open element in the current table."""
        for depth in reversed(range(len(self._open))):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag == "table":
                break
        return None

    def _close(self, tags: tuple[str, ...]) -> None:
        if (depth := self._find(tags)) is not None:
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.end = len(self._runs)
            if element.tag in _CELL_TAGS:
                element.facts.update(self._cell_texts(element))
            elif element.tag == "table":
                element.facts["last_nested_no"] = len(self._page["tables"])
            elif element.tag == "title" and self._page["title"] is None:
                self._page["title"] = self._text(element)

    def _cell_texts(self, cell: _Element) -> dict:
        own_indices = range(cell.start, cell.end)
        for excluded in filter(None, (cell.link, cell.footnote)):
            own_indices = [
                i for i in own_indices if not excluded.start <= i < excluded.end
            ]
        return {
            "texts": self._runs[cell.start : cell.end],
            "own_texts": [self._runs[i] for i in own_indices],
            "link_text": cell.link and self._text(cell.link),
            "plain_text": unicodedata.normalize("NFKD", self._text(cell)),
        }

    def _text(self, element: _Element) -> str:
        return "".join(self._runs[element.start : element.end])
