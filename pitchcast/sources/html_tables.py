"""Tables out of stored HTML pages.

Parsing markup is the one step Spark has no built-in for. A small table reader
on the standard library's ``html.parser`` runs inside ``mapInArrow``: every
task parses its own pages and emits one row per table row, so pages are spread
over the cluster and the driver never sees them. Only the page id and markup
are read, and pages that cannot hold the wanted table are filtered out before
parsing.

Rules: the first ``<table>`` with the wanted ``id`` that is not inside an HTML
comment is used; header rows come from ``<thead>``, else from the leading rows
made only of ``<th>``; body rows are the ``<tbody>`` rows (or bare rows) then
the ``<tfoot>`` rows; rows styled ``display:none`` are skipped; ``colspan``
repeats a cell across its columns and ``rowspan`` down the rows of its section; a table on a
cut-off page keeps the rows that were read; cell text has
entities decoded, tags removed and white space collapsed, and empty text is
null; short rows are padded with nulls to the header width.
"""

from __future__ import annotations

import re
import sys
from functools import reduce
from html.parser import HTMLParser
from itertools import groupby, islice
from operator import or_

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("table_id", T.StringType()),
    T.StructField("row_index", T.IntegerType()),
    T.StructField("header", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

HEADER_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("table_id", T.StringType()),
    T.StructField("header", T.ArrayType(T.ArrayType(T.StringType()))),
])

_HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


# The most columns and rows a cell may span, as the HTML standard has it.
_MOST = {"colspan": 1000, "rowspan": 65534}


def _span(attrs: dict, name: str) -> int:
    try:
        return min(max(1, int(str(attrs.get(name) or "1").strip())), _MOST[name])
    except ValueError:
        return 1


class _TableReader(HTMLParser):
    """Collects the rows of the first table with a given id (comments are
    skipped by the parser itself, so a commented-out copy is never seen)."""

    def __init__(self, table_id: str):
        super().__init__(convert_charrefs=True)
        self.table_id = table_id
        self.found = False
        self.done = False
        self.depth = 0            # nesting depth of tables inside the target
        self.section = "body"     # thead, tbody, tfoot or body (no section)
        self.group = 0            # number of section starts and ends so far
        self.rows = []            # (section, group, hidden, [(text, is_th, colspan, rowspan)])
        self.row = None
        self.cell = None
        self.hidden_depth = 0

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        a = dict(attrs)
        if tag == "table":
            if self.found:
                self.depth += 1
            elif a.get("id") == self.table_id:
                self.found = True
            return
        if not self.found or self.depth:
            if self.cell is not None and tag == "br":
                self.cell[0].append(" ")
            return
        hidden = bool(_HIDDEN.search(a.get("style") or ""))
        if tag in ("thead", "tbody", "tfoot"):
            self.end_row()
            self.section, self.group = tag, self.group + 1
        elif tag == "tr":
            self.end_row()
            self.row = (self.section, self.group, hidden, [])
        elif tag in ("td", "th"):
            if self.row is None:
                self.row = (self.section, self.group, False, [])
            self._close_cell()
            self.cell = ([], tag == "th", _span(a, "colspan"), _span(a, "rowspan"))
        elif tag == "br" and self.cell is not None:
            self.cell[0].append(" ")

    def handle_endtag(self, tag):
        if self.done or not self.found:
            return
        if tag == "table":
            if self.depth:
                self.depth -= 1
                return
            self.end_row()
            self.done = True
            return
        if self.depth:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self.end_row()
        elif tag in ("thead", "tbody", "tfoot"):
            self.end_row()
            self.section, self.group = "body", self.group + 1

    def handle_data(self, data):
        if self.cell is not None and not self.done:
            self.cell[0].append(data)

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            parts, is_th, colspan, rowspan = self.cell
            text = _SPACE.sub(" ", "".join(parts)).strip()
            self.row[3].append((text or None, is_th, colspan, rowspan))
        self.cell = None

    def end_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None


def _expand(rows):
    """Apply colspan and rowspan to a list of raw rows (lists of cells).

    A cell that spans rows keeps its column in all of them, so a row too short to
    reach it has nulls before it.
    """
    out, carry = [], {}   # carry: column -> (text, rows left)
    for cells in rows:
        grid = {col: text for col, (text, _) in carry.items()}
        carry = {col: (text, left - 1) for col, (text, left) in carry.items() if left > 1}
        col = 0
        for text, _, colspan, rowspan in cells:
            while col in grid:
                col += 1
            for _ in range(colspan):
                grid[col] = text
                if rowspan > 1:
                    carry[col] = (text, rowspan - 1)
                col += 1
        out.append([grid.get(i) for i in range(max(grid, default=-1) + 1)])
    return out


def _grid(rows):
    """``(hidden, cells)`` of the rows that have cells of their own. A cell spans rows of its
    section only, and an empty row counts as one of them."""
    grid = []
    for _, section in groupby(rows, key=lambda r: r[1]):
        section = list(section)
        for (_, _, hidden, own), cells in zip(section, _expand([r[3] for r in section])):
            if own:
                grid.append((hidden, cells))
    return grid


def read_table(html: str, table_id: str):
    """Return ``(header_rows, body_rows)`` of the first matching table, or
    ``None`` when the page has no such table outside comments."""
    reader = _TableReader(table_id)
    try:
        reader.feed(html or "")
        reader.close()
    except Exception:  # malformed markup: keep what was read
        pass
    reader.end_row()  # a page cut off inside the table leaves its last row open
    if not reader.found:
        return None
    rows = reader.rows
    head = [r for r in rows if r[0] == "thead"]
    if any(r[3] for r in head):
        rest = [r for r in rows if r[0] != "thead"]
    else:
        n = 0
        while n < len(rows) and all(c[1] for c in rows[n][3]):
            n += 1
        head, rest = rows[:n], rows[n:]
    body = [r for r in rest if r[0] != "tfoot"] + [r for r in rest if r[0] == "tfoot"]
    header_grid = [cells for _, cells in _grid(head)]
    width = max((len(h) for h in header_grid), default=0)
    return header_grid, [cells + [None] * (width - len(cells))
                         for hidden, cells in _grid(body) if not hidden]


def has_table(html: str, table_id: str) -> bool:
    reader = _TableReader(table_id)
    try:
        reader.feed(html or "")
    except Exception:
        pass
    return reader.found


# Rows of a batch that a task hands on. Each has its table's header, so they are many times the page.
_BATCH_ROWS = 2_000


def _page_rows(batches, table_ids):
    """``(page_id, table_id, row_index, header, cells)`` of every body row, page by page."""
    for batch in batches:
        for page_id, html in zip(batch.column("page_id"), batch.column("html")):
            page_id, html = page_id.as_py(), html.as_py()
            for table_id in table_ids:
                if not html or table_id not in html:
                    continue
                parsed = read_table(html, table_id)
                if parsed is None:
                    continue
                header, rows = parsed
                for i, cells in enumerate(rows):
                    yield page_id, table_id, i, header, cells


def _rows_batches(table_ids):
    def run(batches):
        rows = _page_rows(batches, table_ids)
        while some := list(islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*some), _ARROW_ROWS)],
                schema=_ARROW_ROWS)
    return run


def _header_batches(table_ids):
    def run(batches):
        for batch in batches:
            ids = batch.column("page_id").to_pylist()
            pages = batch.column("html").to_pylist()
            out = {"page_id": [], "table_id": [], "header": []}
            for page_id, html in zip(ids, pages):
                for table_id in table_ids:
                    if not html or table_id not in html:
                        continue
                    parsed = read_table(html, table_id)
                    if parsed is not None:
                        out["page_id"].append(page_id)
                        out["table_id"].append(table_id)
                        out["header"].append(parsed[0])
            yield pa.RecordBatch.from_pydict(out, schema=_ARROW_HEADERS)
    return run


_ARROW_ROWS = pa.schema([
    ("page_id", pa.int64()), ("table_id", pa.string()), ("row_index", pa.int32()),
    ("header", pa.list_(pa.list_(pa.string()))), ("cells", pa.list_(pa.string())),
])
_ARROW_HEADERS = pa.schema([
    ("page_id", pa.int64()), ("table_id", pa.string()),
    ("header", pa.list_(pa.list_(pa.string()))),
])


def table_rows(pages: DataFrame, table_ids: list[str]) -> DataFrame:
    """``(page_id, table_id, row_index, header, cells)`` for every body row of
    the wanted tables on every page. Pages whose markup does not mention any
    wanted id are skipped before parsing."""
    return _mentioning(pages, table_ids).mapInArrow(_rows_batches(list(table_ids)),
                                                    ROW_SCHEMA)


def _mentions(table_ids: list[str]) -> Column:
    return reduce(or_, (F.col("html").contains(t) for t in table_ids))


def _mentioning(pages: DataFrame, table_ids: list[str]) -> DataFrame:
    return pages.select(F.col("page_id").cast("long"), "html").where(_mentions(table_ids))


def table_headers(pages: DataFrame, table_ids: list[str]) -> DataFrame:
    """``(page_id, table_id, header)`` for every page holding a wanted table,
    including tables without body rows."""
    return _mentioning(pages, table_ids).mapInArrow(_header_batches(list(table_ids)),
                                                    HEADER_SCHEMA)


def with_presence(pages: DataFrame, flags: dict[str, str]) -> DataFrame:
    """``pages`` with a boolean column for each of ``flags`` (column name to table id):
    whether the page has that table. One pass finds them all, and only markup that
    mentions an id leaves the JVM."""
    ids = list(flags.values())

    @F.pandas_udf("array<boolean>")
    def present(markup: pd.Series) -> pd.Series:
        return pd.Series([[bool(html) and t in html and has_table(html, t) for t in ids]
                          for html in markup], dtype=object)

    found = pages.withColumn("_present", present(F.when(_mentions(ids), F.col("html"))))
    return found.withColumns({name: F.col("_present")[i] for i, name in enumerate(flags)}
                             ).drop("_present")


# Ship this module's code inside the task closures, so executors need not have
# the package installed to parse pages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
