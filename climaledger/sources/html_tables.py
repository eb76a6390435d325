"""Rows of cell texts from the tables of stored web pages.

Pages are parsed on the executors with the standard library's HTML parser
inside ``mapInArrow``: each task streams Arrow batches of (page_id, url,
html) and emits one output row per table data row, so pages are never
collected to the driver.  Only the three needed columns enter the Python
worker.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's code with the task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = ("page_id long, url string, table_idx int, row_idx int, "
                 "cells array<string>, error string")

_ARROW_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()),
                           ("table_idx", pa.int32()), ("row_idx", pa.int32()),
                           ("cells", pa.list_(pa.string())), ("error", pa.string())])


class _Table:
    def __init__(self, idx: int):
        self.idx = idx
        self.row: list | None = None      # [has_header_cell, [cell texts]]
        self.cell: list[str] | None = None
        self.data_rows = 0


class TableRows(HTMLParser):
    """Collects (table_idx, row_idx, cells) for the data rows of every table.

    Tables are numbered in document order of their opening tags, data rows
    (rows without a header cell) in order within their table.  A cell's text
    is its content without tags, with character references decoded and
    surrounding white space trimmed.  Unclosed cells and rows are closed by
    the next cell, row or table end, as browsers do.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows: list[tuple[int, int, list[str]]] = []
        self._open: list[_Table] = []
        self._tables = 0

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._open.append(_Table(self._tables))
            self._tables += 1
        elif not self._open:
            return
        elif tag == "tr":
            self._end_row(self._open[-1])
            self._open[-1].row = [False, []]
        elif tag in ("td", "th"):
            t = self._open[-1]
            self._end_cell(t)
            if t.row is None:
                t.row = [False, []]
            if tag == "th":
                t.row[0] = True
            t.cell = []

    def handle_endtag(self, tag):
        if not self._open:
            return
        t = self._open[-1]
        if tag in ("td", "th"):
            self._end_cell(t)
        elif tag == "tr":
            self._end_row(t)
        elif tag == "table":
            self._end_row(t)
            self._open.pop()

    def handle_data(self, data):
        # Text belongs to every open cell: a cell holding a nested table
        # contains that table's text too.
        for t in self._open:
            if t.cell is not None:
                t.cell.append(data)

    def close(self):
        super().close()
        while self._open:
            self._end_row(self._open.pop())

    def _end_cell(self, t: _Table):
        if t.cell is not None:
            if t.row is not None:
                t.row[1].append("".join(t.cell).strip())
            t.cell = None

    def _end_row(self, t: _Table):
        self._end_cell(t)
        if t.row is not None:
            has_header, cells = t.row
            if not has_header:
                self.rows.append((t.idx, t.data_rows, cells))
                t.data_rows += 1
            t.row = None


def page_table_rows(html: str) -> list[tuple[int, int, list[str]]]:
    parser = TableRows()
    parser.feed(html)
    parser.close()
    return parser.rows


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cols = {name: batch.column(name).to_pylist() for name in ("page_id", "url", "html")}
        out = {name: [] for name in _ARROW_SCHEMA.names}
        for page_id, url, html in zip(cols["page_id"], cols["url"], cols["html"]):
            try:
                rows = page_table_rows(html if html is not None else "")
                error = None
            except Exception:
                rows, error = [], "parse_error"
            if error:
                rows = [(None, None, None)]
            for table_idx, row_idx, cells in rows:
                out["page_id"].append(page_id)
                out["url"].append(url)
                out["table_idx"].append(table_idx)
                out["row_idx"].append(row_idx)
                out["cells"].append(cells)
                out["error"].append(error)
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)


def extract_tables(pages: DataFrame) -> DataFrame:
    """All table data rows of all pages; a page that fails to parse gives one error row.

    Input columns: ``page_id``, ``url``, ``html``.  Output columns:
    ``page_id, url, table_idx, row_idx, cells, error`` where ``error`` is
    null on table rows and ``'parse_error'`` on the single row of a page the
    parser rejected.  A page without tables gives no row.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract_batches, OUTPUT_SCHEMA)
