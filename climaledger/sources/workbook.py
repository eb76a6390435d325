"""Rows of the first sheet of stored ``.xlsx`` workbooks.

A workbook is a zip of XML parts.  Each file is parsed on an executor with
the standard library (``zipfile``, ``xml.etree``) inside ``mapInArrow``:
the first sheet listed in the workbook is located through its relationship,
shared strings are resolved, and every cell's value is emitted as text.
Styles, formulas (only their cached values are read) and other sheets are
ignored.  The first row is the header: ``sheet_columns`` turns the cell
arrays into named columns.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ship this module's code with the task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = "path string, row_idx int, cells array<string>"
_ARROW_SCHEMA = pa.schema([("path", pa.string()), ("row_idx", pa.int32()),
                           ("cells", pa.list_(pa.string()))])
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """The whole text, plain or in formatted runs; pronunciation hints are left out."""
    return "".join(t.text or "" for path in ("t", "r/t") for t in node.findall(path, {"": _MAIN[1:-1]}))


def first_sheet_rows(data: bytes) -> dict[int, list[str | None]]:
    """Cell texts of the first sheet by 0-based row number (missing cells are None)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
        rel_id = first.get(f"{_REL}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")
                      if r.get("Id") == rel_id)
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else "xl/" + target
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{_MAIN}si")]
        sheet = ElementTree.fromstring(z.read(sheet_path))
    rows: dict[int, list[str | None]] = {}
    number = -1
    for row in sheet.iter(f"{_MAIN}row"):
        number = int(row.get("r", number + 2)) - 1  # empty rows may be left out
        cells: dict[int, str | None] = {}
        for i, c in enumerate(row.iter(f"{_MAIN}c")):
            ref = c.get("r")
            col = _column_index(ref) if ref else i
            kind = c.get("t")
            if kind == "inlineStr":
                value = _text(c.find(f"{_MAIN}is"))
            else:
                v = c.find(f"{_MAIN}v")
                value = None if v is None else v.text
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            cells[col] = value
        width = max(cells) + 1 if cells else 0
        rows[number] = [cells.get(k) for k in range(width)]
    return rows


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {"path": [], "row_idx": [], "cells": []}
        for path, content in zip(batch.column("path").to_pylist(),
                                 batch.column("content").to_pylist()):
            for idx, cells in first_sheet_rows(content).items():
                out["path"].append(path)
                out["row_idx"].append(idx)
                out["cells"].append(cells)
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)


def read_first_sheets(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """(path, row_idx, cells) for every row of the first sheet of every workbook under ``path``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path))
    return first_sheets(files)


def first_sheets(files: DataFrame) -> DataFrame:
    """(path, row_idx, cells) for every row of the first sheet of workbooks given with their bytes."""
    return files.select("path", "content").mapInArrow(_parse_batches, OUTPUT_SCHEMA)


def sheet_columns(rows: DataFrame, names: dict[str, str]) -> DataFrame:
    """Data rows (row_idx > 0) with the cells under the given header names as columns.

    ``names`` maps a header text (trimmed, compared case-insensitively) to an
    output column name; each workbook's own header row decides the position.
    """
    header = (rows.where(F.col("row_idx") == 0)
              .select("path", F.transform("cells", lambda h: F.lower(F.trim(h))).alias("header")))
    data = rows.where(F.col("row_idx") > 0).join(header, "path")
    cols = []
    for title, out in names.items():
        idx = F.array_position(F.col("header"), F.lit(title.strip().lower()))
        cols.append(F.when(idx > 0, F.get(F.col("cells"), (idx - 1).cast("int"))).alias(out))
    return data.select("path", "row_idx", *cols)
