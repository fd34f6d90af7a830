"""Decode spreadsheet workbooks (xlsx) into a cell frame, in parallel by file.

Workbooks are read as binary files; each task opens its files' zip archives
with the standard library and streams out one row per non-empty cell:
``(file_name, sheet_name, row_idx, col_idx, value)`` with 0-based row and
column positions.  Shared strings, inline strings and numbers are returned
as their text; typing happens in Spark afterwards.
"""

from __future__ import annotations

import io
import os
import posixpath
import re
import zipfile
from itertools import batched
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

CELL_SCHEMA = "file_name string, sheet_name string, row_idx int, col_idx int, value string"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
CELLS_PER_BATCH = 50_000
_REF = re.compile(r"^([A-Z]+)(\d+)$")


def column_index(letters: str) -> int:
    """'A' -> 0, 'Z' -> 25, 'AA' -> 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _sheet_paths(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    out = []
    for s in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
        t = target[s.get(f"{{{_NS['r']}}}id")]
        path = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
        out.append((s.get("name"), path))
    return out


def decode_workbook(name: str, content: bytes, sheets: set[str] | None = None):
    """Yield (file, sheet, row, col, value) for every non-empty cell of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        for sheet, path in _sheet_paths(z):
            if sheets is not None and sheet not in sheets:
                continue
            with z.open(path) as fh:
                rows = None
                for event, el in ElementTree.iterparse(fh, ("start", "end")):
                    if event == "start":
                        if el.tag == f"{{{_NS['m']}}}sheetData":
                            rows = el
                        continue
                    if el.tag == f"{{{_NS['m']}}}row" and rows is not None:
                        rows.clear()  # a sheet is never held as a whole
                    if el.tag != f"{{{_NS['m']}}}c":
                        continue
                    m = _REF.match(el.get("r", ""))
                    kind = el.get("t")
                    if kind == "inlineStr":
                        is_node = el.find("m:is", _NS)
                        value = _text(is_node) if is_node is not None else None
                    else:
                        v = el.find("m:v", _NS)
                        value = v.text if v is not None else None
                        if kind == "s" and value is not None:
                            value = shared[int(value)]
                    if m and value not in (None, ""):
                        yield name, sheet, int(m.group(2)) - 1, column_index(m.group(1)), value
                    el.clear()


def decode_workbooks(files: DataFrame, sheets: list[str] | None = None) -> DataFrame:
    """Cell frame of binary workbook rows (``path``, ``content``), decoded inside the tasks."""
    wanted = set(sheets) if sheets else None

    def decode(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                for cells in batched(decode_workbook(os.path.basename(path), bytes(content), wanted), CELLS_PER_BATCH):
                    yield pd.DataFrame(cells, columns=["file_name", "sheet_name", "row_idx", "col_idx", "value"])

    return files.select("path", "content").mapInPandas(decode, CELL_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx",
                   sheets: list[str] | None = None) -> DataFrame:
    """Decode one, several or all sheets of the workbooks in ``folder`` matching ``pattern``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return decode_workbooks(files, sheets)
