"""Survey workbooks (.xlsx) read in executors: one row per data row with its header/value cells.

Files are listed by Spark (``binaryFile``) and each is parsed where it lands with ``zipfile`` and
``xml.etree``: the first sheet, shared and inline strings, numbers as text (date serials stay
serials).  Work scales with the number of files; a file is never sent through the driver.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

CELLS_SCHEMA = "file_path string, row_no int, cells array<struct<header:string,value:string>>"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_REL_NS}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def parse_workbook(data: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as lists of text (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            kind, v = c.get("t"), c.find("m:v", _NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                value = v.text if v is not None else None
            values[_column_index(c.get("r"))] = value
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _cells_of_files(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = parse_workbook(bytes(content))
            if not rows:
                continue
            headers = rows[0]
            for i, row in enumerate(rows[1:], start=1):
                cells = [{"header": h, "value": row[j] if j < len(row) else None}
                         for j, h in enumerate(headers) if h is not None]
                out.append({"file_path": path, "row_no": i, "cells": cells})
        yield pd.DataFrame(out, columns=["file_path", "row_no", "cells"])


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Survey cells of every workbook under ``folder`` (first sheet, first row as headers)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select("path", "content").mapInPandas(_cells_of_files, CELLS_SCHEMA)
