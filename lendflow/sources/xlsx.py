"""Read a named sheet from many delivered Excel workbooks.

Workbooks are listed with Spark's ``binaryFile`` source and parsed inside
``mapInPandas`` with the standard library (a workbook is a zip of XML
parts), one workbook per task since a workbook cannot be split.  The sheet
is found by name through the workbook's relationships; shared strings,
inline strings, numbers and skipped (empty) cells are handled.  Columns are
bound by the header row's names.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Workers receive the parser by value, so they need not have lendflow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def sheet_rows(content: bytes, sheet: str) -> list[list[str | None]]:
    """All rows of the named sheet as lists of cell text (None for skipped cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        rid = None
        for s in wb.iter(f"{{{_NS['m']}}}sheet"):
            if s.get("name") == sheet:
                rid = s.get(f"{{{_NS['r']}}}id")
        if rid is None:
            raise ValueError(f"workbook has no sheet named {sheet!r}")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{{{_NS['rel']}}}Relationship") if r.get("Id") == rid)
        target = target.lstrip("/")
        part = target if target.startswith("xl/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{{{_NS['m']}}}si")]
        root = ET.fromstring(z.read(part))
    rows = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.iter(f"{{{_NS['m']}}}c"):
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s":
                value = shared[int(v.text)] if v is not None else None
            elif kind == "inlineStr":
                node = c.find("m:is", _NS)
                value = _text(node) if node is not None else None
            else:
                value = v.text if v is not None else None
            cells[_column_index(c.get("r"))] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def read_workbooks(spark: SparkSession, path: str, types: Mapping[str, str], sheet: str = "Sheet1",
                   glob: str = "*.xlsx") -> DataFrame:
    """Rows of ``sheet`` in every workbook under ``path``, typed by header name.

    ``types`` maps output columns to Spark types; ``received_at`` is the
    workbook's delivery (modification) time.
    """
    names = [n for n in types if n != "received_at"]
    schema = ", ".join(f"`{n}` string" for n in names) + ", received_at timestamp"

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content, modified in zip(batch["content"], batch["modificationTime"]):
                rows = sheet_rows(bytes(content), sheet)
                if not rows:
                    continue
                header = [h.strip() if isinstance(h, str) else h for h in rows[0]]
                pos = {h: i for i, h in enumerate(header) if h}
                out = {n: [r[pos[n]] if n in pos and pos[n] < len(r) else None for r in rows[1:]] for n in names}
                frame = pd.DataFrame(out, columns=names, dtype=object)
                frame["received_at"] = modified
                yield frame

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true") \
        .load(path)
    text = files.select("content", "modificationTime").mapInPandas(parse, schema)
    def typed(n):
        t = types[n]
        if t == "string":
            return F.col(n)
        if t in ("bigint", "int", "smallint", "tinyint"):
            # Numeric cells may spell whole numbers as 276.0.
            return F.col(n).cast("decimal(38,10)").cast(t)
        return F.col(n).cast(t)

    return text.select(*[typed(n).alias(n) for n in names], "received_at")
