"""Readers over folders of files: data-file listings and workbook cells.

Both use Spark's ``binaryFile`` source, so listing is done by Spark's file
index and, for workbooks, each file is read and decoded by the executor task
that owns it. Only the listing metadata or the decoded cell rows leave the
task; file contents never reach the driver.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

CELL_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("sheet_name", StringType()),
    StructField("sheet_index", IntegerType()),
    StructField("row_num", IntegerType()),
    StructField("col_num", IntegerType()),
    StructField("cell_value", StringType()),
    StructField("cell_type", StringType()),
])

# Glob for workbook names in any letter case.
WORKBOOK_GLOB = "*.[xX][lL][sS][xX]"


def list_data_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """The data files directly in ``folder``: ``file_name, path, size_bytes,
    modified_at`` (UTC, whole seconds).

    Subfolders are not entered. Like every Spark file source, the listing
    leaves out empty files and names starting with ``_`` or ``.``. File
    contents are not read: only listing columns are selected, so the scan
    reads no bytes of the files. A missing folder raises.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listing = reader.load(folder).select("path", "length", "modificationTime")
    return listing.select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        "path",
        F.col("length").alias("size_bytes"),
        (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
            secs=F.unix_seconds("modificationTime"))).alias("modified_at"))


# --- workbooks ---------------------------------------------------------------------

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number format ids that display a date or time.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
# A custom format shows a date when it has a date or time letter outside
# quoted text, escaped characters and bracketed parts other than elapsed
# times such as [h].
_FORMAT_NOISE = re.compile(r'"[^"]*"|\[(?!(?:h+|m+|s+)\])[^\]]*\]|\\.|_.|\*.', re.IGNORECASE)


def _is_date_format(code: str) -> bool:
    return bool(re.search(r"[dmyhs]", _FORMAT_NOISE.sub("", code), re.IGNORECASE))


def _text(node) -> str:
    """Text of a string item, plain or in formatted runs; phonetic hints are no part of it."""
    return "".join(t.text or "" for path in (f"{_MAIN}t", f"{_MAIN}r/{_MAIN}t") for t in node.findall(path))


def _column_number(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ElementTree.fromstring(book.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {int(f.get("numFmtId")): f.get("formatCode", "")
              for f in root.iter(f"{_MAIN}numFmt")}
    xfs = root.find(f"{_MAIN}cellXfs")
    out = set()
    for i, xf in enumerate(xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
            out.add(i)
    return out


def _sheets(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """``(sheet name, part path)`` in workbook order."""
    wb = ElementTree.fromstring(book.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for sheet in wb.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
            posixpath.join("xl", target))
        out.append((sheet.get("name"), path))
    return out


# What reading a damaged or foreign file raises: no zip package, a missing part or
# reference, broken XML, a damaged or encrypted member.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, LookupError, ElementTree.ParseError, ValueError,
              NotImplementedError, RuntimeError)


def decode_workbook(file_name: str, content: bytes) -> Iterator[tuple]:
    """Yield one row per non-blank cell of every sheet of an ``.xlsx`` file,
    in the shape of ``CELL_SCHEMA``. A file that is not a complete workbook
    raises one of ``UNREADABLE``.

    Values are the stored ones, as a values-only paste shows them: shared
    and inline strings as text, numbers as written, booleans as
    ``TRUE``/``FALSE``, errors by their code, formulas by their cached
    result, and dates as serial numbers (type ``d``).
    """
    book = zipfile.ZipFile(io.BytesIO(content))
    sheets = _sheets(book)
    try:
        shared = [_text(si) for si in
                  ElementTree.fromstring(book.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
    except KeyError:
        shared = []
    date_styles = _date_styles(book)
    for index, (sheet_name, part) in enumerate(sheets, start=1):
        data = book.read(part)
        next_row = 1
        for _, row in ElementTree.iterparse(io.BytesIO(data)):
            if row.tag != f"{_MAIN}row":
                continue
            row_num = int(row.get("r", next_row))
            next_row = row_num + 1
            next_col = 1
            for c in row.iter(f"{_MAIN}c"):
                ref = c.get("r")
                col_num = _column_number(ref) if ref else next_col
                next_col = col_num + 1
                kind = c.get("t", "n")
                v = c.find(f"{_MAIN}v")
                if kind == "inlineStr":
                    node = c.find(f"{_MAIN}is")
                    value, out_type = (_text(node) if node is not None else None), "s"
                elif v is None or v.text is None:
                    continue
                elif kind == "s":
                    value, out_type = shared[int(v.text)], "s"
                elif kind == "str":
                    value, out_type = v.text, "s"
                elif kind == "b":
                    value, out_type = ("TRUE" if v.text.strip() in ("1", "true") else "FALSE"), "b"
                elif kind == "e":
                    value, out_type = v.text, "e"
                else:
                    date = kind == "d" or int(c.get("s", "0")) in date_styles
                    value, out_type = v.text, ("d" if date else "n")
                if value is None or value == "":
                    continue
                yield (file_name, sheet_name, index, row_num, col_num, value, out_type)
            row.clear()


def _decode_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [*CELL_SCHEMA.names, "reason"]
    blank = (None,) * (len(CELL_SCHEMA) - 1)
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"], strict=True):
            try:
                rows = [(*cell, None) for cell in decode_workbook(name, content)] if content else [
                    (name, *blank, "empty file")]
            except UNREADABLE as fault:
                rows = [(name, *blank, f"not a complete workbook: {type(fault).__name__}")]
            yield pd.DataFrame(rows, columns=columns, dtype=object)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Cells of the workbooks in ``files`` (``file_name, content``), decoded by the executors.

    Returns the columns of ``CELL_SCHEMA`` and ``reason``. A file that is
    empty or no complete workbook gives one row without cell, which states the
    reason; the other files are read all the same.
    """
    schema = StructType([*CELL_SCHEMA.fields, StructField("reason", StringType())])
    return files.select("file_name", "content").mapInPandas(_decode_files, schema)


def read_workbook_cells(spark: SparkSession, folder: str, glob: str = WORKBOOK_GLOB) -> DataFrame:
    """Decoded cells of the workbooks directly in ``folder``.

    Files are listed by Spark and lock files (``~$...``) are dropped by a
    path filter that the ``binaryFile`` source applies before it reads any
    content. Each remaining file is read whole and decoded inside the
    executor task that owns it; the rows feed
    ``operators.files.consolidate``.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
             .where(~F.col("path").contains("/~$"))
             .select(F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"), "content"))
    return decode_workbooks(files).where("reason is null").drop("reason")
