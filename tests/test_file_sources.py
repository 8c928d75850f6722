"""Folder listings and workbook decoding over files that the tests write.

The workbooks are made up for the tests: small ``.xlsx`` packages written
with ``zipfile`` that use shared and inline strings, numbers, dates,
booleans, errors, cached formula results, sparse cells and several sheets.
"""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest

from ledgerlens.operators import files
from ledgerlens.plans import transfer_jobs
from ledgerlens.sources.files import (UNREADABLE, decode_workbook, decode_workbooks, list_data_files,
                                      read_workbook_cells)

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _cell(ref, value):
    """One ``<c>`` element; ``value`` is (kind, text, style)."""
    kind, text, style = value
    s = f' s="{style}"' if style is not None else ""
    if kind == "inlineStr":
        return f'<c r="{ref}" t="inlineStr"{s}><is><t>{text}</t></is></c>'
    if kind == "f":
        return f'<c r="{ref}"{s}><f>SUM(B1:B2)</f><v>{text}</v></c>'
    t = f' t="{kind}"' if kind != "n" else ""
    return f'<c r="{ref}"{t}{s}><v>{text}</v></c>'


def write_workbook(path, sheets, shared):
    """Write an .xlsx with ``sheets`` = [(name, {(row, "A"): value})]."""
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml",
                   f"<workbook {_NS} {_RNS}><sheets>"
                   + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                             for i, (n, _) in enumerate(sheets))
                   + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>'
                             for i in range(len(sheets)))
                   + "</Relationships>")
        z.writestr("xl/sharedStrings.xml",
                   f"<sst {_NS}>" + "".join(
                       f"<si><r><t>{s[:2]}</t></r><r><t>{s[2:]}</t></r></si>" if len(s) > 3
                       else f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        # Style 0 general, 1 built-in date (14), 2 custom date, 3 custom non-date.
        z.writestr("xl/styles.xml",
                   f'<styleSheet {_NS}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
                   '<numFmt numFmtId="165" formatCode="&quot;Total&quot; 0.00"/></numFmts>'
                   '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/>'
                   '<xf numFmtId="165"/></cellXfs></styleSheet>')
        for i, (_, cells) in enumerate(sheets):
            rows = sorted({r for r, _ in cells})
            body = "".join(
                f'<row r="{r}">' + "".join(_cell(f"{c}{r}", cells[(r, c)])
                                           for c in sorted(c for rr, c in cells if rr == r)) + "</row>"
                for r in rows)
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                       f"<worksheet {_NS}><sheetData>{body}</sheetData></worksheet>")


SHARED = ["Region", "Amount", "North", "South"]


@pytest.fixture()
def workbook_folder(tmp_path):
    folder = tmp_path / "books"
    (folder / "archive").mkdir(parents=True)
    write_workbook(folder / "east.xlsx", [
        ("Summary", {(1, "A"): ("s", "0", None), (1, "B"): ("s", "1", None),
                     (2, "A"): ("s", "2", None), (2, "B"): ("n", "12.5", 3),
                     (2, "D"): ("n", "45156", 1), (3, "B"): ("b", "1", None),
                     (3, "C"): ("e", "#DIV/0!", None), (4, "A"): ("inlineStr", "Note", None),
                     (4, "B"): ("f", "25", None), (5, "C"): ("n", "44000", 2)}),
        ("data", {(1, "A"): ("s", "3", None), (2, "B"): ("b", "0", None)}),
    ], SHARED)
    write_workbook(folder / "WEST.XLSX", [
        ("Data", {(1, "A"): ("s", "1", None), (3, "AA"): ("n", "-0.5", None)}),
    ], SHARED)
    write_workbook(folder / "~$east.xlsx", [("Summary", {(1, "A"): ("s", "0", None)})], SHARED)
    write_workbook(folder / "archive" / "old.xlsx", [("Summary", {(1, "A"): ("s", "0", None)})], SHARED)
    (folder / "broken.xlsx").write_bytes(b"not a zip package")
    (folder / "notes.csv").write_text("a,b\n1,2\n")
    return str(folder)


EXPECTED_CELLS = sorted([
    ("east.xlsx", "Summary", 1, 1, 1, "Region", "s"),
    ("east.xlsx", "Summary", 1, 1, 2, "Amount", "s"),
    ("east.xlsx", "Summary", 1, 2, 1, "North", "s"),
    ("east.xlsx", "Summary", 1, 2, 2, "12.5", "n"),
    ("east.xlsx", "Summary", 1, 2, 4, "45156", "d"),
    ("east.xlsx", "Summary", 1, 3, 2, "TRUE", "b"),
    ("east.xlsx", "Summary", 1, 3, 3, "#DIV/0!", "e"),
    ("east.xlsx", "Summary", 1, 4, 1, "Note", "s"),
    ("east.xlsx", "Summary", 1, 4, 2, "25", "n"),
    ("east.xlsx", "Summary", 1, 5, 3, "44000", "d"),
    ("east.xlsx", "data", 2, 1, 1, "South", "s"),
    ("east.xlsx", "data", 2, 2, 2, "FALSE", "b"),
    ("WEST.XLSX", "Data", 1, 1, 1, "Amount", "s"),
    ("WEST.XLSX", "Data", 1, 3, 27, "-0.5", "n"),
])


def test_decode_workbook_reads_every_cell_kind(workbook_folder):
    with open(os.path.join(workbook_folder, "east.xlsx"), "rb") as fh:
        rows = sorted(decode_workbook("east.xlsx", fh.read()))
    assert rows == [r for r in EXPECTED_CELLS if r[0] == "east.xlsx"]
    with pytest.raises(UNREADABLE):
        list(decode_workbook("broken.xlsx", b"not a zip package"))


def test_unreadable_workbooks_give_a_reason_and_no_cells(spark, workbook_folder):
    with open(os.path.join(workbook_folder, "east.xlsx"), "rb") as fh:
        whole = fh.read()
    damaged = bytearray(whole)
    at = whole.index(b"<row")
    damaged[at:at + 4] = b"<<<<"
    # The damage to these files is made up for the test.
    given = [("whole", whole), ("half", whole[:len(whole) // 2]), ("damaged", bytes(damaged)), ("empty", b""), ("none", None)]
    got = decode_workbooks(spark.createDataFrame(given, "file_name string, content binary")).collect()
    assert {r.file_name for r in got if r.reason is None} == {"whole"}
    assert sorted(r.file_name for r in got if r.reason) == ["damaged", "empty", "half", "none"]
    assert len([r for r in got if r.reason is None]) == sum(c[0] == "east.xlsx" for c in EXPECTED_CELLS)


def test_inbox_workbooks_feed_the_consolidation(spark, sf0001):
    cells = transfer_jobs.workbook_decode(spark, sf0001)
    assert cells.columns == ["path", "sheet_name", "sheet_index", "row_num", "col_num", "cell_value", "cell_type"]
    assert cells.groupBy("path", "sheet_index", "row_num", "col_num").count().where("count > 1").count() == 0
    assert {r[0] for r in cells.select("cell_type").distinct().collect()} == {"s", "n", "d", "b", "e"}
    master = files.consolidate(cells.withColumnRenamed("path", "file_name"))
    assert master.select("source_file").distinct().count() > 1


def test_folder_listing_keeps_names_and_skips_subfolders(spark, tmp_path):
    root = tmp_path / "inbox"
    names = ["a/x #1 100%.csv", "a/été+b.txt", "b/x.xlsx"]
    for name in [*names, "a/archive/old.csv", "a/_part.csv", "b/.hidden", "loose.txt"]:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("1")
        os.utime(root / name, (1_700_000_000.75, 1_700_000_000.75))
    got = transfer_jobs.folder_listing(spark, str(root)).collect()
    assert sorted(r.path for r in got) == sorted(names)
    assert all(r.path.endswith("/" + r.file_name) for r in got)
    assert {r.modified_at for r in got} == {dt.datetime(2023, 11, 14, 22, 13, 20)}
    with pytest.raises(Exception):
        transfer_jobs.folder_listing(spark, str(tmp_path / "absent"))


def test_read_workbook_cells_skips_locks_subfolders_and_other_files(spark, workbook_folder):
    got = sorted(tuple(r) for r in read_workbook_cells(spark, workbook_folder).collect())
    assert got == EXPECTED_CELLS


def test_consolidate_real_files_first_and_named_sheet(spark, workbook_folder):
    cells = read_workbook_cells(spark, workbook_folder)
    first = sorted((r.source_file, r.row_index, tuple(r.cells))
                   for r in files.consolidate(cells).collect())
    assert first == [
        ("WEST.XLSX", 1, ("Amount",) + (None,) * 26),
        ("WEST.XLSX", 2, (None,) * 27),
        ("WEST.XLSX", 3, (None,) * 26 + ("-0.5",)),
        ("east.xlsx", 1, ("Region", "Amount", None, None)),
        ("east.xlsx", 2, ("North", "12.5", None, "45156")),
        ("east.xlsx", 3, (None, "TRUE", "#DIV/0!", None)),
        ("east.xlsx", 4, ("Note", "25", None, None)),
        ("east.xlsx", 5, (None, None, "44000", None)),
    ]
    named = sorted((r.source_file, r.row_index, tuple(r.cells))
                   for r in files.consolidate(cells, sheet="DATA", header=True).collect())
    assert named == [
        ("WEST.XLSX", 2, (None,) * 27),
        ("WEST.XLSX", 3, (None,) * 26 + ("-0.5",)),
        ("east.xlsx", 2, (None, "FALSE")),
    ]


def test_list_data_files_is_flat_and_skips_what_readers_skip(spark, tmp_path):
    folder = tmp_path / "drop"
    (folder / "archive").mkdir(parents=True)
    (folder / "a.csv").write_text("1,2\n")
    (folder / "b.parquet").write_bytes(b"12345")
    (folder / "empty.txt").write_text("")
    (folder / "_partial.csv").write_text("x")
    (folder / ".hidden").write_text("y")
    (folder / "archive" / "old.csv").write_text("z")
    rows = list_data_files(spark, str(folder)).collect()
    got = sorted((r.file_name, r.size_bytes, r.path.endswith("/drop/" + r.file_name)) for r in rows)
    assert got == [("a.csv", 4, True), ("b.parquet", 5, True)]
    assert all(r.modified_at is not None for r in rows)
    only_csv = list_data_files(spark, str(folder), glob="*.csv").collect()
    assert [r.file_name for r in only_csv] == ["a.csv"]


def test_list_data_files_missing_folder_raises(spark, tmp_path):
    with pytest.raises(Exception):
        list_data_files(spark, str(tmp_path / "absent")).collect()
