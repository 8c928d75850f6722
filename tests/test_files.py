"""Workbook consolidation and transfer-log numbering against brute-force
Python versions and hand-built cases."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import files
from ledgerlens.plans import transfer_jobs


def brute_consolidate(data_dir, sheet=None, header=False):
    cells = pq.read_table(os.path.join(data_dir, "sheet_cells.parquet")).to_pylist()
    books = defaultdict(lambda: defaultdict(dict))
    names = {}
    for c in cells:
        f = c["file_name"]
        if not f.lower().endswith(".xlsx") or f.startswith("~$"):
            continue
        books[f][c["sheet_index"]][(c["row_num"], c["col_num"])] = c["cell_value"]
        names[(f, c["sheet_index"])] = c["sheet_name"]
    out = []
    for f, sheets in books.items():
        if sheet is None:
            idx = 1 if 1 in sheets else None
        else:
            hits = [i for i in sheets if names[(f, i)].lower() == sheet.lower()]
            idx = min(hits) if hits else None
        if idx is None:
            continue
        grid = sheets[idx]
        rows = max(r for r, _ in grid)
        cols = max(c for _, c in grid)
        for r in range(2 if header else 1, rows + 1):
            out.append((f, r, tuple(grid.get((r, c)) for c in range(1, cols + 1))))
    return out


def _rows(df):
    return sorted((r.source_file, r.row_index, tuple(r.cells)) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_first_sheet_consolidation(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = _rows(transfer_jobs.workbook_consolidation(spark, data_dir))
    assert got == sorted(brute_consolidate(data_dir))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_named_sheet_consolidation(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = _rows(transfer_jobs.workbook_consolidation_named_sheet(spark, data_dir))
    assert got == sorted(brute_consolidate(data_dir, "Data", header=True))


def test_missing_sheet_is_skipped_and_reported(spark):
    cells = spark.createDataFrame([
        ("a.xlsx", "Data", 1, 1, 1, "h"), ("a.xlsx", "Data", 1, 3, 2, "x"),
        ("b.XLSX", "Other", 1, 1, 1, "h"),
        ("c.xlsx", "Notes", 1, 1, 1, "h"), ("c.xlsx", "data", 2, 2, 1, "y"),
        ("~$c.xlsx", "Data", 1, 1, 1, "lock"), ("d.csv", "Data", 1, 1, 1, "csv"),
    ], "file_name string, sheet_name string, sheet_index int, row_num int, col_num int, cell_value string")
    got = sorted((r.source_file, r.row_index, tuple(r.cells))
                 for r in files.consolidate(cells, "Data", header=True).collect())
    assert got == [("a.xlsx", 2, (None, None)), ("a.xlsx", 3, (None, "x")), ("c.xlsx", 2, ("y",))]
    assert [r.source_file for r in files.skipped_workbooks(cells, "Data").collect()] == ["b.XLSX"]
    first = sorted((r.source_file, r.row_index) for r in files.consolidate(cells).collect())
    assert first == [("a.xlsx", 1), ("a.xlsx", 2), ("a.xlsx", 3), ("b.XLSX", 1), ("c.xlsx", 1)]


def test_running_count_stitches_blocks(spark):
    rows = [(0 if i % 3 else 1, i * 2, i % 4 != 0) for i in range(200)]
    df = spark.createDataFrame(rows, "job long, pos long, flag boolean")
    got = {(r.job, r.pos): r.counter
           for r in files.running_count(df, "job", "pos", F.col("flag"), block=7).collect()}
    seen = defaultdict(int)
    for job, pos, flag in sorted(rows, key=lambda t: t[1]):
        seen[job] += int(flag)
        assert got[(job, pos)] == seen[job]


def test_upload_names_wrap_and_absent_files(spark):
    manifest = spark.createDataFrame(
        [(i, 1, "upload", "/d/", "rb", f"f{i}") for i in range(1, 1236)],
        "pos long, job_id long, direction string, local_folder string, remote_base string, file_name string")
    listing = spark.createDataFrame(
        [(f"/d/f{i}", "/d/", f"f{i}", 1, None) for i in range(1, 1236) if i != 2],
        "path string, folder string, file_name string, size_bytes long, modified_at timestamp_ntz")
    results = spark.createDataFrame(
        [(1, 1, "f1", 200, None, None), (2, 1, "f3", 500, None, None)],
        "result_id long, job_id long, file_name string, status int, bytes long, attempted_at timestamp_ntz")
    log = {r.pos: (r.custom_name, r.uploaded) for r in files.name_uploads(manifest, listing, results).collect()}
    assert log[1] == ("Upload_001_f1", "Yes")
    assert log[2] == ("N/A", "File Not Found")
    assert log[3] == ("Upload_002_f3", "Failed (500)")
    assert log[4] == ("Upload_003_f4", "Failed ()")
    assert log[1001][0] == "Upload_000_f1001"
    assert log[1235][0] == "Upload_234_f1235"


def test_a_cell_table_loaded_twice_consolidates_once(spark, data_root):
    cells = spark.read.parquet(os.path.join(data_root, "odd", "sheet_cells.parquet"))
    once = sorted(map(str, files.consolidate(cells).collect()))
    twice = sorted(map(str, files.consolidate(cells.unionByName(cells)).collect()))
    assert once == twice
