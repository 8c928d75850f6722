"""Jobs over workbook cells, folder listings and file-transfer logs.

Results that the original workflow saved (master workbook, folder report,
per-job transfer logs) are written below the session's checkpoint folder and
returned as read back from there.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import files
from ledgerlens.session import path_exists, run_folder, store_once
from ledgerlens.sources.files import decode_workbooks, list_data_files
from ledgerlens.sources.tables import read_table, table_path


def write_master(spark: SparkSession, rows: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write consolidated rows to the master table at ``path``: ``overwrite``
    replaces it, ``append`` adds the rows after the existing ones."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    rows.write.mode(mode).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def workbook_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every workbook in the inbox folders.

    Lock files (``~$...``) are no workbooks. Next to the result, the cells are
    written as ``sheet_cells.parquet``, the table that the consolidation jobs
    read, and unreadable workbooks as ``unreadable_workbooks`` with a reason.
    """
    inbox = read_table(spark, data_dir, "inbox_files")
    name = F.substring_index("path", "/", -1)
    books = inbox.where(F.lower(name).endswith(".xlsx") & ~name.startswith("~$"))
    # The path names the file, since folders may hold files of equal names.
    decoded = store_once(decode_workbooks(books.select(F.col("path").alias("file_name"), "content")), "decoded")
    folder = run_folder(spark, "inbox")
    decoded.where("reason is not null").select("file_name", "reason").write.parquet(
        os.path.join(folder, "unreadable_workbooks"))
    decoded.where("reason is null").drop("reason").write.parquet(table_path(folder, "sheet_cells"))
    return read_table(spark, folder, "sheet_cells").withColumnRenamed("file_name", "path")


def folder_listing(spark: SparkSession, root: str) -> DataFrame:
    """The data files that lie directly in the folders of ``root``, written as a report table.

    ``path`` is relative to ``root``; times are in UTC and whole seconds.
    Empty files and names starting with ``_`` or ``.`` are left out, no
    content is read, and a missing folder raises.
    """
    relative = F.substring_index("path", "/", -2)
    base = re.sub("^[a-z0-9]+:(//[^/]*)?", "", root.rstrip("/"))
    inside = F.col("path").endswith(F.concat(F.lit(f"{base}/"), relative))
    listing = list_data_files(spark, f"{root.rstrip('/')}/*").where(inside)
    return store_once(listing.select("file_name", relative.alias("path"), "modified_at"), "folder_listing")


def workbook_consolidation(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """The first sheet of every workbook stacked into one master table,
    header rows kept as data."""
    rows = files.consolidate(read_table(spark, data_dir, "sheet_cells"))
    return write_master(spark, rows, os.path.join(run_folder(spark, "master"), "master"), mode)


def workbook_consolidation_named_sheet(spark: SparkSession, data_dir: str, sheet: str = "Data",
                                       mode: str = "overwrite") -> DataFrame:
    """The sheet named ``sheet`` (any case) of every workbook that has one,
    header rows dropped; workbooks without it are written to a skipped list."""
    cells = read_table(spark, data_dir, "sheet_cells")
    out = run_folder(spark, "master_named")
    files.skipped_workbooks(cells, sheet).write.mode("overwrite").parquet(os.path.join(out, "skipped"))
    rows = files.consolidate(cells, sheet=sheet, header=True)
    return write_master(spark, rows, os.path.join(out, "master"), mode)


def folder_inventory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files of each local folder, not recursing into subfolders. A
    missing listing stops the run."""
    path = table_path(data_dir, "folder_files")
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    report = files.data_files(spark.read.parquet(path))
    out = os.path.join(run_folder(spark, "inventory"), "report")
    report.write.mode("overwrite").parquet(out)
    return spark.read.schema(report.schema).parquet(out)


def _per_job_log(spark: SparkSession, log: DataFrame, label: str, columns: list[str]) -> DataFrame:
    out = os.path.join(run_folder(spark, label), "log")
    # Rebalanced by job so each job's folder gets few files; AQE splits a
    # job that holds most of the rows.
    log.hint("rebalance", "job_id").write.mode("overwrite").partitionBy("job_id").parquet(out)
    schema = log.select(*[c for c in log.columns if c != "job_id"], "job_id").schema
    return spark.read.schema(schema).parquet(out).select(*columns)


def download_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One download log row per expected file, written per job."""
    log = files.reconcile_downloads(read_table(spark, data_dir, "transfer_manifest"),
                                    read_table(spark, data_dir, "transfer_results"))
    return _per_job_log(spark, log, "download_log",
                        ["pos", "job_id", "file_name", "local_path", "downloaded"])


def upload_log_naming(spark: SparkSession, data_dir: str) -> DataFrame:
    """One upload log row per expected file with its sequence name, written
    per job."""
    log = files.name_uploads(read_table(spark, data_dir, "transfer_manifest"),
                             read_table(spark, data_dir, "folder_files"),
                             read_table(spark, data_dir, "transfer_results"))
    return _per_job_log(spark, log, "upload_log",
                        ["pos", "job_id", "original_file", "custom_name", "local_path", "uploaded"])


# --- Reference statements over views named like the tables ---------------------------

FOLDER_INVENTORY_REPORT_SQL = """
SELECT file_name, path, modified_at FROM folder_files
WHERE strpos(file_name, '/') = 0 AND size_bytes > 0
  AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
"""

_LATEST = """(SELECT job_id, file_name, arg_max_null(status, (attempted_at, result_id)) AS status
              FROM transfer_results GROUP BY job_id, file_name)"""

DOWNLOAD_LOG_RECONCILE_SQL = f"""
SELECT m.pos, m.job_id, m.file_name, m.local_folder || m.file_name AS local_path,
       CASE WHEN r.status = 200 THEN 'Yes' ELSE 'Failed' END AS downloaded
FROM transfer_manifest m LEFT JOIN {_LATEST} r ON r.job_id = m.job_id AND r.file_name = m.file_name
WHERE m.direction = 'download'
"""

UPLOAD_LOG_NAMING_SQL = f"""
WITH m AS (
  SELECT m.*, EXISTS (SELECT 1 FROM folder_files f
                      WHERE f.folder = m.local_folder AND f.file_name = m.file_name) AS present
  FROM transfer_manifest m WHERE m.direction = 'upload'),
n AS (SELECT *, sum(CASE WHEN present THEN 1 ELSE 0 END)
                  OVER (PARTITION BY job_id ORDER BY pos) AS counter FROM m)
SELECT n.pos, n.job_id, n.file_name AS original_file,
       CASE WHEN present THEN 'Upload_' || right('000' || CAST(counter AS VARCHAR), 3) || '_' || n.file_name
            ELSE 'N/A' END AS custom_name,
       n.local_folder || n.file_name AS local_path,
       CASE WHEN NOT present THEN 'File Not Found'
            WHEN r.status IN (200, 201) THEN 'Yes'
            ELSE 'Failed (' || coalesce(CAST(r.status AS VARCHAR), '') || ')' END AS uploaded
FROM n LEFT JOIN {_LATEST} r ON r.job_id = n.job_id AND r.file_name = n.file_name
"""
