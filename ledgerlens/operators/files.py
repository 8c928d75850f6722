"""File handling: workbook consolidation, folder inventories and the logs
of download and upload jobs.

Inputs are tables: decoded worksheet cells (``file_name, sheet_name,
sheet_index, row_num, col_num, cell_value``), folder listings (``path,
folder, file_name, size_bytes, modified_at``), transfer manifests (``pos,
job_id, direction, local_folder, file_name``) and transfer attempts
(``result_id, job_id, file_name, status, attempted_at``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import last_chars_counter

# Rows of one job numbered together in one window task at most; larger jobs
# are numbered block by block and stitched with per-block offsets.
NUMBERING_BLOCK = 1 << 16


# --- workbooks ---------------------------------------------------------------------


def workbook_cells(cells: DataFrame) -> DataFrame:
    """Cells of real workbooks: ``.xlsx`` names (any case), lock files
    (``~$...``) excluded."""
    name = F.col("file_name")
    return cells.where(F.lower(name).endswith(".xlsx") & ~name.startswith("~$"))


def _chosen_sheets(cells: DataFrame, sheet: str | None) -> DataFrame:
    """One sheet per workbook: the first, or the lowest-index sheet whose name
    equals ``sheet`` ignoring case."""
    sheets = cells.select("file_name", "sheet_name", "sheet_index").distinct()
    if sheet is None:
        chosen = sheets.where(F.col("sheet_index") == 1)
    else:
        chosen = sheets.where(F.lower("sheet_name") == sheet.lower())
    return chosen.groupBy("file_name").agg(F.min("sheet_index").alias("sheet_index"))


def consolidate(cells: DataFrame, sheet: str | None = None, header: bool = False) -> DataFrame:
    """Stack the used range of one sheet of every workbook into rows
    ``source_file, row_index, cells``.

    The used range spans rows 1..max(row_num) and columns 1..max(col_num) of
    the sheet; ``cells[j-1]`` holds column ``j`` or NULL, and rows without
    cells give all-NULL arrays. Values are copied as text and duplicates kept.
    With ``header=True`` row 1 of each sheet is dropped.

    Cells are grouped per sheet row (bounded by the sheet's width), so no
    task holds more than one row's cells at a time; the row skeleton is
    generated per sheet and joined on (file, sheet, row).
    """
    wb = workbook_cells(cells)
    chosen = _chosen_sheets(wb, sheet)
    picked = wb.join(chosen, ["file_name", "sheet_index"], "left_semi")
    dims = picked.groupBy("file_name", "sheet_index").agg(
        F.max("row_num").alias("_rows"), F.max("col_num").alias("_cols"))
    first_row = 2 if header else 1
    # A sheet that ends before the first row wanted has none to give.
    skeleton = dims.where(F.col("_rows") >= first_row).select("file_name", "sheet_index", "_cols",
                           F.explode(F.sequence(F.lit(first_row), F.col("_rows"))).alias("row_num"))
    # array_distinct lets a cell row that was loaded twice count once; two
    # different values at one position still fail the map build.
    per_row = picked.groupBy("file_name", "sheet_index", "row_num").agg(
        F.map_from_entries(F.array_distinct(F.collect_list(F.struct("col_num", "cell_value"))))
        .alias("_m"))
    rows = skeleton.join(per_row, ["file_name", "sheet_index", "row_num"], "left")
    cells_col = F.transform(F.sequence(F.lit(1), F.col("_cols")), lambda j: F.col("_m")[j])
    return rows.select(F.col("file_name").alias("source_file"),
                       F.col("row_num").cast("int").alias("row_index"),
                       F.when(F.col("_m").isNull(), F.transform(F.sequence(F.lit(1), F.col("_cols")),
                                                                lambda j: F.lit(None).cast("string")))
                       .otherwise(cells_col).alias("cells"))


def skipped_workbooks(cells: DataFrame, sheet: str) -> DataFrame:
    """Workbooks without a sheet named ``sheet`` (ignoring case)."""
    wb = workbook_cells(cells)
    chosen = _chosen_sheets(wb, sheet)
    return (wb.select("file_name").distinct().join(chosen, "file_name", "left_anti")
            .select(F.col("file_name").alias("source_file"),
                    F.lit(f"no sheet named {sheet}").alias("reason")))


# --- folder listings ---------------------------------------------------------------


def data_files(listing: DataFrame) -> DataFrame:
    """Files directly in their folder (no ``/`` in the name), not empty, and
    not named with a leading ``_`` or ``.``: the files a data reader picks up.
    """
    name = F.col("file_name")
    keep = (~name.contains("/") & (F.col("size_bytes") > 0)
            & ~name.startswith("_") & ~name.startswith("."))
    return listing.where(keep).select("file_name", "path", "modified_at")


# --- transfer logs -----------------------------------------------------------------


def latest_attempts(results: DataFrame) -> DataFrame:
    """The latest attempt per ``(job_id, file_name)``: latest ``attempted_at``,
    then highest ``result_id``. Reduced with ``max_by`` so partial aggregation
    handles a file with many retries without a per-file sort."""
    order = F.struct("attempted_at", "result_id")
    return (results.groupBy("job_id", "file_name")
            .agg(F.max_by("status", order).alias("status"))
            .withColumn("_attempted", F.lit(True)))


def reconcile_downloads(manifest: DataFrame, results: DataFrame) -> DataFrame:
    """One log row per expected download: ``Yes`` when the latest attempt
    returned 200, ``Failed`` otherwise (no attempt and NULL status included).
    Names compare exactly; a repeated name gets the same outcome each time."""
    expected = manifest.where(F.col("direction") == "download")
    joined = expected.join(latest_attempts(results), ["job_id", "file_name"], "left")
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    return joined.select("pos", "job_id", "file_name",
                         F.concat("local_folder", "file_name").alias("local_path"),
                         F.when(ok, "Yes").otherwise("Failed").alias("downloaded"))


def running_count(df: DataFrame, group: str, order: str, flag: Column,
                  name: str = "counter", block: int = NUMBERING_BLOCK) -> DataFrame:
    """Add ``name`` = number of rows with ``flag`` true in the same ``group``
    up to and including this one, ordered by the unique ``order`` column.

    Rows are cut into blocks of ``block`` order values. A window numbers rows
    within each (group, block), so a window task holds at most ``block`` rows
    even when one group holds most of the data; per-block totals (one row per
    block) give each block's offset.
    """
    flagged = df.withColumn("_f", F.when(flag, 1).otherwise(0)).withColumn(
        "_blk", F.floor(F.col(order) / block))
    local = Window.partitionBy(group, "_blk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    flagged = flagged.withColumn("_local", F.sum("_f").over(local))
    totals = flagged.groupBy(group, "_blk").agg(F.sum("_f").alias("_blk_total"))
    before = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "_blk",
                            F.coalesce(F.sum("_blk_total").over(before), F.lit(0)).alias("_off"))
    offsets = offsets.withColumnsRenamed({group: "_group", "_blk": "_at"})
    return (flagged.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_blk") == F.col("_at")))
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_f", "_blk", "_local", "_off", "_group", "_at"))


def name_uploads(manifest: DataFrame, listing: DataFrame, results: DataFrame,
                 width: int = 3) -> DataFrame:
    """One log row per expected upload.

    A file is present when the listing has it in the job's local folder. Each
    present file gets ``Upload_<nnn>_<name>``, numbered per job in ``pos``
    order (the counter keeps the last ``width`` digits, so it wraps after
    10**width - 1); ``uploaded`` is ``Yes`` for status 200 or 201, else
    ``Failed (<status>)`` with empty text for no answer. Absent files get
    ``N/A`` and ``File Not Found``.
    """
    expected = manifest.where(F.col("direction") == "upload")
    on_disk = (listing.select(F.col("folder").alias("local_folder"), "file_name")
               .distinct().withColumn("_present", F.lit(True)))
    marked = expected.join(on_disk, ["local_folder", "file_name"], "left")
    present = F.coalesce(F.col("_present"), F.lit(False))
    numbered = running_count(marked.withColumn("_present", present), "job_id", "pos",
                             F.col("_present"))
    withstatus = numbered.join(latest_attempts(results), ["job_id", "file_name"], "left")
    status = F.col("status")
    uploaded = (F.when(~F.col("_present"), F.lit("File Not Found"))
                .when(status.isin(200, 201), F.lit("Yes"))
                .otherwise(F.concat(F.lit("Failed ("), F.coalesce(status.cast("string"), F.lit("")),
                                    F.lit(")"))))
    custom = F.when(F.col("_present"),
                    F.concat(F.lit("Upload_"), last_chars_counter("counter", width), F.lit("_"),
                             F.col("file_name"))).otherwise(F.lit("N/A"))
    return withstatus.select("pos", "job_id", F.col("file_name").alias("original_file"),
                             custom.alias("custom_name"),
                             F.concat("local_folder", "file_name").alias("local_path"),
                             uploaded.alias("uploaded"))
