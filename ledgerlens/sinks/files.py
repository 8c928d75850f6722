"""File sinks: CSV with header, JSON Lines, and indented JSON-array files.

Spark writes a folder of part files per output. The options below keep
every value intact through a write and a read:

* CSV quotes with ``"`` and escapes a quote by doubling it, keeps outer
  spaces and tabs, writes NULL as an empty field and empty text as ``""``;
  reading with a sentinel ``nullValue`` keeps the two apart again.
* Timestamps are written with all six fractional digits.
* JSON writes NULL fields explicitly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}

# Only an unquoted empty field reads as NULL; a quoted "" stays empty text.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "nullValue": "\u0000",
                    "mode": "FAILFAST"}

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

MODES = ("overwrite", "append")


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write UTF-8 CSV with a header line in each part file. ``append`` adds
    part files; readers skip each file's header."""
    _check_mode(mode)
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with an explicit schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON Lines with explicit nulls. Appending to a missing folder
    creates it."""
    _check_mode(mode)
    df.write.mode(mode).options(**JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a JSON Lines folder with an explicit schema."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def replace_part(df: DataFrame, path: str, part: str, kind: str) -> None:
    """Write the rows of one or more loads to the output they share with others.

    ``path`` is a folder of CSV or JSON Lines files, as ``kind`` says, with one
    subfolder per value of column ``part``. The subfolders that ``df`` has rows
    for are replaced when the write ends, all others stay. So a load that owns a
    value can be repeated without adding its rows twice. The CSV files have no
    header of their own: the header line is kept once for all of them, in
    ``_header``, which readers of the folder pass over.
    """
    options = {"csv": {**CSV_WRITE_OPTIONS, "header": "false"}, "json": JSON_OPTIONS}[kind]
    if kind == "csv":
        header = ",".join(c for c in df.columns if c != part)
        df.sparkSession.range(1).select(F.lit(header)).write.mode("ignore").text(f"{path}/_header")
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part)
     .options(**options).format(kind).save(path))


def read_parts(spark: SparkSession, path: str, schema: str, kind: str) -> DataFrame:
    """Read a folder written by ``replace_part``; ``schema`` ends with the part column."""
    options = {"csv": {**CSV_READ_OPTIONS, "header": "false"}, "json": JSON_OPTIONS}[kind]
    return spark.read.schema(schema).options(**options).format(kind).load(path)


def write_json_array(df: DataFrame, path: str, order_by: str, rows_per_file: int = 100_000) -> None:
    """Write ``df`` ordered by ``order_by`` as indented JSON arrays of objects
    (the ``order_by`` column itself is not written), split into part files of
    about ``rows_per_file`` elements whose names sort in list order.

    Rows are range-partitioned on ``order_by`` so part ``i`` holds only keys
    below those of part ``i + 1``; each task sorts its own range and streams
    it out as one array, holding one Arrow batch at a time.
    """
    if rows_per_file <= 0:
        raise ValueError("rows_per_file must be positive")
    files = max(1, math.ceil(df.count() / rows_per_file))
    objects = df.select(F.col(order_by).alias("_k"),
                        F.to_json(F.struct(*[c for c in df.columns if c != order_by]),
                                  {"ignoreNullFields": "false"}).alias("_j"))
    ranged = objects.repartitionByRange(files, "_k").sortWithinPartitions("_k")
    ranged.select("_j").mapInPandas(_frame_array, "value string").write.mode("overwrite").text(path)


def _frame_array(batches):
    """Turn one partition of JSON objects into the lines of one array, with a
    one-batch lookahead so the last element gets no trailing comma."""
    import pandas as pd

    previous = None
    opened = False
    for batch in batches:
        items = batch["_j"]
        if items.empty:
            continue
        if previous is not None:
            lines = ["  " + s + "," for s in previous]
            if not opened:
                lines.insert(0, "[")
                opened = True
            yield pd.DataFrame({"value": lines})
        previous = items
    if previous is not None:
        lines = ["  " + s + "," for s in previous.iloc[:-1]] + ["  " + previous.iloc[-1], "]"]
        if not opened:
            lines.insert(0, "[")
        yield pd.DataFrame({"value": lines})


def read_json_array(spark: SparkSession, path: str, element_schema: str,
                    position: str = "position") -> DataFrame:
    """Read files that each hold one JSON array of objects. Returns one row per
    element with ``position``: its 0-based place across the files taken in
    name order, then in array order.

    Each file is read whole (one row per file), so files must stay of a size
    one task can hold, as ``write_json_array`` produces. File offsets come
    from per-file element counts, one small row per file.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("_file"),
        F.from_json("value", f"array<struct<{element_schema}>>").alias("_items"))
    sizes = files.select("_file", F.size("_items").alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    elements = files.select("_file", F.posexplode("_items").alias("_i", "_e"))
    return (elements.join(offsets, "_file")
            .select((F.col("_off") + F.col("_i")).cast("bigint").alias(position), "_e.*"))
