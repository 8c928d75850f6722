"""Named Parquet tables in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<data_dir>/<name>.parquet``).

    The scan is lazy: column pruning and filter pushdown happen when the
    consuming plan is optimised.
    """
    return spark.read.parquet(table_path(data_dir, name))
