"""Digests over the rows of a group in order, with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_order(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Bring the rows of each group together in one partition, sorted by ``order`` with NULLs first."""
    return rows.repartition(group).sortWithinPartitions(group, *[F.col(c).asc_nulls_first() for c in order])


def fold_groups(rows: DataFrame, group: str, fold: Callable[[], object], schema: str) -> DataFrame:
    """One row per group from rows that already lie in order, as ``in_order`` leaves them.

    ``fold()`` starts a group. Its ``add(rows)`` takes the group's next rows as named
    tuples, since a frame for each of many short groups costs far more than its rows;
    its ``result()`` gives the columns after ``group`` in ``schema``. A digest needs
    a group's rows one after another, so they pass through one task; only one batch
    of them is in memory at a time.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, current = None, None
        names = [c.split()[0] for c in schema.split(", ")]
        for frame in frames:
            done = []
            keys = (None if pd.isna(k) else int(k) for k in frame[group])
            for new, rows_of_group in groupby(zip(keys, frame.itertuples(index=False), strict=True), itemgetter(0)):
                if current is None or new != key:
                    if current is not None:
                        done.append((key, *current.result()))
                    key, current = new, fold()
                current.add([row for _, row in rows_of_group])
            if done:
                yield pd.DataFrame(done, columns=names).astype({group: "Int64"})
        if current is not None:
            yield pd.DataFrame([(key, *current.result())], columns=names).astype({group: "Int64"})

    return rows.mapInPandas(run, schema)
