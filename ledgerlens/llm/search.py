"""Exact top-k inner-product search by tiled matrix products.

Queries and candidates are packed into blocks of rows. Every query block meets
every candidate block in one matrix product; the tile keeps only its best k per
query, and the kept lists are merged per query by partial aggregation. No tile
grows with the data, and the only rows that leave a tile are its top lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import store_once

BLOCK_ROWS = 4096
BLOCKS_PER_SLOT = 8
SCALE = 256


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component, computed in double precision."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def usable(vector: Column) -> Column:
    """True for vectors that are not NULL and hold only finite components."""
    return vector.isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def pack_blocks(df: DataFrame, vec_id: str, vector: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows of (block, dim, ids, cells): vectors of one length packed as little-endian 64-bit integers.

    Blocks are cut inside each input partition, so packing needs no shuffle. A
    block never mixes vectors of different lengths.
    """
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dim, same in frame.groupby(frame["v"].map(len)):
                for at in range(0, len(same), block_rows):
                    part = same.iloc[at:at + block_rows]
                    ids = part["id"].to_numpy("<i8")
                    cells = (np.concatenate(part["v"].to_list()) if dim else np.empty(0)).astype("<i8")
                    yield pd.DataFrame({"dim": [dim], "ids": [ids.tobytes()], "cells": [cells.tobytes()]})

    rows = df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v"))
    return rows.where("id is not null").mapInPandas(pack, "dim int, ids binary, cells binary")


def best_of_tile(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (query id, row id, score) per query in one tile; ties go to the smaller row id.

    Products run in double precision while every sum is exact there, and in
    64-bit integers for larger values.
    """
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    top = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    kind = np.float64 if top < 2 ** 53 else np.int64
    scores = queries.astype(kind) @ rows.astype(kind).T
    out = []
    for i, line in enumerate(scores):
        # One more than k is asked for, since a query may meet itself.
        n = min(k + 1, len(line))
        bound = np.partition(line, len(line) - n)[len(line) - n]
        found = np.flatnonzero(line >= bound)
        found = found[row_ids[found] != query_ids[i]]
        found = found[np.argsort(-line[found], kind="stable")][:k]
        out.append((np.full(len(found), query_ids[i]), row_ids[found], line[found].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def exact_top_k(queries: DataFrame, rows: DataFrame, k: int, vec_id: str = "vec_id",
                vector: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k rows with the highest integer inner product for each query.

    ``queries`` and ``rows`` hold an id and a vector of whole numbers. Returns
    (query_id, rank, vec_id, score), rank from 1; ties go to the smaller
    vec_id, a row never matches the query of the same id, and a query gets
    fewer rows when fewer exist. Vectors meet only vectors of their own
    length. Rows without id take no part; an empty side gives no rows.
    """
    small = store_once(pack_blocks(queries, vec_id, vector, block_rows), "query_blocks").select(
        "dim", F.col("ids").alias("q_ids"), F.col("cells").alias("q_cells"))
    large = store_once(pack_blocks(rows, vec_id, vector, block_rows), "row_blocks")

    def tiles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for t in frame.itertuples(index=False):
                q_ids, ids = np.frombuffer(t.q_ids, "<i8"), np.frombuffer(t.ids, "<i8")
                q = np.frombuffer(t.q_cells, "<i8").reshape(len(q_ids), t.dim)
                r = np.frombuffer(t.cells, "<i8").reshape(len(ids), t.dim)
                found = best_of_tile(q, q_ids, r, ids, k)
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    # A join of blocks, not of rows: each pair is one matrix product. Candidate
    # blocks are dealt to slots and query blocks go to every slot, so that the
    # work spreads although all vectors have the same length.
    slots = max(8, large.count() // BLOCKS_PER_SLOT)
    pairs = large.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots))).join(
        small.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long")))), ["dim", "slot"])
    kept = pairs.mapInPandas(tiles, "query_id long, vec_id long, score long")
    return merge_top(kept, k)


def merge_top(kept: DataFrame, k: int) -> DataFrame:
    """Merge tiles' top lists in two steps, so that no task gets all lists of a query that met many tiles."""
    def cut(df: DataFrame, keys: list[str]) -> DataFrame:
        best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
        return df.groupBy(*keys).agg(best.alias("best"))

    first = cut(kept.withColumn("part", F.pmod(F.col("vec_id"), F.lit(16))), ["query_id", "part"])
    again = first.select("query_id", F.inline("best")).withColumn("score", -F.col("s"))
    return cut(again, ["query_id"]).select("query_id", F.posexplode("best").alias("pos", "b")).select(
        "query_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("b.vec_id").alias("vec_id"),
        (-F.col("b.s")).alias("score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every embedding whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(usable(F.col("embedding"))).select(
        "vec_id", whole_numbers(F.col("embedding")).alias("embedding"))
    return exact_top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)
