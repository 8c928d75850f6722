"""SimHash near-duplicate groups, searched with vantage-point trees.

A fingerprint holds one bit per majority among the hashes of a text's word
shingles. Two texts are linked when their fingerprints differ in few bits.

On 64 bits, distances between unrelated fingerprints gather around 32, where a
radius of 3 prunes little. So fingerprints are first cut into cells: the bits
are divided into blocks, and a linked pair must agree on some of them, so each
pair meets in a cell. Inside a cell, a vantage-point tree splits the
fingerprints by Hamming distance; a query enters each branch that the triangle
bound cannot rule out, so it also searches the shards beyond a border it lies
near, and every link is confirmed on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.components import connected_components
from ledgerlens.session import store_once

BITS = 64
SEED = 42
# Fingerprints of one cell that a task searches at once; larger cells are tiled.
CELL_ROWS = 4096
LEAF_ROWS = 256
# Cells are cut finer until they hold this many fingerprints on average.
MEAN_CELL_ROWS = 64


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text: a bit is set when it is set in over half of the shingles' hashes.

    A-Z are lower-cased; words are split at ASCII white space. Fewer words
    than a shingle make one shorter shingle; no word gives zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]][:max(1, len(words) - shingle + 1)].tolist()
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(text: Column, shingle: int) -> Column:
    """The SimHash of each text as a signed 64-bit integer; NULL counts as empty."""
    @F.pandas_udf("long")
    def make(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint(t, shingle) for t in texts.fillna("")], dtype=np.uint64)
        return pd.Series(prints.view(np.int64))

    return make(text)


class VantageTree:
    """Fingerprints split by distance to a vantage point, down to leaves. Found ones are taken out."""

    def __init__(self, prints: np.ndarray, places: np.ndarray) -> None:
        self.places, self.prints = places, prints
        self.inner = None
        if len(prints) > LEAF_ROWS:
            self.point = prints[len(prints) // 2]
            away = np.bitwise_count(prints ^ self.point)
            self.border = int(np.median(away))
            near = away <= self.border
            if near.all():
                near = away < self.border
                self.border -= 1
            if near.any() and not near.all():
                self.inner = VantageTree(prints[near], places[near])
                self.outer = VantageTree(prints[~near], places[~near])

    def take(self, queries: np.ndarray, radius: int) -> list[np.ndarray]:
        """Remove and return the places of all fingerprints within ``radius`` of any query."""
        if not len(queries):
            return []
        if self.inner is not None:
            away = np.bitwise_count(queries ^ self.point).astype(int)
            return (self.inner.take(queries[away <= self.border + radius], radius)
                    + self.outer.take(queries[away > self.border - radius], radius))
        hit = np.zeros(len(self.prints), bool)
        for at in range(0, len(queries), LEAF_ROWS):
            hit |= (np.bitwise_count(queries[at:at + LEAF_ROWS, None] ^ self.prints) <= radius).any(axis=0)
        found = self.places[hit]
        self.places, self.prints = self.places[~hit], self.prints[~hit]
        return [found]


def link_cell(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the distinct fingerprints of one cell into its groups: one per member, to the group's first."""
    if len(prints) <= LEAF_ROWS:
        near = np.bitwise_count(prints[:, None] ^ prints) <= radius
        if np.count_nonzero(near) == len(prints):
            return prints[:0], prints[:0]
        linked = near.sum(axis=1) > 1
        prints = prints[linked]
    tree = VantageTree(prints, np.arange(len(prints)))
    left = np.ones(len(prints), bool)
    members, firsts = [prints[:0]], [prints[:0]]
    for i in range(len(prints)):
        if not left[i]:
            continue
        edge = np.array([i])
        while len(edge):
            edge = np.concatenate(tree.take(prints[edge], radius) or [edge[:0]])
            left[edge] = False
            members.append(prints[edge[edge != i]])
            firsts.append(np.full(len(members[-1]), prints[i]))
    return np.concatenate(members), np.concatenate(firsts)


def cell_masks(radius: int, count: int) -> list[int]:
    """Bit masks of which a pair within ``radius`` agrees on at least one.

    The bits are cut into radius + k blocks. A pair differs in at most
    ``radius`` of them, so it agrees on some k together. k grows with the
    number of fingerprints, which keeps cells small.
    """
    k = 1
    while k < 4 and count > MEAN_CELL_ROWS * 2 ** (BITS * k // (radius + k)):
        k += 1
    cuts = [BITS * i // (radius + k) for i in range(radius + k + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, k)]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (fp, first) that connect distinct fingerprints exactly as all pairs within ``radius`` bits do."""
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in cell_masks(radius, prints.count())]
    cells = prints.select("fp", F.posexplode(F.array(*[
        F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("mask", "bits"))
    sizes = cells.groupBy("mask", "bits").count().where("count > 1")
    # A cell of one task's size or less is one tile. A larger one is cut into
    # parts, and each pair of parts is a tile, so that all of its pairs meet.
    shared = store_once(sizes.select("mask", "bits", F.ceil(F.col("count") / CELL_ROWS).alias("parts")), "cells")
    part = F.pmod(F.xxhash64("fp"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    tiles = cells.join(shared, ["mask", "bits"]).select("fp", "mask", "bits", part.alias("part"), other.alias("other"))
    tiles = tiles.select("fp", F.xxhash64(
        "mask", "bits", F.least("part", "other"), F.greatest("part", "other")).alias("tile"))

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"fp": np.empty(0, np.int64), "tile": np.empty(0, np.int64)})
        for frame in _with_end(frames):
            if frame is not None:
                rest = pd.concat([rest, frame], ignore_index=True)
            tile, fp = rest["tile"].to_numpy(), rest["fp"].to_numpy().view(np.uint64)
            cuts = np.r_[0, np.flatnonzero(tile[1:] != tile[:-1]) + 1, len(tile)] if len(tile) else np.array([0])
            whole = cuts if frame is None else cuts[:-1]
            found = [link_cell(fp[a:b], radius) for a, b in zip(whole, whole[1:], strict=False) if b - a > 1]
            rest = rest.iloc[whole[-1]:] if len(whole) else rest
            if found:
                yield pd.DataFrame({name: np.concatenate([f[i] for f in found]).view(np.int64)
                                    for i, name in enumerate(("fp", "first"))})

    return tiles.repartition("tile").sortWithinPartitions("tile").mapInPandas(link, "fp long, first long")


def _with_end(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    """The frames, then None."""
    yield from frames
    yield None


def _grouped(docs: DataFrame, key: str, text: str, shingle: int, radius: int) -> DataFrame:
    """(key, text_hash, fp, root, component_id) per document; root is a fingerprint that names the group."""
    prints = store_once(docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"),
                                    fingerprints(F.col(text), shingle).alias("fp")), "prints")
    distinct = store_once(prints.groupBy("fp").agg(F.min("key").alias("first_key")), "distinct_prints")
    roots = connected_components(near_links(distinct, radius))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("first_key").alias("component_id"))
    named = store_once(rooted.join(groups, "root").select("fp", "root", "component_id"), "groups")
    return prints.join(named, "fp")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """(key, fp, component_id) per document: its fingerprint and the smallest key of its group.

    Fingerprints link at ``radius`` or fewer differing bits, and groups are
    all that links reach. Texts without words have fingerprint zero and link
    like others. Equal texts count as one fingerprint, so a large group of
    copies costs one row in the search. Rows without key keep theirs NULL.
    """
    return _grouped(docs, key, text, shingle, radius).select(F.col("key").alias(key), "fp", "component_id")


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest key.

    Rows are told apart by key and text, so a key that repeats with another
    text keeps that text. Repeated rows leave one. A row without key stays
    only where no other of its group has one.
    """
    members = store_once(_grouped(docs, key, text, shingle, radius).groupBy("root", "key", "text_hash").count(), "members")
    # Written on its own, so that the join can split a large group.
    first = store_once(members.groupBy("root").agg(F.min(F.struct(
        F.col("key").isNull().alias("no_key"), "key", "text_hash")).alias("first")), "first_members")
    is_first = F.col("key").eqNullSafe(F.col("first.key")) & (F.col("text_hash") == F.col("first.text_hash"))
    judged = members.join(first, "root").select("key", "text_hash", is_first.alias("is_first"), "count")
    # Nearly all rows that stay are single; they only pass an anti join.
    others = store_once(judged.where("not is_first or count > 1"), "other_members")
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("row_key"), F.xxhash64(text).alias("row_hash"))
    same = F.col("row_key").eqNullSafe(F.col("key")) & (F.col("row_hash") == F.col("text_hash"))
    single = rows.join(others, same, "left_anti").select("row")
    repeated = rows.join(others.where("is_first"), same, "left_semi").groupBy("row_key", "row_hash").agg(
        F.first("row").alias("row")).select("row")
    return single.unionByName(repeated).select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                        "component_id")
