"""Stretches of text that repeat themselves, found by periods between words.

A run is a stretch of words that is periodic, holds its period at least twice and
cannot be extended. Runs come from a dictionary of basic factors: for every power
of two, the stretches of that many words that occur more than once in a text have
a number. Where such a stretch occurs again within twice its length, the distance
is a possible period; its other occurrences follow in arithmetic progressions, so
few pairs of places have to be looked at. The same dictionary then tells how far
each proposal reaches. The work grows with n log n for n words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
# Texts are searched together up to this many words; a longer one is searched alone.
WORDS_AT_ONCE = 500_000


class Factors:
    """Numbers for the stretches of 1, 2, 4, ... words that occur more than once; -1 for all others."""

    def __init__(self, words: np.ndarray) -> None:
        self.names: list[np.ndarray] = []
        # For each length: the places of repeated stretches, ordered by number and place.
        self.places: list[np.ndarray] = []
        n, size = len(words), 1
        at, key = np.arange(n), words
        while len(at):
            order = np.argsort(key, kind="stable")
            at, key = at[order], key[order]
            new = np.r_[True, key[1:] != key[:-1]]
            number = np.cumsum(new) - 1
            often = np.bincount(number)[number] > 1
            at, number = at[often], number[often]
            if not len(at):
                break
            names = np.full(n, -1, np.int64)
            names[at] = number
            self.names.append(names)
            self.places.append(at)
            at = np.flatnonzero((names[:n - size] >= 0) & (names[size:] >= 0)) if n > size else at[:0]
            key = names[at] * (n + 1) + names[at + size]
            size *= 2

    def reach(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words are equal from places a and b on (step 1), or before them (step -1)."""
        n, total = len(self.names[0]), np.zeros(len(a), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            size = 1 << k
            i, j = ((a + total, b + total) if step > 0 else (a - total - size, b - total - size))
            inside = (i >= 0) & (j < n)
            first, second = self.names[k][np.where(inside, i, 0)], self.names[k][np.where(inside, j, 0)]
            total += size * (inside & (first >= 0) & (first == second))
        return total


def proposals(places: np.ndarray, names: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) for periods from ``size`` to below twice that, from equal stretches of ``size`` words.

    Occurrences at most half a stretch apart are one arithmetic progression.
    Within it, the period is the step, which shorter stretches propose. Two
    progressions of the same stretch propose every distance between their
    members once, since all pairs at one distance lie in the same run.
    """
    number, gap = names[places], np.diff(places)
    joined = np.r_[False, (number[1:] == number[:-1]) & (2 * gap <= size)]
    heads = np.flatnonzero(~joined)
    ends = np.r_[heads[1:], len(places)] - 1
    first, last, own = places[heads], places[ends], number[heads]
    step = np.where(ends > heads, places[np.minimum(heads + 1, len(places) - 1)] - first, 0)
    found = []
    for hop in (1, 2, 3):  # progressions start over half a stretch apart, so no more lie within twice its length
        a, b = np.arange(max(0, len(heads) - hop)), np.arange(hop, max(hop, len(heads)))
        near, far = first[b] - last[a], last[b] - first[a]
        fits = (own[a] == own[b]) & (near < 2 * size) & (far >= size)
        a, b, near, far = a[fits], b[fits], near[fits], far[fits]
        by = np.maximum(1, np.maximum(step[a], step[b]))
        low = np.maximum(0, -((near - size) // by))
        count = np.maximum(0, (np.minimum(far, 2 * size - 1) - near) // by - low + 1)
        which = np.repeat(np.arange(len(a)), count)
        turn = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]
        period = near[which] + turn * by[which]
        found.append((np.minimum(last[a[which]], last[b[which]] - period), period))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def find_runs(words: np.ndarray, least: int = 12) -> np.ndarray:
    """Rows of (start, length, period), ordered, for the runs of at least ``least`` words among word numbers."""
    factors, found = Factors(words), []
    for k, (names, places) in enumerate(zip(factors.names, factors.places, strict=True)):
        at, period = proposals(places, names, 1 << k)
        start = at - factors.reach(at, at + period, -1)
        length = at + factors.reach(at, at + period, 1) + period - start
        there = length >= np.maximum(least, 2 * period)
        found.append(np.stack([start, length, period], axis=1)[there])
    runs = np.concatenate([np.empty((0, 3), np.int64), *found])
    # A multiple of a run's period gives the same stretch again: the smallest period comes first and stays.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][:len(runs)]
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def search(texts: list[list[bytes]], least: int = 12) -> list[tuple[list[dict], str]]:
    """Runs and collapsed text of each text, given as words."""
    sizes = np.array([len(t) for t in texts], np.int64)
    offsets = np.cumsum(sizes) - sizes
    flat = np.array([w for t in texts for w in t], dtype=object)
    number = pd.factorize(flat)[0].astype(np.int64) if len(flat) else np.empty(0, np.int64)
    # Words of different texts are different, so no run reaches from one text into the next.
    runs = find_runs(np.repeat(np.arange(len(texts)), sizes) * (len(flat) + 1) + number, least)
    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    owner = np.searchsorted(offsets, runs[:, 0], side="right") - 1
    out = []
    for i, words in enumerate(texts):
        low, high = np.searchsorted(owner, [i, i + 1])
        own = [{"start": int(s - offsets[i]), "length": int(n), "period": int(p)} for s, n, p in runs[low:high]]
        left = words if not own else [w for w, k in zip(words, kept[offsets[i]:], strict=False) if k]
        out.append((own, b" ".join(left).decode()))
    return out


def periodic_runs(text: Column, least: int = 12) -> Column:
    """The periodic runs of each whole text and the text without their repetitions.

    Words are what ASCII white space separates, numbered from 0. ``runs`` holds
    start, length and smallest period of every run of at least ``least`` words,
    by start, then period. ``collapsed`` keeps the words that no run covers after
    its first period, one space apart. NULL counts as an empty text, which has no
    runs and stays empty.
    """
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, part, size = [], [], 0
            for text in batch:
                words = (text or "").encode().split()
                if part and size + len(words) > WORDS_AT_ONCE:
                    found, part, size = found + search(part, least), [], 0
                part.append(words)
                size += len(words)
            yield pd.DataFrame(found + search(part, least), columns=["runs", "collapsed"])

    return F.pandas_udf(find, RUNS)(text)


def run_digests(docs: DataFrame, least: int = 12) -> DataFrame:
    """Per document of (doc_id, text): the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs, the one that starts first counts, then the one with the
    smallest period. Documents without a run have NULLs in its columns. Repeated
    and NULL doc_ids have a row each; other columns are ignored.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text"), least).alias("found")).select("doc_id", "found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("size"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.size")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("1000 * -longest.size div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
