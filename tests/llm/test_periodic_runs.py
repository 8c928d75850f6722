"""Periodic runs against a search of every place and period. All texts are made up for the tests."""

import hashlib
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.periodic_runs import find_runs, periodic_runs, run_digests


def every_run(w, least):
    n, out = len(w), set()
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and w[j] == w[j + q]:
                j += 1
            size = j - i + q
            if size >= max(least, 2 * q) and all(w[i:i + size - d] != w[i + d:i + size] for d in range(1, q)):
                out.add((i, size, q))
            i = max(j, i + 1) if j > i else i + 1
    return out


def found_runs(w, least):
    return {tuple(r) for r in find_runs(np.array([ord(c) for c in w], np.int64), least).tolist()}


def test_all_short_words_of_two_letters():
    for n in range(12):
        for w in map("".join, itertools.product("ab", repeat=n)):
            assert found_runs(w, 2) == every_run(w, 2), w


def test_structured_words():
    pick = random.Random(4)
    for _ in range(1500):
        piece = "".join(pick.choice("abc") for _ in range(pick.randint(1, 9)))
        part = (piece * 9)[:pick.randint(2, 30)] + pick.choice(["", "a", "b", "ab"])
        w = pick.choice("abc") + part * pick.randint(1, 4) + part[:pick.randint(0, 5)] + piece * pick.randint(0, 3)
        assert found_runs(w, 2) == every_run(w, 2), w
        assert found_runs(w, 12) == every_run(w, 12), w


def test_one_word_very_often():
    assert find_runs(np.zeros(200_000, np.int64)).tolist() == [[0, 200_000, 1]]
    assert find_runs(np.arange(200_000) % 70_001).tolist() == [[0, 200_000, 70_001]]


def test_texts_with_odd_rows(spark):
    loop = "so it goes on and " * 4 + "ends"
    rows = [(1, loop, 1), (2, None, 1), (3, "", 1), (None, "hm \t\x0b hm", 2), (4, loop, 1), (4, loop, 1), (5, " x " * 12, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    out = docs.select("doc_id", periodic_runs(F.col("text")).alias("f")).collect()
    runs = {r["doc_id"]: [tuple(x) for x in r["f"]["runs"]] for r in out}
    assert runs == {1: [(0, 20, 5)], 2: [], 3: [], None: [], 4: [(0, 20, 5)], 5: [(0, 12, 1)]}
    assert {r["doc_id"]: r["f"]["collapsed"] for r in out}[4] == "so it goes on and ends"
    digests = run_digests(docs)
    assert digests.where("doc_id = 4").count() == 2
    one = digests.where("doc_id = 1").first()
    assert tuple(one)[1:6] == (1, 0, 20, 5, 4000)
    assert one["runs_sha256"] == hashlib.sha256(b"0,20,5\n").hexdigest()
    none = digests.where("doc_id = 2").first()
    assert tuple(none)[1:6] == (0, None, None, None, None) and none["runs_sha256"] == none["collapsed_sha256"] == hashlib.sha256().hexdigest()
    assert run_digests(docs.limit(0)).count() == 0
