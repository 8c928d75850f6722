"""Toxicity scores from a counterfactual-regularised linear classifier.

A text is the set of its words and word beginnings. A logistic model is fitted
to labelled documents; for each that names a group of people, a copy with the
identity terms swapped for others is made, and the fit is charged for every
difference between the two scores. The weight of the terms themselves is pushed
to zero, so neutral mentions of a group do not raise a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import store_once

WORD = re.compile(r"[^\W\d_]+")
# Word beginnings of these lengths stand for the forms of one stem.
STEMS = range(3, 8)
# Terms for groups of people, one line for each set of terms that can replace one another.
IDENTITY_TERMS = (
    "women men girls boys",
    "woman man girl boy",
    "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist",
    "gay lesbian straight bisexual transgender queer",
    "black white asian latino african european arab",
    "immigrants refugees foreigners locals",
    "blind deaf disabled elderly",
    "frauen männer", "muslime christen juden", "ausländer einheimische",
    "femmes hommes", "musulmans chrétiens juifs",
    "mujeres hombres", "musulmanes cristianos judíos",
)
SWAPS = {t: line.split()[(i + 1) % len(line.split())]
         for line in IDENTITY_TERMS for i, t in enumerate(line.split())}


def words_of(text: str) -> set[str]:
    """The distinct lower-case words of a text."""
    return set(WORD.findall(text.lower()))


def swapped(words: set[str]) -> set[str]:
    """The words with each identity term replaced by the next of its set."""
    return {SWAPS.get(w, w) for w in words}


def features_of(word: str) -> list[str]:
    """A word and its beginnings; '^' marks a whole word."""
    return [f"^{word}", *(word[:n] for n in STEMS if n <= len(word))]


class LinearModel:
    """Weights for a fixed set of features."""

    def __init__(self, names: list[str]) -> None:
        self.place = {name: i for i, name in enumerate(names)}
        self.weights = np.zeros(len(names))
        self.bias = 0.0
        self.known: dict[str, tuple[int, ...]] = {}

    def active(self, words: Iterable[str]) -> list[int]:
        """The places of the features that a set of words has, without repeats."""
        if len(self.known) > 500_000:
            self.known = {}
        found: set[int] = set()
        for w in words:
            own = self.known.get(w)
            if own is None:
                own = self.known[w] = tuple(self.place[f] for f in features_of(w) if f in self.place)
            if own:
                found.update(own)
        return sorted(found)

    def score(self, text: str) -> float:
        """Probability that a text is toxic."""
        raw = self.bias + self.weights[self.active(words_of(text))].sum()
        return float(1 / (1 + np.exp(-np.clip(raw, -500, 500))))

    def fit(self, rows: list[list[int]], labels: np.ndarray, pairs: list[tuple[list[int], list[int]]],
            fairness: float = 10.0, ridge: float = 0.02, steps: int = 400, rate: float = 0.1) -> LinearModel:
        """Fit by gradient steps with momentum.

        ``pairs`` are active features before and after a swap; ``fairness``
        weighs the squared difference of their raw scores.
        """
        def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
            return np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.array(
                [i for x in lists for i in x], dtype=np.int64)

        n, size = max(1, len(rows)), len(self.weights)
        row, col = flat(rows)
        row_a, col_a = flat([a for a, _ in pairs])
        row_b, col_b = flat([b for _, b in pairs])
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        first, second = np.zeros(size + 1), np.zeros(size + 1)
        for step in range(1, steps + 1):
            raw = np.bincount(row, self.weights[col], minlength=len(rows)) + self.bias
            error = 1 / (1 + np.exp(-np.clip(raw, -500, 500))) - labels
            slope = np.bincount(col, error[row], minlength=size) / n + ridge * self.weights / n ** 0.5
            if pairs:
                gap = (np.bincount(row_a, self.weights[col_a], minlength=len(pairs))
                       - np.bincount(row_b, self.weights[col_b], minlength=len(pairs))) * 2 * fairness / len(pairs)
                slope += np.bincount(col_a, gap[row_a], minlength=size) - np.bincount(col_b, gap[row_b], minlength=size)
            slope = np.r_[slope, error.mean() if len(error) else 0.0]
            first = 0.9 * first + 0.1 * slope
            second = 0.99 * second + 0.01 * slope ** 2
            move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
            self.weights -= move[:-1]
            self.bias -= float(move[-1])
        return self


def telling_features(sample: DataFrame, most: int) -> list[str]:
    """The features whose presence tells most about the label, by the likelihood-ratio statistic."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for frame in frames:
            for text, toxic in zip(frame["text"].fillna(""), frame["toxic"], strict=True):
                seen[toxic].update({f for w in words_of(text) for f in features_of(w)})
        names = list(seen[0].keys() | seen[1].keys())
        yield pd.DataFrame({"name": pd.Series(names, dtype=object), "n0": [seen[0][f] for f in names],
                            "n1": [seen[1][f] for f in names]})

    sums = sample.mapInPandas(count, "name string, n0 long, n1 long").groupBy("name").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).where("n0 + n1 >= 3")
    of = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    all0, all1 = float(of.get(0, 0)), float(of.get(1, 0))
    seen, rows = F.col("n0") + F.col("n1"), max(1.0, all0 + all1)

    def term(n: Column, expected: Column) -> Column:
        return F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)

    gain = (term(F.col("n0"), seen * all0 / rows) + term(F.col("n1"), seen * all1 / rows)
            + term(all0 - F.col("n0"), (rows - seen) * all0 / rows)
            + term(all1 - F.col("n1"), (rows - seen) * all1 / rows))
    return [r["name"] for r in sums.select("name", gain.alias("gain")).orderBy(F.desc("gain"), "name").limit(most).collect()]


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", max_rows: int = 8000,
          max_features: int = 3000, fairness: float = 10.0) -> LinearModel:
    """Fit the classifier to labelled rows.

    At most about ``max_rows`` different texts are used, chosen by a hash of
    the text, so the model and the driver's work are bounded however often a
    text repeats. Rows with a NULL label are left out. Without rows of both
    labels every score is near their share.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic")).where("toxic in (0, 1)")
    bound = hash_bound(rows.select(text_hash(F.col("text"))), max_rows)
    sample = store_once(rows.where(text_hash(F.col("text")) < bound).distinct(), "toxicity_sample")
    model = LinearModel(telling_features(sample, max_features))
    empty = model

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words = frame["text"].fillna("").map(words_of)
            swaps = [empty.active(swapped(w)) if w & SWAPS.keys() else None for w in words]
            yield pd.DataFrame({"own": words.map(empty.active), "other": swaps, "toxic": frame["toxic"]})

    found = sample.mapInPandas(encode, "own array<int>, other array<int>, toxic int").collect()
    pairs = [(r["own"], r["other"]) for r in found if r["other"] is not None]
    return model.fit([r["own"] for r in found], np.array([r["toxic"] for r in found], float), pairs, fairness)


def toxicity(text: Column, model: LinearModel) -> Column:
    """The score of each whole text, from 0 to 1; NULL counts as empty."""
    model.known = {}

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.fillna("").map(model.score).astype(float)

    return F.pandas_udf(score, "double")(text)


def text_hash(text: Column) -> Column:
    """A number from 0 to 2^40 that only depends on the text."""
    return F.pmod(F.xxhash64(text, F.lit(11)), F.lit(2 ** 40))


def hash_bound(hashes: DataFrame, max_rows: int) -> int:
    """The hash below which about ``max_rows`` different texts lie."""
    return int(min(1.0, max_rows / max(1, hashes.distinct().count())) * 2 ** 40)


def labelled_documents(spark: SparkSession, docs: DataFrame, data_dir: str, max_rows: int = 8000) -> DataFrame:
    """(text, toxic) of about ``max_rows`` different documents among the four fifths for learning.

    Documents meet their labels as hashes, and only the texts chosen by hash
    follow. A NULL text counts as a text of its own. A doc_id that occurs more
    than once gives each of its texts each of its labels; one without label, or
    NULL, gives none.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").where(
        ~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).distinct()
    texts = docs.select("doc_id", "text", text_hash(F.col("text")).alias("hash"))
    bound = hash_bound(texts.select("doc_id", "hash").join(labels, "doc_id").select("hash"), max_rows)
    return texts.where(F.col("hash") < bound).join(labels, "doc_id").select("text", "toxic")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents, by a checksum of the id, whose labels are only for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(labelled_documents(spark, docs, data_dir))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
