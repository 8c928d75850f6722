"""Document log-likelihood under a recurrent language model and under word counts.

All training texts are counted, and the network learns from all of them. The most
frequent words are symbols of a gated recurrent network; every other word is the
symbol ``REST`` followed by a draw by its own count, so the model gives each
possible text a probability. Counts of frequent words travel with the tasks, up to
a fixed number; those of all others are joined, so no word is left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import recurrent_net as net
from ledgerlens.session import store_once

# Words whose counts travel with the tasks: 16 bytes each.
CARRIED_WORDS = 400_000
# Texts that one worker learns from; the workers' weights are averaged.
TEXTS_PER_WORKER = 8000
END, REST = 0, 1


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return text.encode().lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs; ``word`` is its 64-bit hash."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                seen.update(words_of(text or ""))
                if len(seen) > 1_000_000:
                    yield table(seen)
                    seen.clear()
        yield table(seen)

    def table(seen: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": np.fromiter(map(xxhash.xxh64_intdigest, seen), np.uint64, len(seen)).view(np.int64),
                             "n": np.fromiter(seen.values(), np.int64, len(seen))})

    return texts.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Counts of the carried words, sorted by hash, and the symbols of the most frequent ones."""

    def __init__(self, words: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        top = np.lexsort((self.words, -self.counts))[:net.SYMBOLS - 2]
        self.symbols = np.full(len(words), REST)
        self.symbols[top] = np.arange(2, 2 + len(top))
        self.known: dict[bytes, int] = {}
        self.others = np.empty(0, np.int64)

    def places(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """For the words of each text: the place among the carried ones, or -1 - the place in ``others``."""
        self.forget()
        # New words of all texts at once, since each look-up copies ``others``.
        self.look_up(list(set().union(*texts).difference(self.known)))
        return [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in texts]

    def look_up(self, new: list[bytes]) -> None:
        """Find the places of words not seen before."""
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, new), np.uint64, len(new)).view(np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), max(0, len(self.words) - 1))
        found = self.words[at] == hashes if len(self.words) else np.zeros(len(new), bool)
        at = np.where(found, at, -1 - len(self.others) - np.cumsum(~found) + 1)
        self.others = np.concatenate([self.others, hashes[~found]])
        self.known.update(zip(new, at.tolist(), strict=True))

    def forget(self) -> None:
        """Keep memory bounded: start anew after a million words."""
        if len(self.known) > 1_000_000:
            self.known, self.others = {}, np.empty(0, np.int64)

    def encode(self, places: np.ndarray) -> np.ndarray:
        """The network's symbols for places."""
        symbols = np.full(len(places), REST)
        # Places of other words are negative and may outnumber the carried ones, so they never index the symbols.
        inside = places >= 0
        symbols[inside] = self.symbols[places[inside]]
        return symbols


def carried(counts: DataFrame) -> Vocabulary:
    """The most frequent words, cut at a count that leaves at most ``CARRIED_WORDS``."""
    sizes = counts.groupBy("n").count().orderBy(F.desc("n")).limit(CARRIED_WORDS).collect()
    least, total = None, 0
    for row in sizes:
        total += row["count"]
        if total > CARRIED_WORDS:
            break
        least = row["n"]
    if least is None:
        return Vocabulary(np.empty(0, np.int64), np.empty(0, np.int64))
    found = counts.where(F.col("n") >= least).toArrow()
    return Vocabulary(found["word"].to_numpy(), found["n"].to_numpy())


def fit(encoded: DataFrame, count: int, weights: np.ndarray) -> np.ndarray:
    """Train the network once on all ``count`` texts of (place, symbols).

    Workers start from the same weights and learn from texts of their own,
    keeping their optimiser from one batch of rows to the next. Their weights are
    averaged by number of texts.
    """
    workers = max(1, count // TEXTS_PER_WORKER)

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, trainer = 0, net.Trainer(weights)
        for frame in frames:
            trainer.learn([np.frombuffer(s, np.int16) for s in frame["symbols"]])
            n += len(frame)
        if n:
            yield pd.DataFrame({"n": [n], "weights": [(trainer.flat * np.float32(n)).tobytes()]})

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = 0, np.zeros(len(weights), np.float32)
        for frame in frames:
            for row in frame.itertuples(index=False):
                n, total = n + row.n, total + np.frombuffer(row.weights, np.float32)
        if n:
            yield pd.DataFrame({"n": [n], "weights": [total.tobytes()]})

    schema = "n long, weights binary"
    # Workers' sums meet in at most eight tasks, so the driver gets eight rows at most.
    parts = encoded.repartition(workers, "place").mapInPandas(learn, schema).repartition(8).mapInPandas(add, schema)
    rows = parts.collect()
    if not rows:
        return weights
    return sum(np.frombuffer(r["weights"], np.float32) for r in rows) / np.float32(sum(r["n"] for r in rows))


def log_likelihood(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Score each whole text of (doc_id, text), learning from the rows where ``learn_from`` is true.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 under smoothed counts) and
    score (log10 under the network). A NULL text is empty and only has its
    end. Repeated rows are scored apart. Without training rows, nothing is
    known and scores come from smoothing alone.
    """
    rows = docs.select("doc_id", "text")
    texts = rows.where(learn_from)
    counts = store_once(word_counts(texts), "word_counts")
    n_texts = texts.count()
    sums = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    # The end counts as a token of its own, once per training text.
    n_all, n_types = (sums["n"] or 0) + n_texts, sums["v"] + (n_texts > 0)
    vocabulary = carried(counts)
    chosen = vocabulary.symbols > REST
    seen = np.zeros(net.SYMBOLS)
    seen[vocabulary.symbols[chosen]] = vocabulary.counts[chosen]
    seen[END], seen[REST] = n_texts, n_all - n_texts - seen[2:].sum()
    base_norm = np.log10(n_all + 0.5 * (n_types + 1))
    # Words that are no symbol share REST by their smoothed counts; one more share is for unseen ones.
    rest_norm = np.log10(seen[REST] + 0.5 * (sums["v"] - chosen.sum() + 1))
    logs = np.log10(vocabulary.counts + 0.5)
    end_log = np.log10(n_texts + 0.5)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 2000):
                part = frame.iloc[at:at + 2000]
                texts = vocabulary.places([words_of(t or "") for t in part["text"]])
                sizes = np.array([len(p) for p in texts])
                # All words of the texts in one row, with the number of their text.
                places, owner = np.concatenate(texts), np.repeat(np.arange(len(texts)), sizes)
                symbols, inside = vocabulary.encode(places), places >= 0
                known, rest = np.zeros(len(places)), symbols == REST
                known[inside] = logs[places[inside]]

                def total(values: np.ndarray, owner: np.ndarray = owner, n: int = len(texts)) -> np.ndarray:
                    return np.bincount(owner, values, minlength=n)

                ends = np.cumsum(sizes)[:-1]
                yield pd.DataFrame({
                    "row": part["row"], "doc_id": part["doc_id"], "learn": part["learn"], "place": part["place"],
                    "symbols": [s.tobytes() for s in np.split(symbols.astype(np.int16), ends)],
                    "n_tokens": sizes + 1, "n_known": total(inside).astype(np.int64) + (n_texts > 0),
                    "base": total(known) + end_log - (sizes + 1) * base_norm, "rest": total(known * rest) - total(rest) * rest_norm,
                    "others": np.split(vocabulary.others[-1 - places[~inside]], np.cumsum(total(~inside).astype(np.int64))[:-1])})

    # Each text is split into words once, for training and scoring. Both parts of
    # its place spread texts that share an id, or have none.
    encoded = store_once(rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(learn_from, F.lit(False)).alias("learn"),
        F.xxhash64("doc_id", "text").alias("place"), "text").mapInPandas(
        encode, "row long, doc_id long, learn boolean, place long, symbols binary, n_tokens long, n_known long, "
                "base double, rest double, others array<long>"), "lm_symbols")
    weights = fit(encoded.where("learn").select("place", "symbols"), n_texts, net.first_weights(seen))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 2000):
                part = frame.iloc[at:at + 2000]
                found = net.log_likelihood(weights, [np.frombuffer(s, np.int16) for s in part["symbols"]])
                yield part.drop(columns=["symbols", "rest"]).assign(score=found / np.log(10) + part["rest"])

    scored = store_once(encoded.select("row", "doc_id", "n_tokens", "n_known", "base", "rest", "symbols").mapInPandas(
        score, "row long, doc_id long, n_tokens long, n_known long, base double, score double"), "lm_scores")
    # Words whose counts do not travel: one small row per text and word.
    others = encoded.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count("*").alias("k"))
    n = F.coalesce("n", F.lit(0))
    more = others.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(n > 0, F.col("k")).otherwise(0)).alias("more_known"),
        F.sum(F.col("k") * F.log10(n + 0.5)).alias("more"))
    extra = F.coalesce("more", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(n_all)).cast("long").alias("train_tokens"), (F.col("base") + extra).alias("base_score"),
        (F.col("score") + extra).alias("score"))


def document_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from the four fifths that a checksum of the id selects."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return log_likelihood(docs, ~held_out).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
