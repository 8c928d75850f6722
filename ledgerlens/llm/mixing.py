"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate, so that its expected share of the
mixture equals its target weight. Every document draws its number of copies
from a Poisson distribution with that mean, by inverting the distribution at a
number hashed from the document's key, its text and a seed. Copies are then dealt and
ordered by a hash, which shuffles the whole mixture. A rerun with the same seed
draws the same copies, also after tasks are repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import store_once


def uniform(seed: int, *keys: Column) -> Column:
    """A number in (0, 1) that depends only on the seed and the keys."""
    hashed = F.xxhash64(F.lit(seed), *keys)
    return (F.shiftrightunsigned(hashed, 11).cast("double") + 0.5) / float(2 ** 53)


def poisson_steps(mean: Column) -> Column:
    """The distribution function of a Poisson law as (first, steps).

    ``steps[i]`` is P(X <= first + i). The terms are built outwards from the
    mode and divided by their sum, so a large mean neither under- nor
    overflows. What lies beyond twelve standard deviations and 30 is left out:
    it is smaller than the step of the uniform numbers.
    """
    mode = F.floor(mean)
    reach = F.ceil(12 * F.sqrt(mean) + 30)
    first = F.greatest(F.lit(0), mode - reach)

    def grown(k: Column, factor) -> Column:
        return F.aggregate(k, F.array(F.lit(1.0)), lambda acc, i: F.concat(
            acc, F.array(F.element_at(acc, -1) * factor(i))))

    up = grown(F.sequence(mode + 1, mode + reach), lambda i: mean / i)
    down = F.when(mode > first, F.slice(F.reverse(grown(
        F.sequence(mode, first + 1, F.lit(-1)), lambda i: i / mean)), 1, (mode - first).cast("int"))
    ).otherwise(F.array().cast("array<double>"))
    terms = F.concat(down, up)
    sums = F.aggregate(terms, F.array(F.lit(0.0)), lambda acc, t: F.concat(
        acc, F.array(F.element_at(acc, -1) + t)))
    return F.struct(first.alias("first"), F.transform(
        F.slice(sums, 2, F.size(terms)), lambda s: s / F.element_at(sums, -1)).alias("steps"))


def poisson_count(u: Column, law: Column) -> Column:
    """The smallest count whose distribution function reaches ``u``."""
    return law["first"] + F.size(F.filter(law["steps"], lambda s: s < u))


def repetition_rates(docs: DataFrame, source: str, size: Column, weights: dict[str | None, float] | None = None,
                     temperature: float = 0.5, total: float = 1.0) -> DataFrame:
    """One row per source: source, weight, rate and the Poisson law of its copies.

    ``weights`` gives target shares by source; sources it does not name get
    none. Without it, a source's share follows its size to the power
    ``temperature``: 1 keeps the sizes, 0 makes all sources equal. ``total``
    is the size of the mixture as a multiple of the input. NULL is a source.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).cast("double").alias("size"))
    if weights is None:
        raw = F.pow("size", F.lit(temperature))
    else:
        raw = F.lit(0.0)
        for name, weight in weights.items():
            raw = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(raw)
    rows = store_once(sizes.where("size > 0").withColumn("raw", raw), "source_sizes")
    sums = rows.agg(F.sum("size").alias("size"), F.sum("raw").alias("raw")).first()
    weight = F.col("raw") / F.lit(sums["raw"]) if sums["raw"] else F.lit(0.0)
    rated = rows.withColumn("weight", weight).withColumn(
        "rate", F.col("weight") * F.lit(total * (sums["size"] or 0.0)) / F.col("size"))
    return rated.select("source", "weight", "rate", poisson_steps(F.col("rate")).alias("law"))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                weights: dict[str | None, float] | None = None, temperature: float = 0.5, total: float = 1.0,
                seed: int = 17) -> DataFrame:
    """Documents repeated so that sources reach their target shares of all characters, in shuffled order.

    Returns the columns of ``docs``; a document drawn n times gives n equal
    rows, one drawn zero times none. Repeated input rows draw alike. Sources
    without a single character, and an empty table, give no rows. Arguments
    as in ``repetition_rates``.
    """
    size = F.length(F.coalesce(F.col(text), F.lit("")))
    rates = store_once(repetition_rates(docs, source, size, weights, temperature, total), "source_rates")
    # The row travels as one struct, so that no column name of the input can clash.
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(key), F.col(text)).alias("key"),
                       F.col(source).alias("from"))
    joined = rows.join(rates.select("source", "law"), F.col("from").eqNullSafe(F.col("source")))
    drawn = joined.select("row", "key", poisson_count(uniform(seed, F.col("key")), F.col("law")).cast("int").alias("n"))
    copies = drawn.where("n > 0").select("row", "key", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    placed = copies.select("row", F.xxhash64(F.lit(seed + 1), "key", "copy").alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training mixture of the whole corpus, as large as the corpus, with large sources damped."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
