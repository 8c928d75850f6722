"""Prepare a training corpus: five stages over a table of documents.

Each stage is a function of (spark, docs, data_dir) over all that the stage
before kept. ``run`` applies them to the documents of a folder and writes each
stage's rows to the shared folder before the next one reads them, so a lost
executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import mixing, personal_data, pieces, simhash, toxicity
from ledgerlens.session import store_once


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the classifier, trained on the folder's labels, does not call toxic."""
    model = toxicity.train(toxicity.labelled_documents(spark, docs, data_dir))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_first(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets, and count characters anew."""
    clean = docs.withColumn("text", personal_data.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares, in shuffled order."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn each text into token ids."""
    return pieces.encode_documents(docs, pieces.default_model(), decode=False).select(
        "doc_id", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the folder's documents and return the encoded corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store_once(stage(spark, docs, data_dir), name)
    return docs
