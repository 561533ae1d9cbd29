"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the
same columns; the last one returns the packed pieces. ``run`` applies all stages to the
``documents`` table and writes what each returns, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchweave.llm import jaccard, mixing, packing, quality_rules, secrets
from pitchweave.llm.store import saved
from pitchweave.sources.tables import read_table


def drop_bad_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and keep to their language's perplexity band."""
    return quality_rules.judge(docs, read_table(spark, data_dir, "labels")).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group at least 80% alike in five-word n-grams."""
    return jaccard.one_of_each(docs, n=5, percent=80)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A row for each time that a document is used: small sources are repeated, up to twice."""
    return mixing.mix_sources(docs, max_repetition=2.0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 2048 tokens."""
    return packing.pack(docs, capacity=2048)


STAGES = [
    ("quality rules", drop_bad_documents),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of the ``documents`` table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
