"""Jobs over the tables of a data folder, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchweave.llm import (
    alignment,
    cotraining,
    jaccard,
    language_model,
    lines,
    mixing,
    neighbours,
    packing,
    phrases,
    quality_rules,
    repeats,
    secrets,
    sharding,
)
from pitchweave.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents at least 90% alike in three-word n-grams."""
    return jaccard.similar_groups(read_table(spark, data_dir, "documents"), n=3, percent=90)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts of the rules' findings, their digest, and all spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, secrets.KINDS[:3]),
        F.sha2(secrets.spans_text(secrets.KINDS[:3]), 256).alias("base_sha256"),
        secrets.spans_text().alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size, equal texts together."""
    placed = sharding.balanced_shards(read_table(spark, data_dir, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality counts and whether it passes the rules and its language's perplexity band."""
    judged = quality_rules.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", *quality_rules.STATISTICS, "base_failed", "kept", "perplexity")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-word passages that earlier documents hold."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"), length=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of token sequences of 2048 tokens, in as few sequences as possible."""
    return packing.pack(read_table(spark, data_dir, "documents"), capacity=2048)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed by temperature: which are used how often, and in which block."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", *mixing.ADDED)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one.

    At a slack of 3, all true neighbours were found in tests; 6 already misses some.
    """
    vectors = read_table(spark, data_dir, "embeddings").withColumnRenamed("embedding", "vector")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20, slack=3.0)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log-probability by a model trained on about six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(read_table(spark, data_dir, "documents"), held_out)


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality scores, and whether it is good enough to keep."""
    return cotraining.classify(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the long lines that five documents or more hold."""
    cut = lines.remove_repeated_lines(read_table(spark, data_dir, "documents"), least=40, documents=5)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language, of phrases that occur a hundred times or more."""
    return phrases.collocations(read_table(spark, data_dir, "documents"), min_count=100, max_words=5, top=2000)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers match in each document, and how usual their pairs are."""
    return alignment.align_tokenizers(read_table(spark, data_dir, "documents"))
