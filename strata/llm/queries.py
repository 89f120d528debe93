"""Corpus jobs over a folder of tables: each takes `(spark, data_dir)` and applies one operator
to every row of `documents`. Tokenizer files come from the folder in `TOKENIZER_DIR`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    decontamination, exact_dedup, jaccard_join, lm_scoring, mixing, personal_data, quality, sentencepiece_codec, suffix_dedup, token_store, toxicity,
)
from strata.session import fresh_scratch


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(divisor: int) -> Column:
    """Documents are held out by the CRC-32 of their id, written as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts per kind and a digest of the spans
    that come from patterns alone."""
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter(spans, lambda s: s["kind"] != "term")
    return personal_data.personal_data(table(spark, data_dir, "documents")).select(
        "doc_id", *(count(kind) for kind in personal_data.PATTERNS),
        F.sha2(personal_data.span_text(fixed), 256).alias("base_sha256"), personal_data.span_text(spans).alias("spans"), count("term"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document and where its worst sentence stands; a third is held out."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = toxicity.train(docs, labels.where(remainder(3) != 1))
    scores = toxicity.score(docs, model)
    return scores.withColumn("held_out", remainder(3) == 1).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third is held out."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = quality.train(docs, labels.where(remainder(3) != 1))
    scores = quality.score(docs, model)
    return scores.withColumn("held_out", remainder(3) == 1).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that start earlier."""
    return suffix_dedup.remove_repeated_passages(table(spark, data_dir, "documents"), 100).drop("kept")


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, checked by decoding them."""
    return sentencepiece_codec.encode_documents(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token shards, and list what the shards hold."""
    path = fresh_scratch(spark, "token-shards")
    token_store.write_tokens(table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_tokens(spark.read.parquet(path))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they leak."""
    return decontamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth is held out of all counts and training."""
    scores = lm_scoring.score(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), remainder(5) != 1)
    return scores.withColumn("held_out", remainder(5) == 1)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 of their 3-word shingles."""
    return jaccard_join.similar_documents(table(spark, data_dir, "documents"), 3, 0.9)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text but for white space, and which one stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2 and 3 in turn."""
    docs = table(spark, data_dir, "documents")
    return mixing.mix(docs, mixing.rotating_weights(docs))
