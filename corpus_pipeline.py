"""Prepares a corpus for training: drops toxic documents, exact copies, near copies and leaked
benchmark passages, then encodes what is left.

Each stage takes `(spark, docs, data_dir)`, works on all documents that the stage before kept,
and returns documents with their columns; the last one returns their SentencePiece ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, exact_dedup, jaccard_join, sentencepiece_codec, toxicity
from strata.llm.queries import table, tokenizer_file
from strata.llm.storage import matching, stored

#: Documents at least this likely to be toxic are dropped.
TOXIC_FROM = 0.7


def _identity() -> Column:
    """Tells documents apart that share an id or have none; sorts like the id."""
    return F.struct("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with their identity as a short text."""
    return docs.withColumn("_document", F.md5(F.to_json(_identity())))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Learn from all labelled documents, and drop those that score as toxic."""
    model = toxicity.train(docs, table(spark, data_dir, "labels"))
    keyed = _keyed(docs)
    toxic = toxicity.score(keyed, model, "_document").where(F.col("score") >= TOXIC_FROM).select("_document")
    return matching(keyed, stored(toxic, "toxic-documents"), "_document", "left_anti").drop("_document")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with equal text."""
    return exact_dedup.drop_exact_duplicates(docs.withColumn("_document", _identity()), "_document").drop("_document")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group linked by a similarity of 0.8 of 5-word shingles."""
    # the groups need whole numbers as ids; once written, they stay
    numbered = stored(docs.withColumn("_document", F.monotonically_increasing_id()), "numbered-documents")
    groups = stored(jaccard_join.similar_documents(numbered, id_col="_document").where("n_shingles > 0").select("_document", "component_id"), "near-groups")
    shared = groups.distinct().groupBy("component_id").count().where("count > 1").select("component_id")
    members = groups.join(shared, "component_id").distinct()
    members = stored(numbered.select("_document", _identity().alias("who")).join(members, "_document"), "near-members")
    first = members.groupBy("component_id").agg(F.min("who").alias("first"))
    later = stored(members.join(first, "component_id").where(~F.col("who").eqNullSafe(F.col("first"))).select("_document"), "near-copies")
    return matching(numbered, later, "_document", "left_anti").drop("_document")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold or paraphrase a passage of the benchmark."""
    keyed = _keyed(docs)
    leaks = decontamination.contaminated(keyed, table(spark, data_dir, "benchmark"), id_col="_document")
    return matching(keyed, stored(leaks.select("_document"), "leaking-documents"), "_document", "left_anti").drop("_document")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return sentencepiece_codec.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result is written and read again by the next."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
