"""Streams of post fetches: pass on each post's first fetch, and keep hourly
sentiment counts that count each post once.

The first fetch of a post is the one with the smallest fetched_at in the first
micro-batch that has the post; Spark's state store remembers it. No watermark drops
rows, so a post arriving days after it was created still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.posts import score_posts
from strata.sources.schemas import POST
from strata.streaming.common import ensure_sink, read_latest, read_sink, run_to_end, write_batch

WINDOW_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("n", T.LongType()),
])


def read_fetch_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Post fetch files as a stream, under the declared schema, oldest file first."""
    return spark.readStream.schema(POST).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def first_fetches(fetches: DataFrame) -> DataFrame:
    """Each post's first fetch, all columns unchanged, in the batch in which the post first
    arrives. For streams in update mode.

    All rows of a batch have its time as current time, also if the batch is repeated. A post
    is thus new as long as its earliest and latest arrival are the same."""
    others = [c for c in POST.fieldNames() if c not in ("post_id", "fetched_at")]
    posts = fetches.withColumn("arrived", F.current_timestamp()).groupBy("post_id").agg(
        F.min(F.struct("arrived", "fetched_at", *others)).alias("first"), F.max("arrived").alias("latest")
    )
    return posts.where(F.col("first.arrived") == F.col("latest")).select(
        *[F.col(c if c == "post_id" else f"first.{c}").alias(c) for c in POST.fieldNames()]
    )


def dedup_posts(spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Append the first fetch of every post to ``sink``; returns the sink's rows."""
    ensure_sink(spark, sink, POST)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    run_to_end(first_fetches(read_fetch_stream(spark, landing, files_per_batch)), handle, checkpoint, "update")
    return read_sink(spark, sink, POST).drop("batch_id")


def sentiment_window_counts(spark: SparkSession, landing: str, seen_sink: str, counts_sink: str, checkpoint: str,
                            stop_words: DataFrame, lemmas: DataFrame, lexicon: DataFrame,
                            files_per_batch: int = 1) -> DataFrame:
    """Count posts per hour of creation and sentiment as fetches stream in. Each batch
    stores its new posts in ``seen_sink``, scores them, and commits the updated counts of
    every window to ``counts_sink``: those of the batch before plus its own. That table
    is small (windows times labels); readers take its latest batch."""
    ensure_sink(spark, seen_sink, POST)
    ensure_sink(spark, counts_sink, WINDOW_COUNTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = spark.read.parquet(write_batch(batch, seen_sink, batch_id))
        shaped = fresh.where(F.col("full_text").isNotNull()).select(
            F.col("post_id").alias("id"), "created_at", F.col("full_text").alias("text")
        )
        scored = score_posts(shaped, stop_words, lemmas, lexicon)
        counts = scored.groupBy(F.window("created_at", "1 hour").alias("w"), "sentiment").agg(
            F.count(F.lit(1)).alias("n")
        ).select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "sentiment", "n",
        )
        before = current_window_counts(spark, counts_sink, batch_id)
        totals = before.unionByName(counts).groupBy("window_start", "window_end", "sentiment").agg(F.sum("n").alias("n"))
        write_batch(totals, counts_sink, batch_id)

    run_to_end(first_fetches(read_fetch_stream(spark, landing, files_per_batch)), handle, checkpoint, "update")
    return current_window_counts(spark, counts_sink)


def current_window_counts(spark: SparkSession, counts_sink: str, before: int | None = None) -> DataFrame:
    """Posts per hour window and sentiment, as of the latest batch (before batch ``before``)."""
    return read_latest(spark, counts_sink, WINDOW_COUNTS, before)
