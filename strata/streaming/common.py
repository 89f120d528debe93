"""Shared pieces of the streaming jobs: committed batch outputs and runners.

A micro-batch writes its rows into a new folder of its own and then appends a
commit record naming that folder. Readers see only committed folders, the latest
commit of each batch id, so a batch replayed after a failure simply commits a
fresh folder; nothing already written is deleted or rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"

COMMIT = T.StructType([
    T.StructField(BATCH_COL, T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])


def _commits(sink: str) -> str:
    return f"{sink.rstrip('/')}/_commits"


def ensure_sink(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create the sink's commit log if absent (appending nothing leaves an existing
    log untouched)."""
    spark.createDataFrame([], COMMIT).write.mode("append").parquet(_commits(path))


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches, each from the folder of its latest commit."""
    log = spark.read.schema(COMMIT).parquet(_commits(path))
    paths = [r.path for r in log.groupBy(BATCH_COL).agg(F.max_by("path", "committed_at").alias("path")).collect()]
    full = _with_batch(schema)
    return spark.read.schema(full).parquet(*paths) if paths else spark.createDataFrame([], full)


def read_latest(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of the latest committed batch (before batch ``before``); none without one."""
    log = spark.read.schema(COMMIT).parquet(_commits(path))
    if before is not None:
        log = log.where(F.col(BATCH_COL) < before)
    last = log.orderBy(F.desc(BATCH_COL), F.desc("committed_at")).first()
    return spark.read.schema(schema).parquet(last.path) if last else spark.createDataFrame([], schema)


def write_batch(df: DataFrame, path: str, batch_id: int) -> str:
    """Write one micro-batch's rows into a new folder, then commit it."""
    spark = df.sparkSession
    folder = f"{path.rstrip('/')}/batches/{batch_id:012d}-{uuid.uuid4().hex}"
    df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(folder)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(batch_id, folder, now)], COMMIT).write.mode("append").parquet(_commits(path))
    return folder


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, in micro-batches, then stop. What the stream has to
    remember between batches and runs is in Spark's state store, in the checkpoint folder."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
