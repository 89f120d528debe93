"""Filtering stages on documents without ids; all texts are made up for these tests."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from strata.llm.storage import stored
from tests.llm.test_texts import labelled


def left(spark, stage, rows, folder=""):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.text for r in stage(spark, docs, folder).collect() if r.doc_id is None}


def test_stages_tell_documents_without_ids_apart(spark, scratch):
    dice = random.Random(6)
    passage, other, clean = (" ".join(f"t{dice.randrange(5000)}" for _ in range(60)) for _ in range(3))
    assert left(spark, pipeline.drop_copies, [(None, "ab c"), (1, "a b c"), (None, clean)]) == {clean}
    found = left(spark, pipeline.drop_near_copies, [(None, other), (None, other + " end"), (None, clean)])
    assert clean in found and len(found) == 2

    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    rows = [(None, passage), (None, clean), *((i, f"{other} {i}") for i in range(20))]
    assert left(spark, pipeline.drop_leaks, rows, scratch) == {clean}

    texts, labels = labelled("vile")
    marks = [(i, 1, int(x)) for i, x in enumerate(labels)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    bad, good = texts[0] + " more", texts[1] + " more"
    assert left(spark, pipeline.drop_toxic, [*enumerate(texts), (None, bad), (None, good)], scratch) == {good}


def test_stored_rows_reach_tasks_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    docs = spark.range(2000, numPartitions=1).select(F.repeat(F.lit("made up "), 2000).alias("text"))
    found = [r.size for r in stored(docs.mapInArrow(sizes, "size long"), "batch-sizes").collect()]
    assert sum(found) > 30_000_000 and max(found) < 5_000_000
    assert spark.conf.get(setting) == before
