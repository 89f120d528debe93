"""Streaming jobs over fetch files this test lands itself, including a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from strata.sources.schemas import PO_HEADER, PO_LINE, POST
from strata.streaming import facts as stream_facts
from strata.streaming import posts as stream_posts

T0 = dt.datetime(2023, 1, 1, 10, 0)


def _fetch(pid, minutes, text, likes=0):
    # made-up post fetches
    return (pid, T0, "Web Client", text, likes, "en", T0 + dt.timedelta(minutes=minutes), None)


def _land(spark, landing, rows):
    spark.createDataFrame(rows, POST).coalesce(1).write.mode("append").parquet(landing)


def test_dedup_keeps_first_fetch_across_batches_and_restart(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, x) for x in ("landing", "sink", "ckpt"))
    _land(spark, landing, [_fetch(1, 5, "first"), _fetch(1, 7, "second", 3), _fetch(2, 6, "good")])
    out = stream_posts.dedup_posts(spark, landing, sink, ckpt)
    assert sorted((r.post_id, r.full_text) for r in out.collect()) == [(1, "first"), (2, "good")]
    # later arrivals: a re-fetch of post 1, a repeat of post 2, a new post 3
    _land(spark, landing, [_fetch(1, 60, "third"), _fetch(2, 6, "good"), _fetch(3, 61, "bad")])
    out = stream_posts.dedup_posts(spark, landing, sink, ckpt)
    assert sorted((r.post_id, r.full_text) for r in out.collect()) == [(1, "first"), (2, "good"), (3, "bad")]
    # rerunning with nothing new changes nothing
    again = stream_posts.dedup_posts(spark, landing, sink, ckpt)
    assert again.count() == 3


def test_window_counts_count_each_post_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    stops = spark.createDataFrame([("the",)], "word string")
    lemmas = spark.createDataFrame([("gadgets", "gadget")], "form string, lemma string")
    lexicon = spark.createDataFrame([("good", 0.6, None), ("bad", -0.6, None), ("not", None, -0.5)],
                                    "word string, polarity double, factor double")
    _land(spark, landing, [_fetch(1, 1, "good gadgets"), _fetch(2, 2, "not good"), _fetch(3, 3, None)])
    _land(spark, landing, [_fetch(1, 90, "bad"), _fetch(4, 95, "the end")])
    out = stream_posts.sentiment_window_counts(
        spark, landing, os.path.join(scratch, "seen"), os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt"),
        stops, lemmas, lexicon,
    )
    got = sorted((r.window_start, r.sentiment, r.n) for r in out.collect())
    assert got == [(T0, "negative", 1), (T0, "neutral", 1), (T0, "positive", 1)]
    assert out.agg(F.sum("n")).first()[0] == 3


def test_order_lines_wait_for_their_header(spark, scratch):
    lines, headers, sink, ckpt = (os.path.join(scratch, x) for x in ("lines", "headers", "sink", "ckpt"))
    employees = spark.createDataFrame([(7, 70)], "employee_sk long, employee_id long")
    products = spark.createDataFrame([(5, 50, dt.datetime(2000, 1, 1), None, 1)],
                                     "product_sk long, product_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current int")

    def land(schema, folder, *rows):  # made-up orders
        full = [tuple(row.get(c) for c in schema.fieldNames()) for row in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(folder)

    def line(number, order):
        return {"purchase_order_id": order, "purchase_order_detail_id": number, "product_id": 50, "order_qty": 2}

    def header(order):
        return {"purchase_order_id": order, "employee_id": 70, "order_date": dt.datetime(2014, 1, order)}

    def fact():
        out = stream_facts.append_fact_stream(spark, lines, headers, sink, ckpt, employees, products)
        return sorted((r.line_id, r.order_id, r.employee_sk, r.product_sk, r.date_sk.day) for r in out.collect())

    land(PO_LINE, lines, line(1, 1), line(2, 2))
    land(PO_HEADER, headers, header(1))
    assert fact() == [(1, 1, 7, 5, 1)]
    # the header of line 2 lands after it; line 1 and the first header land again
    land(PO_LINE, lines, line(1, 1), line(3, 1))
    land(PO_HEADER, headers, header(1), header(2))
    everything = [(1, 1, 7, 5, 1), (2, 2, 7, 5, 2), (3, 1, 7, 5, 1)]
    assert fact() == everything
    assert fact() == everything
