"""Values at the edges of exact arithmetic and of malformed input, made up for these tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from strata.functions.money import round_money
from strata.operators import text
from strata.plans.dimensions import at_time, first_two


def test_money_rounds_once(spark):
    df = spark.createDataFrame([(0.0049999999999999,), (1.005,), (-2.675,)], "x double")
    assert [str(r[0]) for r in df.select(round_money(df.x)).collect()] == ["0.00", "1.01", "-2.68"]


def test_small_products_keep_their_sign(spark):
    lexicon = spark.createDataFrame([("fine", 0.001, None), ("hardly", None, 0.0004)], "word string, polarity double, factor double")
    posts = spark.createDataFrame([(1, "hardly fine", ["hardly", "fine"])], "id long, text string, tokens array<string>")
    assert text.polarity(posts, "id", "tokens", lexicon, "text").first()["sentiment"] == "positive"


def test_vocabulary_has_no_cap(spark):
    terms = spark.range(300_000).select(F.array(F.concat(F.lit("t"), "id")).alias("terms"))
    index = text.term_index(terms, "terms")
    assert index.agg(F.count("*"), F.min("index"), F.max("index"), F.countDistinct("index")).first()[:] == (300_000, 0, 299_999, 300_000)


def test_extract_times_keep_fractions_and_single_extracts(spark):
    t = dt.datetime(2024, 1, 1, 2, 0, 0, 500_000)
    df = spark.createDataFrame([("2024-01-01 02:00:00.5",)], "t string").selectExpr("cast(t as timestamp_ntz) t")
    assert df.where(df.t == at_time(t)).count() == 1
    assert first_two([t]) == [t, t]
