"""Jobs that write: the incident CSV job, the sentiment export; and plan shape checks."""

import os

import pytest
from pyspark.sql import functions as F

from strata.plans import incidents, posts, warehouse
from strata.plans.facts import FACT_COLUMNS
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(data_root(), "sf0.01")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_clean_incident_file_round_trip(spark, sf001, scratch):
    raw = spark.read.parquet(os.path.join(sf001, "bus_incidents.parquet"))
    # the file's own header names differ from ours; columns bind by position
    headed = raw.toDF(*[f"Column {i}" for i in range(len(raw.columns))])
    src = os.path.join(scratch, "in")
    headed.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(src)
    out = incidents.clean_incident_file(spark, src, os.path.join(scratch, "out"))
    assert _rows(out) == _rows(incidents.clean_incidents(spark, sf001))


def test_sentiment_export_counts_match(spark, sf001, scratch):
    counts = posts.sentiment_job(spark, sf001, os.path.join(scratch, "labeled"))
    assert _rows(counts) == _rows(posts.sentiment_distribution(spark, sf001))
    back = posts.read_labeled_posts(spark, os.path.join(scratch, "labeled"))
    ingested = posts.posts_ingest(spark, sf001).where(F.col("text").isNotNull()).select("id", "text")
    assert _rows(back.select("id", "text")) == _rows(ingested)


def test_custom_labeler_runs_on_executors_and_passes_null(spark):
    # made-up posts for the test
    df = spark.createDataFrame([(1, "short text"), (2, None), (3, " ".join(["w"] * 50))], "id long, text string")
    got = {r.id: r.label for r in posts.label_posts(df, posts.length_bucket).collect()}
    assert got == {1: "short", 2: None, 3: "long"}


@pytest.mark.parametrize("job", [
    incidents.incident_value_counts, posts.post_polarity, posts.term_tfidf, warehouse.sales_fact_current,
    warehouse.product_dimension,
])
def test_no_python_in_native_jobs(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_incident_export_keeps_empty_labels(spark, scratch):
    # made-up incident rows: one label is only white space, one only a tab
    rows = [(2016, "2016-01-01", " ", "Op", "G", "Ga", "B", "Fatal", "Fire", "Cyclist", "Male", "Adult"),
            (2017, "2017-02-01", "R1", "\t", "G", "Ga", "B", "Fatal", "Fire", "Cyclist", "Male", "Adult")]
    from strata.sources.schemas import BUS_INCIDENT

    src = os.path.join(scratch, "in")
    (spark.createDataFrame(rows, BUS_INCIDENT).write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(src))
    out = incidents.clean_incident_file(spark, src, os.path.join(scratch, "out"))
    assert sorted((r.route, r.operator) for r in out.collect()) == [("", "Op"), ("R1", "")]


def test_fact_is_the_same_with_salted_shuffle_joins(spark, sf001, monkeypatch):
    from strata.operators import keys, lookups

    broadcast = _rows(warehouse.sales_fact(spark, sf001))
    monkeypatch.setattr(lookups, "BROADCAST_DIMENSION_ROWS", 0)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        lines = spark.read.parquet(os.path.join(sf001, "po_lines.parquet"))
        hot = {r["product_id"]: r["__salts"] for r in keys.hot_keys(lines, "product_id").collect()}
        assert 1000 in hot and hot[1000] > 1
        salted = warehouse.Warehouse(spark, sf001).resolved("as_of")
        assert _rows(salted.select(*FACT_COLUMNS)) == broadcast
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_salted_left_join_matches_plain_join(spark):
    from strata.operators.keys import salted_left_join

    # made-up rows: key 1 holds most rows, key 9 has no match, NULL key
    big = spark.createDataFrame([(i, 1 if i % 10 else i % 7) for i in range(500)] + [(900, None), (901, 9)], "id long, k long")
    small = spark.createDataFrame([(1, "one"), (0, "zero"), (3, "three"), (1, "uno")], "k2 long, name string")
    got = salted_left_join(big, small, "k", "k2", salt_source=F.col("id"), partitions=16)
    plain = big.join(small, big["k"] == small["k2"], "left")
    assert _rows(got.select("id", "k", "name")) == _rows(plain.select("id", "k", "name"))


def test_tfidf_is_the_same_with_salted_join(spark, sf001, monkeypatch):
    from strata.operators import text

    shipped = _rows(posts.term_tfidf(spark, sf001))
    monkeypatch.setattr(text, "BROADCAST_VOCABULARY_ROWS", 0)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        assert _rows(posts.term_tfidf(spark, sf001)) == shipped
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_writing_jobs_return_what_the_pure_queries_return(spark, folder):
    d = os.path.join(data_root(), folder)
    assert _rows(incidents.clean_incidents_exported(spark, d)) == _rows(incidents.clean_incidents(spark, d))
    assert _rows(posts.posts_ingest_table(spark, d)) == _rows(posts.posts_ingest(spark, d))
    assert _rows(posts.sentiment_distribution_exported(spark, d)) == _rows(posts.sentiment_distribution(spark, d))
