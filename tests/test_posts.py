import math
import os

import pytest
from pyspark.sql import functions as F

from strata.plans import posts
from tests.conftest import data_root

QUERIES = [
    "posts_ingest", "keyword_search", "post_tokens", "post_stop_word_removal", "post_lemmatize",
    "post_preprocess", "post_polarity", "sentiment_distribution", "clean_special_chars", "stem_tokens", "term_tfidf",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_summary_quartiles_are_close_ranks(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    out = posts.posts_length_summary(spark, data_dir).first()
    lens = sorted(r[0] for r in posts.posts_ingest(spark, data_dir).where(F.col("len").isNotNull()).select("len").collect())
    n = len(lens)
    assert out["count"] == n and out["min"] == lens[0] and out["max"] == lens[-1]
    mean = sum(lens) / n
    assert math.isclose(out["mean"], mean, rel_tol=1e-9)
    std = math.sqrt(sum((x - mean) ** 2 for x in lens) / (n - 1))
    assert math.isclose(out["std"], std, rel_tol=1e-9)
    for q, v in ((0.25, out["p25"]), (0.5, out["p50"]), (0.75, out["p75"])):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(lens) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_remove_emoji_keeps_everything_else(spark):
    # made-up texts for the test
    rows = [(1, "great gadgets 🙂"), (2, "café naïve — “quoted”, ok!"), (3, None), (4, "👍🏽 thumbs‍ up 1️⃣ done")]
    df = spark.createDataFrame(rows, "id long, text string")
    from strata.functions.text import remove_emoji

    got = {r.id: r.t for r in df.select("id", remove_emoji(F.col("text")).alias("t")).collect()}
    assert got[1] == "great gadgets "
    assert got[2] == "café naïve — “quoted”, ok!"
    assert got[3] is None
    assert got[4] == " thumbs up 1 done"


def _score(keys, lexicon):
    """Mean score of the keys by the rules of the lexicon, word by word."""
    scores, factor = [], None
    for key in keys:
        polarity, changes = lexicon.get(key, (None, None))
        if polarity is not None:
            scores.append(polarity if factor is None else max(-1.0, min(1.0, polarity * factor)))
        factor = changes
    return sum(scores) / len(scores) if scores else 0.0


def test_dictionaries_of_any_size_are_looked_up_alike(spark):
    """100,000 forms, frequent words, and joins that may not broadcast (made-up words)."""
    from strata.operators import text as TX

    forms = spark.range(100_000).selectExpr("concat('form', id) AS form", "concat('lemma', id) AS lemma")
    texts = {i: ["the"] * 30 + [f"form{i}", "x", f"form{i * 7}"] * (i % 3) for i in range(300)} | {900: [], 901: None}
    docs = spark.createDataFrame(list(texts.items()), "id long, tokens array<string>")
    expected = {i: None if t is None else [w.replace("form", "lemma") for w in t] for i, t in texts.items()}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for threshold in (limit, "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        try:
            assert {r.id: r.out for r in TX.lemmatize(docs, "id", "tokens", forms, "out").collect()} == expected
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_preparations_are_compared_by_hits(spark):
    # made-up posts, labels and dictionaries
    rows = [(1, "So good-looking!", "positive"), (2, "not bads", "positive"), (3, "bad 🙂", "negative"), (4, "", "neutral"),
            (5, "lov😀ing it", "positive"), (6, "the bad good", "negative"), (7, "not the good", "negative")]
    df = spark.createDataFrame(rows, "id long, text string, truth string")
    stops = spark.createDataFrame([("the",), ("not",)], "word string")
    lemmas = spark.createDataFrame([("bads", "bad")], "form string, lemma string")
    lexicon = {"good": (0.5, None), "bad": (-0.5, None), "goodlooking": (1.0, None), "lov": (0.5, None), "not": (None, -0.5)}
    entries = spark.createDataFrame([(w, *v) for w, v in lexicon.items()], "word string, polarity double, factor double")
    keys = {
        "none": [["so", "good-looking"], ["not", "bads"], ["bad", ""], [], ["lov😀ing", "it"], ["the", "bad", "good"], ["not", "the", "good"]],
        "stop_words_lemmas": [["so", "good-looking"], ["not", "bad"], ["bad", ""], [], ["lov😀ing", "it"], ["bad", "good"], ["not", "good"]],
        "special_chars": [["so", "goodlooking"], ["not", "bads"], ["bad"], [], ["loving", "it"], ["the", "bad", "good"], ["not", "the", "good"]],
        "emoji": [["so", "good-looking"], ["not", "bads"], ["bad"], [], ["loving", "it"], ["the", "bad", "good"], ["not", "the", "good"]],
        "stemming": [["so", "good-look"], ["not", "bad"], ["bad", ""], [], ["lov😀", "it"], ["the", "bad", "good"], ["not", "the", "good"]],
    }
    expected = {}
    for method, texts in keys.items():
        scores = [_score(words, lexicon) for words in texts]
        given = ["positive" if s > 0 else "negative" if s < 0 else "neutral" for s in scores]
        for label in posts.LABELS:
            hits = sum(g == label == r[2] for g, r in zip(given, rows))
            annotated, predicted = sum(r[2] == label for r in rows), given.count(label)
            expected[method, label] = (annotated, predicted, hits, hits / predicted if predicted else None, hits / annotated if annotated else None)
    found = posts.compare_preparations(df, stops, lemmas, entries).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == expected
