"""Post text analysis: ingest fetched posts, search them, preprocess their text,
score and label sentiment, and derive term weights.

Everything is a column expression over token arrays or a partially aggregated
shuffle; the dictionaries (stop words, lemmas, polarity) are checked for size
and shipped to the tasks once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import text as TF
from strata.operators import profiling
from strata.operators import text as TX
from strata.session import fresh_scratch
from strata.sources.delimited import NULL_TOKEN
from strata.sources.tables import read_table

# The tracked keyword, language and result size of the keyword search.
SEARCH_WORD = "ChatGPT"
SEARCH_LANG = "en"
SEARCH_LIMIT = 1000

POST_COLUMNS = ["id", "created_at", "source", "len", "text", "like", "lang"]


def shape_posts(fetches: DataFrame) -> DataFrame:
    """One row per post from its latest fetch: id, created_at, source, len (code
    points), text, like, lang. The latest fetch is a max over (fetched_at, row),
    partially aggregated, so a post fetched very often never lands whole on one
    task."""
    latest = F.max(F.struct(
        "fetched_at", "created_at", "source", "full_text", "favorite_count", "lang", "annotated_sentiment"
    ))
    per_post = fetches.groupBy("post_id").agg(latest.alias("f"))
    return per_post.select(
        F.col("post_id").alias("id"),
        F.col("f.created_at").alias("created_at"),
        F.col("f.source").alias("source"),
        F.length("f.full_text").cast("long").alias("len"),
        F.col("f.full_text").alias("text"),
        F.col("f.favorite_count").alias("like"),
        F.col("f.lang").alias("lang"),
        F.col("f.annotated_sentiment").alias("annotated_sentiment"),
    )


def ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    return shape_posts(read_table(spark, data_dir, "posts"))


def posts_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir).select(*POST_COLUMNS)


def ingest_posts(spark: SparkSession, data_dir: str, dest: str) -> DataFrame:
    """Write the shaped posts as Parquet into a new folder and return them."""
    posts_ingest(spark, data_dir).write.mode("errorifexists").parquet(dest)
    return spark.read.parquet(dest)


def posts_ingest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest job: shaped posts written to a new folder and read back."""
    return ingest_posts(spark, data_dir, fresh_scratch(spark, "posts"))


def posts_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text length statistics with approximate quartiles."""
    out = profiling.approx_summary(ingested(spark, data_dir), "len")
    return out.select(
        "count", "mean", "std", F.col("min").cast("long").alias("min"),
        F.col("p25").cast("long").alias("p25"), F.col("p50").cast("long").alias("p50"),
        F.col("p75").cast("long").alias("p75"), F.col("max").cast("long").alias("max"),
    )


def search(posts: DataFrame, word: str, lang: str, n: int) -> DataFrame:
    """The n newest posts in a language mentioning a word as a whole word, any
    case; ``limit`` keeps n rows per task before the final merge."""
    hits = posts.where((F.col("lang") == lang) & F.col("text").rlike(TF.whole_word(word)))
    top = hits.orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("created_at").desc(), F.col("id").asc())))
    return ranked.select("id", "created_at", "source", "len", "text", "like", F.col("rank").cast("int").alias("rank"))


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return search(ingested(spark, data_dir), SEARCH_WORD, SEARCH_LANG, SEARCH_LIMIT)


def with_tokens(posts: DataFrame) -> DataFrame:
    return posts.withColumn("tokens", TF.tokens(F.col("text")))


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (post, token position)."""
    return with_tokens(ingested(spark, data_dir)).select(
        "id", F.posexplode("tokens").alias("position", "token")
    ).select("id", F.col("position").cast("int").alias("position"), "token")


def _dictionaries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "stop_words"),
        read_table(spark, data_dir, "lemma_forms"),
        read_table(spark, data_dir, "polarity_words"),
    )


def post_stop_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    stops, _, _ = _dictionaries(spark, data_dir)
    posts = with_tokens(ingested(spark, data_dir))
    kept = TX.remove_stop_words(posts, "id", "tokens", stops, "kept")
    return kept.select("id", TX.join_tokens(F.col("kept")).alias("text_clean"))


def post_lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    _, lemmas, _ = _dictionaries(spark, data_dir)
    posts = with_tokens(ingested(spark, data_dir))
    out = TX.lemmatize(posts, "id", "tokens", lemmas, "lemmas")
    return out.select("id", TX.join_tokens(F.col("lemmas")).alias("text_lemmatized"))


def post_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = TX.preprocess(with_tokens(ingested(spark, data_dir)), "id", "tokens", *_dictionaries(spark, data_dir), "prepared")
    return prepared.select("id", TX.join_tokens(F.col("prepared")).alias("text_prepared"))


def score_posts(posts: DataFrame, stops: DataFrame, lemmas: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Posts with ``polarity`` and ``sentiment``."""
    return TX.preprocess(with_tokens(posts), "id", "tokens", stops, lemmas, lexicon, "prepared", text_col="text")


def post_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = score_posts(ingested(spark, data_dir), *_dictionaries(spark, data_dir))
    return scored.select("id", "polarity", "sentiment")


def sentiment_counts(labeled: DataFrame) -> DataFrame:
    """Posts per sentiment label with their share of all labeled posts."""
    counts = labeled.where(F.col("sentiment").isNotNull()).groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
    return profiling.percent_share(counts, group_col=None).select("sentiment", "n", "pct")


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole sentiment job's summary: posts per label."""
    scored = score_posts(ingested(spark, data_dir), *_dictionaries(spark, data_dir))
    return sentiment_counts(scored.where(F.col("text").isNotNull()))


def posts_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per calendar day of creation and sentiment label."""
    scored = score_posts(ingested(spark, data_dir), *_dictionaries(spark, data_dir)).where(F.col("text").isNotNull())
    return scored.groupBy(F.to_date("created_at").alias("day"), "sentiment").agg(F.count("*").alias("n"))


LABELS = ["positive", "negative", "neutral"]


def compare_preparations(posts: DataFrame, stops: DataFrame, lemmas: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score hand-labeled posts (``id``, ``text``, ``truth``) once per way to prepare their
    text, and count per method and label how often the score is right."""
    prepared = TX.preprocess(with_tokens(posts), "id", "tokens", stops, lemmas, lexicon, "prepared")
    keys = lambda tokens: F.transform(tokens, TF.token_key)
    methods = {
        "none": keys(F.col("tokens")),
        "stop_words_lemmas": keys(F.col("prepared")),
        "special_chars": keys(TF.tokens(TF.clean_special_chars(F.col("text")))),
        "emoji": keys(TF.tokens(TF.remove_emoji(F.col("text")))),
        "stemming": F.transform(keys(F.col("tokens")), lambda key: TX.stem(key)),
    }
    ways = F.explode(F.array(*(F.struct(F.lit(m).alias("method"), k.alias("keys")) for m, k in methods.items())))
    tried = prepared.select("id", "text", "truth", ways.alias("way")).select(
        F.concat_ws(":", "way.method", "id").alias("trial"), "way.method", "way.keys", "text", "truth")
    scored = TX.polarity(tried, "trial", "keys", lexicon, "text", key_fn=lambda key: key)
    # a post counts once under its true label and once under the one it was given
    roles = F.array(
        F.struct(F.col("truth").alias("label"), F.lit(1).alias("annotated"), F.lit(0).alias("predicted"), F.lit(0).alias("hit")),
        F.struct(F.col("sentiment").alias("label"), F.lit(0).alias("annotated"), F.lit(1).alias("predicted"), (F.col("truth") == F.col("sentiment")).cast("int").alias("hit")),
    )
    every = F.array(*(F.struct(F.lit(m).alias("method"), F.lit(x).alias("label")) for m in methods for x in LABELS))
    frame = posts.sparkSession.range(1).select(F.inline(every))
    counts = scored.select("method", F.inline(roles)).groupBy("method", "label").agg(
        *(F.sum(c).alias(c) for c in ("annotated", "predicted", "hit")))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return frame.join(counts, ["method", "label"], "left").select(
        "method", "label", number("annotated").alias("annotated"), number("predicted").alias("predicted"), number("hit").alias("hits"),
        F.try_divide("hit", "predicted").alias("precision"), F.try_divide("hit", "annotated").alias("recall"))


def sentiment_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and misses of five ways to prepare posts for sentiment scoring. The true label is
    the one on a post's latest fetch."""
    posts = ingested(spark, data_dir).withColumnRenamed("annotated_sentiment", "truth")
    labeled = posts.where(F.col("truth").isin(LABELS) & F.col("text").isNotNull())
    return compare_preparations(labeled, *_dictionaries(spark, data_dir))


def export_labeled_posts(scored: DataFrame, path: str) -> None:
    """Write (id, text, sentiment) as CSV with a header; texts are quoted so commas,
    quotes and newlines survive, and empty text stays distinct from NULL."""
    (
        scored.where(F.col("text").isNotNull())
        .select("id", "text", "sentiment")
        .write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("nullValue", NULL_TOKEN)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_labeled_posts(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema("id bigint, text string, sentiment string")
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", NULL_TOKEN)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def sentiment_job(spark: SparkSession, data_dir: str, export_path: str) -> DataFrame:
    """Ingest, preprocess, score and label every post, export the labeled posts as
    CSV, and count posts per label from the exported file."""
    scored = score_posts(ingested(spark, data_dir), *_dictionaries(spark, data_dir))
    export_labeled_posts(scored, export_path)
    return sentiment_counts(read_labeled_posts(spark, export_path))


def sentiment_distribution_exported(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole sentiment job with its CSV export in a new folder."""
    return sentiment_job(spark, data_dir, fresh_scratch(spark, "labeled-posts"))


def clean_special_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir).select("id", TF.clean_special_chars(F.col("text")).alias("text_clean"))


def remove_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested(spark, data_dir).select("id", TF.remove_emoji(F.col("text")).alias("text_clean"))


def english_terms(posts: DataFrame) -> DataFrame:
    """English posts with text, with their normalised terms."""
    en = posts.where((F.col("lang") == "en") & F.col("text").isNotNull())
    return en.select("id", TX.term_keys(TF.tokens(F.col("text"))).alias("terms"))


def stem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct English term with its stem."""
    posts = ingested(spark, data_dir).where(F.col("lang") == "en")
    terms = posts.select(F.explode(TX.term_keys(TF.tokens(F.col("text")))).alias("token")).distinct()
    return terms.select("token", TX.stem(F.col("token")).alias("stem"))


def term_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.tfidf(english_terms(ingested(spark, data_dir)), "id", "terms")


def label_posts(posts: DataFrame, fn: Callable[[str], str], text_col: str = "text", out_col: str = "label") -> DataFrame:
    """Label every post with a caller's text -> label function, run on the
    executors as an Arrow-batched Python UDF; NULL text passes through as NULL."""
    labeler = F.udf(lambda t: None if t is None else fn(t), "string", useArrow=True)
    return posts.withColumn(out_col, labeler(F.col(text_col)))


def length_bucket(text: str) -> str:
    """A sample labeler: 'short', 'medium' or 'long' by word count."""
    words = len(text.split())
    return "short" if words < 10 else "medium" if words < 40 else "long"


def posts_custom_labeler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post labeled by a Python function on the cluster."""
    return label_posts(ingested(spark, data_dir), length_bucket).select("id", "label")
