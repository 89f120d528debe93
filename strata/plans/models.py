"""Predictive models over posts: likes from post metadata (regression) and
sentiment from hand-labeled posts (classification over word counts).

Training and scoring run as Spark ML jobs; the split is by post id, so reruns
see the same rows, and forests use a fixed seed.
"""

from __future__ import annotations

from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import tokens
from strata.operators import models as M
from strata.operators.text import term_index, term_keys
from strata.plans.posts import ingested

SEED = 42
SENTIMENTS = ["negative", "neutral", "positive"]


def favorites_features(posts: DataFrame) -> DataFrame:
    """Posts with text: label ln(1 + likes); features length, posting hour, client
    and language (NULL language is a category)."""
    return posts.where(F.col("text").isNotNull()).select(
        "id",
        F.log1p(F.col("like").cast("double")).alias("label"),
        F.col("len").cast("double").alias("len"),
        F.hour("created_at").cast("double").alias("hour"),
        M.category("source").alias("source"),
        M.category("lang").alias("lang"),
    )


def _regress(spark: SparkSession, data_dir: str, estimator, one_hot: bool) -> DataFrame:
    train, test = M.split_by_id(favorites_features(ingested(spark, data_dir)))
    model = M.fit(M.tabular_stages(["len", "hour"], ["source", "lang"], one_hot), estimator, train)
    return model.transform(test).select("id", F.col("prediction").alias("pred"))


def favorites_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit with intercept and category indicators."""
    return _regress(spark, data_dir, LinearRegression(featuresCol="features", labelCol="label"), one_hot=True)


def favorites_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded random forest of regression trees over the same features."""
    clients, languages = ingested(spark, data_dir).agg(F.countDistinct("source"), F.countDistinct("lang")).first()
    # a tree needs a bin for each category, NULL and unseen values included
    forest = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=40, maxDepth=8,
                                   maxBins=max(64, clients + 2, languages + 2), seed=SEED)
    return _regress(spark, data_dir, forest, one_hot=False)


def labeled_posts(posts: DataFrame, classes: list[str] = SENTIMENTS) -> DataFrame:
    """Posts with text whose latest fetch carries a hand label, with their terms."""
    return posts.where(
        F.col("text").isNotNull() & F.col("annotated_sentiment").isin(classes)
    ).select("id", F.col("annotated_sentiment").alias("sentiment"), term_keys(tokens(F.col("text"))).alias("terms"))


def _classify(spark: SparkSession, data_dir: str, estimator, classes: list[str]) -> DataFrame:
    train, test = M.split_by_id(labeled_posts(ingested(spark, data_dir), classes))
    indexer = StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    index = term_index(train, "terms")
    model = M.fit([indexer], estimator, M.word_counts(train, index, "id", "terms"))
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return back.transform(model.transform(M.word_counts(test, index, "id", "terms"))).select("id", "predicted")


def sentiment_logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression over word counts."""
    lr = LogisticRegression(family="multinomial", maxIter=100, regParam=0.01)
    return _classify(spark, data_dir, lr, SENTIMENTS)


def sentiment_svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear support vector machine separating positive from negative posts."""
    return _classify(spark, data_dir, LinearSVC(maxIter=100, regParam=0.01), ["negative", "positive"])


def sentiment_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded random forest of classification trees over word counts."""
    rf = RandomForestClassifier(numTrees=100, maxDepth=12, seed=SEED)
    return _classify(spark, data_dir, rf, SENTIMENTS)
