"""Models: row sets, determinism and held-out quality against trivial baselines."""

import os

import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from strata.operators import models as M
from strata.plans import models, posts
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(data_root(), "sf0.1")


def _r2(pred, truth):
    j = pred.join(truth, "id").toPandas()
    return 1 - ((j.y - j.pred) ** 2).sum() / ((j.y - j.y.mean()) ** 2).sum(), len(j)


@pytest.mark.parametrize("name", ["favorites_linear_regression", "favorites_forest_regression"])
def test_regressions_beat_the_mean(spark, sf01, name):
    pred = getattr(models, name)(spark, sf01)
    ingested = posts.posts_ingest(spark, sf01)
    test_ids = ingested.where(F.col("text").isNotNull() & (F.pmod("id", F.lit(5)) == 0)).select("id")
    assert sorted(r.id for r in pred.select("id").collect()) == sorted(r.id for r in test_ids.collect())
    r2, n = _r2(pred, ingested.select("id", F.log1p("like").alias("y")))
    assert n >= 1000 and r2 >= 0.15


@pytest.mark.parametrize("name,floor", [
    ("sentiment_logistic_classifier", 0.6), ("sentiment_svm_classifier", 0.7), ("sentiment_forest_classifier", 0.5),
])
def test_classifiers_reach_accuracy(spark, sf01, name, floor):
    pred = getattr(models, name)(spark, sf01)
    truth = posts.ingested(spark, sf01).select("id", "annotated_sentiment")
    j = pred.join(truth, "id").toPandas()
    assert (j.predicted == j.annotated_sentiment).mean() >= floor


def test_forest_is_reproducible(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    a = sorted(map(tuple, models.favorites_forest_regression(spark, data_dir).collect()))
    b = sorted(map(tuple, models.favorites_forest_regression(spark, data_dir).collect()))
    assert a == b


def test_two_classes_are_predicted_after_metrics_were_observed(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    rows = spark.createDataFrame([(float(k % 2), Vectors.dense(k % 2 * 2.0 - 1, 1.0)) for k in range(20)], ["label", "features"])
    scored = M.fit([], LinearSVC(maxIter=10), rows).transform(rows).select("label", "prediction").collect()
    assert len(scored) == 20 and all(r.label == r.prediction for r in scored)
