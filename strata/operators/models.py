"""Model building blocks on Spark ML: feature pipelines for tabular and word-count
features, and deterministic train/test splits by id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.text import join_terms, term_frequencies
from strata.session import fresh_scratch

NULL_CATEGORY = "<null>"


def split_by_id(df: DataFrame, id_col: str = "id", folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Train on id % folds <> 0, test on id % folds = 0: reproducible without a
    random seed and independent of partitioning."""
    test = F.pmod(F.col(id_col), F.lit(folds)) == 0
    return df.where(~test), df.where(test)


def category(col: str) -> Column:
    """A categorical column with NULL as a category of its own."""
    return F.coalesce(F.col(col).cast("string"), F.lit(NULL_CATEGORY))


def tabular_stages(numeric: Sequence[str], categorical: Sequence[str], one_hot: bool) -> list:
    """Index categorical columns (unseen values get their own index) and assemble
    a feature vector, one-hot encoding the categories for linear models."""
    stages: list = []
    features = list(numeric)
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep"))
        if one_hot:
            stages.append(OneHotEncoder(inputCol=f"{c}__idx", outputCol=f"{c}__vec", handleInvalid="keep"))
            features.append(f"{c}__vec")
        else:
            features.append(f"{c}__idx")
    stages.append(VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"))
    return stages


@F.udf(VectorUDT())
def _counts_vector(size, entries):
    return Vectors.sparse(size, [(e["index"], float(e["tf"])) for e in entries or []])


def word_counts(docs: DataFrame, index: DataFrame, id_col: str, terms_col: str) -> DataFrame:
    """Add ``features``, a sparse vector of how often each term of ``index`` (see
    ``term_index``) occurs in a document. Terms that the index lacks are left out;
    ``id_col`` must tell the rows of ``docs`` apart."""
    size = index.count()
    found = join_terms(term_frequencies(docs, id_col, terms_col), index, id_col).where(F.col("index").isNotNull())
    entries = found.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("index", "tf"))).alias("__entries"))
    counted = docs.join(entries, id_col, "left").withColumn("features", _counts_vector(F.lit(size), "__entries"))
    # seeded learners draw rows by their place in a partition
    return counted.drop("__entries").repartition(id_col).sortWithinPartitions(id_col)


def fit(stages: list, estimator, train: DataFrame) -> PipelineModel:
    """Fit the stages and the estimator; the model comes back from its saved files.

    A model of two classes fresh from training carries a summary that holds the session. It
    can't be sent to tasks once the session has observed metrics; a saved model has no summary."""
    path = fresh_scratch(train.sparkSession, "fitted-model")
    Pipeline(stages=[*stages, estimator]).fit(train).save(path)
    return PipelineModel.load(path)
