"""Document quality from learned subword embeddings.

A text is the average of the learned vectors of its words, word pairs and the byte
n-grams inside its words, all hashed into one table; a softmax over that average gives
the classes. Table and softmax are trained together by stochastic gradient descent.
Because the output is linear in the average, scoring needs one number per feature: its
vector times the output weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.kernels import RangeHashes, Texts, blocks, mix, segment_sums
from strata.llm.toxicity import labelled_sample

#: Lengths in bytes of the n-grams within words.
NGRAMS = (2, 4)


def features(texts: Texts, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words, word pairs and n-grams of some documents: the feature ids, the document
    of each, and the number of features per document."""
    words = texts.words()
    count = len(words.first) - 1
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(count, np.int64)
    hashes = RangeHashes(texts.data)
    whole, of_word = hashes.of(words.starts, words.ends), words.document()
    paired = of_word[1:] == of_word[:-1]
    found = [whole, mix(whole[:-1] * np.uint64(3) + whole[1:], 1)[paired]]
    owners = [of_word, of_word[1:][paired]]
    lengths = words.ends - words.starts
    for n in NGRAMS:
        grams = np.maximum(lengths - n + 1, 0)
        starts = np.repeat(words.starts - np.cumsum(grams) + grams, grams) + np.arange(grams.sum())
        found.append(hashes.of(starts, starts + n) + np.uint64(n))
        owners.append(np.repeat(of_word, grams))
    owner = np.concatenate(owners)
    ids = (np.concatenate(found) % np.uint64(buckets)).astype(np.int64)
    return ids, owner, np.bincount(owner, minlength=count)


@dataclass
class QualityModel:
    """`logits[f]` is what feature f adds to the log-odds of good quality, before averaging."""

    logits: np.ndarray
    bias: float

    def scores(self, texts: Texts) -> np.ndarray:
        """Probability of good quality; a text without words gets the bias alone."""
        ids, owner, sizes = features(texts, len(self.logits))
        total = np.bincount(owner, self.logits[ids], len(sizes))
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(sizes, 1) + self.bias, -50, 50)))


def fit(texts: list[str], labels: np.ndarray, buckets: int = 1 << 18, width: int = 8, epochs: int = 8,
        rate: float = 200.0, batch: int = 64, seed: int = 7) -> QualityModel:
    """Train embeddings and softmax by stochastic gradient descent over document batches."""
    random = np.random.Generator(np.random.PCG64(seed))
    labels = np.asarray(labels).astype(int)
    table = random.uniform(-1 / width, 1 / width, (buckets, width)).astype(np.float32)
    output, bias = np.zeros((width, 2), np.float32), np.log(np.bincount(labels, minlength=2) + 1.0)
    rows = []  # per document its distinct features and their shares
    for text in texts:
        ids, _, sizes = features(Texts.of(pa.array([text], pa.string())), buckets)
        distinct, counts = np.unique(ids, return_counts=True)
        rows.append((distinct.astype(np.int32), (counts / max(1, sizes[0])).astype(np.float32)))
    steps, step = epochs * -(-len(rows) // batch), 0
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            ids = np.concatenate([rows[i][0] for i in chosen])
            shares = np.concatenate([rows[i][1] for i in chosen])[:, None]
            bounds = np.cumsum([0] + [len(rows[i][0]) for i in chosen])
            sums = np.concatenate([np.zeros((1, width), np.float32), np.cumsum(table[ids] * shares, 0, dtype=np.float64)])
            average = sums[bounds[1:]] - sums[bounds[:-1]]
            z = average @ output + bias
            p = np.exp(z - z.max(1, keepdims=True))
            error = p / p.sum(1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            now = rate * (1 - step / steps) / len(chosen)
            back = np.repeat(error @ output.T, np.diff(bounds), 0)
            output -= (now * 0.1 * average.T @ error).astype(np.float32)
            np.subtract.at(table, ids, (now * back * shares).astype(np.float32))
            bias -= now * 0.01 * error.sum(0)
            step += 1
    return QualityModel((table @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, documents: int = 5000, id_col: str = "doc_id", text_col: str = "text",
          label: str = "quality") -> QualityModel:
    """Learn from about `documents` labelled documents, which bounds what the driver holds.
    Labels of one class only, or none, give a model that always answers that class."""
    texts, marks = labelled_sample(docs, labels, label, documents, id_col, text_col)
    if len(set(marks)) < 2:
        return QualityModel(np.zeros(1, np.float32), -30.0 if len(marks) and not marks[0] else 30.0)
    return fit(texts, marks)


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: its id and `score`, the probability of good quality.

    NULL, empty and blank texts all get the share of good documents. Every row is scored
    by its text alone, so repeated rows score alike."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            scores = shared.value.scores(Texts.of(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(task, f"id {kind}, score double").withColumnRenamed("id", id_col)
