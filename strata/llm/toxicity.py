"""Toxicity by multiple-instance learning: a document is toxic when a sentence is.

Only documents carry labels. Every sentence gets a probability from a linear model over
hashed words and word beginnings, and a document's probability is the noisy-or of its
sentences: one minus the chance that no sentence offends. Fitting that to the document
labels teaches the model which sentences are to blame, so it can point at them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.kernels import RangeHashes, Texts, blocks, segment_sums

#: Byte lengths of the word beginnings that are features beside the whole word.
PREFIXES = (4, 6, 8)
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b".,;:!?\"'()")] = True
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?")] = True


@dataclass
class Sentences:
    """Hashed features of the words in some documents. Sentence s has the words
    `words[s]:words[s+1]`, document d the sentences `first[d]:first[d+1]`."""

    features: np.ndarray
    words: np.ndarray
    first: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Texts, buckets: int) -> Sentences:
        """A sentence ends after a word that closes with a full stop, question or
        exclamation mark, before a line break, and with the document."""
        lower = texts.lower()
        words = lower.words()
        data, starts, ends = lower.data, words.starts, words.ends
        if not len(words):
            none = np.zeros(1, np.int64)
            return cls(np.zeros((0, 1 + len(PREFIXES)), np.int64), none, np.zeros(len(words.first), np.int64), none[:0])
        following = data[np.minimum(ends, len(data) - 1)]
        closes = _STOPS[data[ends - 1]] | (following == 10)
        closes[words.first[1:][words.first[1:] > words.first[:-1]] - 1] = True
        core = ends - _PUNCTUATION[data[ends - 1]]
        core = np.where(core > starts, core, ends)
        hashes = RangeHashes(data)
        columns = [hashes.of(starts, core)]
        columns += [hashes.of(starts, np.minimum(starts + n, core)) + np.uint64(n) for n in PREFIXES]
        bounds = np.concatenate([[0], np.flatnonzero(closes) + 1])
        features = np.stack(columns, 1) % np.uint64(buckets)
        return cls(features.astype(np.int64), bounds, np.searchsorted(bounds, words.first), ends[bounds[1:] - 1])


@dataclass
class ToxicityModel:
    """Weight of each hashed feature, and the log-odds of a sentence without any."""

    weights: np.ndarray
    bias: float

    def sentence_logits(self, s: Sentences) -> np.ndarray:
        return segment_sums(self.weights[s.features].sum(1, dtype=np.float64), s.words) + self.bias

    def document_scores(self, s: Sentences) -> np.ndarray:
        """Noisy-or over the sentences; a document without words has none and scores 0."""
        return -np.expm1(-segment_sums(np.logaddexp(0, self.sentence_logits(s)), s.first))


def _likelihood_ratio(toxic: np.ndarray, seen: np.ndarray, usual: float) -> np.ndarray:
    """How much better a share of its own explains the `toxic` of `seen` documents."""
    clean = seen - toxic
    return 2 * (toxic * np.log(np.maximum(toxic, 1) / np.maximum(seen * usual, 1e-9))
                + clean * np.log(np.maximum(clean, 1) / np.maximum(seen * (1 - usual), 1e-9)))


def fit(texts: list[str], labels: np.ndarray, buckets: int = 1 << 18, evidence: float = 30.0, epochs: int = 200,
        rate: float = 0.3, decay: float = 1e-5) -> ToxicityModel:
    """Fit the document labels by gradient steps (Adagrad) through the noisy-or.

    Only features whose documents differ in toxicity from the rest by a log-likelihood
    ratio of `evidence` get a weight: a rare word explains its own document but no other."""
    labels = np.asarray(labels, float)
    rows_in = pa.RecordBatch.from_arrays([pa.array(np.arange(len(texts))), pa.array(texts, pa.string())], names=["row", "text"])
    seen, toxic = np.zeros(buckets), np.zeros(buckets)
    for part in blocks([rows_in]):
        s = Sentences.of(Texts.of(part.column(1)), buckets)
        owner = np.repeat(part.column(0).to_numpy(), np.diff(s.words[s.first]))
        pairs = np.unique(owner[:, None] * buckets + s.features)
        seen += np.bincount(pairs % buckets, minlength=buckets)
        toxic += np.bincount(pairs % buckets, labels[pairs // buckets], buckets)
    known = _likelihood_ratio(toxic, seen, labels.mean()) >= evidence

    # the telling features of each sentence; the many others needn't be held
    found, sizes, total = [], [], 0
    for part in blocks([rows_in]):
        s = Sentences.of(Texts.of(part.column(1)), buckets)
        sentence = total + np.repeat(np.arange(len(s.words) - 1), np.diff(s.words))
        word, place = np.nonzero(known[s.features])
        found.append((sentence[word], s.features[word, place]))
        sizes.append(np.diff(s.first))
        total += len(s.words) - 1
    rows, column = (np.concatenate(x) for x in zip(*found, strict=True))
    first = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    document = np.repeat(np.arange(len(labels)), np.diff(first))

    weights, squares, bias, bias_square = np.zeros(buckets), np.full(buckets, 1e-8), -5.0, 1e-8
    for _ in range(epochs):
        logits = np.bincount(rows, weights[column], total) + bias
        offends = np.exp(-np.logaddexp(0, -logits))
        none = segment_sums(np.logaddexp(0, logits), first)  # minus log of: no sentence offends
        pull = labels / np.maximum(np.expm1(np.minimum(none, 50)), 1e-6) - (1 - labels)
        by_sentence = pull[document] * offends / max(1, len(labels))
        gradient = np.bincount(column, by_sentence[rows], buckets) - decay * weights
        squares += gradient**2
        weights += rate * gradient / np.sqrt(squares)
        bias_square += by_sentence.sum() ** 2
        bias += rate * by_sentence.sum() / np.sqrt(bias_square)
    return ToxicityModel(weights.astype(np.float32), float(bias))


def _sample(docs: DataFrame, labels: DataFrame, label: str, documents: int, id_col: str, text_col: str) -> DataFrame:
    """Id, `_text` and `_label` of about `documents` labelled rows, chosen by a hash of their ids."""
    known = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label).alias("_label"))
    share = min(1.0, documents / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < max(1, int(share * 1_000_000)))
    texts = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    return texts.join(F.broadcast(chosen), id_col).select(id_col, "_text", "_label")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, documents: int, id_col: str = "doc_id",
                    text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Texts and labels of about `documents` labelled rows."""
    sample = _sample(docs, labels, label, documents, id_col, text_col).toArrow().sort_by(id_col)
    return sample["_text"].to_pylist(), sample["_label"].to_numpy().astype(float)


def train(docs: DataFrame, labels: DataFrame, documents: int = 8000, id_col: str = "doc_id", text_col: str = "text",
          label: str = "toxic") -> ToxicityModel:
    """Learn from about `documents` labelled documents. That bounds the task that holds them;
    the driver gets the weights only. Labels of one class only, or none, give a model that
    always answers that class."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        sample = pa.Table.from_batches(rows).sort_by(id_col)
        marks = sample["_label"].to_numpy().astype(float)
        if len(set(marks)) < 2:
            model = ToxicityModel(np.zeros(1, np.float32), 30.0 if len(marks) and marks[0] else -30.0)
        else:
            model = fit(sample["_text"].to_pylist(), marks)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.bias])], names=["weights", "bias"])

    sample = _sample(docs, labels, label, documents, id_col, text_col)
    found = sample.repartition(1).mapInArrow(learn, "weights binary, bias double").first()
    if found is None:
        return ToxicityModel(np.zeros(1, np.float32), -30.0)
    return ToxicityModel(np.frombuffer(found.weights, np.float32), found.bias)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: its id, `score` (0 to 1), and where the worst sentence stands:
    `worst_start`, `worst_end` (byte offsets in the UTF-8 text) and `worst_score`.

    NULL, empty and blank texts have no sentence: their score is 0 and the rest NULL.
    Every row is scored by its text alone, so repeated rows score alike."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in blocks(batches):
            texts = Texts.of(batch.column(1))
            s = Sentences.of(texts, len(model.weights))
            logits = model.sentence_logits(s)
            some = np.diff(s.first) > 0
            worst = np.zeros(len(some), np.int64)
            if len(logits):
                order = np.lexsort((-logits, np.repeat(np.arange(len(some)), np.diff(s.first))))
                worst[some] = order[s.first[:-1][some]]
            begins = np.concatenate([[0], s.ends])[worst]
            first = worst == s.first[:-1]
            begin = np.where(first, 0, begins - texts.offsets[:-1])
            at = s.ends[worst] - texts.offsets[:-1] if len(logits) else np.zeros(len(some), np.int64)
            chance = 1 / (1 + np.exp(-logits[worst])) if len(logits) else np.zeros(len(some))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.document_scores(s)), pa.array(begin, mask=~some),
                 pa.array(at, mask=~some), pa.array(chance, mask=~some)],
                names=["id", "score", "worst_start", "worst_end", "worst_score"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, score double, worst_start long, worst_end long, worst_score double"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(task, schema).withColumnRenamed("id", id_col)
