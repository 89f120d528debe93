"""Finds documents that contain or paraphrase passages of an evaluation benchmark.

Benchmark passages and overlapping windows of the documents meet in a latent space: TF-IDF
vectors, with document frequencies counted over the whole corpus, reduced by a randomised
SVD. Windows whose cosine with a passage is high enough are checked word by word: by the
longest common subsequence with the passage, and by the words of its answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.kernels import BLOCK_BYTES, Texts, Words, blocks
from strata.llm.storage import stored
from strata.llm.subwords import take_runs

#: Benchmark text that is sent to all tasks at once; a larger benchmark takes several passes.
PART_BYTES = 1_000_000


@dataclass
class Rules:
    """When a window matches a passage.

    stride: words between the starts of two document windows, which are twice as long.
    weight: least TF-IDF weight of a window for a candidate, as a share of what the
        heaviest window of a copy holds at least, for any passage.
    cosine: least cosine in the latent space for a candidate.
    verbatim: share of a passage's words found in order that is enough by itself.
    paraphrase: share that is enough when the answer is there too.
    answer: share of the words of the answer that must be found in order."""

    stride: int = 16
    weight: float = 0.3
    cosine: float = 0.4
    verbatim: float = 0.8
    paraphrase: float = 0.5
    answer: float = 0.6
    rank: int = 64


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, a row of bits at a time."""
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for x in b:
        if hit := row & places.get(x, 0):
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _hashed(texts: Texts) -> tuple[np.ndarray, Words]:
    """Hash of every word, A-Z in lower case."""
    words = texts.lower().words()
    return words.hashes(), words


class Vocabulary:
    """Positions of 64-bit words in a sorted list, -1 for others. A table of single bits
    answers for most words that aren't in the list."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.unique(terms)
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[(self.terms & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def find(self, words: np.ndarray) -> np.ndarray:
        out = np.full(len(words), -1)
        some = np.flatnonzero(self._maybe[(words & np.uint64((1 << 20) - 1)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.terms, words[some]), len(self.terms) - 1)
        out[some] = np.where(self.terms[at] == words[some], at, -1)
        return out


def _document_frequencies(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """In how many documents each term stands."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(shared.value.terms)
        total = np.zeros(size, np.int64)
        for batch in blocks(batches):
            hashes, words = _hashed(Texts.of(batch.column(1)))
            at = shared.value.find(hashes)
            pairs = np.unique(words.document()[at >= 0] * size + at[at >= 0])
            total += np.bincount(pairs % size, minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "docs"])

    out = np.zeros(len(vocabulary.terms))
    for row in docs.mapInArrow(task, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toLocalIterator():
        out[row["term"]] = row["docs"]
    return out


def _vectors(texts: list[str], vocabulary: Vocabulary, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """TF-IDF of some passages as (terms, weights, bounds of the passages)."""
    hashes, words = _hashed(Texts.of(pa.array(texts, pa.string())))
    at = vocabulary.find(hashes)
    return at, idf[at], words.first


def latent_basis(passages: DataFrame, vocabulary: Vocabulary, idf: np.ndarray, rank: int, rounds: int = 3) -> np.ndarray:
    """Leading right singular vectors (terms x rank) of the TF-IDF matrix of the passages.

    Randomised subspace iteration: each task multiplies its own rows with the current basis
    and back, and only sums as large as the basis travel."""
    spark = passages.sparkSession
    rank = max(1, min(rank, passages.count(), len(vocabulary.terms)))
    basis = np.random.Generator(np.random.PCG64(5)).standard_normal((len(vocabulary.terms), rank))
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((vocabulary, idf, np.linalg.qr(basis)[0]))

        def task(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            vocabulary, idf, basis = shared.value
            out = np.zeros(basis.shape)
            for batch in batches:
                terms, weights, first = _vectors(batch.column(0).to_pylist(), vocabulary, idf)
                sums = np.concatenate([np.zeros((1, basis.shape[1])), np.cumsum(basis[terms] * weights[:, None], 0)])
                np.add.at(out, terms, np.repeat(sums[first[1:]] - sums[first[:-1]], np.diff(first), 0) * weights[:, None])
            yield pa.RecordBatch.from_arrays([pa.array([out.astype(np.float32).tobytes()], pa.binary())], names=["part"])

        basis = sum(np.frombuffer(r["part"], np.float32).reshape(basis.shape).astype(float)
                    for r in passages.mapInArrow(task, "part binary").toLocalIterator())
    return np.linalg.qr(basis)[0]


class Passages:
    """Some benchmark passages in the latent space, with their words and answers."""

    def __init__(self, ids: list, texts: list[str], answers: list[str], vocabulary: Vocabulary, idf: np.ndarray, basis: np.ndarray, stride: int):
        self.ids, self.vocabulary = ids, vocabulary
        self.words = [t.lower().split() for t in texts]
        self.answers = [a.lower().split() for a in answers]
        # a last row of zeros stands for words outside the vocabulary
        self.weights = np.append(idf**2, 0).astype(np.float32)
        self.terms = np.vstack([basis * idf[:, None], np.zeros(basis.shape[1])]).astype(np.float32)
        terms, weights, first = _vectors(texts, vocabulary, idf)
        self.least = min(_held(w, stride) for w in np.split(weights**2, first[1:-1]))
        # a window is alike to a stretch of a long passage, not to all of it
        pieces = [np.arange(a, b - stride, stride) if b - a > 4 * stride else [a] for a, b in zip(first[:-1], first[1:], strict=True)]
        self.pieces = np.cumsum([0, *map(len, pieces)])[:-1]
        begin = np.concatenate(pieces).astype(np.int64)
        passage_end = np.repeat(first[1:], [len(p) for p in pieces])
        long = np.repeat(np.diff(first) > 4 * stride, [len(p) for p in pieces])
        sizes = np.where(long, np.minimum(begin + 2 * stride, passage_end), passage_end) - begin
        self.latent = _unit(np.add.reduceat(self.terms[take_runs(terms, begin, sizes)], np.cumsum(sizes) - sizes))

    def matches(self, texts: Texts, rules: Rules) -> Iterator[tuple[int, int, float, float, float]]:
        """(document, passage, cosine, share of the passage, share of its answer)."""
        hashes, words = _hashed(texts)
        if not len(hashes):
            return
        at = self.vocabulary.find(hashes)
        strides = -(-np.diff(words.first) // rules.stride)
        document = np.repeat(np.arange(len(strides)), strides)
        begin = words.first[document] + (np.arange(len(document)) - np.repeat(np.cumsum(strides) - strides, strides)) * rules.stride
        # a window is two strides of one document; one with little of the weight of any passage can't hold much of it
        follows = np.append(document[1:] == document[:-1], False)
        weight = np.add.reduceat(self.weights[at], begin)
        heavy = np.flatnonzero(weight + np.append(weight[1:], 0) * follows >= rules.weight * self.least)
        near = np.unique(np.concatenate([heavy, heavy[follows[heavy]] + 1]))
        if not len(near):
            return
        part = np.zeros((len(begin) + 1, self.terms.shape[1]), np.float32)
        sizes = np.append(begin[1:], len(at))[near] - begin[near]
        bounds = np.cumsum(sizes) - sizes
        part[near] = np.add.reduceat(self.terms[at[np.arange(sizes.sum()) + np.repeat(begin[near] - bounds, sizes)]], bounds)
        windows = _unit(part[heavy] + part[heavy + 1] * follows[heavy, None])
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for w, p, cosine in self._alike(heavy, windows, rules.cosine):
            size = len(self.words[p])
            d = int(document[w])
            low, high = max(words.first[d], begin[w] - size), min(words.first[d + 1], begin[w] + 2 * rules.stride + size)
            around = bytes(texts.data[words.starts[low] : words.ends[high - 1]]).decode("utf-8", "replace").lower().split()
            share = common_subsequence(self.words[p], around) / max(1, size)
            if share < rules.paraphrase:
                continue
            answer = common_subsequence(self.answers[p], around) / max(1, len(self.answers[p]))
            if share >= rules.verbatim or answer >= rules.answer:
                best[d, int(p)] = max(best.get((d, int(p)), (0, 0, 0)), (share, answer, cosine))
        for (d, p), (share, answer, cosine) in best.items():
            yield d, p, cosine, share, answer

    def _alike(self, windows: np.ndarray, latent: np.ndarray, least: float) -> Iterator[tuple[int, int, float]]:
        """Windows and passages with a high cosine, the highest one of the passage's stretches."""
        for at in range(0, len(windows), 1000):
            cosines = latent[at : at + 1000] @ self.latent.T
            if len(self.pieces) < len(self.latent):
                cosines = np.maximum.reduceat(cosines, self.pieces, 1)
            for k, p in zip(*np.nonzero(cosines >= least), strict=True):
                yield windows[at + k], p, float(cosines[k, p])


def _held(weights: np.ndarray, stride: int) -> float:
    """Weight of a passage's words in the window that holds most of it, where the passage lies
    worst to the windows."""
    total = np.cumsum(np.pad(weights, (2 * stride, 4 * stride)))
    held = total[2 * stride :] - total[: -2 * stride]
    return held[: len(held) // stride * stride].reshape(-1, stride).max(0).min()


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: Rules | None = None, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", passage_col: str = "text", answer_col: str | None = None,
) -> DataFrame:
    """One row per document and benchmark item whose passage it contains or paraphrases:
    their ids, `cosine`, `passage_share` and `answer_share` (words found in order).

    Without `answer_col` the last sentence of the passage is its answer. NULL, empty and
    blank texts on either side match nothing; without matches, or with an empty table, the
    result is empty. Repeated rows on either side give repeated matches."""
    rules, spark = rules or Rules(), docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    items = benchmark.select(F.col(passage_col).alias("text"), F.col(item_col).alias("item"), answer.alias("answer"))
    items = items.where(F.col("text").rlike(r"(?U)\S"))
    kinds = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, {item_col} {benchmark.schema[item_col].dataType.simpleString()}"
    schema = f"{kinds}, cosine double, passage_share double, answer_share double"
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES)
    found = spark.createDataFrame([], schema)
    for k in range(parts):
        part = stored(items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k), "benchmark-part")
        rows = part.toArrow().to_pylist()
        if not rows:
            continue
        vocabulary = Vocabulary(_hashed(Texts.of(pa.array([r["text"] for r in rows], pa.string())))[0])
        seen = _document_frequencies(texts, vocabulary)
        # squared, so that the words of everyday sentences don't make passages alike
        idf = (np.log((1 + max(docs.count(), seen.max())) / (1 + seen)) + 0.1) ** 2
        basis = latent_basis(part.select("text"), vocabulary, idf, rules.rank)
        answers = [r["answer"] or ([s for s in re.split(r"(?<=[.!?])\s+", r["text"]) if s.strip()] or [r["text"]])[-1] for r in rows]
        shared = spark.sparkContext.broadcast(Passages([r["item"] for r in rows], [r["text"] for r in rows], answers, vocabulary, idf, basis, rules.stride))

        def task(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches, size=BLOCK_BYTES // 4):
                hits = list(shared.value.matches(Texts.of(batch.column(1)), rules))
                columns = list(zip(*hits, strict=True)) or [[]] * 5
                items = [shared.value.ids[p] for p in columns[1]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array(items, item_type),
                     *(pa.array(c, pa.float64()) for c in columns[2:])],
                    names=[id_col, item_col, "cosine", "passage_share", "answer_share"],
                )

        item_type = part.select("item").limit(0).toArrow().schema.field(0).type
        found = found.unionByName(texts.mapInArrow(task, schema))
    return found
