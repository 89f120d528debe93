"""Log-probabilities of texts under a small causal self-attention model of subword ids, next
to a smoothed unigram model of words.

The attention model predicts the class of the next id from the ids before it; an id's share
of its class comes from corpus counts. All training texts are learnt from: tasks adjust the
weights on their own texts, and their average starts the next round. Long texts are read in overlapping windows, in which
every id is scored once, with the ids of the overlap as context only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.kernels import Texts, blocks, segment_sums
from strata.llm.storage import stored
from strata.llm.subwords import byte_bpe, byte_bpe_words

WINDOW, FRESH = 32, 24
#: Words that make up more than one part in so many of the corpus go to every task; by that
#: definition there are no more of them than this.
FREQUENT_WORDS = 3_000_000
#: A corpus with fewer ids is read more than once, so that its weights are adjusted often enough.
FEW_IDS = 2_000_000


@dataclass
class AttentionModel:
    """Embeddings, one masked attention head, a hidden layer and class logits. `share` is the
    log-probability of each id within its class; `end` opens and closes every text."""

    weights: dict[str, np.ndarray]
    classes: np.ndarray
    share: np.ndarray
    end: int

    def forward(self, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """The hidden layer after each position of windows of ids, and the layers on the way."""
        w = self.weights
        x = w["embed"][ids] + w["place"][: ids.shape[1]]
        q, k, v = _times(x, w["query"]), _times(x, w["key"]), _times(x, w["value"])
        seen = q @ k.transpose(0, 2, 1) + _MASK[: ids.shape[1], : ids.shape[1]]
        np.exp(seen - seen.max(2, keepdims=True), out=seen)
        seen /= seen.sum(2, keepdims=True)
        h = x + seen @ v
        return np.tanh(_times(h, w["hidden"])), h, seen, x, q, k, v

    def gradients(self, ids: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean loss; "embed" has a row for each position of the windows."""
        w = self.weights
        u, h, seen, x, q, k, v = self.forward(ids)
        flat = lambda m: m.reshape(-1, m.shape[-1])
        p = flat(u) @ w["output"] + w["bias"]
        np.exp(p - p.max(1, keepdims=True), out=p)
        p /= p.sum(1, keepdims=True)
        p[np.arange(len(p)), targets.ravel()] -= 1
        p /= len(p)
        du = (p @ w["output"].T).reshape(u.shape) * (1 - u * u)
        dh = _times(du, w["hidden"].T)
        dv, ds = seen.transpose(0, 2, 1) @ dh, dh @ v.transpose(0, 2, 1)
        ds = seen * (ds - (ds * seen).sum(2, keepdims=True))
        dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q
        dx = dh + _times(dq, w["query"].T) + _times(dk, w["key"].T) + _times(dv, w["value"].T)
        return {
            "embed": flat(dx), "place": np.pad(dx.sum(0), ((0, WINDOW - ids.shape[1]), (0, 0))), "query": flat(x).T @ flat(dq),
            "key": flat(x).T @ flat(dk), "value": flat(x).T @ flat(dv), "hidden": flat(h).T @ flat(du), "output": flat(u).T @ p, "bias": p.sum(0),
        }

    def scores(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """log10 probability of each text, its end included, from the ids of all texts."""
        stops = np.cumsum(sizes + 1)
        before, full = _stream(ids, sizes, self.end)
        windows = -(-np.maximum(sizes + 1 - WINDOW, 0) // FRESH) + 1
        text = np.repeat(np.arange(len(sizes)), windows)
        number = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        start = (stops - sizes - 1)[text] + number * FRESH
        each, place = np.zeros(len(full), np.float32), np.arange(WINDOW)
        for at in range(0, len(text), 256):
            some = slice(at, at + 256)
            places = start[some, None] + place
            fresh = (places < stops[text[some], None]) & ((number[some, None] == 0) | (place >= WINDOW - FRESH))
            z = self.forward(before[np.minimum(places, len(full) - 1)])[0][fresh] @ self.weights["output"] + self.weights["bias"]
            chosen = full[places[fresh]]
            z -= z.max(1, keepdims=True)
            own = z[np.arange(len(z)), self.classes[chosen]]
            each[places[fresh]] = own - np.log(np.exp(z, out=z).sum(1)) + self.share[chosen]
        return segment_sums(each.astype(float), np.concatenate([[0], stops])) / np.log(10)


_MASK = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)


def _times(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Product of the last axis with a matrix, as a single multiplication."""
    return (rows.reshape(-1, rows.shape[-1]) @ matrix).reshape(*rows.shape[:-1], -1)


def _stream(ids: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids with `end` after each text, and the id before each of them."""
    full = np.insert(ids, np.cumsum(sizes), end)
    return np.concatenate([[end], full[:-1]]), full


class Learner:
    """Fits a copy of a model's weights by Adam and counts how often each was adjusted."""

    def __init__(self, model: AttentionModel, rate: float, seed: int):
        self.model = AttentionModel({k: w.copy() for k, w in model.weights.items()}, model.classes, model.share, model.end)
        self._mean = {k: np.zeros_like(w) for k, w in model.weights.items()}
        self._square = {k: np.zeros_like(w) for k, w in model.weights.items()}
        self._rate, self._random = rate, np.random.Generator(np.random.PCG64(seed))
        self.steps, self.seen = 0, np.zeros(len(model.weights["embed"]), np.int64)

    def learn(self, before: np.ndarray, full: np.ndarray, batch: int = 64) -> None:
        """One pass over windows that cover all ids, in random order."""
        starts = np.unique(np.append(np.arange(0, len(full) - WINDOW + 1, WINDOW), max(0, len(full) - WINDOW)))
        places = np.arange(min(WINDOW, len(full)))
        for some in np.array_split(self._random.permutation(starts), -(-len(starts) // batch)):
            at = some[:, None] + places
            found = self.model.gradients(before[at], self.model.classes[full[at]])
            rows, row_of = np.unique(before[at], return_inverse=True)
            embed = np.zeros((len(rows), found["embed"].shape[1]), np.float32)
            np.add.at(embed, row_of.ravel(), found["embed"])
            self.steps += 1
            self.seen[rows] += 1
            now = self._rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
            for k, g in (found | {"embed": embed}).items():
                of = rows if k == "embed" else slice(None)
                mean = self._mean[k][of] * 0.9 + 0.1 * g
                square = self._square[k][of] * 0.99 + 0.01 * g * g
                self._mean[k][of], self._square[k][of] = mean, square
                self.model.weights[k][of] -= (now * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)


def word_classes(table: np.ndarray, counts: np.ndarray, classes: int) -> np.ndarray:
    """Group ids that follow similar ids: k-means over how often (`table`) each of the most
    frequent ids stands before them. Ids that don't occur join the last class."""
    rows = np.flatnonzero(counts)
    table = table[rows]
    table /= np.maximum(table.sum(1, keepdims=True), 1)
    np.sqrt(table, out=table)
    centres = table[np.argsort(-counts[rows], kind="stable")[:classes]]
    weight = counts[rows].astype(np.float32)
    nearest = np.zeros(0, np.int64)
    for _ in range(8 if len(rows) else 0):
        nearest = np.argmax(table @ centres.T - (centres**2).sum(1) / 2, 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, table * weight[:, None])
        total = np.bincount(nearest, weight, len(centres))
        centres = np.where(total[:, None] > 0, sums / np.maximum(total, 1)[:, None], centres).astype(np.float32)
    out = np.full(len(counts), classes - 1)
    out[rows] = nearest
    return out


def _ids(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Ids of some texts, stored as bytes, and how many each text has."""
    texts = Texts.of(column)
    return texts.data.view(kind).astype(np.int64), np.diff(texts.offsets) // kind.itemsize


def _id_counts(texts: DataFrame, vocabulary: int, kind: np.dtype) -> np.ndarray:
    """How often each id occurs in `texts` (column `ids`), the ends of texts included."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in blocks(batches, 0):
            total += np.bincount(_stream(*_ids(batch.column(0), kind), vocabulary - 1)[1], minlength=vocabulary)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["item", "n"])

    found = texts.select("ids").mapInArrow(task, "item long, n long").groupBy("item").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(vocabulary)
    out[found["item"].to_numpy()] = found["n"].to_numpy()
    return out


def _followers(texts: DataFrame, counts: np.ndarray, kind: np.dtype) -> np.ndarray:
    """How often each id follows each of the 256 most frequent ids, and any other (last column)."""
    vocabulary = len(counts)
    common = np.argsort(-counts, kind="stable")[:256]
    column = np.full(vocabulary, 256)
    column[common] = np.arange(len(common))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary * 257, np.int32)
        for batch in blocks(batches, 0):
            before, full = _stream(*_ids(batch.column(0), kind), vocabulary - 1)
            cells, n = np.unique(full * 257 + column[before], return_counts=True)
            total[cells] += n.astype(np.int32)
        some = np.flatnonzero(total)
        for part in np.array_split(some, len(some) // 1_000_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part].astype(np.int64))], names=["cell", "n"])

    found = texts.select("ids").mapInArrow(task, "cell int, n long").groupBy("cell").agg(F.sum("n").cast("float").alias("n")).toArrow()
    out = np.zeros(vocabulary * 257, np.float32)
    out[found["cell"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(-1, 257)


def _averaged(texts: DataFrame, model: AttentionModel, rate: float, repeats: int, kind: np.dtype, seed: int) -> AttentionModel:
    """Let each task learn from all of its texts, and average what the tasks have learnt: an
    embedding by how often a task adjusted it, other weights by the task's steps.

    Weights travel as rows of one width. They are added as whole numbers, so that the order
    in which tasks finish doesn't change the result."""
    width, unit = model.weights["embed"].shape[1], float(1 << 20)
    shared = texts.sparkSession.sparkContext.broadcast(model)
    names = [f"w{i}" for i in range(width)]

    def as_rows(weights: dict[str, np.ndarray]) -> np.ndarray:
        return np.concatenate([np.append(w.ravel(), np.zeros(-w.size % width, w.dtype)).reshape(-1, width) for w in weights.values()])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner(shared.value, rate, seed)
        for batch in blocks(batches, 0):
            stream = _stream(*_ids(batch.column(0), kind), learner.model.end)
            for _ in range(repeats):
                learner.learn(*stream)
        if learner.steps:
            rows = as_rows(learner.model.weights)
            times = np.append(learner.seen, np.full(len(rows) - len(learner.seen), learner.steps))
            some = np.flatnonzero(times)
            sums = np.rint(rows[some] * (times[some, None] * unit)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(times[some]), *(pa.array(c) for c in sums.T)], names=["at", "n", *names])

    found = texts.select("ids").mapInArrow(task, "at long, n long, " + ", ".join(f"{c} long" for c in names))
    found = found.groupBy("at").agg(*(F.sum(c).alias(c) for c in ["n", *names])).toArrow()
    rows = as_rows(model.weights)
    rows[found["at"].to_numpy()] = np.stack([found[c].to_numpy() for c in names], 1) / (found["n"].to_numpy()[:, None] * unit)
    weights, at = {}, 0
    for k, w in model.weights.items():
        size = -(-w.size // width)
        weights[k], at = rows[at : at + size].ravel()[: w.size].reshape(w.shape), at + size
    return AttentionModel(weights, model.classes, model.share, model.end)


def fit(texts: DataFrame, vocabulary: int, kind: np.dtype, classes: int = 64, width: int = 16, rounds: int = 4, rate: float = 0.01, seed: int = 3) -> AttentionModel:
    """Learn from every row of `texts` (columns `row` and `ids`). Each round takes another share
    of the rows, at a falling rate. Few texts are read several times."""
    counts = _id_counts(texts, vocabulary, kind)
    of = word_classes(_followers(texts, counts, kind), counts, classes)
    smooth = counts + 0.01
    share = np.log(smooth / np.bincount(of, smooth, classes)[of]).astype(np.float32)
    first = np.log(np.bincount(of, smooth, classes) / smooth.sum() + 1e-9).astype(np.float32)
    random = np.random.Generator(np.random.PCG64(seed))
    normal = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    model = AttentionModel({
        "embed": (random.standard_normal((vocabulary, width)) * 0.3).astype(np.float32), "place": normal(WINDOW, width) * 0.1,
        "query": normal(width, width), "key": normal(width, width), "value": normal(width, width) * 0.3,
        "hidden": normal(width, 2 * width), "output": normal(2 * width, classes) * 0.1, "bias": first,
    }, of, share, vocabulary - 1)
    repeats = int(np.clip(FEW_IDS / max(1, counts.sum()), 1, 16))
    for k in range(rounds if counts.any() else 0):
        some = texts.where(F.pmod(F.xxhash64("row"), F.lit(rounds)) == k)
        model = _averaged(some, model, rate * (1 - k / rounds), repeats, kind, seed + k)
    return model


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z in lower case, and the bounds of the texts' words."""
    words = texts.lower().words()
    return words.hashes().view(np.int64), words.first


def _word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs, by its hash."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 0):
            words, counts = np.unique(_words(Texts.of(batch.column(0)))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["item", "n"])

    return texts.mapInArrow(task, "item long, n long").groupBy("item").agg(F.sum("n").alias("n"))


def score(docs: DataFrame, tokenizer: str, training: Column | None = None, vocabulary: int = 50_257,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of `docs`, learning from the rows where `training` holds (all of them
    by default): id, `n_tokens` (words and the end), `n_known` (those seen in training),
    `train_tokens`, `base_score` (unigram words, add 0.5) and `score` (attention model), both
    log10 probabilities of the whole text.

    Counts, classes and attention weights come from all training rows. `tokenizer` is a
    `tokenizers` file that all executors can read. NULL and empty texts consist of the end
    alone. Repeated rows count and are scored each for itself. Without training rows every word
    is unknown."""
    spark, kind = docs.sparkSession, np.dtype(np.min_scalar_type(vocabulary - 1))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(training if training is not None else F.lit(True), F.lit(False)).alias("train"))
    words = stored(_word_counts(rows.where("train").select("text")), "word-counts")
    texts = rows.where("train").count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + texts, distinct + (texts > 0)
    frequent_from = total / FREQUENT_WORDS
    frequent = words.where(F.col("n") >= frequent_from).select("item", "n").toArrow().sort_by("item")
    known = spark.sparkContext.broadcast((frequent["item"].to_numpy(), frequent["n"].to_numpy()))
    floor = total + 0.5 * (distinct + 1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (items, numbers), subwords = known.value, byte_bpe(tokenizer)
        row = TaskContext.get().partitionId() << 40
        for batch in blocks(batches):
            hashes, first = _words(Texts.of(batch.column(1)))
            at = np.minimum(np.searchsorted(items, hashes), max(0, len(items) - 1))
            common = items[at] == hashes if len(items) else np.zeros(len(hashes), bool)
            logs = np.where(common, np.log10((numbers[at] if len(items) else 0) + 0.5), 0.0)
            ids, sizes = subwords.ids([byte_bpe_words(t or "") for t in batch.column(1).to_pylist()])
            ends = np.concatenate([[0], np.cumsum(sizes * kind.itemsize)]).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype(kind))])
            rest = np.concatenate([[0], np.cumsum(~common)])[first].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(batch.num_rows)), batch.column(0), batch.column(2), pa.array(np.diff(first)), pa.array(segment_sums(common.astype(np.int64), first)),
                 pa.array(segment_sums(logs, first)), packed, pa.ListArray.from_arrays(rest, pa.array(hashes[~common]))],
                names=["row", "id", "train", "words", "common", "logs", "ids", "rare"],
            )
            row += batch.num_rows

    id_type = docs.schema[id_col].dataType.simpleString()
    encoded = stored(rows.mapInArrow(encode, f"row long, id {id_type}, train boolean, words long, common long, logs double, ids binary, rare array<long>"), "encoded-texts")
    shared = spark.sparkContext.broadcast(fit(encoded.where("train").select("row", "ids"), vocabulary, kind))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 0):
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(shared.value.scores(*_ids(batch.column(0), kind)))], names=[*columns, "score"])

    columns = ["row", "id", "words", "common", "logs"]
    scored = stored(encoded.select("ids", *columns).mapInArrow(judge, f"row long, id {id_type}, words long, common long, logs double, score double"), "scored-texts")
    # the other words meet their counts in a join
    rare = encoded.select("row", F.explode("rare").alias("word"))
    rare = rare.join(words.where(F.col("n") < frequent_from).select("item", "n"), F.col("word") == F.col("item"), "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("n").alias("rare_known"))
    none = F.lit(0)
    n_tokens = F.col("words") + 1
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), n_tokens.alias("n_tokens"),
        (F.col("common") + F.coalesce("rare_known", none) + int(texts > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + float(np.log10(texts + 0.5)) - n_tokens * float(np.log10(floor))).alias("base_score"),
        "score",
    )
