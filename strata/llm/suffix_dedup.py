"""Removes repeated passages: every byte of a string of a given length that also starts
earlier in the corpus.

Sorting every suffix of a corpus would move it many times over, so only places that can
repeat are looked at. Each string of `length` bytes is filed under the smallest hash of the
short grams in it, its anchor. Neighbouring strings mostly share one, and equal strings always
do; strings under an anchor that occurs once are unique. What is left are sections, runs of
strings with one anchor:

1. equal sections are repeats of the earliest of them as a whole;
2. sections that share an anchor but differ can still repeat in part. Tasks sort the suffixes
   of many of them at once; neighbours with a common prefix of `length` bytes are equal strings.
   The sections of very frequent anchors are spread over tasks, and the earliest of their equal
   strings then meet those of other tasks by their hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.kernels import BLOCK_BYTES, RangeHashes, Texts, blocks
from strata.llm.storage import matching, passes, sieve, stored
from strata.llm.suffix_arrays import common_prefixes, suffix_array

#: An anchor with more different sections than this is compared by several tasks.
COMMON_ANCHOR = 1000


def _sections(texts: Texts, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(document, first string, last string, hash of the anchor, hash of the section) of all
    sections; strings are told by their start."""
    data, size = texts.data, len(texts.data)
    none = np.zeros(0, np.int64)
    if size < length:
        return none, none, none, none, none
    hashes = RangeHashes(data)
    at = np.arange(size - gram + 1)
    value, place, span = hashes.of(at, at + gram), at.astype(np.int32), 1
    wanted = length - gram + 1  # grams in a string

    def earlier_minimum(shift: int) -> None:
        nonlocal value, place
        left, right = value[:-shift], value[shift:]
        better = right < left
        value, place = np.where(better, right, left), np.where(better, place[shift:], place[:-shift])

    while span * 2 <= wanted:
        earlier_minimum(span)
        span *= 2
    if wanted > span:
        earlier_minimum(wanted - span)
    start = np.arange(len(place))
    document = np.searchsorted(texts.offsets, start, side="right") - 1
    start = start[start + length <= texts.offsets[document + 1]]
    if not len(start):
        return none, none, none, none, none
    document, anchor = document[start], place[start]
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (document[1:] != document[:-1])))
    last = start[np.append(new[1:], len(start)) - 1]
    first, anchor = start[new], anchor[new].astype(np.int64)
    return document[new], first, last, hashes.of(anchor, anchor + gram).view(np.int64), hashes.of(first, last + length).view(np.int64)


def _anchors(texts: DataFrame, length: int, gram: int) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            anchors, counts = np.unique(_sections(Texts.of(batch.column(1)), length, gram)[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(counts)], names=["anchor", "n"])

    return texts.mapInArrow(task, "anchor long, n long")


def _places(texts: DataFrame, length: int, gram: int, shared: Broadcast) -> DataFrame:
    """The sections whose anchors pass the sieve `shared`: anchor, content hash, document id,
    first string and number of strings."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            t = Texts.of(batch.column(1))
            found = _sections(t, length, gram)
            held = passes(shared, found[3])
            document, first, last, anchor, content = (column[held] for column in found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(content), batch.column(0).take(pa.array(document)), pa.array((first - t.offsets[document]).astype(np.int32)),
                 pa.array((last - first + 1).astype(np.int32))],
                names=["anchor", "content", "id", "first", "strings"],
            )

    return texts.mapInArrow(task, "anchor long, content long, id long, first int, strings int")


def _equal_strings(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """(content hash, document id, start, whether it starts later than an equal one) of all
    strings in some pieces `(anchor, id, first, piece)`, from their sorted suffixes."""
    t, ids, firsts = Texts.of(batch.column(3)), batch.column(1).to_numpy(), batch.column(2).to_numpy()
    order = suffix_array(t.data, length)
    equal = common_prefixes(t.data, order, length) >= length
    piece = np.searchsorted(t.offsets, order, side="right") - 1
    whole = order + length <= t.offsets[piece + 1]  # else it runs into the next piece
    group, order, piece = np.cumsum(~equal)[whole], order[whole], piece[whole]
    start = firsts[piece] + order - t.offsets[piece]
    by = np.lexsort((start, ids[piece], group))
    later = np.append(False, group[by][1:] == group[by][:-1]) if len(by) else np.zeros(0, bool)
    content = RangeHashes(t.data).of(order[by], order[by] + length).view(np.int64)
    return content, ids[piece[by]], start[by], later


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join and cut sorted batches so that the pieces of one anchor stay together."""
    held: list[pa.RecordBatch] = []
    for batch in blocks(batches, 3):
        held.append(batch)
        if sum(b.column(3).nbytes for b in held) < BLOCK_BYTES:
            continue
        rows = pa.concat_batches(held)
        anchors = rows.column(0).to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1]))
        if cut:
            yield rows.slice(0, cut)
        held = [rows.slice(cut)]
    if held:
        yield pa.concat_batches(held)


def _partial_repeats(texts: DataFrame, open_sections: DataFrame, length: int) -> DataFrame:
    """Runs `(id, first, strings)` of repeated strings among sections `(anchor, id, first,
    strings, common)` that share an anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            t, lists = Texts.of(batch.column(1)), batch.column(2)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            anchor, first, strings, common = (lists.flatten().field(k) for k in range(4))
            begin = t.offsets[owner] + first.to_numpy()
            pieces = [t.data[a : a + n + length - 1].tobytes() for a, n in zip(begin, strings.to_numpy(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [anchor, batch.column(0).take(pa.array(owner)), first, pa.array(pieces, pa.binary()), common], names=["anchor", "id", "first", "piece", "common"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All strings of an anchor are here: give out the repeated ones as runs."""
        for batch in _whole_anchors(batches):
            _, ids, starts, later = _equal_strings(batch, length)
            ids, starts = ids[later], starts[later]
            by = np.lexsort((starts, ids))
            ids, starts = ids[by], starts[by]
            new = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + 1))) if len(ids) else by
            runs = starts[np.append(new[1:], len(starts)) - 1] - starts[new] + 1 if len(ids) else starts
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[new]), pa.array(starts[new].astype(np.int32)), pa.array(runs.astype(np.int32))], names=["id", "first", "strings"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Other tasks hold strings of the same anchor: give out all, with their hashes."""
        for batch in blocks(batches, 3):
            content, ids, starts, later = _equal_strings(batch, length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(content), pa.array(ids), pa.array(starts.astype(np.int32)), pa.array(later)], names=["content", "id", "start", "repeat"])

    per_document = stored(open_sections.groupBy("id").agg(F.collect_list(F.struct("anchor", "first", "strings", "common")).alias("places")), "open-sections")
    held = matching(texts, per_document, "id").join(per_document, "id").select("id", "text", "places")
    pieces = stored(held.mapInArrow(cut, "anchor long, id long, first int, piece binary, common boolean"), "pieces")
    rare = pieces.where("NOT common").repartition("anchor").sortWithinPartitions("anchor")
    settled = rare.mapInArrow(settle, "id long, first int, strings int")

    frequent = pieces.where("common").repartition("anchor", "id")
    strings = stored(frequent.mapInArrow(compare, "content long, id long, start int, repeat boolean"), "strings")
    fresh = strings.where("NOT repeat")
    earliest = fresh.groupBy("content").agg(F.min(F.struct("id", "start")).alias("at")).select("at.id", "at.start")
    later = fresh.join(earliest, ["id", "start"], "left_anti")
    return settled.unionByName(strings.where("repeat").unionByName(later).select("id", F.col("start").alias("first"), F.lit(1).alias("strings")))


def repeated_passages(docs: DataFrame, length: int = 100, gram: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of strings of `length` bytes that also start earlier, in a document with a smaller
    id or earlier in the same one: `(id, first, strings)`, where `strings` of them start one
    byte after the other from byte `first` on. Runs may overlap."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(F.octet_length("text") >= length)
    anchors = _anchors(texts, length, gram).groupBy("anchor").agg(F.sum("n").alias("n"))
    shared = stored(anchors.where("n > 1").select("anchor"), "shared-anchors")
    # most sections stand alone; the sieve leaves them where they are
    places = stored(matching(_places(texts, length, gram, sieve(shared, "anchor")), shared, "anchor"), "shared-sections")

    first = F.min(F.struct("id", "first"))
    contents = places.groupBy("anchor", "content", "strings").agg(first.alias("at"))
    contents = stored(contents.select("anchor", "strings", "at.id", "at.first"), "distinct-sections")
    whole = places.join(contents.select("id", "first"), ["id", "first"], "left_anti").select("id", "first", "strings")
    several = contents.groupBy("anchor").count().where("count > 1")
    several = several.select("anchor", (F.col("count") > COMMON_ANCHOR).alias("common"))
    open_sections = contents.join(several, "anchor")
    return whole.unionByName(_partial_repeats(texts, open_sections, length))


def remove_repeated_passages(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `kept` (the bytes that are left), `n_bytes` of the text,
    `n_removed`, `n_spans` (maximal removed runs) and `kept_sha256` in lower-case hex.

    Texts are compared as UTF-8 bytes, so `kept` can begin or end within a character. Strings are
    judged on the input, not on what is left. NULL counts as empty; texts under `length` bytes stay
    whole. Ids are integers; of rows that repeat an id, equal strings at one place count once."""
    runs = repeated_passages(docs, length, id_col=id_col, text_col=text_col)
    cuts = runs.groupBy("id").agg(F.collect_list(F.struct("first", "strings")).alias("cuts"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            rows = []
            for text, cuts in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2), strict=True):
                text = text or b""
                edges = np.zeros(len(text) + 1, np.int32)
                if cuts.is_valid:
                    first, strings = (cuts.values.field(k).to_numpy() for k in range(2))
                    np.add.at(edges, first, 1)
                    np.add.at(edges, first + strings + length - 1, -1)
                gone = np.cumsum(edges)[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((kept, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(cuts, "id", "left").select("id", "text", "cuts")
    out = rows.mapInArrow(task, "id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return out.withColumnRenamed("id", id_col)
