"""Token ids of a corpus in compressed shards with random access.

Documents are sorted by id over the shards and cut into blocks. Each block is compressed by
Re-Pair: frequent pairs of neighbouring ids are replaced by new symbols, again and again, and
the pairs are stored as rules with the number of ids each symbol stands for. No rule crosses
the end of a document, so one document is read by expanding its own symbols.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.kernels import blocks
from strata.llm.subwords import byte_bpe, byte_bpe_words, take_runs

_SLOTS = 18  # bits


@dataclass
class Grammar:
    """`symbols` below `first` are ids; symbol `first + r` stands for the pair `rules[r]`
    and for `lengths[r]` ids."""

    symbols: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    first: int

    @classmethod
    def of(cls, ids: np.ndarray, first: int, end: int, least: int = 8) -> Grammar:
        """Compress ids below `first`. A round replaces every pair that occurs `least` times
        or more, the more frequent one where two overlap, but never the id `end`. Rounds go on
        until no pair is left to replace."""
        x = ids.astype(np.int32)
        lengths, rules = np.ones(first, np.int64), [np.zeros((0, 2), np.int64)]
        # places whose pair may occur often; a pair of old symbols never becomes more frequent
        live = np.ones(len(x), bool)
        exact = False
        while True:
            at = np.flatnonzero(live[:-1])
            one, two = x[at], x[at + 1]
            inside = (one != end) & (two != end)
            live[at[~inside]] = False
            at, pair = at[inside], one[inside].astype(np.int64) << 32 | two[inside]
            if exact:
                holder, slot = np.unique(pair, return_inverse=True)
            else:
                slot = (pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOTS)).astype(np.int64)
                often = np.bincount(slot, minlength=1 << _SLOTS)[slot] >= least
                live[at[~often]] = False
                at, pair, slot = at[often], pair[often], slot[often]
                holder = np.zeros(1 << _SLOTS, np.int64)
                holder[slot] = pair  # one pair per slot; the others get their turn later
            held = np.flatnonzero(holder[slot] == pair)
            at, slot = at[held], slot[held]
            weight = np.bincount(slot, minlength=len(holder))[slot]
            often = weight >= least
            live[at[~often]] = False
            at, slot, weight = at[often], slot[often], weight[often]
            follows = np.diff(at, prepend=-2) == 1
            before = np.where(follows, np.append(0, weight)[:-1], 0)
            after = np.where(np.append(follows, False)[1:], np.append(weight, 0)[1:], 0)
            # of neighbours that are equally frequent, every other one
            place = np.arange(len(at))
            even = (place - np.maximum.accumulate(np.where(weight != before, place, 0))) % 2 == 0
            taken = (weight >= after) & (weight >= before) & even
            used = np.flatnonzero(np.bincount(slot[taken], minlength=len(holder)) >= least)
            if not len(used):
                if exact:
                    break
                exact = True
                continue
            number = np.full(len(holder), -1, np.int32)
            number[used] = len(lengths) + np.arange(len(used))
            taken &= number[slot] >= 0
            added = np.stack([holder[used] >> 32, holder[used] & 0xFFFFFFFF], 1)
            rules.append(added)
            lengths = np.concatenate([lengths, lengths[added].sum(1)])
            gone = at[taken]
            x[gone] = number[slot[taken]]
            live[gone] = True
            live[np.maximum(gone - 1, 0)] = True
            keep = np.ones(len(x), bool)
            keep[gone + 1] = False
            x, live = x[keep], live[keep]
        return cls(x, np.concatenate(rules).astype(np.int32), lengths[first:].astype(np.int32), first)

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that some symbols stand for."""
        sizes = self.sizes(np.arange(self.first + len(self.rules))).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        table = np.zeros(int(sizes.sum()), np.int32)
        table[: self.first] = np.arange(self.first)
        at = 0
        while at < len(self.rules):
            # rules that only use symbols spelled out before
            ready = self.rules[at:].max(1) < self.first + at
            some = np.arange(at, len(self.rules) if ready.all() else at + int(np.argmin(ready)))
            parts = self.rules[some].ravel()
            begin = starts[self.first + at]
            found = take_runs(table, starts[parts], sizes[parts])
            table[begin : begin + len(found)] = found
            at += len(some)
        return take_runs(table, starts[symbols], sizes[symbols])

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        return np.concatenate([np.ones(self.first, np.int32), self.lengths])[symbols]


_SCHEMA = "shard int, before long, tokens long, id_limit int, doc_ids array<long>, symbol_counts array<int>, symbols binary, rules binary, lengths binary"


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = 0, id_limit: int = 65_536,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text with the `tokenizers` file `tokenizer`, add the id `end` to each, and
    write the shards to the new folder `path`, in ascending order of document ids.

    NULL and empty texts hold the end id alone; rows that repeat an id follow each other."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, before, shard = byte_bpe(tokenizer), 0, TaskContext.get().partitionId()
        for batch in blocks(batches):
            ids, sizes = words.ids([byte_bpe_words(t) if t else [] for t in batch.column(1).to_pylist()])
            whole = np.insert(ids, np.cumsum(sizes), end)
            # an `end` inside a text is no boundary: count symbols by where each document's ids stop
            grammar = Grammar.of(whole, id_limit, end)
            stops = np.cumsum(grammar.sizes(grammar.symbols))
            counts = np.diff(np.searchsorted(stops, np.cumsum(sizes + 1)) + 1, prepend=0)
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "before": before, "tokens": len(whole), "id_limit": id_limit,
                "doc_ids": batch.column(0).to_pylist(), "symbol_counts": counts.tolist(),
                "symbols": _packed(grammar.symbols), "rules": _packed(grammar.rules), "lengths": _packed(grammar.lengths),
            }], schema=schema)
            before += len(whole)

    schema = pa.schema([("shard", pa.int32()), ("before", pa.int64()), ("tokens", pa.int64()), ("id_limit", pa.int32()),
                        ("doc_ids", pa.list_(pa.int64())), ("symbol_counts", pa.list_(pa.int32())),
                        ("symbols", pa.binary()), ("rules", pa.binary()), ("lengths", pa.binary())])
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(task, _SCHEMA).write.parquet(path)


def _packed(values: np.ndarray) -> bytes:
    """Little-endian 32-bit integers as four planes of bytes, which compress well."""
    return values.astype("<u4").reshape(-1).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1).astype(np.int32)


def read_tokens(shards: DataFrame) -> DataFrame:
    """One row per document of the shards that `write_tokens` wrote: `doc_id`, `start` (ids of
    all documents before it), `n_tokens` and `ids_crc32` (of its ids as little-endian unsigned
    32-bit integers), both with the end id."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grammar = Grammar(_unpacked(row["symbols"]), _unpacked(row["rules"]).reshape(-1, 2), _unpacked(row["lengths"]), row["id_limit"])
                ids = grammar.expand(grammar.symbols).astype("<u4")
                passed = np.concatenate([[0], np.cumsum(grammar.sizes(grammar.symbols), dtype=np.int64)])
                bounds = passed[np.concatenate([[0], np.cumsum(row["symbol_counts"])])]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + bounds[:-1]), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # a window over one row per shard: the ids of all shards before it
    totals = shards.groupBy("shard").agg(F.sum("tokens").alias("total"))
    starts = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("first"))
    rows = shards.join(F.broadcast(starts), "shard").withColumn("start", F.col("first") + F.col("before"))
    return rows.mapInArrow(task, "doc_id long, start long, n_tokens long, ids_crc32 long")
