"""The prefix tree of a collection of conversations: which openings they share, and how much
text a store or a cache saves by keeping each shared turn once.

Only hashes of turns and their sizes are shuffled. Every task files its conversations in
z-fast tries, batch by batch, and hands on one row per distinct prefix of a batch, so that
an opening shared by millions of conversations arrives as a few rows per task. Rows of equal
prefixes then add up to the nodes of the tree.

Sums over subtrees need no walk through the tree. Call the smallest conversation of a node
its owner: a conversation owns the nodes of its path from some depth on. What is saved below
a node are the turns of its conversations that lie in nodes owned by others, and its leaves
are owned by different conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.fat_trie import FatTrie, Path
from strata.llm.storage import stored
from strata.operators.keys import salted_left_join

ROOT = bytes(16)

#: Longer conversations are handled in pieces of so many turns.
PIECE = 4096

#: Turns in one trie.
BATCH = 200_000

PATHS = pa.schema([
    ("id", pa.int64()), ("above", pa.int64()), ("last", pa.bool_()), ("prefixes", pa.list_(pa.binary())),
    ("before", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
])
PREFIXES = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("before", pa.int64()), ("size", pa.int64()),
    ("id", pa.int64()), ("members", pa.int64()), ("ends", pa.int64()),
])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))


def _batches(rows: Iterable[tuple], schema: pa.Schema, count: int) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(islice(rows, count)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)


def _paths(piece: int):
    """Chain the hashes of each conversation's turns to hashes of its prefixes."""

    def pieces(key: int, turns: Iterator[tuple]) -> Iterator[tuple]:
        above, prefixes, before, sizes = 0, [ROOT], [0], [0]
        for _, digest, size in turns:
            if digest is None:  # stands for the conversation itself
                continue
            if len(prefixes) > piece:
                yield key, above, False, prefixes, before, sizes
                above, prefixes, before, sizes = above + piece, prefixes[-1:], before[-1:], sizes[-1:]
            before.append(before[-1] + sizes[-1])
            sizes.append(size)
            prefixes.append(hashlib.blake2b(prefixes[-1] + digest, digest_size=16).digest())
        yield key, above, True, prefixes, before, sizes

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), key=lambda row: row[0])
        yield from _batches((path for key, turns in groups for path in pieces(key, turns)), PATHS, 1000)

    return run


def _filed(batch: int):
    """File paths in tries of some `batch` turns and hand on their prefixes."""

    def prefixes(paths: Iterator[tuple]) -> Iterator[tuple]:
        trie, turns = FatTrie(), 0
        for key, above, last, *path in paths:
            trie.insert(Path(above, *path), key, last)
            turns += len(path[0])
            if turns >= batch:
                yield from trie.expand()
                trie, turns = FatTrie(), 0
        yield from trie.expand()

    return lambda batches: _batches(prefixes(_rows(batches)), PREFIXES, 10_000)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, which come in order."""

    def digest(ids: Iterator[tuple]) -> str:
        out, between = hashlib.sha256(), ""
        for _, key in ids:
            out.update(f"{between}{key}".encode())
            between = ","
        return out.hexdigest()

    rows = ((node, digest(ids)) for node, ids in groupby(_rows(batches), key=lambda row: row[0]))
    yield from _batches(rows, pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]), 10_000)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, piece: int = PIECE, batch: int = BATCH) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) of the conversations in
    `turns` (`conv_id`, `turn`, `role`, `text`), from the empty one at depth 0.

    `conv_id` is the smallest conversation that starts so (the node's last turn is its turn
    number `depth`), `parent_conv_id` that of the node above (NULL at the root), `n_convs`
    counts the conversations, `n_children` the nodes right below, `n_leaves` the childless
    nodes in the subtree, a childless node itself included. `saved_bytes` adds up, over the
    subtree, the UTF-8 bytes of each node's last text times the conversations but one.
    `ends_sha256` is a digest of the ids of the conversations that end there, ascending and
    comma-joined.

    `conversations` names conversations without turns as well, if given. Turns are read by
    `turn`, NULL first, then by role and a hash of the text. A NULL role or text is empty;
    rows without a `conv_id` are left out. Repeated rows are repeated turns. No
    conversations give no rows, not even a root; other columns are ignored."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.length(role), F.lit(":"), role, text).cast("binary")
    steps = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("id"), F.lit(1).alias("kind"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.unhex(F.substring(F.sha2(content, 256), 1, 32)).alias("digest"), F.octet_length(text).cast("long").alias("size"),
    )
    if conversations is not None:
        alone = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("id"), F.lit(0).alias("kind"))
        steps = steps.unionByName(alone.distinct(), allowMissingColumns=True)
    steps = steps.repartition("id").sortWithinPartitions("id", "kind", "turn", "role", "digest").select("id", "digest", "size")
    paths = stored(
        steps.mapInArrow(_paths(piece), "id long, above long, last boolean, prefixes array<binary>, before array<long>, sizes array<long>"),
        "conversation-paths",
    )

    parts = paths.mapInArrow(_filed(batch), "node binary, parent binary, depth long, before long, size long, id long, members long, ends long")
    nodes = stored(
        parts.groupBy("node", "parent", "depth", "before", "size").agg(F.min("id").alias("id"), F.sum("members").alias("members"), F.sum("ends").alias("ends")),
        "trie-nodes",
    )

    # bytes of each conversation in nodes that others own, and whether it owns a leaf
    owners = nodes.groupBy("id").agg(F.min("before").alias("shared"), F.max((F.col("ends") == F.col("members")).cast("int")).alias("leaf"))
    totals = paths.where("last").select("id", (F.element_at("before", -1) + F.element_at("sizes", -1)).alias("total"))
    members = totals.join(owners, "id", "left").select("id", F.coalesce("shared", "total").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    steps = paths.join(members, "id").select("above", "shared", "leaf", F.posexplode(F.arrays_zip("prefixes", "before")).alias("at", "step"))
    below = steps.where("at > 0 OR above = 0").select(
        F.col("step.prefixes").alias("node"), F.lit(0).alias("children"), "leaf", F.greatest(F.col("shared") - F.col("step.before"), F.lit(0)).alias("saved")
    ).where("leaf > 0 OR saved > 0")
    children = nodes.where("parent IS NOT NULL").select(F.col("parent").alias("node"), F.lit(1).alias("children"), F.lit(0).alias("leaf"), F.lit(0).alias("saved"))
    sums = below.unionByName(children).groupBy("node").agg(*(F.sum(c).alias(c) for c in ("children", "leaf", "saved")))

    ends = paths.where("last").select(F.element_at("prefixes", -1).alias("node"), "id")
    digests = ends.repartition("node").sortWithinPartitions("node", "id").mapInArrow(_digests, "node binary, ends_sha256 string")
    found = stored(nodes.join(sums, "node", "left").join(digests, "node", "left"), "trie")
    parents = found.select(F.col("node").alias("above_node"), F.col("id").alias("parent_conv_id"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return salted_left_join(found, parents, "parent", "above_node", salt_source=F.col("node")).select(
        F.col("id").alias("conv_id"), "depth", "parent_conv_id", F.col("members").alias("n_convs"), count("children").alias("n_children"),
        count("leaf").alias("n_leaves"), count("saved").alias("saved_bytes"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
