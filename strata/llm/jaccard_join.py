"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Signatures follow PartEnum. Sets of at least the wanted similarity differ in a bounded
number of features. The feature domain is cut into so many partitions that two such sets
differ at most once in one of them; leaving out each third of a partition in turn gives
signatures of which the two sets share one. Sizes are cut into bands, since the bound
depends on the size.

Only sets that can have a partner at all leave signatures. In order of their hashes, similar
sets share some of their first features, so a set that shares too few of these with others
is similar to none.

A group of sets that share a signature isn't expanded into pairs. Its members are compared
with its most typical set, the one that shares most signatures with others, and then with
what is left of the group until only sets of one component, or compared ones, remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.graphs import components
from strata.llm.kernels import BLOCK_BYTES, Texts, blocks, mix
from strata.llm.storage import matching, passes, sieve, stored

_BAND_GROWTH = 1.4

#: Bytes of text whose sets are made at once; Python processes keep the memory of their arrays.
_SET_BYTES = BLOCK_BYTES // 4

PARITIES = [f"odd{k}" for k in range(4)]


def shingles(texts: Texts, words: int) -> list[np.ndarray]:
    """Per document the sorted distinct 64-bit hashes of its word n-grams, A-Z in lower
    case. A document with fewer words has one feature, its whole sequence; without words none."""
    found = texts.lower().words()
    if not len(found):
        return [np.zeros(0, np.uint64)] * (len(found.first) - 1)
    each = found.hashes()
    grams = np.zeros(max(0, len(each) - words + 1), np.uint64)
    for k in range(words):
        grams = mix(grams * np.uint64(3) + each[k : k + len(grams)], k)
    out = []
    for begin, end in zip(found.first[:-1], found.first[1:], strict=True):
        if end - begin >= words:
            out.append(np.unique(grams[begin : end - words + 1]))
            continue
        whole = np.zeros(min(1, end - begin), np.uint64)
        for k in range(end - begin):
            whole = mix(whole * np.uint64(3) + each[begin + k], k)
        out.append(whole)
    return out


@lru_cache(maxsize=100_000)
def _bands(size: int, similarity: float) -> tuple[tuple[int, int], ...]:
    """(band, number of partitions) for each size band in which a set of `size` features
    must leave signatures: its own, and the next one if a larger partner can be there."""
    low, band, out = 1, 0, []
    while low <= size / similarity + 1e-9:
        high = max(low, int(low * _BAND_GROWTH))
        if high >= size:
            apart = int((1 - similarity) / (1 + similarity) * 2 * high + 1e-9)
            out.append((band, apart // 2 + 1))
        low, band = high + 1, band + 1
    return tuple(out)


def signatures(features: np.ndarray, similarity: float) -> np.ndarray:
    """PartEnum signatures of one set. Sets too small to be similar without being equal
    need none."""
    if len(features) + 1 < 1 / (1 - similarity) - 1e-9:
        return features[:0]
    third = ((features >> np.uint64(40)) % np.uint64(3)).astype(np.int64)
    values, out = mix(features, 11), []
    for band, partitions in _bands(len(features), similarity):
        cells = np.zeros((partitions, 3), np.uint64)
        np.add.at(cells.reshape(-1), (features % np.uint64(partitions)).astype(np.int64) * 3 + third, values)
        rest = cells.sum(1, dtype=np.uint64)[:, None] - cells
        name = np.arange(partitions * 3, dtype=np.uint64).reshape(-1, 3) + np.uint64(band << 40)
        out.append(mix(rest + mix(name, 12), 13).ravel())
    return np.concatenate(out)


def parities(features: np.ndarray, parts: int = 256) -> np.ndarray:
    """For each of some parts of the feature domain (a power of two, at least 8), whether the
    set has an odd number of its features, packed into bytes. Every feature in which two sets
    differ flips one bit, so they differ in at least as many features as bits."""
    part = (mix(features, 14) & np.uint64(parts - 1)).astype(np.int64)
    return np.packbits((np.bincount(part, minlength=parts) & 1).astype(np.uint8))


def _sketch(features: np.ndarray) -> bytes:
    """Parities in proportion to the size, for sets in which 256 of them tell too little."""
    return parities(features, 1 << (len(features).bit_length() - 1)).tobytes() if len(features) >= 512 else b""


def _apart(x: bytes, y: bytes) -> int:
    """In how many features two sets differ at least, by their sketches. The longer one is
    folded to the length of the other."""
    one, two = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    if not len(one):
        return 0
    while len(two) > len(one):
        two = two[: len(two) // 2] ^ two[len(two) // 2 :]
    return int(np.bitwise_count(one ^ two).sum())


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """Per row: id, set size, a 128-bit key of the set, its parities and its sketch."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, size=_SET_BYTES):
            sets = shingles(Texts.of(batch.column(1)), words)
            keys = [mix(s, 21).sum(dtype=np.uint64).tobytes() + mix(s, 22).sum(dtype=np.uint64).tobytes() for s in sets]
            odd = np.stack([parities(s).view(np.int64) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), *map(pa.array, odd.T),
                 pa.array([_sketch(s) for s in sets], pa.binary())],
                names=["id", "size", "set", *PARITIES, "sketch"],
            )

    return docs.mapInArrow(task, f"id long, size long, set binary, {' long, '.join(PARITIES)} long, sketch binary")


def least_common(size: int, similarity: float) -> int:
    """How many features a set of `size` has in common with any similar one, at least."""
    return -(-round(similarity * 1000) * size // 1000)


def first_features(features: np.ndarray, similarity: float) -> np.ndarray:
    """The features with the smallest hashes, so many that similar sets share at least
    `1 + least_common(size) // 20` of them, whichever of the two has that size."""
    size = len(features)
    return features[: size - least_common(size, similarity) + 1 + size // 20]


def _with_partners(docs: DataFrame, rows: DataFrame, words: int, similarity: float) -> DataFrame:
    """The `id` of every text that can be similar to another one of `docs`; `rows` has the
    sizes of the sets."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, size=_SET_BYTES):
            marks = [first_features(s, similarity) >> np.uint64(16) for s in shingles(Texts.of(batch.column(1)), words)]
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(marks)), [len(m) for m in marks])))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(marks).view(np.int64)), ids], names=["mark", "id"])

    marks = docs.mapInArrow(task, "mark long, id long")
    shared = marks.withColumn("holders", F.count("*").over(Window.partitionBy("mark"))).where("holders > 1")
    least = F.ceil(F.lit(round(similarity * 1000)) * F.col("size") / 1000)
    found = rows.select("id", "size").join(shared.groupBy("id").agg(F.count("*").alias("shared")), "id")
    return found.where(F.col("shared") >= 1 + F.floor(least / 20)).select("id").distinct()


def _signed(docs: DataFrame, words: int, similarity: float, shared: Broadcast | None = None) -> DataFrame:
    """`(mark, id)` for every signature of every text. A sieve leaves out most marks that
    only one set has, before they reach a shuffle."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, size=_SET_BYTES):
            # 48 bits of a signature shuffle in fewer bytes; marks that clash only add a comparison
            marks = [signatures(s, similarity) >> np.uint64(16) for s in shingles(Texts.of(batch.column(1)), words)]
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(m) for m in marks])
            found = np.concatenate(marks).view(np.int64)
            if shared is not None:
                held = passes(shared, found)
                ids, found = ids[held], found[held]
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(ids, pa.int64())], names=["mark", "id"])

    return docs.mapInArrow(task, "mark long, id long")


def _possible(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs `(a, b)` whose sketches allow the similarity."""
    most = (1 - similarity) / (1 + similarity)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.array([_apart(x, y) for x, y in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)], np.int64)
            near = apart <= most * batch.column(2).to_numpy() + 1e-6
            yield batch.select(["a", "b"]).filter(pa.array(near))

    one = sets.select(F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("sketch").alias("x"))
    two = sets.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("sketch").alias("y"))
    both = pairs.join(one, "a").join(two, "b").select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), "x", "y")
    return both.mapInArrow(task, "a long, b long")


def _verified(pairs: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs `(a, b)` of ids that are as similar as wanted, from their whole texts."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 2, _SET_BYTES):
            left, right = (shingles(Texts.of(batch.column(k)), words) for k in (2, 3))
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right, strict=True)])
            union = np.array([len(x) + len(y) for x, y in zip(left, right, strict=True)]) - common
            alike = common * 1000 >= np.round(similarity * 1000) * union
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(alike)], names=["a", "b", "alike"])

    ends = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "pair-ends")
    texts = matching(docs, ends, "id")
    one, two = texts.select(F.col("id").alias("a"), F.col("text").alias("x")), texts.select(F.col("id").alias("b"), F.col("text").alias("y"))
    both = pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y")
    return both.mapInArrow(task, "a long, b long, alike boolean")


def similar_documents(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of `docs`: its id, `n_shingles` (the size of its set of word n-grams)
    and `component_id`, the smallest id reachable through links between documents whose sets
    have at least the Jaccard `similarity` (to three decimals).

    NULL, empty and blank texts have size 0 and link with nothing, not even each other.
    Equal sets are one set from the start, so copies cost nothing further. Ids are integers;
    rows that repeat an id are taken for one document. Other columns are ignored."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = stored(_describe(texts, words), "shingle-sets")
    sets = stored(rows.where("size > 0").groupBy("set").agg(F.min("id").alias("first")), "distinct-sets")
    copies = stored(rows.select("id").join(sets.select(F.col("first").alias("id")), "id", "left_anti"), "copied-sets")
    single = matching(texts, copies, "id", "left_anti")
    single = matching(single, stored(_with_partners(single, rows, words, similarity), "possible-partners"), "id")

    # signatures are made twice, which is cheaper than keeping and moving them all
    repeated = _signed(single, words, similarity).groupBy("mark").agg(F.count("*").alias("holders")).where("holders > 1")
    members = stored(_signed(single, words, similarity, sieve(repeated, "mark")).distinct(), "shared-signatures")
    known = stored(matching(rows, stored(members.select("id").distinct(), "typical-ids"), "id").dropDuplicates(["id"]), "typical-sets")
    roots = _connected(_groups(members, known), known, texts, words, similarity)
    of_set = sets.join(roots, sets["first"] == roots["node"], "left").select(
        F.col("set").alias("of_set"), F.coalesce("component", "first").alias("component")
    )
    return rows.join(of_set, rows["set"] == F.col("of_set"), "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"),
    )


def _groups(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Signature groups `(mark, id, size, fame, root)` with parities, from `(mark, id)`. Of the
    groups with the same members, which similar sets leave in great number, one is kept."""
    who = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"who{k}") for k in range(2)]
    kinds = members.groupBy("mark").agg(F.count("*").alias("holders"), *who).where("holders > 1")
    kinds = stored(kinds.groupBy("holders", "who0", "who1").agg(F.min("mark").alias("mark"), F.count("*").alias("times")), "signature-kinds")
    held = stored(members.join(kinds.select("mark", (F.col("holders") * F.col("times")).alias("weight")), "mark"), "group-members")
    famous = held.groupBy("id").agg(F.sum("weight").alias("fame")).join(sets.select("id", "size", *PARITIES), "id")
    return stored(held.select("mark", "id").join(famous, "id").select("mark", "id", "size", "fame", F.col("id").alias("root"), *PARITIES), "signature-groups")


def _connected(groups: DataFrame, sets: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """`(node, component)` of all sets that are similar to others in their signature groups
    `(mark, id, size, fame, root)`; `root` is the component known so far. Only pairs whose
    sizes, parities and sketches (in `sets`) allow the similarity are compared.

    Each pass compares every group's members with its most typical ones, its hubs: one in the
    first pass, then up to 64, 4096 and so on, and only with sets that aren't connected to them yet. Hubs leave the group, having met all members.
    What is left needs no comparison once it lies in one component, so a group that is alike
    takes one pass, and only sets that stay apart meet each other one by one."""
    links, compared, hubs_each = None, None, 1
    roots = groups.select(F.col("id").alias("node"), F.col("id").alias("component")).limit(0)
    while not groups.isEmpty():
        best = F.max(F.struct("fame", (-F.col("id")).alias("id"), "size", "root", *PARITIES))
        hubs = groups.groupBy("mark", F.pmod(F.xxhash64("id"), F.lit(hubs_each)).alias("part")).agg(best.alias("best"))
        hubs = hubs.select(F.col("mark").alias("hub_mark"), (-F.col("best.id")).alias("hub"), F.col("best.size").alias("hub_size"), F.col("best.root").alias("hub_root"),
                           *(F.col(f"best.{k}").alias(f"hub_{k}") for k in PARITIES))
        hubs, hubs_each = stored(hubs, "hubs"), hubs_each * 64
        same = F.col("mark") == F.col("hub_mark")
        fits = F.least("size", "hub_size") >= F.lit(similarity) * F.greatest("size", "hub_size") - 1e-6
        bits = sum((F.bit_count(F.col(k).bitwiseXOR(F.col(f"hub_{k}"))) for k in PARITIES), F.lit(0))
        near = bits <= F.lit((1 - similarity) / (1 + similarity)) * (F.col("size") + F.col("hub_size")) + 1e-6
        pairs = groups.join(hubs, same & (F.col("root") != F.col("hub_root")) & fits & near)
        pairs = pairs.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        compared = pairs if compared is None else compared.unionByName(pairs)
        likely = stored(_possible(pairs, sets, similarity), "likely-pairs")
        met = stored(_verified(likely, texts, words, similarity), "compared-pairs")
        found = met.where("alike").select("a", "b")
        roots = components(found if links is None else links.unionByName(found))
        links = roots.select(F.col("node").alias("a"), F.col("component").alias("b"))
        left = groups.join(hubs, same & (F.col("id") == F.col("hub")), "left_anti")
        left = left.drop("root").join(roots, left["id"] == roots["node"], "left").withColumn("root", F.coalesce("component", "id"))
        several = left.groupBy("mark").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        groups = stored(left.join(several.select("mark"), "mark").select("mark", "id", "size", "fame", "root", *PARITIES), "signature-groups")
    return roots
