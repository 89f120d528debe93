"""Mixing sources to target weights: how many words of each document a training mix takes.

Every document gets a random key, a hash of its id and text. Within a source the documents
are sorted by that key, in as many key ranges as the cluster has shuffle partitions, so that
a source with most of the rows is spread over all tasks. Sums over the ranges, then within
each range, tell how many words of the source come before a document. A source's budget is
cut exactly there: passes over the whole source first, then the documents in front.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.operators.keys import global_row_number

WORD = r"[^\x20\x09-\x0D]+"


def rotating_weights(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), source_col: str = "source") -> DataFrame:
    """`(source, weight)`: the sources by code point, NULL last, weigh `weights` in turn."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    ranked = global_row_number(sources, [F.col("source").isNull(), "source"], "rank", start=0)
    turn = F.array(*(F.lit(float(w)) for w in weights))
    return ranked.select("source", F.element_at(turn, (F.col("rank") % len(weights) + 1).cast("int")).alias("weight"))


def _level(sources: DataFrame, wanted: float) -> float:
    """Words per unit of weight, such that all sources together give `wanted` words when
    none gives more than its `most`. What capped sources leave is shared by the others,
    which may cap some of them in turn."""
    total = sources.agg(F.sum("weight")).first()[0]
    level = wanted / total if total else 0.0
    while True:
        over = F.col("most") < F.col("weight") * level
        full, rest = sources.agg(F.sum(F.when(over, F.col("most"))), F.sum(F.when(~over, F.col("weight")))).first()
        if not full or not rest or (wanted - full) / rest <= level * (1 + 1e-12):
            return level
        level = (wanted - full) / rest


def mix(
    docs: DataFrame, weights: DataFrame, passes: int = 3, words: int | None = None, carry: Sequence[str] = (),
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0,
) -> DataFrame:
    """One row per row of `docs`: its id, the columns in `carry`, `size` (its words),
    `source_size`, `target` (of its source), `taken` (words the mix takes, repeats counted)
    and `start` (words of its source before it in the mix's order).

    `weights` holds `(source, weight)`, each source once; sources without a weight give
    nothing. The mix has `words` words, by default as many as all documents. No source is
    passed more than `passes` times; what it can't give is shared by the others. The taken
    words of a source add up to its rounded target: the document at the cut gives its first
    words only. The same rows and seed give the same mix, however they are partitioned.

    A NULL text has no words, and NULL is a source of its own. Rows that repeat id and text
    are counted separately. An empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), text), 1)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(docs.select(
        F.struct(F.col(id_col).alias("id"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(carry))).alias("row"),
        # a key that is never NULL, so that joins and groups treat NULL like any other source
        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("of"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), key.alias("key"),
    ).withColumn("range", F.shiftright(F.shiftright("key", 31) * ranges, 32)), "mix-sizes")

    parts = rows.groupBy("of", "range").agg(F.sum("size").alias("words"))
    given = weights.select(F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("of"), F.col("weight").cast("double"))
    sources = stored(
        parts.groupBy("of").agg(F.sum("words").alias("source_size")).join(given, "of", "left")
        .select("of", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"), (F.col("source_size") * passes).alias("most")),
        "mix-sources",
    )
    wanted = words if words is not None else sources.agg(F.sum("source_size")).first()[0] or 0
    sources = sources.withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * _level(sources, wanted)))

    earlier = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words").join(sources, "of")
    within = Window.partitionBy("of", "range").orderBy("key", "row.id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(parts, ["of", "range"]).withColumn("start", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)))

    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    left = budget - whole * F.col("source_size") - F.col("start")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(left, F.col("size")))
    return placed.select(
        F.col("row.id").alias(id_col), *(F.col(f"row.c{i}").alias(c) for i, c in enumerate(carry)),
        "size", "source_size", "target", taken.cast("long").alias("taken"), "start",
    )


def drawn(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The mix itself: every document of `mix(..., carry=[text_col])` once per pass that takes
    words of it, with `epoch` (from 1). Where a budget ends within a document, its text ends
    after the last word taken."""
    full = F.col("taken") >= F.col("size") * F.col("epoch")
    some = F.concat_ws("", F.slice(F.regexp_extract_all(text_col, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), 1, (F.col("taken") % F.col("size")).cast("int")))
    epochs = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    taken = mixed.where("taken > 0").withColumn("epoch", F.explode(epochs))
    return taken.withColumn(text_col, F.when(full, F.col(text_col)).otherwise(some))
