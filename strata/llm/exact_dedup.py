"""Exact duplicates: texts that are identical once white space is deleted.

Rows are grouped by a 128-bit hash of the normalised text. Where a hash occurs more
than once, the normalised texts themselves become part of the grouping key: the engine
compares their bytes, and two texts that share a hash stay apart. Copies collapse on
the map side, before any shuffle, however many there are; elsewhere only ids, lengths
and hashes move.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import matching, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_of: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """One row per row of `docs`: its id, `keep_id` (the row of its group that stays),
    `group_size`, `kept` and `text_sha256` (of the normalised text, lower-case hex).

    Of equal texts the row with the most code points in the original text stays, then
    the one with the smallest id. NULL, empty and blank texts are equal to each other.
    Rows that repeat an id count separately in `group_size` and share one verdict.
    An empty table gives an empty result; other columns of `docs` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.length(text).alias("points"), F.regexp_replace(text, WHITE_SPACE, "").alias("body")
    ).withColumn("hash", hash_of(F.col("body")))
    narrow = stored(rows.select("id", "points", "hash", F.sha2("body", 256).alias("sha")), "text-hashes")
    repeated = stored(narrow.groupBy("hash").count().where("count > 1").select("hash"), "repeated-hashes")

    texts = matching(rows, repeated, "hash").groupBy("hash", "body").count()
    clashes = stored(texts.groupBy("hash").count().where("count > 1").select("hash"), "clashing-hashes")
    narrow = narrow.withColumn("body", F.lit(None).cast("string"))
    if not clashes.isEmpty():
        apart = matching(rows, clashes, "hash").select("id", "points", "hash", F.sha2("body", 256).alias("sha"), "body")
        narrow = matching(narrow, clashes, "hash", "left_anti").unionByName(apart)

    first = F.min(F.struct((-F.col("points")).alias("longest"), "id"))
    groups = matching(narrow, repeated, "hash").groupBy("hash", "body").agg(first["id"].alias("keep"), F.count("*").alias("size"))
    groups = groups.select(F.col("hash").alias("group_hash"), F.col("body").alias("group_body"), "keep", "size")
    same = (F.col("hash") == F.col("group_hash")) & F.col("body").eqNullSafe(F.col("group_body"))
    keep = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep"))
    return narrow.join(groups, same, "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that stay, with all their columns. Rows that repeat both the
    id and the text are one document and come out once."""
    dropped = stored(exact_duplicates(docs, id_col, text_col).where("NOT kept").select(id_col), "exact-duplicates")
    left = matching(docs, dropped, id_col, "left_anti")
    repeated = stored(docs.groupBy(id_col).count().where("count > 1").select(id_col), "repeated-ids")
    if repeated.isEmpty():
        return left
    once = matching(left, repeated, id_col).dropDuplicates([id_col, text_col])
    return matching(left, repeated, id_col, "left_anti").unionByName(once)
