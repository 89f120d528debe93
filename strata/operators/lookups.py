"""Surrogate-key lookups: swap a business key for a dimension's surrogate key.

``as_of`` picks the version valid at the row's date (the key's first version
counts as valid since the beginning of time; an undated row takes the current
version), ``current`` the current version whatever the date, and ``all_versions``
every version, which repeats rows of keys with several versions. A miss gets the
"not registered" member. Each lookup is one left join on the business key.
A dimension whose row count is under a checked bound is broadcast, so the large
side is never shuffled and a key holding a large share of the rows costs
nothing extra. A larger dimension is joined by shuffle with hot keys salted:
each key holding more than a task's fair share of rows is spread over several
tasks, and its dimension rows are repeated once per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import has_at_most, salted_left_join

# Dimensions up to this many rows (a few columns each) are broadcast.
BROADCAST_DIMENSION_ROWS = 1_000_000

NOT_REGISTERED_KEY = -2
POLICIES = ("as_of", "current", "all_versions")


def dimension_is_small(dim: DataFrame) -> bool:
    """Whether a dimension is under the broadcast bound (reads at most bound + 1
    rows)."""
    return has_at_most(dim, BROADCAST_DIMENSION_ROWS)


def _join(rows: DataFrame, dim: DataFrame, key: str, extra: Column | None, salt_source: Column | None,
          small: bool) -> DataFrame:
    """Left join rows to dimension rows keyed by ``__k``: broadcast when the
    dimension is small enough, salted shuffle join otherwise."""
    if small:
        cond = rows[key] == F.col("__k")
        return rows.join(F.broadcast(dim), cond & extra if extra is not None else cond, "left")
    return salted_left_join(rows, dim, key, "__k", extra, salt_source)


def lookup_key(rows: DataFrame, dim: DataFrame, key: str, sk: str, out: str,
               salt_source: Column | None = None, small: bool | None = None) -> DataFrame:
    """Type 1 lookup: one member per key. ``small`` is the caller's size check of
    ``dim``, made here when not given."""
    small = dimension_is_small(dim) if small is None else small
    d = dim.where(F.col(sk) > 0).select(F.col(key).alias("__k"), F.col(sk).alias("__sk"))
    joined = _join(rows, d, key, None, salt_source, small)
    return joined.withColumn(out, F.coalesce(F.col("__sk"), F.lit(NOT_REGISTERED_KEY)).cast("long")).drop("__k", "__sk")


def lookup_version(rows: DataFrame, dim: DataFrame, key: str, sk: str, out: str, at: Column,
                   policy: str = "as_of", salt_source: Column | None = None, small: bool | None = None) -> DataFrame:
    """Versioned lookup by ``policy`` (see the module notes)."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    small = dimension_is_small(dim) if small is None else small
    first = Window.partitionBy(key)
    versions = dim.where(F.col(sk) > 0).select(
        F.col(key).alias("__k"),
        F.col(sk).alias("__sk"),
        F.col("valid_from").alias("__from"),
        F.col("valid_to").alias("__to"),
        F.col("is_current").alias("__cur"),
        (F.col("valid_from") == F.min("valid_from").over(first)).alias("__first"),
    )
    extra = None
    if policy == "current":
        extra = F.col("__cur") == 1
    elif policy == "as_of":
        dated = (F.col("__first") | (F.col("__from") <= at)) & (F.col("__to").isNull() | (at < F.col("__to")))
        extra = F.when(at.isNull(), F.col("__cur") == 1).otherwise(dated)
    joined = _join(rows, versions, key, extra, salt_source, small)
    return joined.withColumn(out, F.coalesce(F.col("__sk"), F.lit(NOT_REGISTERED_KEY)).cast("long")).drop(
        "__k", "__sk", "__from", "__to", "__cur", "__first"
    )
