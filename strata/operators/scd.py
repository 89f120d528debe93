"""Slowly changing dimensions without MERGE: staging with quarantine, change
detection, overwrite-in-place (type 1) and versioned (type 2) merges, and special
members.

A nightly merge joins the dimension with one staged extract on the business key
(a left join to update or close changed rows, an anti-join or a left join from
the extract side to find the rows to insert, all shuffled on the key), then
numbers the inserted rows with a global numbering that never gathers them into
one task. A backfill over many extracts replays the whole history in one pass
instead (``scd1_replay``, ``scd2_replay``) and yields the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import global_row_number


# ---------------------------------------------------------------- staging


def stage_extracts(raw: DataFrame, extract_col: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Split raw extract rows into staged rows and quarantined keys.

    Identical rows count once. A key holding rows that still differ within one
    extract is quarantined for that extract. One aggregate per (extract, key) keeps
    the smallest and largest whole row; they are equal exactly when the key's rows
    agree. The aggregate is partial, so a key repeated many times collapses on the
    map side before the shuffle.
    """
    others = [c for c in raw.columns if c not in (extract_col, key)]
    row = F.struct(*[F.col(c) for c in others])
    grouped = raw.groupBy(extract_col, key).agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
    agree = F.col("__lo").eqNullSafe(F.col("__hi"))
    staged = grouped.where(agree).select(extract_col, key, *[F.col(f"__lo.{c}").alias(c) for c in others])
    quarantined = grouped.where(~agree).select(extract_col, key)
    return staged, quarantined


# ---------------------------------------------------------------- comparisons


def differs(a: Column, b: Column, null_safe: bool = True) -> Column:
    """True when two values differ. Null-safe: NULL equals only NULL. Otherwise the
    SQL ``!=`` is used, which never reports a change to or from NULL."""
    if null_safe:
        return ~a.eqNullSafe(b)
    return F.coalesce(a != b, F.lit(False))


def any_differs(left: str, right: str, tracked: Sequence[str], null_safe: bool = True) -> Column:
    cond = F.lit(False)
    for c in tracked:
        cond = cond | differs(F.col(f"{left}.{c}"), F.col(f"{right}.{c}"), null_safe)
    return cond


def new_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Source rows whose key is absent from the target (an anti-join, which unlike
    NOT IN still answers when the target holds a NULL key)."""
    return source.join(target.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def changed_rows(source: DataFrame, target: DataFrame, key: str, tracked: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Source rows whose key exists in the target with a differing tracked value."""
    s, t = source.alias("s"), target.alias("t")
    return s.join(t, F.col(f"s.{key}") == F.col(f"t.{key}")).where(any_differs("s", "t", tracked, null_safe)).select("s.*")


def closed_keys(dim: DataFrame, key: str, flag: str = "is_current") -> DataFrame:
    """Keys whose every stored version is closed: GROUP BY key HAVING max(flag) = 0."""
    return dim.groupBy(key).agg(F.max(flag).alias("__f")).where(F.col("__f") == 0).select(key)


def keys_to_reopen(dim: DataFrame, source: DataFrame, key: str, flag: str = "is_current") -> DataFrame:
    """Source rows whose key has only closed versions in the dimension."""
    return source.join(closed_keys(dim, key, flag), key, "left_semi")


# ---------------------------------------------------------------- numbering


def _next_key(dim: DataFrame, sk: str) -> Column:
    """Highest existing surrogate key (0 when none), plus one, as a scalar."""
    return dim.agg(F.greatest(F.coalesce(F.max(sk), F.lit(0)), F.lit(0)).cast("long") + 1).scalar()


def number_new_rows(new_rows: DataFrame, dim: DataFrame, sk: str, key: str, start: int | None = None) -> DataFrame:
    """Give new rows surrogate keys max(existing, 0) + 1, + 2, ... in business-key
    order; existing keys never change. ``start`` is the next key where ``dim`` holds
    only part of the dimension."""
    start = _next_key(dim, sk) if start is None else start
    numbered = global_row_number(new_rows, [F.col(key).asc()], sk, start=start)
    return numbered


# ---------------------------------------------------------------- type 1


def scd1_update(dim: DataFrame, source: DataFrame, key: str, tracked: Sequence[str], load_ts: Column,
                updated_col: str = "updated_at", null_safe: bool = True) -> DataFrame:
    """Overwrite the tracked attributes of changed keys and stamp the update time;
    insert nothing. Keys missing from the source keep their row."""
    d, s = dim.alias("d"), source.select(key, *tracked).alias("s")
    joined = d.join(s, F.col(f"d.{key}") == F.col(f"s.{key}"), "left")
    changed = F.col(f"s.{key}").isNotNull() & any_differs("d", "s", tracked, null_safe)
    cols = []
    for c in dim.columns:
        if c in tracked:
            cols.append(F.when(changed, F.col(f"s.{c}")).otherwise(F.col(f"d.{c}")).alias(c))
        elif c == updated_col:
            cols.append(F.when(changed, load_ts).otherwise(F.col(f"d.{c}")).alias(c))
        else:
            cols.append(F.col(f"d.{c}").alias(c))
    return joined.select(*cols)


def scd1_merge(dim: DataFrame, source: DataFrame, key: str, tracked: Sequence[str], load_ts: Column,
               sk: str, loaded_col: str = "loaded_at", updated_col: str = "updated_at",
               null_safe: bool = True) -> DataFrame:
    """A full type 1 load: changed keys are overwritten in place (surrogate key and
    first load time kept), new keys are inserted with fresh surrogate keys, keys
    missing from the source stay. ``dim`` holds real members only."""
    updated = scd1_update(dim, source, key, tracked, load_ts, updated_col, null_safe)
    types = {f.name: f.dataType for f in dim.schema.fields}
    inserts = new_keys(source.select(key, *tracked), dim, key).select(
        F.col(key).cast(types[key]).alias(key),
        *[F.col(c).cast(types[c]).alias(c) for c in tracked],
        load_ts.cast(types[loaded_col]).alias(loaded_col),
        F.lit(None).cast(types[updated_col]).alias(updated_col),
    )
    numbered = number_new_rows(inserts, dim, sk, key)
    return updated.unionByName(numbered.select(*dim.columns))


# ---------------------------------------------------------------- type 2


def scd2_expire(dim: DataFrame, source: DataFrame, key: str, tracked: Sequence[str], load_ts: Column,
                null_safe: bool = True) -> DataFrame:
    """Close the current version of each key whose tracked attributes changed:
    valid_to = updated_at = load time, is_current = 0. Nothing is inserted."""
    d, s = dim.alias("d"), source.select(key, *tracked).alias("s")
    joined = d.join(s, (F.col(f"d.{key}") == F.col(f"s.{key}")) & (F.col("d.is_current") == 1), "left")
    changed = F.col(f"s.{key}").isNotNull() & any_differs("d", "s", tracked, null_safe)
    cols = []
    for c in dim.columns:
        if c in ("valid_to", "updated_at"):
            cols.append(F.when(changed, load_ts).otherwise(F.col(f"d.{c}")).alias(c))
        elif c == "is_current":
            cols.append(F.when(changed, F.lit(0)).otherwise(F.col(f"d.{c}")).cast("int").alias(c))
        else:
            cols.append(F.col(f"d.{c}").alias(c))
    return joined.select(*cols)


def scd2_merge(dim: DataFrame, source: DataFrame, key: str, tracked: Sequence[str], load_ts: Column,
               sk: str, null_safe: bool = True, start: int | None = None) -> DataFrame:
    """A full versioned load. A new key, a key whose current version differs, or a
    key with only closed versions gets a new current version from the load time;
    the changed key's previous version is closed at that time. History, unchanged
    keys and keys missing from the source keep their rows. ``dim`` holds real
    members only; current versions are enough if ``start``, the next surrogate key,
    is given."""
    s = source.select(key, *tracked)
    current = dim.where(F.col("is_current") == 1)
    c_, s_ = current.alias("c"), s.alias("s")
    # Source keys needing a new version: no current version, or a differing one.
    needs = s_.join(c_, F.col(f"s.{key}") == F.col(f"c.{key}"), "left").where(
        F.col(f"c.{key}").isNull() | any_differs("s", "c", tracked, null_safe)
    ).select("s.*")
    expired = scd2_expire(dim, s, key, tracked, load_ts, null_safe)
    types = {f.name: f.dataType for f in dim.schema.fields}
    inserts = needs.select(
        F.col(key).cast(types[key]).alias(key),
        *[F.col(c).cast(types[c]).alias(c) for c in tracked],
        load_ts.cast(types["valid_from"]).alias("valid_from"),
        F.lit(None).cast(types["valid_to"]).alias("valid_to"),
        F.lit(1).cast(types["is_current"]).alias("is_current"),
        load_ts.cast(types["loaded_at"]).alias("loaded_at"),
        F.lit(None).cast(types["updated_at"]).alias("updated_at"),
    )
    numbered = number_new_rows(inserts, dim, sk, key, start)
    return expired.unionByName(numbered.select(*dim.columns))


# ---------------------------------------------------------------- special members


def add_special_members(dim: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Add placeholder members whose key is not present yet, so reruns never pile
    them up."""
    missing = members.join(dim.select(key), key, "left_anti")
    return dim.unionByName(missing.select(*dim.columns))


# ---------------------------------------------------------------- history replay


def _history(staged: DataFrame, extract_col: str, key: str, tracked: Sequence[str], null_safe: bool) -> DataFrame:
    """Staged rows with a flag telling whether a key's tracked values differ from
    its previous staged extract. The window holds one key's extracts only."""
    w = Window.partitionBy(key).orderBy(extract_col)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | differs(F.col(c), F.lag(c).over(w), null_safe)
    first = F.row_number().over(w) == 1
    return staged.select(key, extract_col, *tracked, first.alias("__first"), (~first & changed).alias("__changed"))


def scd1_replay(staged: DataFrame, extract_col: str, key: str, tracked: Sequence[str], sk: str,
                loaded_col: str = "loaded_at", updated_col: str = "updated_at", null_safe: bool = True) -> DataFrame:
    """The type 1 dimension that loading every extract in time order produces,
    computed in one pass over the staged history: latest values, first load
    time, time of the last change, and surrogate keys numbered by (first load,
    key), which is the order in which loads insert keys."""
    hist = _history(staged, extract_col, key, tracked, null_safe)
    per = hist.groupBy(key).agg(
        F.min(extract_col).alias(loaded_col),
        F.max(F.when(F.col("__changed"), F.col(extract_col))).alias(updated_col),
        F.max(F.struct(F.col(extract_col), *[F.col(c) for c in tracked])).alias("__last"),
    ).select(key, *[F.col(f"__last.{c}").alias(c) for c in tracked], loaded_col, updated_col)
    return global_row_number(per, [F.col(loaded_col).asc(), F.col(key).asc()], sk)


def scd2_replay(staged: DataFrame, extract_col: str, key: str, tracked: Sequence[str], sk: str,
                null_safe: bool = True) -> DataFrame:
    """The versioned dimension that loading every extract in time order produces,
    in one pass: a version starts at each extract where a key is new or its
    values changed, and ends where the key's next version starts. Surrogate keys
    follow (version start, key), the order in which loads insert versions."""
    hist = _history(staged, extract_col, key, tracked, null_safe)
    starts = hist.where(F.col("__first") | F.col("__changed"))
    w = Window.partitionBy(key).orderBy(extract_col)
    versions = starts.select(
        key, *tracked,
        F.col(extract_col).alias("valid_from"),
        F.lead(extract_col).over(w).alias("valid_to"),
    ).select(
        key, *tracked, "valid_from", "valid_to",
        F.when(F.col("valid_to").isNull(), 1).otherwise(0).cast("int").alias("is_current"),
        F.col("valid_from").alias("loaded_at"),
        F.col("valid_to").alias("updated_at"),
    )
    return global_row_number(versions, [F.col("valid_from").asc(), F.col(key).asc()], sk)
