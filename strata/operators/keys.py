"""Global numbering and sized broadcasts.

``global_row_number`` numbers rows 1..N in a total order without moving them into
one task: the input is stored once, its rows are range-partitioned on the order and
sorted within each range, the result is checkpointed so the sampled range bounds are
fixed, and each range adds the sizes of the ranges before it (a table with one row
per range).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

DEFAULT_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops reading after
    ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the row count; larger inputs are left
    to the shuffle join that adaptive execution picks."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def global_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    out_col: str,
    start: Column | int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the given total order.

    The order must be total (unique) for the numbering to be reproducible.
    """
    checkpoint_dir(df.sparkSession)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    start_col = start if isinstance(start, Column) else F.lit(start)
    n = partitions or _partitions(df)
    # Sampling the range bounds reads the rows once more than sorting them does.
    rows = df.checkpoint(eager=True)
    ranged = rows.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    pid = "__range"
    idx = "__index"
    numbered = ranged.withColumn(pid, F.spark_partition_id()).withColumn(
        idx, F.monotonically_increasing_id() - F.shiftleft(F.col(pid).cast("long"), 33)
    )
    sizes = numbered.groupBy(pid).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(pid, F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    return (
        numbered.join(F.broadcast(offsets), pid)
        .withColumn(out_col, (F.col("__offset") + F.col(idx) + start_col).cast("long"))
        .drop(pid, idx, "__offset")
    )


def hot_keys(big: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Keys holding more rows than one task's fair share (total / partitions),
    with the number of salts that splits each into fair shares. There are fewer
    than ``partitions`` such keys, so the result is safe to broadcast."""
    p = partitions or _partitions(big)
    counts = big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n")).scalar()
    return counts.where(F.col("__n") * p > total).select(
        key, F.ceil(F.col("__n") * p / total).cast("int").alias("__salts")
    )


def salted_left_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, extra: Column | None = None,
                     salt_source: Column | None = None, partitions: int | None = None) -> DataFrame:
    """Left join of ``big`` to ``small`` on ``big_key = small_key`` (and ``extra``)
    that splits hot keys: a hot key's rows on the big side are spread over its
    salts by a hash of ``salt_source`` (a row id), and the small side's rows of
    that key are repeated once per salt. Other keys join as usual."""
    hot = F.broadcast(hot_keys(big, big_key, partitions))
    source = salt_source if salt_source is not None else F.monotonically_increasing_id()
    # NULL keys match nothing, so their rows may lie anywhere: spread them over all partitions
    salts = F.when(F.col(big_key).isNull(), F.lit(partitions or _partitions(big))).otherwise(F.coalesce("__salts", F.lit(1)))
    b = big.join(hot, big_key, "left").withColumn("__salt", F.pmod(F.xxhash64(source), salts)).drop("__salts")
    hot_small = hot.withColumnRenamed(big_key, "__hot_key")
    s = small.join(hot_small, small[small_key] == F.col("__hot_key"), "left").select(
        *[small[c] for c in small.columns],
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__salts"), F.lit(1)) - 1)).alias("__salt_s"),
    )
    cond = (b[big_key] == s[small_key]) & (F.col("__salt") == F.col("__salt_s"))
    if extra is not None:
        cond = cond & extra
    return b.join(s, cond, "left").drop("__salt", "__salt_s")
