"""Profiling: shapes, NULL counts, column roles, summaries, histograms and
frequency tables. Every statistic is a Spark aggregate; only one-row results or
per-column results (bounded by the number of columns) are joined back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.keys import global_row_number
from strata.session import checkpoint_dir

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _long_form(df: DataFrame, cols: Sequence[str], value_type: str = "string") -> DataFrame:
    """(column_name, value) rows: one per input row and listed column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in cols])
    return df.select(F.inline(pairs))


def null_counts(df: DataFrame, stage: str | None = None) -> DataFrame:
    """NULLs per column in one pass, as (stage, column_name, null_count)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    out = agg.unpivot([], df.columns, "column_name", "null_count")
    if stage is not None:
        out = out.select(F.lit(stage).alias("stage"), "column_name", "null_count")
    return out


def column_profile(df: DataFrame) -> DataFrame:
    """Each column's position, type, role (numeric or categorical) and non-NULL
    count, from the schema and a single aggregate."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).unpivot([], df.columns, "column_name", "non_null")
    meta = [
        (f.name, i + 1, f.dataType.simpleString(), "numeric" if isinstance(f.dataType, NUMERIC_TYPES) else "categorical")
        for i, f in enumerate(df.schema.fields)
    ]
    schema = "column_name string, position int, data_type string, role string"
    described = df.sparkSession.createDataFrame(meta, schema)
    return described.join(F.broadcast(counts), "column_name").select(
        "column_name", "position", "data_type", "role", "non_null"
    )


def quantiles(df: DataFrame, col: str, shares: Sequence[float]) -> DataFrame:
    """(share, value): exact quantiles of a numeric column, interpolated at
    share * (n - 1); no rows without values.

    Values are counted and the counts laid out in ranges. The sizes of the ranges tell
    which of them hold the wanted ranks, and only those are put in order, so no task
    sees more than one range."""
    checkpoint_dir(df.sparkSession)
    values = df.select(F.col(col).cast("double").alias("value")).where("value IS NOT NULL")
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    ranges = counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()).checkpoint()

    upto = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sizes = ranges.groupBy("range").agg(F.sum("n").alias("size"))
    sizes = sizes.select("range", (F.sum("size").over(upto) - F.col("size")).alias("before"), "size", F.sum("size").over(everything).alias("total"))
    places = sizes.select("*", F.explode(F.array(*map(F.lit, shares))).alias("share")).withColumn("at", F.col("share") * (F.col("total") - 1))
    ranks = places.select("range", "before", "size", "share", "at", F.explode(F.array(F.floor("at"), F.ceil("at"))).alias("rank"))
    ranks = ranks.where("before <= rank AND rank < before + size").select(F.col("range").alias("in_range"), "before", "share", "at", "rank")

    held = ranges.join(F.broadcast(ranks.select(F.col("in_range").alias("range")).distinct()), "range")
    ordered = held.withColumn("upto", F.sum("n").over(Window.partitionBy("range").orderBy("value")))
    here = (F.col("range") == F.col("in_range")) & (F.col("rank") < F.col("before") + F.col("upto")) & (F.col("rank") >= F.col("before") + F.col("upto") - F.col("n"))
    found = ordered.join(F.broadcast(ranks), here).groupBy("share", "at").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    part = F.col("at") - F.floor("at")
    between = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise((1 - part) * F.col("low") + part * F.col("high"))
    return found.select("share", between.alias("value"))


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles interpolated at
    q*(n-1)."""
    parts = []
    for c in cols:
        x = F.col(c).cast("double")
        moments = df.agg(
            F.lit(c).alias("column_name"),
            F.count(x).alias("count"),
            F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"),
            F.max(x).alias("max"),
        )
        quartile = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
        found = quantiles(df, c, list(quartile.values())).agg(
            F.lit(c).alias("column_name"), *(F.max(F.when(F.col("share") == q, F.col("value"))).alias(name) for name, q in quartile.items())
        )
        parts.append(moments.join(found, "column_name").select("column_name", "count", "mean", "std", "min", *quartile, "max"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_summary(df: DataFrame, col: str, accuracy: int = 10_000) -> DataFrame:
    """Exact count, extremes, mean and sample deviation with approximate,
    non-interpolated quartiles (rank error about count/accuracy), cheap at any
    size."""
    x = F.col(col)
    q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
    return df.where(x.isNotNull()).agg(
        F.count(x).alias("count"),
        F.avg(x.cast("double")).alias("mean"),
        F.stddev_samp(x.cast("double")).alias("std"),
        F.min(x).alias("min"),
        q.alias("q"),
        F.max(x).alias("max"),
    ).select(
        "count", "mean", "std", "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max",
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, n) for every non-NULL value of every listed column."""
    return (
        _long_form(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def percent_share(counts: DataFrame, group_col: str = "column_name", n_col: str = "n") -> DataFrame:
    """Add pct = 100 * n / total of the group. Totals have one row per group and
    are broadcast; pass ``group_col=None`` for a single group."""
    if group_col is None:
        total = counts.agg(F.sum(n_col)).scalar()
        return counts.withColumn("pct", 100.0 * F.col(n_col) / total)
    totals = counts.groupBy(group_col).agg(F.sum(n_col).alias("__total"))
    return (
        counts.join(F.broadcast(totals), group_col)
        .withColumn("pct", 100.0 * F.col(n_col) / F.col("__total"))
        .drop("__total")
    )


def categorical_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: non-NULL count, distinct values, most frequent value (ties to the
    smallest value) and its frequency."""
    counts = value_counts(df, cols)
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value")))
    return counts.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("count"),
        F.count(F.lit(1)).cast("long").alias("unique"),
        best.alias("best"),
    ).select(
        "column_name", "count", "unique",
        F.col("best.value").alias("top"), (-F.col("best.neg")).cast("long").alias("freq"),
    )


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram over [min, max]; the last bin includes max; empty bins
    are kept; a constant column gives one bin."""
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    # Counting per distinct value first keeps the binning pass small.
    per_value = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    bounds = per_value.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    lo, hi = F.col("b.lo"), F.col("b.hi")
    w = (hi - lo) / F.lit(bins)

    def lower(b: Column) -> Column:
        return lo + b * w

    v = F.col("v")
    guess = F.least(F.floor((v - lo) / w).cast("int"), F.lit(bins - 1))
    fixed = (
        F.when(hi == lo, F.lit(0))
        .when(v >= hi, F.lit(bins - 1))
        .when(v < lower(guess), guess - 1)
        .when((guess < bins - 1) & (v >= lower(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    # The bounds are a scalar subquery, projected once and read as columns.
    counted = per_value.withColumn("b", bounds).select(fixed.alias("bin"), "c").groupBy("bin").agg(F.sum("c").alias("n"))
    all_bins = (
        df.sparkSession.range(1)
        .select(bounds.alias("b"))
        .select("b", F.explode(F.when(hi == lo, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))).alias("bin"))
        .where(lo.isNotNull())
    )
    return all_bins.join(counted, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        lower(F.col("bin")).alias("lower"),
        F.when(hi == lo, lo).otherwise(lower(F.col("bin") + 1)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def frequency_rank(df: DataFrame, col: str) -> DataFrame:
    """Rows per value (NULL excluded), ranked 1, 2, ... by count descending, ties by
    value ascending."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    ranked = global_row_number(counts, [F.col("n").desc(), F.col(col).asc()], "rank")
    return ranked.select(col, "n", F.col("rank").cast("int").alias("rank"))


def rank_counts(counts: DataFrame, key: str, n_col: str = "n") -> DataFrame:
    """Rank an existing (key, n) table by n descending, key ascending."""
    ranked = global_row_number(counts, [F.col(n_col).desc(), F.col(key).asc()], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_k_values(df: DataFrame, k_by_col: dict[str, int]) -> DataFrame:
    """The k most frequent values of each column (ties by value); the per-column
    limit is applied before the final shuffle."""
    counts = value_counts(df, list(k_by_col))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    limits = F.create_map(*[x for c, k in k_by_col.items() for x in (F.lit(c), F.lit(k))])
    ranked = counts.withColumn("rank", F.row_number().over(w))
    max_k = max(k_by_col.values())
    return (
        ranked.where(F.col("rank") <= max_k)
        .where(F.col("rank") <= F.element_at(limits, F.col("column_name")))
        .select("column_name", F.col("rank").cast("int").alias("rank"), "value", "n")
    )


def group_count(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Rows per combination of keys present."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def mean_of_counts(df: DataFrame, key: str, period: str) -> DataFrame:
    """Counts per (key, period), averaged over the periods in which the key occurs
    (absent periods are not zeros)."""
    per = df.groupBy(key, period).agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy(key).agg(
        (F.sum("n") / F.count(F.lit(1))).alias("mean_per_year"),
        F.count(F.lit(1)).cast("int").alias("years"),
    )


def table_shape(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """(stage, row_count, column_count) for named versions of a table, one
    aggregate per stage."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("stage"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
        )
        for name, df in stages
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_rows(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """A preview: the first n rows in a total order (each task keeps its own first
    n before the final merge)."""
    return df.orderBy(*order).limit(n)
