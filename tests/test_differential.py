"""Generic cleaning and profiling operators against pandas on made-up rows with
padding, placeholders, NULLs and repeats."""

import math

import pandas as pd
from pyspark.sql import functions as F

from strata.functions.numbers import to_number
from strata.operators import cleaning, profiling, scd

# made-up rows: padding with tabs and no-break spaces, placeholders, NULLs, repeats
ROWS = [
    (2015, " a ", "Unknown", "x"),
    (2015, "a", "Unknown ", "x"),
    (2016, "\tb ", "unknown", None),
    (2016, "b", "(blank)", "y"),
    (2017, "c", "Other", "y"),
    (2017, "c", "Other", "y"),
    (None, "d", "ok", "z"),
]
SCHEMA = "year long, a string, b string, c string"


def _pdf():
    return pd.DataFrame(ROWS, columns=["year", "a", "b", "c"])


def test_cleaning_matches_pandas(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = cleaning.nullify_placeholders(cleaning.strip_strings(df, ["a", "b"]), ["b"], ["Unknown", "(blank)", "Other"])
    p = _pdf()
    for c in ["a", "b"]:
        p[c] = p[c].map(lambda v: v.strip() if isinstance(v, str) else v)
    p["b"] = p["b"].map(lambda v: None if v in ("Unknown", "(blank)", "Other") else v)
    got = sorted(map(tuple, out.collect()), key=str)
    clean = p.astype(object).where(p.notna(), None)
    want = [(None if y is None else int(y), a, b, c) for y, a, b, c in clean.itertuples(index=False)]
    assert got == sorted(want, key=str)
    complete = cleaning.drop_duplicates(cleaning.drop_null_rows(out))
    assert complete.count() == len(p.dropna().drop_duplicates())
    nulls = {r.column_name: r.null_count for r in profiling.null_counts(out).collect()}
    assert nulls == {c: int(p[c].isna().sum()) for c in p.columns}
    copies = sorted(r.copies for r in cleaning.rows_with_nulls(out).collect())
    assert sum(copies) == int(p.isna().any(axis=1).sum())


def test_profiles_match_pandas(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    p = _pdf()
    s = profiling.numeric_summary(df, ["year"]).first()
    y = p["year"].dropna()
    assert s["count"] == len(y) and math.isclose(s["mean"], y.mean()) and math.isclose(s["std"], y.std())
    assert [s["p25"], s["p50"], s["p75"]] == list(y.quantile([0.25, 0.5, 0.75]))
    counts = {(r.column_name, r.value): r.n for r in profiling.value_counts(df, ["a", "c"]).collect()}
    want = {("a", k): v for k, v in p["a"].value_counts().items()} | {("c", k): v for k, v in p["c"].value_counts().items()}
    assert counts == want
    ranked = [(r.c, r.n, r.rank) for r in profiling.frequency_rank(df, "c").orderBy("rank").collect()]
    assert ranked == [("y", 3, 1), ("x", 2, 2), ("z", 1, 3)]
    again = profiling.rank_counts(profiling.group_count(df.where("c IS NOT NULL"), ["c"]), "c").orderBy("rank")
    assert [(r.c, r.rank) for r in again.collect()] == [("y", 1), ("x", 2), ("z", 3)]


def test_changed_rows_and_to_number(spark):
    src = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y")], "k long, t string, u string")
    tgt = spark.createDataFrame([(1, "a", "m"), (2, "b", "x"), (4, "d", None)], "k long, t string, u string")
    assert [r.k for r in scd.changed_rows(src, tgt, "k", ["t", "u"]).collect()] == [1]
    assert scd.changed_rows(src, tgt, "k", ["t", "u"], null_safe=False).count() == 0
    assert [r.k for r in scd.new_keys(src, tgt, "k").collect()] == [3]
    nums = spark.createDataFrame([("12",), ("1.5",), ("x",), (None,)], "s string")
    assert [r.v for r in nums.select(to_number(F.col("s")).alias("v")).collect()] == [12.0, 1.5, None, None]
