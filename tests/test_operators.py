"""Operators on small rows built here, odd rows included, checked against brute
force in Python."""

import datetime as dt
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators import keys, models, profiling, scd, text
from strata.plans import dimensions as D
from strata.plans import staging

T1 = dt.datetime(2022, 1, 1, 2)
T2 = dt.datetime(2023, 1, 1, 2)
T3 = dt.datetime(2024, 1, 1, 2)


def test_global_row_number_matches_sorted_order(spark):
    rows = [(i % 7, f"v{i:03d}") for i in range(200)] + [(3, "v000x")]
    df = spark.createDataFrame(rows, "n int, value string").repartition(5)
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    for partitions in (1, 4):
        got = keys.global_row_number(df, [F.col("n").desc(), F.col("value").asc()], "rank", partitions=partitions)
        numbered = sorted((r.rank, r.n, r.value) for r in got.collect())
        assert [(n, v) for _, n, v in numbered] == expected
        assert [r for r, _, _ in numbered] == list(range(1, len(rows) + 1))


def test_global_row_number_start_and_empty(spark):
    df = spark.createDataFrame([(5,), (1,), (3,)], "k long")
    got = sorted((r.k, r.sk) for r in keys.global_row_number(df, ["k"], "sk", start=F.lit(11)).collect())
    assert got == [(1, 11), (3, 12), (5, 13)]
    empty = spark.createDataFrame([], "k long")
    assert keys.global_row_number(empty, ["k"], "sk").count() == 0


def test_histogram_edges(spark):
    df = spark.createDataFrame([(2015,), (2016,), (2017,), (2018,), (2018,), (None,)], "year long")
    got = {r.bin: (r.lower, r.upper, r.n) for r in profiling.histogram(df, "year", 4).collect()}
    assert got == {0: (2015.0, 2015.75, 1), 1: (2015.75, 2016.5, 1), 2: (2016.5, 2017.25, 1), 3: (2017.25, 2018.0, 2)}
    const = spark.createDataFrame([(7,), (7,)], "year long")
    assert [tuple(r) for r in profiling.histogram(const, "year", 4).collect()] == [(0, 7.0, 7.0, 2)]


def test_top_k_keeps_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "x string")
    got = [(r.rank, r.value, r.n) for r in profiling.top_k_values(df, {"x": 2}).orderBy("rank").collect()]
    assert got == [(1, "c", 2), (2, "a", 1)]


def _staff(spark, rows):
    schema = "snapshot_at timestamp_ntz, employee_id long, title string, birth_date date, marital_status string, gender string"
    return spark.createDataFrame(rows, schema)


def test_scd1_merge_cases(spark):
    # made-up employees: 1 changes A -> B -> A, 2 goes NULL -> value, 3 vanishes, 4 arrives late
    b = dt.date(1980, 5, 15)
    rows = [
        (T1, 1, "A", b, "M", "F"), (T1, 2, "Clerk", b, None, "M"), (T1, 3, "Gone", b, "S", "M"),
        (T2, 1, "B", b, "M", "F"), (T2, 2, "Clerk", b, "S", "M"), (T2, 4, "New", b, "S", "F"),
        (T3, 1, "A", b, "M", "F"), (T3, 2, "Clerk", b, "S", "M"), (T3, 4, "New", b, "S", "F"),
    ]
    staged = _staff(spark, rows)
    dim = spark.createDataFrame([], D.EMPLOYEE_DIM)
    for t in (T1, T2, T3):
        dim = D.load_employee_extract(dim, staged.where(F.col("snapshot_at") == D.ts_literal(t)), t).checkpoint()
    got = {r.employee_id: r for r in dim.collect()}
    assert {k: got[k].employee_sk for k in got} == {1: 1, 2: 2, 3: 3, 4: 4}
    assert got[1].title == "A" and got[1].updated_at == T3 and got[1].loaded_at == T1
    assert got[2].marital_status == "S" and got[2].updated_at == T2
    assert got[3].title == "Gone" and got[3].updated_at is None
    assert got[4].loaded_at == T2 and got[4].updated_at is None
    again = D.load_employee_extract(dim, staged.where(F.col("snapshot_at") == D.ts_literal(T3)), T3)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dim.collect()))


def test_scd2_versions_abut_and_reload_changes_nothing(spark):
    rows = [
        (T1, 10, "Helmet", "M1", "Clothing", "Caps"), (T1, 11, "Nut", None, "Components", "Nuts"),
        (T2, 10, "Helmet v2", "M1", "Clothing", "Caps"), (T2, 11, "Nut", "M2", "Components", "Nuts"),
        (T3, 10, "Helmet", "M1", "Clothing", "Caps"), (T3, 12, "Late", "M3", None, None),
    ]
    flat = spark.createDataFrame(rows, "snapshot_at timestamp_ntz, product_id long, name string, model string, category string, subcategory string")
    dim = spark.createDataFrame([], D.PRODUCT_DIM)
    for t in (T1, T2, T3):
        dim = D.load_product_extract(dim, flat.where(F.col("snapshot_at") == D.ts_literal(t)), t).checkpoint()
    versions = sorted((r.product_id, r.valid_from, r.valid_to, r.is_current, r.name, r.product_sk) for r in dim.collect())
    assert versions == [
        (10, T1, T2, 0, "Helmet", 1), (10, T2, T3, 0, "Helmet v2", 3), (10, T3, None, 1, "Helmet", 5),
        (11, T1, T2, 0, "Nut", 2), (11, T2, None, 1, "Nut", 4), (12, T3, None, 1, "Late", 6),
    ]
    again = D.load_product_extract(dim, flat.where(F.col("snapshot_at") == D.ts_literal(T3)), T3)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dim.collect()))


def test_special_members_are_added_once(spark):
    members = D.employee_special_members(spark, T1)
    dim = scd.add_special_members(spark.createDataFrame([], D.EMPLOYEE_DIM), members, "employee_id")
    twice = scd.add_special_members(dim, members, "employee_id")
    assert twice.count() == 2


def test_staging_quarantines_conflicts_and_keeps_identical_copies(spark):
    from strata.sources.schemas import STAFF_SNAPSHOT

    cols = STAFF_SNAPSHOT.fieldNames()

    # made-up extract rows
    def row(emp, title, birth):
        r = dict.fromkeys(cols) | dict(employee_id=emp, snapshot_at=T1, title=title, birth_date=birth, gender="M")
        return tuple(r[c] for c in cols)

    raw = spark.createDataFrame(
        [row(1, "A", "1980-02-29"), row(1, "A", "1980-02-29"), row(2, "X", "1975-12-31"), row(2, "Y", "1975-12-31"),
         row(3, "Z", "31/12/1975"), row(4, "W", "1981-02-29"), row(5, "V", None)],
        STAFF_SNAPSHOT,
    )
    staged, quarantined = staging.stage_staff(raw)
    got = {r.employee_id: r.birth_date for r in staged.collect()}
    assert got == {1: dt.date(1980, 2, 29), 3: None, 4: None, 5: None}
    assert [r.employee_id for r in quarantined.collect()] == [2]


def test_as_of_lookup_policies(spark):
    from strata.operators.lookups import lookup_version

    dim = spark.createDataFrame(
        [(1, 10, T2, T3, 0), (2, 10, T3, None, 1), (-2, -2, None, None, None)],
        "product_sk long, product_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current int",
    )
    lines = spark.createDataFrame(
        [(1, 10, dt.datetime(2015, 1, 1)), (2, 10, T3), (3, 10, None), (4, 99, T2), (5, 10, dt.datetime(2023, 6, 1))],
        "line long, product_id long, at timestamp_ntz",
    )
    as_of = {r.line: r.sk for r in lookup_version(lines, dim, "product_id", "product_sk", "sk", F.col("at")).collect()}
    assert as_of == {1: 1, 2: 2, 3: 2, 4: -2, 5: 1}
    cur = {r.line: r.sk for r in lookup_version(lines, dim, "product_id", "product_sk", "sk", F.col("at"), "current").collect()}
    assert cur == {1: 2, 2: 2, 3: 2, 4: -2, 5: 2}
    allv = lookup_version(lines, dim, "product_id", "product_sk", "sk", F.col("at"), "all_versions")
    assert allv.count() == 9


def test_round_money_half_away_from_zero(spark):
    from strata.functions.money import round_money

    df = spark.createDataFrame([(1.005,), (-2.675,), (None,), (2.5e-05,)], "x double")
    got = [r.m for r in df.select(round_money(F.col("x")).alias("m")).collect()]
    assert [str(v) if v is not None else None for v in got] == ["1.01", "-2.68", None, "0.00"]


def test_table_shape_and_first_rows(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b"), (2, "b")], "k int, v string")
    shape = {r.stage: (r.row_count, r.column_count) for r in profiling.table_shape([("raw", df), ("distinct", df.distinct())]).collect()}
    assert shape == {"raw": (4, 2), "distinct": (3, 2)}
    assert [tuple(r) for r in profiling.first_rows(df, 2, ["k", "v"]).collect()] == [(1, "a"), (2, "b")]


def test_quantiles_equal_sorting(spark):
    random = np.random.default_rng(3)
    shares = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    many = [float(v) for v in random.normal(0, 1e6, 3000)]
    for values in (many, [float(v) for v in random.integers(0, 5, 1000)] + many[:50], [7.5], [1.0, 2.0], [-0.0, 0.0, 3.0]):
        df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double").repartition(4)
        found = {r.share: r.value for r in profiling.quantiles(df, "x", shares).collect()}
        assert sorted(found) == shares
        assert np.allclose([found[s] for s in shares], np.quantile(values, shares), rtol=1e-12, atol=1e-9)


def test_numeric_summary_of_a_column_without_values(spark):
    df = spark.createDataFrame([(None, 1), (None, 3)], "x int, y int")
    found = {r.column_name: r for r in profiling.numeric_summary(df, ["x", "y"]).collect()}
    assert found["x"]["count"] == 0 and found["x"].p50 is None
    assert (found["y"].p25, found["y"].p50, found["y"].p75) == (1.5, 2.0, 2.5)


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_word_counts_equal_counting(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(text, "BROADCAST_VOCABULARY_ROWS", broadcast_rows)
    rows = [(1, ["b", "a", "a"]), (2, []), (3, None), (4, ["c", "a", "a", "b"]), (5, ["a"] * 40)]
    docs = spark.createDataFrame(rows, "id long, terms array<string>")
    index = text.term_index(docs, "terms")
    places = {r.term: r["index"] for r in index.collect()}
    assert places == {"a": 0, "b": 1, "c": 2}
    new = docs.unionByName(spark.createDataFrame([(6, ["unseen", "c"])], docs.schema))
    found = {r.id: r.features for r in models.word_counts(new, index, "id", "terms").collect()}
    for i, terms in [*rows, (6, ["c"])]:
        counts = Counter(terms or [])
        assert list(found[i].toArray()) == [counts[t] for t in sorted(places, key=places.get)]
