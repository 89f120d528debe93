"""Property tests on random extract histories (made up by Hypothesis)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import keys, scd
from strata.plans import dimensions as D

TIMES = [dt.datetime(2022 + i, 1, 1, 2) for i in range(4)]
TRACKED = ["name", "model", "category", "subcategory"]
values = st.sampled_from(["a", "b", None])

extract_rows = st.dictionaries(st.integers(1, 6), st.tuples(values, values), max_size=6)
histories = st.lists(extract_rows, min_size=1, max_size=4)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _flat(spark, history):
    rows = [
        (TIMES[i], k, name, model, "cat", "sub")
        for i, extract in enumerate(history)
        for k, (name, model) in extract.items()
    ]
    schema = "snapshot_at timestamp_ntz, product_id long, name string, model string, category string, subcategory string"
    return spark.createDataFrame(rows, schema)


@SETTINGS
@given(history=histories)
def test_versioned_replay_equals_loads_and_keeps_laws(spark, history):
    flat = _flat(spark, history)
    replay = scd.scd2_replay(flat, "snapshot_at", "product_id", TRACKED, "product_sk").select(*D.PRODUCT_DIM.fieldNames())
    dim = spark.createDataFrame([], D.PRODUCT_DIM)
    for i in range(len(history)):
        dim = D.load_product_extract(dim, flat.where(F.col("snapshot_at") == D.ts_literal(TIMES[i])), TIMES[i]).checkpoint()
    a = sorted(map(tuple, replay.collect()), key=str)
    b = sorted(map(tuple, dim.collect()), key=str)
    assert a == b
    by_key = {}
    for r in b:
        by_key.setdefault(r[1], []).append(r)
    assert len({r[0] for r in b}) == len(b)
    for versions in by_key.values():
        versions.sort(key=lambda r: r[6])
        assert sum(r[8] for r in versions) == 1
        for older, newer in zip(versions, versions[1:]):
            assert older[7] == newer[6]
    if history:
        last = len(history) - 1
        again = D.load_product_extract(dim, flat.where(F.col("snapshot_at") == D.ts_literal(TIMES[last])), TIMES[last])
        assert sorted(map(tuple, again.collect()), key=str) == b


@SETTINGS
@given(history=histories)
def test_overwrite_replay_equals_loads(spark, history):
    rows = [
        (TIMES[i], k, name, None, model, "M")
        for i, extract in enumerate(history)
        for k, (name, model) in extract.items()
    ]
    schema = "snapshot_at timestamp_ntz, employee_id long, title string, birth_date date, marital_status string, gender string"
    staged = spark.createDataFrame(rows, schema)
    replay = scd.scd1_replay(staged, "snapshot_at", "employee_id", ["title", "birth_date", "marital_status", "gender"], "employee_sk")
    dim = spark.createDataFrame([], D.EMPLOYEE_DIM)
    for i in range(len(history)):
        dim = D.load_employee_extract(dim, staged.where(F.col("snapshot_at") == D.ts_literal(TIMES[i])), TIMES[i]).checkpoint()
    a = sorted(map(tuple, replay.select(*D.EMPLOYEE_DIM.fieldNames()).collect()), key=str)
    assert a == sorted(map(tuple, dim.collect()), key=str)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=st.lists(st.tuples(st.integers(0, 5), st.text(max_size=3)), unique=True, max_size=60),
       partitions=st.integers(1, 9))
def test_numbering_does_not_depend_on_partitioning(spark, data, partitions):
    df = spark.createDataFrame(data, "n int, v string")
    got = keys.global_row_number(df, [F.col("n").desc(), F.col("v").asc()], "r", partitions=partitions)
    ranked = sorted((r.r, r.n, r.v) for r in got.collect())
    assert [(n, v) for _, n, v in ranked] == sorted(data, key=lambda x: (-x[0], x[1].encode("utf-8")))
    assert [r for r, _, _ in ranked] == list(range(1, len(data) + 1))
