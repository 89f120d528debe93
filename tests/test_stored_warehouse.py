"""The stored warehouse over several nights: landed extracts grow, loads stop, inputs change."""

import os
import re

import pytest
from pyspark.sql import functions as F

from strata.plans import dimensions as D
from strata.plans import facts
from strata.plans.warehouse import PUBLISHED, SOURCES, Warehouse, refresh
from strata.sources.store import Store
from strata.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def land(spark, source, folder, snapshots=lambda df: df, mode="append"):
    """Land tables of `source`; extract times get half a second, as a real clock would give."""
    for name in SOURCES["fact_sales"]:
        df = read_table(spark, source, name)
        if "snapshot_at" in df.columns:
            df = snapshots(df).withColumn("snapshot_at", F.col("snapshot_at") + F.expr("INTERVAL 0.5 SECOND"))
        elif os.path.exists(f"{folder}/{name}.parquet") and mode == "append":
            continue
        df.write.mode(mode).parquet(f"{folder}/{name}.parquet")


def expected(spark, folder):
    """The tables built in one pass, without a store."""
    staff = read_table(spark, folder, "staff_snapshots")
    employees = D.build_employee_dimension(spark, staff)
    products = D.build_product_dimension(spark, *D.product_source(spark, folder))
    headers = read_table(spark, folder, "po_headers")
    fact = facts.resolve_lines(facts.order_lines(read_table(spark, folder, "po_lines"), headers), employees, products)
    return {
        "dim_employee": rows(employees), "dim_product": rows(products), "dim_date": rows(D.build_date_dimension(spark, headers)),
        "fact_sales": rows(fact.select(*facts.FACT_COLUMNS)),
    }


def in_catalog(spark, database):
    return {name: rows(spark.table(f"{database}.{name}")) for name in PUBLISHED}


def closed(store):
    return {p.path: sorted((f, os.path.getmtime(f"{p.path}/{f}")) for f in os.listdir(p.path)) for p in store.published["dim_product"].parts if p.role == "closed"}


@pytest.fixture(scope="module")
def night(spark, tmp_path_factory):
    """A warehouse after two of three extracts."""
    base = tmp_path_factory.mktemp("night")
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    data, root = str(base / "landed"), str(base / "tables")
    land(spark, source, data, lambda df: df.where("snapshot_at < '2023-06-01'"))
    counts = {r.table_name: r.row_count for r in refresh(spark, data, root, "dw_nights").collect()}
    return source, data, root, counts


def test_nightly_loads(spark, night, monkeypatch):
    source, data, root, counts = night
    before = expected(spark, data)
    assert in_catalog(spark, "dw_nights") == before and counts == {n: len(r) for n, r in before.items()}
    assert any(r[6] is not None and r[6].microsecond == 500_000 for r in before["dim_employee"])
    untouched = closed(Store(spark, root, "dw_nights"))

    # the next extract arrives, and the load stops just when it would publish
    land(spark, source, data, lambda df: df.where("snapshot_at > '2023-06-01'"))
    record = Store._record

    def stop(self, published):
        if published:
            raise RuntimeError("stopped")
        record(self, published)

    monkeypatch.setattr(Store, "_record", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh(spark, data, root, "dw_nights")
    monkeypatch.undo()
    stopped = Store(spark, root, "dw_nights")
    assert in_catalog(spark, "dw_nights") == before
    assert {n: t.rows for n, t in stopped.published.items() if n in before} == counts

    # the next run only publishes: what was finished is not written again
    monkeypatch.setattr(Store, "write", None)
    refresh(spark, data, root, "dw_nights")
    monkeypatch.undo()
    after = expected(spark, data)
    assert in_catalog(spark, "dw_nights") == after and after["dim_product"] != before["dim_product"]
    store = Store(spark, root, "dw_nights")
    assert untouched.items() <= closed(store).items() and len(closed(store)) == len(untouched) + 1

    # the staging table now holds the latest extract only
    latest = spark.table("dw_nights.stg_staff").select("snapshot_at").distinct().collect()
    assert [r[0].year for r in latest] == [2024]


def test_reports_read_what_they_need(spark, night):
    _, data, root, _ = night
    warehouse = Warehouse(spark, data, root, "dw_nights")
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        member = warehouse.members("dim_product", "product_id", 1000)
        plan = member._jdf.queryExecution().executedPlan().toString()
        chosen = re.findall(r"SelectedBucketsCount: (\d+) out of", plan)
        assert chosen and set(chosen) == {"1"}
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    month = warehouse.star().where("year = 2023 AND month = 5")
    assert month.count() == warehouse.fact().where("order_month = '2023-05-01'").count() > 0
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruningexpression" in plan and "Exchange hashpartitioning" not in plan


def test_other_orders_leave_no_dates_behind(spark, night, scratch):
    """The same folder now holds other orders: dates of the old ones go."""
    source, data, root, _ = night
    headers = read_table(spark, source, "po_headers").where("order_date < '2022-01-01'")
    headers.write.parquet(f"{scratch}/po_headers.parquet")
    for name in SOURCES["fact_sales"]:
        if name != "po_headers":
            os.symlink(f"{data}/{name}.parquet", f"{scratch}/{name}.parquet")
    warehouse = Warehouse(spark, scratch, root, "dw_nights")
    assert rows(warehouse.dates()) == rows(D.build_date_dimension(spark, headers))
    more = read_table(spark, source, "po_headers").where("order_date >= '2022-01-01'")
    more.write.mode("append").parquet(f"{scratch}/po_headers.parquet")
    again = Warehouse(spark, scratch, root, "dw_nights")
    assert rows(again.dates()) == rows(D.build_date_dimension(spark, read_table(spark, scratch, "po_headers")))
    assert len(again.store.published["dim_date"].parts) == 2
    version = again.store.version
    assert Warehouse(spark, scratch, root, "dw_nights").dates().count() and Store(spark, root, "dw_nights").version == version
