"""The stored purchasing warehouse: employee, product and date dimensions, the purchase fact
and its orphan audit, kept as tables next to the landed extracts they come from.

Every extract is staged before it is loaded. Extracts are told apart by their time and a
checksum: where the stored tables already hold the oldest ones unchanged, only later extracts
are staged and merged. Otherwise a table is built anew from the whole history. The product dimension keeps current
and closed versions apart, so that a load rewrites current rows only. Both dimensions are
stored twice: hashed by surrogate key for joins, and by business key (`..._members`) for
looking up one member. The fact is partitioned by the month of the order.

Reports read the stored tables. A job first compares the files of its sources with those that
were loaded, and loads what has changed; see `strata.sources.store` for how tables are
published together.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import lookups
from strata.operators.scd import scd2_merge
from strata.plans import dimensions as D
from strata.plans import facts
from strata.plans.staging import EMPLOYEE_TRACKED, PRODUCT_TRACKED, flatten_hierarchy, stage_products, stage_staff
from strata.session import checkpoint_dir, scratch_path
from strata.sources.store import Part, Store, Table, file_fingerprints, show_in_catalog
from strata.sources.tables import read_table, table_path

DATABASE = "purchasing_dw"

#: Counts as part of every source: raise it when the rules of a load change.
RULES = 1

CATALOG = ["product_models", "product_subcategories", "product_categories"]
SOURCES = {
    "stg_staff": ["staff_snapshots"],
    "stg_product": ["product_snapshots"],
    "dim_employee": ["staff_snapshots"],
    "dim_product": ["product_snapshots", *CATALOG],
    "dim_date": ["po_headers"],
    "fact_sales": ["staff_snapshots", "product_snapshots", *CATALOG, "po_headers", "po_lines"],
}
STAGING = {"stg_staff": stage_staff, "stg_product": stage_products}

PUBLISHED = {
    "dim_employee": D.EMPLOYEE_DIM.fieldNames(),
    "dim_product": D.PRODUCT_DIM.fieldNames(),
    "dim_date": D.DATE_DIM.fieldNames(),
    "fact_sales": facts.FACT_COLUMNS,
}
STAGED = {
    "stg_staff": ["snapshot_at", "employee_id", *EMPLOYEE_TRACKED],
    "stg_product": ["snapshot_at", "product_id", "name", "subcategory_id", "model_id"],
}

#: Folders of closed product versions after which a load joins them into one.
CLOSED_PARTS = 30


def _checksums(rows: DataFrame, *keys: str) -> list[str]:
    """For each value of `keys`, or for all rows, a text that tells the rows there."""
    row = F.xxhash64(*rows.columns).cast("decimal(38,0)")
    found = rows.groupBy(*keys).agg(F.count("*"), F.sum(row)).collect()
    return sorted("|".join(map(str, r)) for r in found)


def _time(load: str) -> dt.datetime:
    return dt.datetime.fromisoformat(load.split("|")[0])


class Warehouse:
    """The warehouse of the extracts in `data_dir`, stored under `root`."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None, database: str = DATABASE,
                 load_ts: dt.datetime = D.DEFAULT_LOAD_TS):
        if root is None:
            root = scratch_path(spark, f"warehouse-{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}")
        self.spark, self.data_dir, self.load_ts = spark, data_dir, load_ts
        self.store = Store(spark, root, database)
        self._files: dict[str, str] = {}

    def source(self, name: str) -> str:
        """Identifies the files that a table comes from."""
        if not self._files:
            self._files = file_fingerprints(self.spark, {t: table_path(self.data_dir, t) for t in SOURCES["fact_sales"]})
        return "|".join([str(RULES), str(self.load_ts), *(self._files[t] for t in SOURCES[name])])

    def landed(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _is_loaded(self, name: str) -> bool:
        return name in self.store.prepared and self.store.prepared[name].source == self.source(name)

    def _later(self, name: str, loads: list[str]) -> list[str] | None:
        """The extracts among `loads` that follow the ones in a stored table; None if it
        doesn't start with what is there now."""
        done = self.store.prepared[name].loads if name in self.store.prepared else []
        return loads[len(done):] if done and loads[: len(done)] == done else None

    def _note(self, name: str, parts: list[tuple[Part, Part]], loads: list[str], schema: str, complete: bool = True) -> None:
        """Prepare a dimension and its copy for looking up members."""
        source = self.source(name) if complete else ""
        copies = {name: 0, f"{name}_members": 1}
        self.store.prepare(**{table: Table(source, schema, [p[i] for p in parts], loads) for table, i in copies.items()})

    def _write(self, name: str, rows: DataFrame, role: str, sk: str, key: str) -> tuple[Part, Part]:
        return self.store.write(name, rows, role, sk), self.store.write(f"{name}_members", rows, role, key)

    def _parts(self, name: str, role: str) -> list[tuple[Part, Part]]:
        """Stored parts of one role, each with its copy."""
        both = zip(self.store.prepared[name].parts, self.store.prepared[f"{name}_members"].parts, strict=True)
        return [pair for pair in both if pair[0].role == role]

    # ------------------------------------------------------------ loads

    def stage(self, name: str) -> list[str]:
        """Stage the extracts that are new: clean rows (`..._history`), keys that repeat with
        conflicting rows (`..._quarantine`), and the latest extract under the plain name,
        which replaces the one before. Returns what identifies each extract, oldest first."""
        history, aside = f"{name}_history", f"{name}_quarantine"
        if self._is_loaded(name):
            return self.store.prepared[name].loads
        raw = self.landed(SOURCES[name][0])
        loads = _checksums(raw, "snapshot_at")
        later = self._later(name, loads)
        if later is None:
            kept, new = {history: [], aside: []}, raw
        else:
            kept = {table: self.store.prepared[table].parts for table in (history, aside)}
            new = raw.where(F.col("snapshot_at") > D.at_time(_time(loads[-len(later) - 1]))) if later else raw.limit(0)
        staged = dict(zip((history, aside), STAGING[name](new), strict=True))
        if later != []:
            kept = {table: [*kept[table], self.store.write(table, rows)] for table, rows in staged.items()}
        source = self.source(name)
        tables = {table: Table(source, staged[table].schema.toDDL(), parts, loads) for table, parts in kept.items()}
        stored = self.store.frame(tables[history])
        latest = stored.where(F.col("snapshot_at") == D.at_time(_time(loads[-1]))) if loads else stored
        tables[name] = Table(source, tables[history].schema, [self.store.write(name, latest)], loads)
        self.store.prepare(**tables)
        return loads

    def load_employees(self) -> None:
        name = "dim_employee"
        if self._is_loaded(name):
            return
        loads = self.stage("stg_staff")
        staged = self.store.read("stg_staff_history")
        later = self._later(name, loads)
        if later is None:
            dim = _cut(D.employees_of(self.spark, staged, self.landed("staff_snapshots")))
        elif later:
            dim = self.store.read(name)
            for load in later:
                dim = _cut(D.load_employee_extract(dim, staged.where(F.col("snapshot_at") == D.at_time(_time(load))), _time(load)))
        parts = self._parts(name, "") if later == [] else [self._write(name, dim, "", "employee_sk", "employee_id")]
        self._note(name, parts, loads, D.EMPLOYEE_DIM.toDDL())

    def load_products(self) -> None:
        name, sk, key, schema = "dim_product", "product_sk", "product_id", D.PRODUCT_DIM.toDDL()
        if self._is_loaded(name):
            return
        catalog = [self.landed(t) for t in CATALOG]
        names = "|".join(c for t in catalog for c in _checksums(t))
        loads = [f"{load}|{names}" for load in self.stage("stg_product")]
        flat = flatten_hierarchy(self.store.read("stg_product_history"), *catalog)
        later = self._later(name, loads)
        if later is None:
            dim = _cut(D.build_product_dimension(self.spark, self.landed("product_snapshots"), flat))
            closed = [self._write(name, dim.where("NOT is_current <=> 1"), "closed", sk, key)]
            current = [self._write(name, dim.where("is_current = 1"), "current", sk, key)]
        else:
            closed, current = self._parts(name, "closed"), self._parts(name, "current")
        for load in later or []:
            time = _time(load)
            # versions are numbered from 1 without gaps; two members are special
            start = sum(part.rows for part, _ in closed + current) - 2 + 1
            extract = flat.where(F.col("snapshot_at") == D.at_time(time))
            merged = _cut(scd2_merge(self.store.read(name, "current"), extract, key, PRODUCT_TRACKED, D.at_time(time), sk, start=start))
            if len(closed) >= CLOSED_PARTS:
                closed = [self._write(name, self.store.read(name, "closed"), "closed", sk, key)]
            closed = [*closed, self._write(name, merged.where("is_current = 0"), "closed", sk, key)]
            current = [self._write(name, merged.where("is_current = 1"), "current", sk, key)]
            self._note(name, closed + current, loads[: loads.index(load) + 1], schema, complete=False)
        self._note(name, closed + current, loads, schema)

    def load_dates(self) -> None:
        name = "dim_date"
        if self._is_loaded(name):
            return
        source = self.source(name)
        dim = _cut(D.build_date_dimension(self.spark, self.landed("po_headers"), self.load_ts))
        old = self.store.prepared.get(name)
        stored = self.store.read(name) if old else dim.limit(0)
        # dates that are no longer ordered on belong to other orders: write the table anew
        if stored.join(dim, D.DATE_DIM.fieldNames(), "left_anti").isEmpty():
            unseen = dim.join(stored, "date_sk", "left_anti").select(*D.DATE_DIM.fieldNames())
            parts = [*(old.parts if old else []), self.store.write(name, unseen, source)]
            parts = [p for p in parts if p.rows]
        else:
            parts = [self.store.write(name, dim, source)]
        self.store.prepare(**{name: Table(source, D.DATE_DIM.toDDL(), parts, [p.role for p in parts])})

    def load_fact(self) -> None:
        """Replace the fact, and audit it before anyone sees it."""
        self.load_employees()
        self.load_products()
        self.load_dates()
        if self._is_loaded("fact_sales"):
            return
        source = self.source("fact_sales")
        lines = self.resolved("as_of").withColumn("order_month", F.trunc("date_sk", "month"))
        part = self.store.write("fact_sales", lines, partition_by="order_month")
        fact = Table(source, lines.schema.toDDL(), [part])
        orphans = facts.orphan_audit(self.store.frame(fact))
        audit = Table(source, orphans.schema.toDDL(), [self.store.write("audit_orphans", orphans)])
        self.store.prepare(fact_sales=fact, audit_orphans=audit)

    # ------------------------------------------------------------ reading

    def employees(self) -> DataFrame:
        return self._read("dim_employee", self.load_employees)

    def products(self) -> DataFrame:
        return self._read("dim_product", self.load_products)

    def dates(self) -> DataFrame:
        return self._read("dim_date", self.load_dates)

    def fact(self) -> DataFrame:
        """Fact lines with the business keys they came with and `order_month`."""
        return self._read("fact_sales", self.load_fact)

    def _read(self, name: str, load) -> DataFrame:
        load()
        self.store.publish()
        return self.store.read(name)

    def members(self, name: str, key: str, value: int) -> DataFrame:
        """All stored rows of one member, from one bucket of each part."""
        self._read(name, self.load_employees if name == "dim_employee" else self.load_products)
        return self.store.read(f"{name}_members").where(F.col(key) == value)

    def is_small(self, name: str) -> bool:
        """Whether a dimension may be broadcast, by the rows it was stored with."""
        return self.store.prepared[name].rows <= lookups.BROADCAST_DIMENSION_ROWS

    def resolved(self, policy: str) -> DataFrame:
        """Order lines resolved against the loaded dimensions."""
        joined = facts.order_lines(self.landed("po_lines"), self.landed("po_headers"))
        small = (self.is_small("dim_employee"), self.is_small("dim_product"))
        return facts.resolve_lines(joined, self.store.read("dim_employee"), self.store.read("dim_product"), policy, self.load_ts, small)

    def star(self) -> DataFrame:
        """One wide row per fact line. A condition on year and month selects the fact's
        partitions before they are read."""
        fact = self.fact()
        small = tuple(self.is_small(n) for n in ("dim_employee", "dim_product", "dim_date"))
        fact = fact.drop("employee_id", "product_id")
        return facts.star_view(fact, *(self.store.read(n) for n in ("dim_employee", "dim_product", "dim_date")), small)


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- jobs


def refresh(spark: SparkSession, data_dir: str, root: str | None = None, database: str = DATABASE) -> DataFrame:
    """Load what is new, audit the fact, publish all tables in one step, and return the rows
    of each. A stopped refresh goes on after the last table it finished."""
    warehouse = Warehouse(spark, data_dir, root, database)
    warehouse.load_fact()
    warehouse.store.publish()
    show_in_catalog(warehouse.store, PUBLISHED | STAGED)
    rows = [(name, warehouse.store.published[name].rows) for name in PUBLISHED]
    return spark.createDataFrame(rows, "table_name string, row_count long")


def staged_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows of every employee extract, as staged."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse._read("stg_staff_history", lambda: warehouse.stage("stg_staff"))


def staged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows of every product extract, as staged."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse._read("stg_product_history", lambda: warehouse.stage("stg_product"))


def employee_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee dimension after every extract."""
    return Warehouse(spark, data_dir).employees()


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every product after every extract."""
    return Warehouse(spark, data_dir).products()


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dates on which orders were placed."""
    return Warehouse(spark, data_dir).dates()


def employee_history(spark: SparkSession, data_dir: str, employee_id: int = 1) -> DataFrame:
    """The stored row of one employee."""
    return Warehouse(spark, data_dir).members("dim_employee", "employee_id", employee_id)


def product_history(spark: SparkSession, data_dir: str, product_id: int = 1000) -> DataFrame:
    """Every stored version of one product."""
    return Warehouse(spark, data_dir).members("dim_product", "product_id", product_id)


def special_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The placeholder members found in the three dimensions."""
    warehouse = Warehouse(spark, data_dir)
    return D.special_members_of(warehouse.employees(), warehouse.products(), warehouse.dates())


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact: each line points to the product version valid at its order date."""
    return Warehouse(spark, data_dir).fact().select(*facts.FACT_COLUMNS)


def _fact_by(spark: SparkSession, data_dir: str, policy: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    warehouse.load_employees()
    warehouse.load_products()
    warehouse.store.publish()
    return warehouse.resolved(policy).select(*facts.FACT_COLUMNS)


def sales_fact_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line points to its product's current version."""
    return _fact_by(spark, data_dir, "current")


def sales_fact_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line repeated once per version of its product."""
    return _fact_by(spark, data_dir, "all_versions")


def orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit that ran when the fact was loaded."""
    warehouse = Warehouse(spark, data_dir)
    warehouse.fact()
    return warehouse.store.read("audit_orphans")


def version_trace(spark: SparkSession, data_dir: str, product_id: int = 1000) -> DataFrame:
    """One product's fact lines with the version each points to."""
    warehouse = Warehouse(spark, data_dir)
    lines = warehouse.fact().where(F.col("product_id") == product_id)
    return facts.version_trace(lines, warehouse.members("dim_product", "product_id", product_id), product_id)


def sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per fact line, with business keys and descriptions."""
    return Warehouse(spark, data_dir).star()
