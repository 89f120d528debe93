"""Stored tables that change together.

A table is a list of parts, folders that never change once written. A manifest names the
parts of all tables; it only grows, and its latest published row counts. Appending that one
row is the switch: readers see all tables as they were before it or as they are after it,
and a job that stops earlier leaves them alone. Tables that such a job had finished are in
the manifest too, not yet published, and its next run takes them from there.

One writer at a time is assumed. Nothing is deleted.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MANIFEST = "version long, published boolean, tables string"
BUCKETS = 8


@dataclass
class Part:
    path: str
    rows: int
    role: str = ""
    bucket_by: str | None = None
    table: str | None = None  # catalog name of a bucketed part


@dataclass
class Table:
    source: str  # identifies the input files
    schema: str
    parts: list[Part]
    loads: list[str] = field(default_factory=list)  # what was loaded so far, in order

    @property
    def rows(self) -> int:
        return sum(p.rows for p in self.parts)


def _parse(tables: str | None) -> dict[str, Table]:
    return {name: Table(**{**t, "parts": [Part(**p) for p in t["parts"]]}) for name, t in json.loads(tables or "{}").items()}


class Store:
    """The tables under `root` as of now; `published` is what readers see, `prepared` also
    holds what a load has finished since."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark, self.root, self.database = spark, root.rstrip("/"), database
        self.manifest = f"{self.root}/_manifest"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        try:
            rows = spark.read.schema(MANIFEST).parquet(self.manifest)
        except Exception as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            self.version, latest, public = 0, None, None
        else:
            self.version, latest, public = rows.agg(
                F.max("version"), F.max_by("tables", "version"), F.max_by("tables", F.when(F.col("published"), F.col("version")))
            ).first()
        self.prepared, self.published = _parse(latest), _parse(public)

    def _record(self, published: bool) -> None:
        self.version += 1
        tables = json.dumps({name: asdict(t) for name, t in self.prepared.items()})
        self.spark.createDataFrame([(self.version, published, tables)], MANIFEST).coalesce(1).write.mode("append").parquet(self.manifest)

    def prepare(self, **tables: Table) -> None:
        """Note finished tables, which readers don't see yet."""
        self.prepared = {**self.prepared, **tables}
        self._record(published=False)

    def publish(self) -> None:
        """Show readers all prepared tables, in one write."""
        if self.prepared != self.published:
            self._record(published=True)
            self.published = self.prepared

    def write(self, name: str, df: DataFrame, role: str = "", bucket_by: str | None = None, partition_by: str | None = None) -> Part:
        """Write a part into a new folder: hashed into one file per bucket and sorted, or
        with a folder per value of `partition_by`, or as it comes."""
        ident = uuid.uuid4().hex
        path, table = f"{self.root}/{name}/{ident}", None
        if bucket_by:
            df = df.repartition(BUCKETS, bucket_by)
        elif partition_by:
            df = df.hint("rebalance", F.col(partition_by))
        seen = Observation()
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("orc")
        if bucket_by:
            table = f"{self.database}.{name}_{ident}"
            writer.option("path", path).bucketBy(BUCKETS, bucket_by).sortBy(bucket_by).saveAsTable(table)
        else:
            (writer.partitionBy(partition_by) if partition_by else writer).save(path)
        return Part(path, seen.get["rows"], role, bucket_by, table)

    def read(self, name: str, role: str | None = None) -> DataFrame:
        """A prepared or published table, or only its parts of one role."""
        return self.frame(self.prepared[name], role)

    def frame(self, table: Table, role: str | None = None) -> DataFrame:
        """The rows of a table that may not be prepared yet."""
        parts = [p for p in table.parts if role is None or p.role == role]
        plain = [p.path for p in parts if not p.bucket_by]
        frames = [self.spark.read.schema(table.schema).orc(plain)] if plain else []
        for p in parts:
            if p.bucket_by:
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {p.table} ({table.schema}) USING orc "
                    f"CLUSTERED BY ({p.bucket_by}) SORTED BY ({p.bucket_by}) INTO {BUCKETS} BUCKETS LOCATION '{p.path}'"
                )
                frames.append(self.spark.table(p.table))
        out = frames[0] if frames else self.spark.createDataFrame([], table.schema)
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out


def show_in_catalog(store: Store, names: dict[str, list[str]]) -> None:
    """Let SQL readers find published tables by name, with the given columns. Each view is
    replaced in place, so a name never goes missing; sessions that need several tables of
    one version read them through a `Store`."""
    for name, columns in names.items():
        table = store.published[name]
        store.read(name)  # bucketed parts need their catalog entries
        cols = ", ".join(columns)
        parts = " UNION ALL ".join(f"SELECT {cols} FROM {p.table or f'orc.`{p.path}`'}" for p in table.parts)
        store.spark.sql(f"CREATE OR REPLACE VIEW {store.database}.{name} AS {parts}")


def file_fingerprints(spark: SparkSession, paths: dict[str, str]) -> dict[str, str]:
    """For each named table, a short text that changes with the names, sizes or times of its
    files. Reads no contents."""
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    sums = []
    for name, path in paths.items():
        of = F.col("path").contains("/" + path.rstrip("/").rsplit("/", 1)[-1])
        sums.append(F.concat_ws(":", F.count_if(of), F.sum(F.when(of, file))).alias(name))
    return spark.read.format("binaryFile").load(list(paths.values())).agg(*sums).first().asDict()
