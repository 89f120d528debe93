"""Parallel import of relational tables into the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def split_bounds(spark: SparkSession, url: str, table: str, split_col: str, properties: dict[str, str]) -> tuple[int, int]:
    """Lowest and highest split-column values, computed by the database."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({split_col}) AS lo, MAX({split_col}) AS hi FROM {table}) b", properties=properties
    ).first()
    return int(bounds[0] or 0), int(bounds[1] or 0)


def jdbc_read(spark: SparkSession, url: str, table: str, split_col: str, partitions: int,
              properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """A whole table, read by ``partitions`` concurrent queries, each over one
    stride of the numeric split column (rows outside the bounds land in the first
    and last strides, so nothing is skipped)."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = split_bounds(spark, url, table, split_col, props)
    return spark.read.jdbc(url, table, column=split_col, lowerBound=lo, upperBound=max(hi, lo + 1),
                           numPartitions=partitions, properties=props)


def jdbc_import(spark: SparkSession, url: str, table: str, dest: str, split_col: str, partitions: int,
                properties: dict[str, str] | None = None) -> DataFrame:
    """Copy a whole table to Parquet at a new folder ``dest`` and return the copy."""
    jdbc_read(spark, url, table, split_col, partitions, properties).write.mode("errorifexists").parquet(dest)
    return spark.read.parquet(dest)
