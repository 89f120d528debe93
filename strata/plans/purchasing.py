"""Questions to the purchasing extracts themselves, before any warehouse load: where values
are missing or point nowhere, and how vendors deliver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

TABLES = ["staff_snapshots", "product_snapshots", "product_models", "product_subcategories", "product_categories", "po_headers", "po_lines"]

#: Columns that refer to a column of another table, or of their own.
REFERENCES = {
    ("staff_snapshots", "manager_id"): ("staff_snapshots", "employee_id"),
    ("po_headers", "employee_id"): ("staff_snapshots", "employee_id"),
    ("product_snapshots", "subcategory_id"): ("product_subcategories", "subcategory_id"),
    ("product_snapshots", "model_id"): ("product_models", "model_id"),
    ("product_subcategories", "category_id"): ("product_categories", "category_id"),
    ("po_lines", "purchase_order_id"): ("po_headers", "purchase_order_id"),
    ("po_lines", "product_id"): ("product_snapshots", "product_id"),
}

BLANK = r"(?U)\A\s*\z"


def column_gaps(table: DataFrame) -> DataFrame:
    """Rows, NULLs and blank strings of every column, from one scan and one aggregate."""
    gaps = []
    for name, kind in table.dtypes:
        column = F.col(name)
        blank = F.count_if(column.rlike(BLANK)) if kind == "string" else F.lit(0)
        gaps.append(F.struct(F.lit(name).alias("column_name"), F.count("*").alias("row_count"),
                             F.count_if(column.isNull()).alias("null_count"), blank.cast("long").alias("blank_count")))
    return table.agg(F.array(*gaps).alias("gaps")).select(F.inline("gaps"))


def dangling(table: DataFrame, column: str, referenced: DataFrame, key: str) -> DataFrame:
    """How many rows hold a value that `referenced` doesn't have. Values are counted before
    they are compared, so a frequent one takes part as one row."""
    values = table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).count()
    known = referenced.select(F.col(key).alias("value")).distinct()
    return values.join(known, "value", "left_anti").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("dangling_count"))


def purchasing_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and dangling values per column of the seven extracts."""
    tables = {name: read_table(spark, data_dir, name) for name in TABLES}
    gaps = reduce(DataFrame.unionByName, (column_gaps(t).select(F.lit(name).alias("table_name"), "*") for name, t in tables.items()))
    loose = reduce(DataFrame.unionByName, (
        dangling(tables[table], column, tables[other], key).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "dangling_count")
        for (table, column), (other, key) in REFERENCES.items()
    ))
    return gaps.join(loose, ["table_name", "column_name"], "left")


def scorecard(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per vendor: orders, lines, spend, rejected goods and late shipments. Orders
    without a vendor form one row."""
    nothing = F.lit(None)
    orders = headers.select("vendor_id", F.lit(1).alias("orders"), *(
        nothing.cast(kind).alias(name) for name, kind in {"line_total": "double", "received_qty": "decimal(8,2)", "rejected_qty": "decimal(8,2)", "late": "boolean"}.items()))
    sold = lines.dropDuplicates(["purchase_order_detail_id"]).join(headers.select("purchase_order_id", "vendor_id", "ship_date"), "purchase_order_id").select(
        "vendor_id", F.lit(0).alias("orders"), "line_total", "received_qty", "rejected_qty", (F.col("ship_date") > F.col("due_date")).alias("late"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return orders.unionByName(sold).groupBy("vendor_id").agg(
        F.sum("orders").alias("orders"), F.count_if(F.col("orders") == 0).alias("lines"), total("line_total").cast("double").alias("spend"),
        total("received_qty").cast("decimal(18,2)").alias("received"), total("rejected_qty").cast("decimal(18,2)").alias("rejected"),
        F.try_divide(100 * F.count_if("late"), F.count("late")).cast("double").alias("late_pct"),
    ).select(
        "vendor_id", "orders", "lines", "spend", "received", "rejected",
        F.try_divide(100 * F.col("rejected").cast("double"), F.col("received").cast("double")).alias("rejected_pct"), "late_pct")


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was bought from every vendor, how much was rejected and how often it shipped late."""
    return scorecard(read_table(spark, data_dir, "po_headers"), read_table(spark, data_dir, "po_lines"))
