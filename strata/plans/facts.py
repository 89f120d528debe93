"""The purchase fact: one row per order line with its header amounts, pointing to
the employee, product version and date members; its orphan audit; the star view
analysts query; and report labels for order dates.

Lines are deduplicated by their id (copies are identical), joined to headers on
the order id, then looked up in each dimension with one left join per dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import dates as D
from strata.functions.money import round_money
from strata.operators.lookups import dimension_is_small, lookup_key, lookup_version
from strata.plans.dimensions import (
    DATE_NOT_REGISTERED,
    DEFAULT_LOAD_TS,
    ts_literal,
)
from strata.sources.tables import read_table

FACT_COLUMNS = [
    "line_id", "order_id", "employee_sk", "product_sk", "date_sk", "quantity", "unit_price",
    "subtotal", "tax", "freight", "total", "loaded_at",
]


def order_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct lines joined to their header; orphan lines and lineless headers give
    nothing."""
    distinct_lines = lines.dropDuplicates(["purchase_order_detail_id"])
    h = headers.select("purchase_order_id", "employee_id", "order_date", "subtotal", "tax_amt", "freight", "total_due")
    return distinct_lines.select("purchase_order_id", "purchase_order_detail_id", "product_id", "order_qty", "unit_price").join(
        h, "purchase_order_id"
    )


def resolve_lines(joined: DataFrame, employees: DataFrame, products: DataFrame, policy: str = "as_of",
                  load_ts: dt.datetime = DEFAULT_LOAD_TS, small_dims: tuple[bool, bool] | None = None) -> DataFrame:
    """Fact rows plus the business keys they carried (for the audit).
    ``small_dims`` holds the size checks of the two dimensions when known."""
    line = F.col("purchase_order_detail_id")
    emp_small, prod_small = small_dims if small_dims is not None else (None, None)
    with_emp = lookup_key(joined, employees, "employee_id", "employee_sk", "employee_sk", salt_source=line,
                          small=emp_small)
    with_prod = lookup_version(with_emp, products, "product_id", "product_sk", "product_sk", F.col("order_date"), policy,
                               salt_source=line, small=prod_small)
    return with_prod.select(
        F.col("purchase_order_detail_id").alias("line_id"),
        F.col("purchase_order_id").alias("order_id"),
        "employee_sk",
        "product_sk",
        F.coalesce(F.to_date("order_date"), F.lit(DATE_NOT_REGISTERED)).alias("date_sk"),
        F.coalesce(F.col("order_qty").cast("int"), F.lit(0)).alias("quantity"),
        F.coalesce(F.col("unit_price"), F.lit(0.0)).alias("unit_price"),
        round_money(F.coalesce(F.col("subtotal"), F.lit(0.0))).alias("subtotal"),
        round_money(F.coalesce(F.col("tax_amt"), F.lit(0.0))).alias("tax"),
        round_money(F.coalesce(F.col("freight"), F.lit(0.0))).alias("freight"),
        round_money(F.coalesce(F.col("total_due"), F.lit(0.0))).alias("total"),
        ts_literal(load_ts).alias("loaded_at"),
        "employee_id",
        "product_id",
    )


def orphan_audit(resolved: DataFrame) -> DataFrame:
    """Fact lines whose employee, product or date did not resolve."""
    flags = resolved.select(
        "line_id", "order_id", "employee_id", "product_id",
        (F.col("employee_sk") == -2).alias("missing_employee"),
        (F.col("product_sk") == -2).alias("missing_product"),
        (F.col("date_sk") == F.lit(DATE_NOT_REGISTERED)).alias("missing_date"),
    )
    return flags.where(F.col("missing_employee") | F.col("missing_product") | F.col("missing_date"))


def version_trace(fact: DataFrame, products: DataFrame, product_id: int) -> DataFrame:
    """One product's fact lines with the version each points to. The product's
    versions (one per load at most) are broadcast."""
    versions = products.where((F.col("product_id") == product_id) & (F.col("product_sk") > 0)).select(
        "product_sk", "name", "valid_from", "valid_to"
    )
    return fact.join(F.broadcast(versions), "product_sk").select(
        "line_id", "date_sk", "quantity", "product_sk", "name", "valid_from", "valid_to"
    )


def star_view(fact: DataFrame, employees: DataFrame, products: DataFrame, dates: DataFrame,
              small_dims: tuple[bool, bool, bool] | None = None) -> DataFrame:
    """One wide row per fact line with business keys and descriptions. Each
    dimension is broadcast when its size check allows."""
    small = small_dims or tuple(dimension_is_small(x) for x in (employees, products, dates))

    def side(df: DataFrame, ok: bool) -> DataFrame:
        return F.broadcast(df) if ok else df

    e = side(employees.select("employee_sk", "employee_id", "title"), small[0])
    p = side(products.select("product_sk", "product_id", "name", "model", "category", "subcategory"), small[1])
    # a fact stored by month is joined on the month too: conditions on the date then select its partitions
    month = ["order_month"] if "order_month" in fact.columns else []
    d = side(dates.select("date_sk", "year", "month", *(F.trunc("date_sk", "month").alias(m) for m in month)), small[2])
    return (
        fact.join(e, "employee_sk").join(p, "product_sk").join(d, ["date_sk", *month])
        .select(
            "line_id", F.col("date_sk").alias("order_date"), "year", "month", "employee_id", "title",
            "product_id", "name", "model", "category", "subcategory", "quantity", "unit_price",
        )
    )


def order_calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order dates rendered for reports, with the rounded order total."""
    h = read_table(spark, data_dir, "po_headers")
    d = F.col("order_date")
    return h.select(
        "purchase_order_id",
        D.day_first(d).alias("order_day"),
        D.day_first_time(d).alias("order_time"),
        D.weekday_name(d).alias("weekday"),
        D.month_name(d).alias("month_name"),
        F.quarter(d).alias("quarter"),
        round_money(F.col("total_due")).alias("total"),
    )
