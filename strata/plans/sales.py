"""Questions the warehouse answers: units by period and product level, monthly
buyer extremes, seasonality and trend per category. All read the star view's
dated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.dimensions import DATE_NOT_REGISTERED
from strata.plans.warehouse import sales_star
from strata.session import checkpoint_dir

TIME_GRAINS = ["year", "month", "day"]
PRODUCT_LEVELS = ["model", "category", "subcategory"]


def dated(star: DataFrame) -> DataFrame:
    return star.where(F.col("order_date") != F.lit(DATE_NOT_REGISTERED))


def units_by_period_of(star: DataFrame) -> DataFrame:
    return dated(star).groupBy("year", "month", "category", "subcategory").agg(
        F.sum("quantity").cast("long").alias("units")
    )


def units_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per year and month by product category and subcategory."""
    return units_by_period_of(sales_star(spark, data_dir))


def units_by_period_rollup_of(star: DataFrame) -> DataFrame:
    """Units at every time grain crossed with every product level. Each line is
    expanded into its nine (grain, level) cells and partially aggregated before
    the shuffle."""
    cells = F.array(*[
        F.struct(
            F.lit(g).alias("time_grain"),
            F.lit(lv).alias("product_level"),
            F.trunc("order_date", g).alias("period") if g != "day" else F.col("order_date").alias("period"),
            F.col(lv).alias("member"),
        )
        for g in TIME_GRAINS for lv in PRODUCT_LEVELS
    ])
    return (
        dated(star).select(F.inline(cells), "quantity")
        .groupBy("time_grain", "product_level", "period", "member")
        .agg(F.sum("quantity").cast("long").alias("units"))
    )


def units_by_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return units_by_period_rollup_of(sales_star(spark, data_dir))


def monthly_employee_extremes_of(star: DataFrame) -> DataFrame:
    """Per month, the buyers with the most and the fewest units, ties kept. The
    month window holds one row per buyer active that month (already
    aggregated)."""
    per = (
        dated(star).where(F.col("employee_id") != -2)
        .groupBy("year", "month", "employee_id").agg(F.sum("quantity").cast("long").alias("units"))
    )
    month = Window.partitionBy("year", "month")
    ranked = per.withColumn("__max", F.max("units").over(month)).withColumn("__min", F.min("units").over(month))
    extremes = F.array(
        F.when(F.col("units") == F.col("__max"), F.lit("max")),
        F.when(F.col("units") == F.col("__min"), F.lit("min")),
    )
    return ranked.select("year", "month", F.explode(F.filter(extremes, lambda x: x.isNotNull())).alias("extreme"),
                         "employee_id", "units")


def monthly_employee_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_employee_extremes_of(sales_star(spark, data_dir))


def monthly_units(star: DataFrame, level: str = "category") -> DataFrame:
    """Units per (member, month) over the whole span of dated lines, with 0 for
    months without lines; x is the month's position in the span from 0."""
    d = dated(star).withColumn("__m", F.trunc("order_date", "month"))
    # The totals (members x months) are small; materialising them once keeps the
    # star join from running again for the span bounds and the member list.
    checkpoint_dir(star.sparkSession)
    totals = d.groupBy(level, "__m").agg(F.sum("quantity").cast("long").alias("units")).checkpoint(eager=True)
    bounds = totals.agg(F.struct(F.min("__m").alias("lo"), F.max("__m").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    members = totals.select(level).distinct()
    grid = members.select(level, F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("__m")).alias("g")
    t = totals.alias("t")
    # NULL is a member of its own, so members match null-safely.
    on = F.col(f"g.{level}").eqNullSafe(F.col(f"t.{level}")) & (F.col("g.__m") == F.col("t.__m"))
    return (
        grid.join(t, on, "left")
        .select(
            F.col(f"g.{level}").alias(level),
            F.col("g.__m").alias("month_start"),
            F.month("g.__m").alias("month"),
            F.months_between("g.__m", lo).cast("int").alias("x"),
            F.coalesce(F.col("units"), F.lit(0)).alias("units"),
        )
    )


def sales_seasonality_of(star: DataFrame, level: str = "category") -> DataFrame:
    m = monthly_units(star, level)
    overall = m.groupBy(level).agg(F.avg("units").alias("__all")).alias("o")
    by_month = m.groupBy(level, "month").agg(F.avg("units").alias("__m")).alias("b")
    on = F.col(f"b.{level}").eqNullSafe(F.col(f"o.{level}"))
    return by_month.join(overall, on).select(
        F.col(f"b.{level}").alias(level),
        F.col("month").cast("int").alias("month"),
        F.when(F.col("__all") != 0, F.col("__m") / F.col("__all")).alias("index"),
    )


def sales_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each calendar month's mean units over the category's mean month."""
    return sales_seasonality_of(sales_star(spark, data_dir))


def sales_trend_of(star: DataFrame, level: str = "category") -> DataFrame:
    m = monthly_units(star, level)
    agg = m.groupBy(level).agg(
        F.regr_slope(F.col("units").cast("double"), F.col("x").cast("double")).alias("slope"),
        F.regr_intercept(F.col("units").cast("double"), F.col("x").cast("double")).alias("__b"),
        F.avg("units").alias("__mean"),
        F.count(F.lit(1)).cast("int").alias("months"),
    )
    return agg.select(
        level,
        F.when(F.col("months") > 1, F.col("slope")).alias("slope"),
        F.when(F.col("months") > 1, F.col("__b")).otherwise(F.col("__mean")).alias("intercept"),
        "months",
    )


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line through each category's monthly units."""
    return sales_trend_of(sales_star(spark, data_dir))
