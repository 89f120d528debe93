"""Dimension loads: the overwrite-in-place employee dimension, the versioned
product dimension, the order-date dimension and their special members.

Extracts are loaded one after another in time order. Each load is one merge
(a shuffle on the business key) and its result is checkpointed, so the plan of
load n never carries the lineage of loads 1..n-1 and a lost executor recomputes
one load, not the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import date_of, date_parts, to_second
from strata.operators import scd
from strata.plans.staging import (
    EMPLOYEE_TRACKED,
    PRODUCT_TRACKED,
    flatten_hierarchy,
    stage_products,
    stage_staff,
)
from strata.session import checkpoint_dir
from strata.sources.tables import read_table

# Load time stamped on the date dimension and the fact.
DEFAULT_LOAD_TS = dt.datetime(2025, 1, 1)

# Labels of the two special members of every dimension.
NOT_APPLICABLE = "Not applicable"
NOT_REGISTERED = "Not registered"
# Date keys of the date dimension's special members.
DATE_NOT_APPLICABLE = dt.date(9999, 12, 1)
DATE_NOT_REGISTERED = dt.date(9999, 12, 2)

EMPLOYEE_DIM = T.StructType([
    T.StructField("employee_sk", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

PRODUCT_DIM = T.StructType([
    T.StructField("product_sk", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
    T.StructField("is_current", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

DATE_DIM = T.StructType([
    T.StructField("date_sk", T.DateType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])


def ts_literal(t: dt.datetime) -> Column:
    """A zone-free load-time literal cut to whole seconds (built from text, so no
    time zone applies)."""
    return to_second(F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz"))


def at_time(t: dt.datetime) -> Column:
    """A zone-free time with its fraction of a second, to find the rows of one extract."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def first_two(times: list[dt.datetime]) -> list[dt.datetime]:
    """The first two extract times; a single extract follows itself, unchanged."""
    return (times + times[-1:])[:2]


def extract_times(raw: DataFrame) -> list[dt.datetime]:
    """The extract times present, oldest first (one value per extract)."""
    return [r[0] for r in raw.select("snapshot_at").distinct().orderBy("snapshot_at").collect()]


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a load's result in the checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scd_special(dim: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Add special members that are not there yet."""
    return scd.add_special_members(dim, members, key)


# ---------------------------------------------------------------- employees


def employee_special_members(spark: SparkSession, loaded_at: dt.datetime) -> DataFrame:
    rows = [
        (-1, -1, NOT_APPLICABLE, None, None, None, loaded_at, None),
        (-2, -2, NOT_REGISTERED, None, None, None, loaded_at, None),
    ]
    return spark.createDataFrame(rows, EMPLOYEE_DIM)


def load_employee_extract(dim: DataFrame, staged_extract: DataFrame, t: dt.datetime) -> DataFrame:
    """Merge one staged extract into the employee dimension (special members are
    set aside, then added back only if absent)."""
    real = dim.where(F.col("employee_sk") > 0)
    special = dim.where(F.col("employee_sk") <= 0)
    merged = scd.scd1_merge(real, staged_extract, "employee_id", EMPLOYEE_TRACKED, at_time(t), "employee_sk")
    return merged.unionByName(special)


def build_employee_dimension_by_loads(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Load extract after extract with the incremental merge (the nightly path)."""
    staged, _ = stage_staff(raw)
    times = extract_times(raw)
    dim = spark.createDataFrame([], EMPLOYEE_DIM)
    for t in times:
        dim = _cut(load_employee_extract(dim, staged.where(F.col("snapshot_at") == at_time(t)), t))
    if times:
        dim = scd.add_special_members(dim, employee_special_members(spark, times[0]), "employee_id")
    return dim


def build_employee_dimension(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """The same dimension from the raw extracts in one pass."""
    return employees_of(spark, stage_staff(raw)[0], raw)


def employees_of(spark: SparkSession, staged: DataFrame, raw: DataFrame) -> DataFrame:
    """The dimension from the whole staged history in one pass (a backfill): one shuffle
    on the key and one numbering instead of one merge per extract."""
    first = raw.agg(F.min("snapshot_at")).scalar()
    dim = scd.scd1_replay(staged, "snapshot_at", "employee_id", EMPLOYEE_TRACKED, "employee_sk")
    members = spark.createDataFrame(
        [(-1, -1, NOT_APPLICABLE), (-2, -2, NOT_REGISTERED)], "employee_sk long, employee_id long, title string"
    ).select(
        "employee_sk", "employee_id", "title", F.lit(None).cast("date").alias("birth_date"),
        F.lit(None).cast("string").alias("marital_status"), F.lit(None).cast("string").alias("gender"),
        first.alias("loaded_at"), F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    ).where(first.isNotNull())
    return dim.select(*EMPLOYEE_DIM.fieldNames()).unionByName(members)


def employee_dim_scd1_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension built from the first extract, updated (not extended) with the
    second."""
    raw = read_table(spark, data_dir, "staff_snapshots")
    staged, _ = stage_staff(raw)
    t1, t2 = first_two(extract_times(raw))
    empty = spark.createDataFrame([], EMPLOYEE_DIM)
    first = _cut(scd.scd1_merge(empty, staged.where(F.col("snapshot_at") == at_time(t1)), "employee_id",
                                EMPLOYEE_TRACKED, at_time(t1), "employee_sk"))
    second = staged.where(F.col("snapshot_at") == at_time(t2))
    return scd.scd1_update(first, second, "employee_id", EMPLOYEE_TRACKED, at_time(t2))


# ---------------------------------------------------------------- products


def product_special_members(spark: SparkSession, loaded_at: dt.datetime) -> DataFrame:
    rows = [
        (-1, -1, NOT_APPLICABLE, NOT_APPLICABLE, NOT_APPLICABLE, NOT_APPLICABLE, None, None, None, loaded_at, None),
        (-2, -2, NOT_REGISTERED, NOT_REGISTERED, NOT_REGISTERED, NOT_REGISTERED, None, None, None, loaded_at, None),
    ]
    return spark.createDataFrame(rows, PRODUCT_DIM)


def product_source(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(raw product snapshots, staged products with their hierarchy names)."""
    raw = read_table(spark, data_dir, "product_snapshots")
    staged, _ = stage_products(raw)
    flat = flatten_hierarchy(
        staged,
        read_table(spark, data_dir, "product_models"),
        read_table(spark, data_dir, "product_subcategories"),
        read_table(spark, data_dir, "product_categories"),
    )
    return raw, flat


def load_product_extract(dim: DataFrame, flat_extract: DataFrame, t: dt.datetime) -> DataFrame:
    real = dim.where(F.col("product_sk") > 0)
    special = dim.where(F.col("product_sk") <= 0)
    merged = scd.scd2_merge(real, flat_extract, "product_id", PRODUCT_TRACKED, at_time(t), "product_sk")
    return merged.unionByName(special)


def build_product_dimension_by_loads(spark: SparkSession, raw: DataFrame, flat: DataFrame) -> DataFrame:
    """Load extract after extract with the incremental merge (the nightly path)."""
    times = extract_times(raw)
    dim = spark.createDataFrame([], PRODUCT_DIM)
    for t in times:
        dim = _cut(load_product_extract(dim, flat.where(F.col("snapshot_at") == at_time(t)), t))
    if times:
        dim = scd.add_special_members(dim, product_special_members(spark, times[0]), "product_id")
    return dim


def build_product_dimension(spark: SparkSession, raw: DataFrame, flat: DataFrame) -> DataFrame:
    """The same versions from the whole extract history in one pass (a backfill)."""
    first = raw.agg(F.min("snapshot_at")).scalar()
    dim = scd.scd2_replay(flat, "snapshot_at", "product_id", PRODUCT_TRACKED, "product_sk")
    labels = [(-1, NOT_APPLICABLE), (-2, NOT_REGISTERED)]
    members = spark.createDataFrame(labels, "product_sk long, label string").select(
        "product_sk", F.col("product_sk").alias("product_id"),
        *[F.col("label").alias(c) for c in PRODUCT_TRACKED],
        F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(None).cast("int").alias("is_current"), first.alias("loaded_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    ).where(first.isNotNull())
    return dim.select(*PRODUCT_DIM.fieldNames()).unionByName(members)


def _first_product_load(spark: SparkSession, data_dir: str):
    raw, flat = product_source(spark, data_dir)
    t1, t2 = first_two(extract_times(raw))
    empty = spark.createDataFrame([], PRODUCT_DIM)
    first = _cut(scd.scd2_merge(empty, flat.where(F.col("snapshot_at") == at_time(t1)), "product_id",
                                PRODUCT_TRACKED, at_time(t1), "product_sk"))
    return first, flat.where(F.col("snapshot_at") == at_time(t2)), t2


def product_dim_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first extract's versions, with those changed in the second closed."""
    first, second, t2 = _first_product_load(spark, data_dir)
    return scd.scd2_expire(first, second, "product_id", PRODUCT_TRACKED, at_time(t2))


def product_keys_to_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the expire step, second-extract products whose every version is closed,
    with the values their new version must carry."""
    first, second, t2 = _first_product_load(spark, data_dir)
    expired = _cut(scd.scd2_expire(first, second, "product_id", PRODUCT_TRACKED, at_time(t2)))
    return scd.keys_to_reopen(expired, second, "product_id").select("product_id", *PRODUCT_TRACKED)


# ---------------------------------------------------------------- dates


def date_special_members(spark: SparkSession, loaded_at: dt.datetime) -> DataFrame:
    rows = [
        (DATE_NOT_APPLICABLE, -1, -1, -1, -1, loaded_at),
        (DATE_NOT_REGISTERED, -2, -2, -2, -2, loaded_at),
    ]
    return spark.createDataFrame(rows, DATE_DIM)


def append_dates(dim: DataFrame, headers: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Append the order dates not yet in the dimension, with their calendar parts;
    dates without orders are not filled in."""
    dates = headers.select(date_of(F.col("order_date")).alias("date_sk")).where(F.col("date_sk").isNotNull()).distinct()
    parts = date_parts(F.col("date_sk"))
    new = dates.join(dim.select("date_sk"), "date_sk", "left_anti").select(
        "date_sk",
        *[parts[p].alias(p) for p in ("day", "month", "year", "quarter")],
        ts_literal(load_ts).alias("loaded_at"),
    )
    return dim.unionByName(new)


def build_date_dimension(spark: SparkSession, headers: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS,
                         existing: DataFrame | None = None) -> DataFrame:
    dim = existing if existing is not None else spark.createDataFrame([], DATE_DIM)
    dim = append_dates(dim, headers, load_ts)
    return scd.add_special_members(dim, date_special_members(spark, load_ts), "date_sk")


# ---------------------------------------------------------------- members


def special_members_of(employees: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """The placeholder members found in three loaded dimensions."""
    emp = employees.where(F.col("employee_sk") < 0).select(
        F.lit("employee").alias("dimension"), F.col("employee_sk").alias("member_key"),
        F.lit(None).cast("date").alias("member_date"), F.col("title").alias("label"))
    prod = products.where(F.col("product_sk") < 0).select(
        F.lit("product").alias("dimension"), F.col("product_sk").alias("member_key"),
        F.lit(None).cast("date").alias("member_date"), F.col("name").alias("label"))
    placeholders = dates.where(F.col("day") < 0).select(
        F.lit("date").alias("dimension"), F.col("day").cast("long").alias("member_key"),
        F.col("date_sk").alias("member_date"), F.lit(None).cast("string").alias("label"))
    return emp.unionByName(prod).unionByName(placeholders)
