"""Staging of the purchasing extracts: one full snapshot per extract time, keys
that repeat with conflicting rows quarantined, and the product hierarchy
attached."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import parse_iso_date
from strata.operators.keys import broadcast_if_small
from strata.operators.scd import stage_extracts
from strata.sources.tables import read_table

# Attributes the employee dimension tracks, in report order.
EMPLOYEE_TRACKED = ["title", "birth_date", "marital_status", "gender"]
# Attributes the product dimension tracks.
PRODUCT_TRACKED = ["name", "model", "category", "subcategory"]

# Catalog tables are bounded in size; they are broadcast after a row-count check.
CATALOG_ROWS = 100_000


def stage_staff(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged employees (snapshot_at, employee_id, title, birth_date,
    marital_status, gender) and quarantined (snapshot_at, employee_id)."""
    staged, quarantined = stage_extracts(raw, "snapshot_at", "employee_id")
    return (
        staged.select(
            "snapshot_at", "employee_id", "title",
            parse_iso_date(F.col("birth_date")).alias("birth_date"),
            "marital_status", "gender",
        ),
        quarantined,
    )


def stage_products(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged products (snapshot_at, product_id, name, subcategory_id, model_id)
    and quarantined (snapshot_at, product_id)."""
    staged, quarantined = stage_extracts(raw, "snapshot_at", "product_id")
    return staged.select("snapshot_at", "product_id", "name", "subcategory_id", "model_id"), quarantined


def staff_snapshot_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_staff(read_table(spark, data_dir, "staff_snapshots"))[0]


def staff_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_staff(read_table(spark, data_dir, "staff_snapshots"))[1]


def product_snapshot_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_products(read_table(spark, data_dir, "product_snapshots"))[0]


def product_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_products(read_table(spark, data_dir, "product_snapshots"))[1]


def flatten_hierarchy(staged: DataFrame, models: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach model, subcategory and category names with left joins: products whose
    hierarchy is incomplete keep NULLs instead of disappearing."""
    m = broadcast_if_small(models.select("model_id", F.col("name").alias("model")), CATALOG_ROWS)
    sc = subcategories.select("subcategory_id", "category_id", F.col("name").alias("subcategory"))
    c = categories.select("category_id", F.col("name").alias("category"))
    sub = broadcast_if_small(sc.join(broadcast_if_small(c, CATALOG_ROWS), "category_id", "left"), CATALOG_ROWS)
    return (
        staged.join(m, "model_id", "left")
        .join(sub, "subcategory_id", "left")
        .select("snapshot_at", "product_id", "name", "model", "subcategory", "category")
    )


def _catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "product_models"),
        read_table(spark, data_dir, "product_subcategories"),
        read_table(spark, data_dir, "product_categories"),
    )


def product_hierarchy_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_hierarchy(product_snapshot_staging(spark, data_dir), *_catalog(spark, data_dir))


def product_hierarchy_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged products whose model, subcategory and category all resolve."""
    flat = product_hierarchy_flatten(spark, data_dir)
    return flat.where(F.col("model").isNotNull() & F.col("subcategory").isNotNull() & F.col("category").isNotNull())


def employee_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each extract after the first, the staged employees never staged before."""
    raw = read_table(spark, data_dir, "staff_snapshots")
    staged = stage_staff(raw)[0]
    first = raw.agg(F.min("snapshot_at")).scalar()
    seen = staged.groupBy("employee_id").agg(F.min("snapshot_at").alias("snapshot_at"))
    return seen.where(F.col("snapshot_at") > first).select("snapshot_at", "employee_id")


def employee_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each extract after the first, staged employees whose tracked attributes
    differ from their latest earlier staged values, with the differing names."""
    staged = staff_snapshot_staging(spark, data_dir)
    w = Window.partitionBy("employee_id").orderBy("snapshot_at")
    prev = staged.select(
        "snapshot_at", "employee_id",
        *[F.col(c) for c in EMPLOYEE_TRACKED],
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in EMPLOYEE_TRACKED],
        F.lag("snapshot_at").over(w).alias("prev_at"),
    ).where(F.col("prev_at").isNotNull())
    flags = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in EMPLOYEE_TRACKED])
    changed = F.filter(flags, lambda x: x.isNotNull())
    return prev.select("snapshot_at", "employee_id", changed.alias("changed")).where(F.size("changed") > 0)


# Columns landed as text for the product extracts, in file order.
PRODUCT_TEXT_COLUMNS = ["product_id", "snapshot_at", "name", "color", "list_price", "subcategory_id", "model_id"]


def product_extract_roundtrip(spark: SparkSession, data_dir: str, workdir: str) -> DataFrame:
    """Land the product extracts as delimited text under ``workdir`` and read them
    back by position; malformed lines go to ``workdir``/quarantine."""
    from strata.sources.delimited import land_and_read

    extracts = read_table(spark, data_dir, "product_snapshots").select(*PRODUCT_TEXT_COLUMNS)
    return land_and_read(spark, extracts, f"{workdir}/text", f"{workdir}/quarantine")


def product_extract_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text round trip in a fresh folder next to the session's checkpoints."""
    import uuid

    from strata.session import scratch_path

    return product_extract_roundtrip(spark, data_dir, scratch_path(spark, f"product-text-{uuid.uuid4().hex}"))
