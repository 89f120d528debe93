"""Bus incident analysis: clean the incident file, profile it and answer the
frequency and trend questions asked of it.

Every question reads the cleaned table, which costs one shuffle (the whole-row
deduplication, partially aggregated before it moves). The answers are small
aggregates of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import month_abbrev, parse_iso_date
from strata.functions.text import strip_unicode
from strata.operators import cleaning, profiling
from strata.session import fresh_scratch
from strata.sources.delimited import NULL_TOKEN
from strata.sources.schemas import BUS_INCIDENT, INCIDENT_COLUMNS
from strata.sources.tables import read_table

# Columns stripped of outer white space: route through victim_age.
STRIPPED_COLUMNS = INCIDENT_COLUMNS[2:]
# Columns where a placeholder label means "missing".
PLACEHOLDER_COLUMNS = ["route", "borough", "victim_category", "victim_sex", "victim_age"]
# Placeholder labels, matched exactly and case-sensitively.
PLACEHOLDERS = ["Unknown", "(blank)", "Not specified", "Insufficient Data", "Other"]
# The text columns that are profiled: incident_date through victim_age.
TEXT_COLUMNS = INCIDENT_COLUMNS[1:]

# Injury result labels and their codes.
INJURY_CODES = {
    "Injuries treated on scene": "A1",
    "Taken to Hospital – Reported Serious Injury or Severity Unknown": "A2",
    "Reported Minor Injury - Treated at Hospital": "A3",
    "Fatal": "A4",
}
# Event type labels and their codes.
EVENT_CODES = {
    "Slip Trip Fall": "B01",
    "Onboard Injuries": "B02",
    "Personal Injury": "B03",
    "Collision Incident": "B04",
    "Assault": "B05",
    "Activity Incident Event": "B06",
    "Vandalism Hooliganism": "B07",
    "Safety Critical Failure": "B08",
    "Fire": "B09",
    "Robbery": "B10",
}
# Victim category labels and their codes.
VICTIM_CODES = {
    "Passenger": "C01",
    "Bus Driver": "C02",
    "Pedestrian": "C03",
    "3rd Party driver / Occupant": "C04",
    "Cyclist": "C05",
    "Member Of Public": "C06",
    "Motorcyclist": "C07",
    "Operational Staff": "C08",
    "Conductor": "C09",
    "Contractor Staff": "C10",
    "TfL Staff": "C11",
}

# Most frequent values reported per column, with how many of each.
TOP_K = {"incident_date": 7, "route": 10, "operator": 5, "group_name": 6, "garage": 5, "borough": 8}


# ---------------------------------------------------------------- sources


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed incident table, columns renamed by position."""
    return cleaning.rename_columns(read_table(spark, data_dir, "bus_incidents"), INCIDENT_COLUMNS)


def read_incident_csv(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """An incident CSV file with a header row; its twelve columns are bound by
    position to the declared names and types, whatever the header says. Source
    files mark NULL with an empty field; exports written here use NULL_TOKEN."""
    return (
        spark.read.schema(BUS_INCIDENT)
        .option("header", True)
        .option("nullValue", null_value)
        .option("enforceSchema", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header and no row-index column into a new folder
    (an existing one is never replaced); values are
    quoted and written as they are (no whitespace trimming), NULL as NULL_TOKEN
    so empty text stays empty."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", NULL_TOKEN)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# ---------------------------------------------------------------- cleaning


def _nullified(c: str) -> Column:
    """Column ``c`` after stripping and placeholder removal, as one expression (so
    NULL counts before and after share one scan)."""
    col = F.col(c)
    if c in STRIPPED_COLUMNS:
        col = strip_unicode(col)
    if c in PLACEHOLDER_COLUMNS:
        col = F.when(~col.isin(PLACEHOLDERS), col)
    return col.alias(c)


def nullify(raw: DataFrame) -> DataFrame:
    """Strip outer white space from the ten label columns, then turn placeholders
    into NULL in the five columns where they mean "missing"."""
    stripped = cleaning.strip_strings(raw, STRIPPED_COLUMNS)
    return cleaning.nullify_placeholders(stripped, PLACEHOLDER_COLUMNS, PLACEHOLDERS)


def clean(raw: DataFrame) -> DataFrame:
    """Strip, nullify, drop rows with a NULL, then drop repeated rows."""
    return cleaning.drop_duplicates(cleaning.drop_null_rows(nullify(raw)))


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned incident table: one row per distinct complete row."""
    return clean(read_incidents(spark, data_dir))


def clean_incident_file(spark: SparkSession, csv_path: str, export_path: str) -> DataFrame:
    """The file-to-file job: read the incident CSV with a header, clean it, export
    it as CSV with a header, and return the exported rows."""
    export_csv(clean(read_incident_csv(spark, csv_path)), export_path)
    return read_incident_csv(spark, export_path, NULL_TOKEN)


def clean_incidents_exported(spark: SparkSession, data_dir: str, export_path: str | None = None) -> DataFrame:
    """Clean the landed incidents, export them as CSV with a header (to a new
    folder, by default next to the checkpoints) and return the exported rows,
    read back by position."""
    path = export_path or fresh_scratch(spark, "incidents-clean")
    export_csv(clean_incidents(spark, data_dir), path)
    return read_incident_csv(spark, path, NULL_TOKEN)


def _copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct nullified rows with their number of copies and completeness; one
    partially aggregated shuffle serves shape, duplicate and NULL-row reports."""
    grouped = cleaning.row_copies(nullify(read_incidents(spark, data_dir)))
    return grouped.withColumn("complete", ~cleaning.any_null(INCIDENT_COLUMNS))


# ---------------------------------------------------------------- profiling


def incident_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column as read ('raw') and after stripping and placeholders
    ('nullified'), all from one scan and one aggregate."""
    raw = read_incidents(spark, data_dir)
    exprs = [F.count_if(F.col(c).isNull()).alias(f"raw__{c}") for c in INCIDENT_COLUMNS]
    exprs += [F.count_if(_nullified(c).isNull()).alias(f"nullified__{c}") for c in INCIDENT_COLUMNS]
    names = [f"{s}__{c}" for s in ("raw", "nullified") for c in INCIDENT_COLUMNS]
    long = raw.agg(*exprs).unpivot([], names, "key", "null_count")
    return long.select(
        F.split_part(F.col("key"), F.lit("__"), F.lit(1)).alias("stage"),
        F.split_part(F.col("key"), F.lit("__"), F.lit(2)).alias("column_name"),
        F.col("null_count").cast("long").alias("null_count"),
    )


def incident_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns as read ('raw'), after dropping incomplete rows
    ('complete') and after dropping repeats ('distinct')."""
    copies = _copies(spark, data_dir)
    totals = copies.agg(
        F.sum("copies").alias("raw"),
        F.sum(F.when(F.col("complete"), F.col("copies")).otherwise(0)).alias("complete"),
        F.count_if(F.col("complete")).alias("distinct"),
    )
    return totals.unpivot([], ["raw", "complete", "distinct"], "stage", "row_count").select(
        "stage",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.lit(len(INCIDENT_COLUMNS)).cast("int").alias("column_count"),
    )


def incident_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows, distinct complete rows and the surplus copies between them."""
    complete = _copies(spark, data_dir).where("complete")
    return complete.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).withColumn("surplus", F.col("rows") - F.col("distinct_rows"))


def incident_rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct nullified rows holding a NULL, with how often each occurs: what
    cleaning drops."""
    return _copies(spark, data_dir).where(~F.col("complete")).select(*INCIDENT_COLUMNS, "copies")


def incident_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(clean_incidents(spark, data_dir))


def incident_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_summary(clean_incidents(spark, data_dir), ["year"])


def incident_categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.categorical_summary(clean_incidents(spark, data_dir), TEXT_COLUMNS)


def incident_year_histogram(spark: SparkSession, data_dir: str, bins: int = 4) -> DataFrame:
    return profiling.histogram(clean_incidents(spark, data_dir), "year", bins)


def incident_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_k_values(clean_incidents(spark, data_dir), TOP_K)


def incident_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = profiling.value_counts(clean_incidents(spark, data_dir), TEXT_COLUMNS)
    return profiling.percent_share(counts).select("column_name", "value", "n", "pct")


# ---------------------------------------------------------------- recoding


def _code(col: str, codes: dict[str, str]) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in codes.items() for x in kv])
    return F.try_element_at(mapping, F.col(col))


def recode(df: DataFrame) -> DataFrame:
    """Add injury, event and victim codes by exact label; other labels get NULL."""
    return df.withColumns({
        "injury_code": _code("injury_result", INJURY_CODES),
        "event_code": _code("event_type", EVENT_CODES),
        "victim_code": _code("victim_category", VICTIM_CODES),
    })


def incident_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    return recode(clean_incidents(spark, data_dir))


def incident_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    coded = incident_recode(spark, data_dir).where(F.col("event_code").isNotNull())
    counts = profiling.group_count(coded, ["event_code"])
    return profiling.percent_share(counts, group_col=None).select("event_code", "n", "pct")


# ---------------------------------------------------------------- questions


def _with_month(df: DataFrame) -> DataFrame:
    """Rows whose incident_date parses, with the month's three-letter name."""
    d = parse_iso_date(F.col("incident_date"))
    return df.withColumn("__date", d).where(F.col("__date").isNotNull()).withColumn("month", month_abbrev(F.col("__date")))


def _ranked(df: DataFrame, col: str) -> DataFrame:
    return profiling.frequency_rank(df, col)


def incidents_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranked(clean_incidents(spark, data_dir), "victim_sex")


def incidents_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranked(clean_incidents(spark, data_dir), "victim_age")


def incidents_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months pooled over all years, ranked by count."""
    return _ranked(_with_month(clean_incidents(spark, data_dir)), "month")


def female_collisions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean_incidents(spark, data_dir).where(
        (F.col("event_type") == "Collision Incident") & (F.col("victim_sex") == "Female")
    )
    return _ranked(_with_month(df), "month")


def child_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean incidents with child victims per calendar month, over the years in
    which that month has any."""
    df = _with_month(clean_incidents(spark, data_dir).where(F.col("victim_age") == "Child"))
    return profiling.mean_of_counts(df, "month", "year").select("month", "mean_per_year", "years")


def treated_on_scene_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean_incidents(spark, data_dir).where(F.col("injury_result") == "Injuries treated on scene")
    return _ranked(df, "victim_sex")


def elderly_by_month(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    df = clean_incidents(spark, data_dir).where((F.col("year") == year) & (F.col("victim_age") == "Elderly"))
    return _ranked(_with_month(df), "month")


def incidents_by_operator_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.group_count(clean_incidents(spark, data_dir), ["operator", "year"])


def cyclist_incident_types(spark: SparkSession, data_dir: str) -> DataFrame:
    df = clean_incidents(spark, data_dir).where(F.col("victim_category") == "Cyclist")
    return _ranked(df, "event_type")


def incidents_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The true monthly series: one row per (year, month) of the incident date."""
    df = _with_month(clean_incidents(spark, data_dir))
    return profiling.group_count(
        df, [F.year("__date").cast("int").alias("year"), F.month("__date").cast("int").alias("month")]
    )


def incidents_by_month_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.group_count(_with_month(clean_incidents(spark, data_dir)), ["month", "victim_sex"])


def incidents_month_year_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per calendar month in rows and reporting year in columns, the table behind
    the month-by-year chart."""
    years = [2015, 2016, 2017, 2018]
    count = lambda keep: F.count(F.when(keep, 1))
    return _with_month(clean_incidents(spark, data_dir)).groupBy("month").agg(
        *(count(F.col("year") == y).alias(f"y{y}") for y in years), count(~F.col("year").isin(years)).alias("other_years")
    )


# ---------------------------------------------------------------- risk

RISK_FACTORS = ["route", "operator", "group_name", "garage", "borough", "event_type", "victim_category", "victim_sex", "victim_age"]


def injury_risk(cleaned: DataFrame) -> DataFrame:
    """How often each injury result occurs with each value of each factor, and how much more
    often than overall (`lift`). All shares come from one count per combination."""
    pairs = F.array(*(F.struct(F.lit(c).alias("factor"), F.col(c).alias("value")) for c in RISK_FACTORS))
    counts = cleaned.select("injury_result", F.inline(pairs)).groupBy("factor", "value", "injury_result").agg(F.count("*").alias("n"))
    among = lambda *keys: F.sum("n").over(Window.partitionBy(*keys))
    share = 100 * F.col("n") / among("factor", "value")
    overall = 100 * among("factor", "injury_result") / among("factor")
    return counts.select("factor", "value", "injury_result", "n", share.alias("pct"), (share / overall).alias("lift"))


def incident_injury_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which routes, operators, places, events and victims go with worse injuries."""
    return injury_risk(clean_incidents(spark, data_dir))
