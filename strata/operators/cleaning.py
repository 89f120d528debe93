"""Table cleaning: rename by position, strip padding, placeholders to NULL, drop
incomplete and repeated rows, and list what cleaning drops."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import strip_unicode


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def strip_strings(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip outer Unicode white space from the given string columns."""
    return df.withColumns({c: strip_unicode(F.col(c)) for c in cols})


def nullify_placeholders(df: DataFrame, cols: Iterable[str], placeholders: Sequence[str]) -> DataFrame:
    """Turn values exactly equal (case-sensitive) to a placeholder into NULL, in the
    given columns only."""
    tokens = list(placeholders)
    return df.withColumns({c: F.when(~F.col(c).isin(tokens), F.col(c)) for c in cols})


def any_null(cols: Iterable[str]) -> Column:
    """True when any of the columns is NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows holding a NULL in any column."""
    return df.na.drop(how="any")


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Whole-row deduplication (a partial aggregate runs before the shuffle, so a
    group of many copies shrinks to one row per task before it moves)."""
    return df.dropDuplicates()


def row_copies(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct row with the number of times it occurs; NULLs group
    together."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def rows_with_nulls(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows holding a NULL in any column, with how often each occurs."""
    return row_copies(df.where(any_null(df.columns)), count_col)
