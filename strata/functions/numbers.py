"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_number(col: Column, type_name: str = "double") -> Column:
    """Text to a number; text that is not a number gives NULL instead of failing
    the job (a plain cast raises under ANSI mode)."""
    return col.try_cast(type_name)
