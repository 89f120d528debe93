"""Money expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_money(col: Column, scale: int = 2, precision: int = 18) -> Column:
    """Round a double half away from zero, starting from its shortest decimal text
    (so 1.005 rounds to 1.01, as written, not as stored in binary)."""
    exact = col.cast("string").cast("decimal(38,20)")  # a double's text has at most 17 digits
    return F.round(exact, scale).cast(f"decimal({precision},{scale})")
