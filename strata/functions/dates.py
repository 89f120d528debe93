"""Date expressions for reports and calendar dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(col: Column) -> Column:
    """Read text written exactly as yyyy-MM-dd with its real month and day; any
    other layout, or a day that is not on the calendar, gives NULL."""
    return F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def day_first(col: Column) -> Column:
    """dd/MM/yyyy."""
    return F.date_format(col, "dd/MM/yyyy")


def day_first_time(col: Column) -> Column:
    """dd/MM/yyyy HH:mm:ss, 24-hour clock."""
    return F.date_format(col, "dd/MM/yyyy HH:mm:ss")


def weekday_name(col: Column) -> Column:
    """Full English weekday name (``dayname`` abbreviates)."""
    return F.date_format(col, "EEEE")


def month_name(col: Column) -> Column:
    """Full English month name (``monthname`` abbreviates)."""
    return F.date_format(col, "MMMM")


def month_abbrev(col: Column) -> Column:
    """Three-letter English month name: Jan ... Dec."""
    return F.date_format(col, "MMM")


def date_of(col: Column) -> Column:
    """The calendar date of a timestamp (time of day dropped)."""
    return F.to_date(col)


def date_parts(col: Column) -> dict[str, Column]:
    """Day, month, year and quarter of a date, as integer columns."""
    return {
        "day": F.dayofmonth(col).cast("int"),
        "month": F.month(col).cast("int"),
        "year": F.year(col).cast("int"),
        "quarter": F.quarter(col).cast("int"),
    }


def to_second(col: Column) -> Column:
    """A timestamp cut to whole seconds, as stamped on audit columns."""
    return F.date_trunc("second", col).cast("timestamp_ntz")
