"""Calendar attributes of a date, as JVM-side column expressions.

The warehouse's time dimension is a pure function of the date, so queries
compute these attributes on the fact directly instead of joining the dimension.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_id(day: Column) -> Column:
    """The date as the integer yyyyMMdd."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def month_name(day: Column) -> Column:
    """English month name, e.g. 'January'."""
    return F.date_format(day, "MMMM")


def month_name_of(month_num: Column) -> Column:
    """English month name of a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), month_num, F.lit(1)), "MMMM")


def weekday_name(day: Column) -> Column:
    """English weekday name, e.g. 'Monday'."""
    return F.date_format(day, "EEEE")


def is_weekend(day: Column) -> Column:
    """True on Saturday and Sunday (ISO weekday 6 and 7)."""
    return F.weekday(day) >= 5


def iso_week(day: Column) -> Column:
    """ISO-8601 week number; paired with the calendar year, not the ISO year."""
    return F.weekofyear(day)


def calendar_columns(day: Column) -> dict[str, Column]:
    """All attributes of the time dimension for a DATE column."""
    return {
        "time_id": time_id(day),
        "full_date": day,
        "day": F.dayofmonth(day),
        "week": iso_week(day),
        "month": month_name(day),
        "month_num": F.month(day),
        "quarter": F.quarter(day),
        "year": F.year(day),
        "day_of_week": weekday_name(day),
        "is_weekend": is_weekend(day),
    }


def day_range(ts: Column, first: Column, after_last: Column) -> Column:
    """``first <= ts < after_last`` for a timestamp and two dates.

    Written as a range on the raw column (not ``to_date(ts) == d``) so the
    predicate reaches the parquet scan.
    """
    return (ts >= F.to_timestamp_ntz(first)) & (ts < F.to_timestamp_ntz(after_last))
