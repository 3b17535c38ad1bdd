"""Calendar arithmetic on integer year and month columns."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_in_month(year: Column, month: Column) -> Column:
    """Return the number of days in a Gregorian calendar month, or null if the month is outside 1-12.

    Avoids constructing a date, so years beyond the range of Spark's date type do not raise an error.
    """
    is_leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    return (
        F.when(month == 2, 28 + is_leap.cast("int"))
        .when(month.isin(4, 6, 9, 11), 30)
        .when(month.between(1, 12), 31)
    )


def rate_to_total(daily_rate: Column, year: Column, month: Column) -> Column:
    """Convert a mean daily rate to a monthly total."""
    return daily_rate * days_in_month(year, month)


def explode_months() -> Column:
    """Explode each row into one row per month, from 1 to 12."""
    return F.explode(F.sequence(F.lit(1), F.lit(12)))


def period_key(year: Column, month: Column) -> Column:
    """Format a year and month as ``YYYYMM``."""
    return F.format_string("%d%02d", year, month)


def to_local_timestamp(timestamp: datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal, which is independent of the session time zone."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")
