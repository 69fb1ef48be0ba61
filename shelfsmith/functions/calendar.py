"""Column expressions for periods and week numbers.

Weeks are encoded as year*100 + week, so they can be ordered but not subtracted. Calendar weeks
(``cal_week``) and fiscal weeks (``fiscal_week``) are numbered differently and must never be joined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfsmith.functions.keys import floor_div
from shelfsmith.settings import Period

SECONDS_PER_DAY = 24 * 60 * 60


def is_in_period(date_col: str, period: Period) -> Column:
    """Return whether a date column falls within a period, bounds included."""
    on_or_after_start = F.col(date_col) >= F.lit(period.first)
    return (
        on_or_after_start
        if period.last is None
        else on_or_after_start & (F.col(date_col) <= F.lit(period.last))
    )


def calendar_week(date_col: str) -> Column:
    """Return a date's calendar week. Weeks start on Sunday; days before the year's first Sunday are week 0."""
    week_number = F.floor((F.dayofyear(date_col) + 7 - F.dayofweek(date_col)) / 7)
    return (F.year(date_col) * 100 + week_number).cast("int")


def week_ending(date_col: str) -> Column:
    """Return the end of a date's fiscal week: the Saturday on or after it."""
    return F.date_add(date_col, 7 - F.dayofweek(date_col))


def utc_midnight(date_col: str) -> Column:
    """Convert a date to midnight UTC, regardless of session time zone, as event time for watermarks."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * SECONDS_PER_DAY)


def year_of_week(week_col: str) -> Column:
    """Extract the year from a week number."""
    return floor_div(week_col, 100)


def year_month(date_col: str | Column) -> Column:
    """Encode a date as year*100 + month."""
    return F.year(date_col) * 100 + F.month(date_col)
