"""Week and weekday numberings used by the reports.

Four week notions coexist and must not be mixed: the seven-day block of a
month, the ISO-8601 week, the ISO week clamped to the calendar year (0 and
53 at the edges) and the row of a Monday-first month calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotlens.functions.columns import ColumnOrName, _c


def _d(x: ColumnOrName) -> Column:
    return F.to_date(_c(x))


def weekday_mon0(x: ColumnOrName) -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(_d(x)).cast("bigint")


def weekday_mon1(x: ColumnOrName) -> Column:
    """Monday 1 ... Sunday 7."""
    return (F.weekday(_d(x)) + 1).cast("bigint")


def weekday_sun1(x: ColumnOrName) -> Column:
    """Sunday 1 ... Saturday 7."""
    return F.dayofweek(_d(x)).cast("bigint")


def week_start(x: ColumnOrName) -> Column:
    """The Monday on or before the date."""
    return F.date_sub(_d(x), F.weekday(_d(x)))


def iso_week(x: ColumnOrName) -> Column:
    return F.weekofyear(_d(x)).cast("bigint")


def iso_year(x: ColumnOrName) -> Column:
    """ISO-8601 year: the calendar year of the Thursday of the date's week."""
    return F.year(F.date_add(week_start(x), 3)).cast("bigint")


def week_of_year(x: ColumnOrName) -> Column:
    """ISO week, but 0 when the ISO year precedes the calendar year and 53 when it follows."""
    y = F.year(_d(x))
    return (
        F.when(iso_year(x) < y, F.lit(0))
        .when(iso_year(x) > y, F.lit(53))
        .otherwise(iso_week(x))
        .cast("bigint")
    )


def week_of_month(x: ColumnOrName) -> Column:
    """Seven-day block of the month: days 1-7 are 1, ..., days 29-31 are 5."""
    return (F.floor((F.dayofmonth(_d(x)) - 1) / 7) + 1).cast("bigint")


def calendar_week(x: ColumnOrName) -> Column:
    """Row of the date in a Monday-first calendar of its month."""
    first = F.trunc(_d(x), "MM")
    return (F.floor((F.dayofmonth(_d(x)) + F.weekday(first) - 1) / 7) + 1).cast("bigint")
