"""Time arithmetic, text tests and safe ratios as built-in column expressions.

Everything here compiles to JVM expressions inside whole-stage codegen; no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(ts: ColumnOrName) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_c(ts)), "MM")


def whole_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole minutes from start to end, truncated toward zero; NULL if either is NULL."""
    return F.timestamp_diff("MINUTE", _c(start), _c(end))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed whole seconds from start to end."""
    return F.timestamp_diff("SECOND", _c(start), _c(end))


def is_blank(text: ColumnOrName) -> Column:
    """NULL, empty or only blanks."""
    c = _c(text)
    return c.isNull() | (F.trim(c) == "")


def is_present(text: ColumnOrName) -> Column:
    """Not NULL and not empty after trimming blanks."""
    c = _c(text)
    return c.isNotNull() & (F.trim(c) != "")


def starts_with_ci(text: ColumnOrName, prefix: str) -> Column:
    """Prefix test ignoring case; NULL text gives NULL, which filters as false."""
    return F.startswith(F.upper(_c(text)), F.lit(prefix.upper()))


def contains_ci(text: ColumnOrName, part: str) -> Column:
    """Substring test ignoring case; NULL text gives NULL."""
    return F.contains(F.upper(_c(text)), F.lit(part.upper()))


def normalized_text(text: ColumnOrName) -> Column:
    """Upper-cased text with every character other than A-Z and 0-9 removed."""
    return F.regexp_replace(F.upper(_c(text)), "[^A-Z0-9]", "")


def ratio(num: ColumnOrName, den: ColumnOrName, when_zero: Column | None = None) -> Column:
    """num / den as double; ``when_zero`` (default NULL) when den is 0 or NULL."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    fallback = when_zero if when_zero is not None else F.lit(None).cast("double")
    return F.when(d.isNull() | (d == 0), fallback).otherwise(n / d)


def pct(num: ColumnOrName, den: ColumnOrName, digits: int = 2, when_zero: Column | None = None) -> Column:
    """100 * num / den rounded half away from zero; ``when_zero`` when den is 0."""
    fallback = when_zero if when_zero is not None else F.lit(None).cast("double")
    return F.when(_c(den).isNull() | (_c(den) == 0), fallback).otherwise(
        F.round(F.lit(100.0) * _c(num).cast("double") / _c(den).cast("double"), digits)
    )


def money(col: ColumnOrName) -> Column:
    """Cast a money sum back to decimal(18,2)."""
    return _c(col).cast("decimal(18,2)")


def money_sum(col: ColumnOrName) -> Column:
    """Sum of a money column as decimal(18,2), 0 when there are no values."""
    return F.coalesce(F.sum(_c(col)), F.lit(0)).cast("decimal(18,2)")
