"""Column expressions shared by the reports: time arithmetic, calendars, text tests."""

from depotlens.functions.columns import (
    contains_ci,
    is_blank,
    is_present,
    month_start,
    normalized_text,
    ratio,
    seconds_between,
    starts_with_ci,
    whole_minutes,
)
from depotlens.functions.calendar import (
    calendar_week,
    iso_week,
    iso_year,
    week_of_month,
    week_of_year,
    week_start,
    weekday_mon0,
    weekday_mon1,
    weekday_sun1,
)

__all__ = [
    "calendar_week",
    "contains_ci",
    "is_blank",
    "is_present",
    "iso_week",
    "iso_year",
    "month_start",
    "normalized_text",
    "ratio",
    "seconds_between",
    "starts_with_ci",
    "week_of_month",
    "week_of_year",
    "week_start",
    "weekday_mon0",
    "weekday_mon1",
    "weekday_sun1",
    "whole_minutes",
]
