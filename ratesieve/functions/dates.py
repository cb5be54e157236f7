"""Date expressions that are independent of the current time and the session locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

_REFERENCE_MONDAY = date(2001, 1, 1)


def year_of(date_col: Column | str) -> Column:
    """Return the year, cast to the data type of the stored ``rate_year`` column."""
    return F.year(date_col).cast("smallint")


def month_name(date_col: Column | str) -> Column:
    """Return the full English month name, e.g. ``March``."""
    return F.elt(F.month(date_col), *map(F.lit, MONTH_NAMES))


def weekday_name(date_col: Column | str) -> Column:
    """Return the full English weekday name, e.g. ``Monday``."""
    return F.elt(F.dayofweek(date_col), *map(F.lit, WEEKDAY_NAMES))


def week_number(date_col: Column | str) -> Column:
    """Return the week of the year (1-54). Week 1 starts on 1 January, later weeks on Sunday."""
    sundays_after_new_year = F.floor(
        (F.dayofyear(date_col) - F.dayofweek(date_col) + 6) / 7
    )
    return (sundays_after_new_year + 1).cast("int")


def business_day_number(date_col: Column | str) -> Column:
    """Return a sequential index of business days (Monday to Friday)."""
    whole_weeks = F.floor(F.datediff(date_col, F.lit(_REFERENCE_MONDAY)) / 7)
    return (whole_weeks * 5 + F.weekday(date_col)).cast("int")


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index that continues across years."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def date_parts_match(
    date_col: str = "rate_date",
    year_col: str = "rate_year",
    month_col: str = "rate_month",
) -> Column:
    """Check whether the year and month name match the date, ignoring case and trailing spaces."""
    month_matches = F.upper(F.rtrim(month_col)) == F.upper(month_name(date_col))
    return (F.col(year_col) == F.year(date_col)) & month_matches
