"""Date and local timestamp helpers. All results are independent of the session time zone."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    last_day,
    lit,
    sequence,
    to_date,
    translate,
    try_to_date,
    when,
)

DAY_FIRST_FORMAT = "dd/MM/yyyy"
YEAR_FIRST_FORMAT = "yyyy/MM/dd"


def to_local_timestamp(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal; a date maps to the start of that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def add_months(start_date: date, months: int) -> date:
    """Add months to a date, clamping to the last day of the target month."""
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(
        year, month + 1, min(start_date.day, calendar.monthrange(year, month + 1)[1])
    )


def explode_months(start: Column, end: Column) -> Column:
    """Generate one row per month from ``start`` to ``end``, inclusive."""
    return explode(sequence(start, end, expr("INTERVAL 1 MONTH")))


def next_midnight(time: Column) -> Column:
    """Return the date of the first midnight at or after ``time``."""
    return date_add(to_date(time - expr("INTERVAL 1 MICROSECOND")), 1)


def ceil_to_month_start(day: Column) -> Column:
    """Return the first month start on or after ``day``."""
    return date_add(last_day(date_sub(day, 1)), 1)


def age_years(birthdate: Column, as_of: Column) -> Column:
    """Return the age rounded to the nearest 365-day year; it can be negative for a birthdate after ``as_of``."""
    return F.round(datediff(as_of, birthdate) / 365).cast("int")


def parse_day_first(text: Column) -> Column:
    """Parse a day-first date such as ``9/3/2021`` or ``09/03/2021`` (9 March); return null if invalid."""
    is_well_formed = text.rlike(r"\A\d{1,2}/\d{1,2}/\d{4}\z")
    return when(is_well_formed, try_to_date(text, "d/M/yyyy"))


def parse_year_first(text: Column) -> Column:
    """Parse a date such as ``2021/3/9``, ``2021/03/09`` or ``2021-03-09`` (9 March); return null if invalid."""
    is_well_formed = text.rlike(r"\A\d{4}([/-])\d{1,2}\1\d{1,2}\z")
    return when(is_well_formed, translate(text, "/", "-").try_cast("date"))
