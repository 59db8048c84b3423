"""Helpers for integer dates (yyyyMMdd), periods (yyyyMM) and timestamps, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    dayofmonth,
    explode,
    floor,
    last_day,
    lit,
    make_date,
    sequence,
    when,
)

from loanreach.functions.values import ColumnOrName, as_column

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def is_valid_period(period: ColumnOrName) -> Column:
    """Check whether an integer is a valid yyyyMM period in the years 1000 to 9999."""
    period = as_column(period)
    return period.between(1000_01, 9999_12) & (period % 100).between(1, 12)


def period_start(period: ColumnOrName) -> Column:
    """Return the first day of a period, or null if the period is invalid."""
    period = as_column(period)
    return make_date(
        when(is_valid_period(period), floor(period / 100)), period % 100, lit(1)
    )


def period_end(period: ColumnOrName) -> Column:
    """Return the last day of a period, or null if the period is invalid."""
    return last_day(period_start(period))


def to_period(date_col: ColumnOrName) -> Column:
    """Convert a date or timestamp to its yyyyMM period."""
    return F.year(date_col) * 100 + F.month(date_col)


def next_period(period: ColumnOrName) -> Column:
    """Return the following period. The input must be a valid period."""
    period = as_column(period)
    return when(period % 100 == 12, period + 100 - 11).otherwise(period + 1)


def int_date(value: ColumnOrName) -> Column:
    """Parse a yyyyMMdd integer as a date, returning null if it is invalid."""
    value = as_column(value)
    month_start = period_start(floor(value / 100))
    day = (value % 100).cast("int")
    return date_add(
        month_start, when(day.between(1, dayofmonth(last_day(month_start))), day - 1)
    )


def explode_day_offsets(days: int) -> Column:
    """Explode each row into one row per day offset, from 0 to ``days - 1``."""
    if days < 1:
        raise ValueError(f"A span must have at least one day, not {days}")
    return explode(sequence(lit(0), lit(days - 1)))


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def micros(time: ColumnOrName) -> Column:
    """Convert a wall-clock timestamp to epoch microseconds, treating every day as 24 hours."""
    seconds = (as_column(time) - timestamp_ntz_literal(date(1970, 1, 1))).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def validate_period(period: int) -> int:
    """Validate and return a period parameter. A malformed one would otherwise silently match no rows."""
    year, month = divmod(period, 100)
    if not (1000 <= year <= 9999 and 1 <= month <= 12):
        raise ValueError(f"{period} is not a period of the form yyyyMM")
    return period


def period_start_date(period: int) -> date:
    """Return the first day of a period parameter as a Python date."""
    return date(*divmod(validate_period(period), 100), 1)


def shift_period(period: int, months: int) -> int:
    """Shift a period parameter by ``months``, which may be negative."""
    start = period_start_date(period)
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    return year * 100 + month + 1


def before_period(time: ColumnOrName, period: int) -> Column:
    """Check whether a timestamp precedes a period. Supports Parquet predicate pushdown."""
    return as_column(time) < timestamp_ntz_literal(period_start_date(period))


def within_period(time: ColumnOrName, period: int) -> Column:
    """Check whether a timestamp falls within a period. Supports Parquet predicate pushdown."""
    return ~before_period(time, period) & before_period(time, shift_period(period, 1))
