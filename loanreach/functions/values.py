"""Normalization of codes, email addresses, flags and amounts, so that all jobs compare them consistently."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    lower,
    nullif,
    regexp_replace,
    rtrim,
    trim,
    try_divide,
    upper,
)

ColumnOrName = Column | str

MONEY_TOTAL = "decimal(25,2)"


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def prevent_inlining(column: Column) -> Column:
    """Prevent an expensive expression from being inlined into downstream filters.

    The optimizer pushes a filter below a projection by duplicating the projected expression, but leaves it
    above a generator. Use the result as a top-level expression in ``select`` or ``withColumn``.
    """
    return explode(array(column))


def code(text: ColumnOrName) -> Column:
    """Uppercase and right-trim a segment, channel, status, concept or office code."""
    return upper(rtrim(text))


def address(email: ColumnOrName) -> Column:
    """Lowercase and trim an email address, returning null if it is blank."""
    return nullif(lower(trim(email)), lit(""))


def clean_name(name: ColumnOrName) -> Column:
    """Uppercase and trim a person's name and collapse repeated spaces, returning null if it is blank."""
    return nullif(upper(regexp_replace(trim(name), " {2,}", " ")), lit(""))


def is_set(flag: ColumnOrName) -> Column:
    """Check whether a boolean or integer flag is true or non-zero. Null is treated as false."""
    return coalesce(as_column(flag).cast("boolean"), lit(False))


def is_preapproved(limit: ColumnOrName = "preaprobado") -> Column:
    """Treat any positive value as preapproved, since offices report either a credit limit or a flag of 1."""
    return is_set(as_column(limit) > 0)


def sum_money(amount: ColumnOrName) -> Column:
    """Sum a monetary column exactly, ignoring nulls and returning zero if there are no values."""
    return money_or_zero(F.sum(amount))


def money_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used by all reports, replacing null with zero."""
    return coalesce(as_column(amount), lit(0)).cast(MONEY_TOTAL)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
