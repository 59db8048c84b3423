"""Parsing for the RUT, Chile's national id: a body of up to nine digits and a modulo-11 check digit.

The body alone identifies a person, employer or executive. A value without a valid body is not an identifier.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    nullif,
    regexp_extract,
    replace,
    substring,
    upper,
    when,
)

from loanreach.functions.values import ColumnOrName, as_column

MAX_BODY = 999_999_999

# Matches a RUT with dots removed: the body, optionally followed by a hyphen and check digit or by a bare K.
_RUT_PATTERN = r"^ *0*([1-9][0-9]{0,8})(-[0-9kK]|[kK])? *\z"

# The weight of each digit of the body, from the right.
_WEIGHTS = (2, 3, 4, 5, 6, 7, 2, 3, 4)

# The check digit for each value of 11 - (weighted sum mod 11), from 1 to 11.
_CHECK_DIGITS = "123456789K0"


def _extract_rut_part(text: ColumnOrName, group: int) -> Column:
    return nullif(regexp_extract(replace(text, lit(".")), _RUT_PATTERN, group), lit(""))


def body_of_text(text: ColumnOrName) -> Column:
    """Extract a RUT string's body, or null. Ignores dots, surrounding spaces, leading zeros and the check digit."""
    return _extract_rut_part(text, 1).cast("bigint")


def body_of_number(number: ColumnOrName) -> Column:
    """Return the body of a numeric RUT, or null if it is out of range."""
    number = as_column(number)
    return when(number.between(1, MAX_BODY), number).cast("bigint")


def stated_check_digit(text: ColumnOrName) -> Column:
    """Extract the uppercased check digit without verifying it; null if it is missing or the RUT is malformed."""
    return upper(substring(_extract_rut_part(text, 2), -1, 1))


def expected_check_digit(body: ColumnOrName) -> Column:
    """Compute the modulo-11 check digit for a RUT body."""
    body = as_column(body)
    weighted_sum = sum(
        floor(body / 10**position) % 10 * weight
        for position, weight in enumerate(_WEIGHTS)
    )
    return substring(lit(_CHECK_DIGITS), (11 - weighted_sum % 11).cast("int"), 1)
