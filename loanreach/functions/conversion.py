"""Column types for the declared table schemas, and conversions from exported strings.

Spark's casts are more lenient than these types (they accept ``1e3`` as a decimal and ``t`` as a boolean,
and enforce no lengths), so each type validates the string format before casting.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    get,
    lit,
    lpad,
    overlay,
    pmod,
    rpad,
    rtrim,
    substring,
    trim,
    when,
    year,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from loanreach.functions.dates import micros

# Accepted field formats, excluding leading and trailing spaces.
_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_FALSE = r"[+-]?0+|(?i:false)"
_BIT = rf"{_INTEGER}|(?i:true|false)"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,3})?"

# A datetime tick is 1/300 second. Rounding adjustments in ms, indexed by the last millisecond digit.
_TICK_CORRECTION = (0, -1, 1, 0, -1, 2, 1, 0, -1, 1)
_DATETIME_YEARS = (1753, 9999)


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^ *(?:{pattern}) *\z")


class FieldType(ABC):
    """A declared column type."""

    spark_type: DataType

    @abstractmethod
    def convert(self, text: Column) -> Column:
        """Parse a string as this type, returning null for null or invalid input."""

    def readable(self, text: Column) -> Column:
        """Check whether a string is well-formed for this type, even if its value is out of range."""
        return self.convert(text).isNotNull()

    def adopt(self, value: Column, value_type: DataType) -> Column:
        """Convert a value of any type via a string. Matching numeric and boolean types pass through unchanged."""
        if value_type == self.spark_type and isinstance(
            value_type, NumericType | BooleanType
        ):
            return value
        return self.convert(value.cast("string"))

    def as_text(self, value: Column) -> Column:
        """Format a value as a string that round-trips through ``convert``."""
        return value.cast("string")


@dataclass(frozen=True)
class Number(FieldType):
    """An integer or decimal type. Decimals are rounded half away from zero to their scale."""

    spark_type: NumericType

    def readable(self, text: Column) -> Column:
        return _matches_pattern(
            text, _DECIMAL if isinstance(self.spark_type, DecimalType) else _INTEGER
        )

    def convert(self, text: Column) -> Column:
        return when(self.readable(text), text).try_cast(self.spark_type.simpleString())


@dataclass(frozen=True)
class Bit(FieldType):
    """A boolean parsed from ``true``, ``false`` or an integer of any length (non-zero is true)."""

    spark_type = BooleanType()

    def convert(self, text: Column) -> Column:
        return when(_matches_pattern(text, _FALSE), False).when(
            _matches_pattern(text, _BIT), True
        )

    def as_text(self, value: Column) -> Column:
        return value.cast("int").cast("string")


@dataclass(frozen=True)
class Date(FieldType):
    """A valid yyyy-MM-dd date in the years 0001 to 9999."""

    spark_type = DateType()

    def convert(self, text: Column) -> Column:
        return when(_matches_pattern(text, _DATE), text).try_cast("date")


@dataclass(frozen=True)
class DateTime(FieldType):
    """A date in the years 1753 to 9999 with an optional time, rounded to a 1/300-second tick."""

    spark_type = TimestampNTZType()

    def readable(self, text: Column) -> Column:
        return self._as_written(text).isNotNull()

    def convert(self, text: Column) -> Column:
        last_digit = lpad(
            substring(trim(text), len("yyyy-MM-dd HH:mm:ss.SSS"), 1), 1, "0"
        )
        correction = get(lit(list(_TICK_CORRECTION)), F.ascii(last_digit) - ord("0"))
        rounded = self._as_written(text) + expr("INTERVAL '0.001' SECOND") * correction
        return when(year(rounded).between(*_DATETIME_YEARS), rounded)

    def adopt(self, value: Column, value_type: DataType) -> Column:
        """Convert a value, rounding timestamps (which may have sub-millisecond precision) to the nearest tick."""
        if not isinstance(value_type, TimestampNTZType | TimestampType):
            return super().adopt(value, value_type)
        timestamp = value.cast("timestamp_ntz")
        remainder_micros = pmod(micros(timestamp), lit(10_000))
        tick_micros = get(
            lit([0, 3_000, 7_000, 10_000]),
            F.round(remainder_micros * 3 / 10_000).cast("int"),
        )
        rounded = timestamp + expr("INTERVAL '0.000001' SECOND") * (
            tick_micros - remainder_micros
        )
        return when(year(rounded).between(*_DATETIME_YEARS), rounded)

    def as_text(self, value: Column) -> Column:
        return overlay(lit("0000-00-00 00:00:00.000"), value.cast("string"), 1)

    @staticmethod
    def _as_written(text: Column) -> Column:
        return when(
            _matches_pattern(text, f"{_DATE}(?:[ T]{_TIME})?"), trim(text)
        ).try_cast("timestamp_ntz")


@dataclass(frozen=True)
class Text(FieldType):
    """A string of at most ``length`` characters. Excess trailing spaces are trimmed; ``padded`` right-pads."""

    length: int | None = None
    padded: bool = False

    spark_type = StringType()

    def readable(self, text: Column) -> Column:
        return text.isNotNull()

    def convert(self, text: Column) -> Column:
        if self.length is None:
            return text
        resized = (
            rpad(text, self.length, " ")
            if self.padded
            else substring(text, 1, self.length)
        )
        return when(F.length(rtrim(text)) <= self.length, resized)


SMALLINT = Number(ShortType())
INT = Number(IntegerType())
BIGINT = Number(LongType())
BIT = Bit()
DATE = Date()
DATETIME = DateTime()


def decimal(precision: int, scale: int) -> Number:
    return Number(DecimalType(precision, scale))
