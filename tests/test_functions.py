from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from loanreach.functions import conversion, dates, rut, values
from loanreach.sources.declared import DECLARED_TABLES
from loanreach.sources.scratch import literal_table

HYPOTHESIS_SETTINGS = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def evaluate_column_function(spark, column_fn, inputs, input_type="string") -> dict:
    input_df = literal_table(
        spark, [(value,) for value in inputs], f"value {input_type}"
    )
    return dict(
        zip(inputs, input_df.select(column_fn(col("value"))).toArrow()[0].to_pylist())
    )


def check(spark, column_fn, cases: dict, input_type="string") -> None:
    assert evaluate_column_function(spark, column_fn, list(cases), input_type) == cases


def test_parses_text_ruts(spark):
    valid_cases = {
        "12.345.678-5": 12345678,
        "012345678": 12345678,
        "10000013k": 10000013,
        ". 7 .": 7,
    }
    invalid_cases = dict.fromkeys(
        [None, "", "abc", "0", "1000000000", "12 345", "7-", "7-12", "7\n", "７"]
    )
    check(
        spark,
        rut.body_of_text,
        valid_cases | invalid_cases | {"0" * 40 + "999999999": 999999999},
    )
    check(
        spark,
        rut.stated_check_digit,
        {"12.345.678-5": "5", "123456785": None, "1k": "K", "0-5": None},
    )


def _expected_rut_body(text: str) -> int | None:
    body = text.replace(".", "").strip(" ")
    if len(body) > 1 and body[-2] == "-" and body[-1] in "0123456789kK":
        body = body[:-2]
    elif body.endswith(("k", "K")):
        body = body[:-1]
    return (
        int(body)
        if body.isascii() and body.isdigit() and 0 < int(body) < 10**9
        else None
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text("0123456789.- kK\n٣", max_size=12),
        min_size=100,
        max_size=200,
        unique=True,
    )
)
def test_rut_parsing_matches_python_reference(spark, texts):
    check(spark, rut.body_of_text, {text: _expected_rut_body(text) for text in texts})


def test_validates_numeric_rut_range(spark):
    cases = {1: 1, 999999999: 999999999, 0: None, -1: None, 10**9: None, None: None}
    check(spark, rut.body_of_number, cases, "bigint")


def test_expected_check_digits(spark):
    cases = {
        12345678: "5",
        11111111: "1",
        10000013: "K",
        10000004: "0",
        999999999: "6",
        1: "9",
        None: None,
    }
    check(spark, rut.expected_check_digit, cases, "bigint")


def test_normalizes_codes_and_addresses(spark):
    check(
        spark,
        values.code,
        {"cesantía  ": "CESANTÍA", " sms": " SMS", "a\t": "A\t", " ": "", None: None},
    )
    check(
        spark,
        values.address,
        {" A@Example.com ": "a@example.com", "  ": None, None: None},
    )


def test_parses_integer_dates(spark):
    invalid_cases = dict.fromkeys(
        [20230229, 20240431, 20241301, 20240100, 240115, 0, -20240115, 2**63 - 1, None]
    )
    valid_cases = {
        20240229: date(2024, 2, 29),
        10000101: date(1000, 1, 1),
        15821010: date(1582, 10, 10),
    }
    check(spark, dates.int_date, invalid_cases | valid_cases, "bigint")
    check(
        spark,
        dates.period_end,
        {202402: date(2024, 2, 29), 202413: None, 2024: None, 20240101: None},
        "int",
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.datetimes(), min_size=1, max_size=30, unique=True))
def test_converts_timestamp_ntz_to_epoch_micros(spark, timestamps):
    expected = {
        ts: (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for ts in timestamps
    }
    check(spark, dates.micros, expected, "timestamp_ntz")


def test_period_arithmetic_and_validation():
    assert (dates.shift_period(202312, 1), dates.shift_period(202401, -13)) == (
        202401,
        202212,
    )
    with pytest.raises(ValueError, match="not a period"):
        dates.period_start_date(202413)


def test_numeric_conversion(spark):
    valid_cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " .5 ": Decimal("0.50"),
        "5.": Decimal(5),
    }
    invalid_cases = dict.fromkeys(["9999999999999.995", "1e2", "1,5", "."])
    check(spark, conversion.decimal(15, 2).convert, valid_cases | invalid_cases)
    check(
        spark,
        conversion.SMALLINT.convert,
        {"+32767": 32767, "32768": None, "7.0": None, "7\t": None},
    )
    check(spark, conversion.SMALLINT.readable, {"9" * 50: True, "7.0": False})


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.decimals(-(10**14), 10**14, places=3), min_size=50, max_size=100, unique=True
    )
)
def test_decimal_conversion_matches_python_reference(spark, numbers):
    rounded = {
        f"{number:f}": number.quantize(Decimal("0.01"), ROUND_HALF_UP)
        for number in numbers
    }
    expected = {
        text: value if abs(value) < 10**13 else None for text, value in rounded.items()
    }
    check(spark, conversion.decimal(15, 2).convert, expected)


def test_bit_conversion(spark):
    cases = {
        "0": False,
        "-00": False,
        "2": True,
        "-1": True,
        " TRUE ": True,
        "t": None,
        " ": None,
        None: None,
    }
    check(spark, conversion.BIT.convert, cases)


def test_text_conversion_enforces_length_and_padding(spark):
    check(
        spark,
        conversion.Text(5).convert,
        {"CORREO": None, "SMS     ": "SMS  ", " ñ": " ñ", "SMS  \t": None},
    )
    check(
        spark,
        conversion.Text(3, padded=True).convert,
        {"😀": "😀  ", "abc ": "abc", "abcd": None},
    )


def test_datetime_conversion_rounds_to_ticks_and_validates_range(spark):
    rounded_millis = {0: 0, 1: 0, 2: 3, 4: 3, 5: 7, 8: 7, 9: 10}
    cases = {
        f"2024-01-05 10:00:00.00{ms}": datetime(2024, 1, 5, 10, 0, 0, t * 1000)
        for ms, t in rounded_millis.items()
    }
    cases |= {
        "2024-01-05T10:00:00.9": datetime(2024, 1, 5, 10, 0, 0, 900_000),
        "1752-12-31 23:59:59.999": datetime(1753, 1, 1),
        "1752-12-31 23:59:59.998": None,
        "9999-12-31 23:59:59.999": None,
        "2024-01-05 24:00:00": None,
        "2023-09-03": datetime(2023, 9, 3),
    }
    check(spark, conversion.DATETIME.convert, cases)


def test_declared_table_schemas():
    tables = DECLARED_TABLES.values()
    fields = [field for table in tables for field in table.fields]
    assert (len(tables), len(fields), sum(field.required for field in fields)) == (
        13,
        70,
        20,
    )
    assert (
        sum(bool(table.key) for table in tables),
        sum(bool(table.identity) for table in tables),
    ) == (4, 2)
    assert all(field.required for table in tables for field in table.key_fields)
