"""Normalize RUTs of any format to their numeric body, the join key for all person-level joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, nullif, trim, upper
from pyspark.sql.types import StringType

from loanreach.functions.rut import (
    body_of_number,
    body_of_text,
    expected_check_digit,
    stated_check_digit,
)
from loanreach.functions.values import prevent_inlining


def with_rut(df: DataFrame, rut_col: str, output_col: str = "rut") -> DataFrame:
    """Add the body parsed from a string or numeric RUT column, or null where the RUT is invalid."""
    if isinstance(df.schema[rut_col].dataType, StringType):
        return df.withColumn(output_col, prevent_inlining(body_of_text(rut_col)))
    return df.withColumn(output_col, body_of_number(rut_col))


def filter_valid_ruts(
    df: DataFrame, rut_col: str, output_col: str = "rut"
) -> DataFrame:
    """Add the parsed RUT body and drop rows where it is null."""
    return with_rut(df, rut_col, output_col).where(col(output_col).isNotNull())


def normalize_rut_values(df: DataFrame, rut_col: str) -> DataFrame:
    """Return each distinct non-null value of a RUT column with its body, stated check digit and row count."""
    counts = (
        df.where(col(rut_col).isNotNull())
        .groupBy(rut_col)
        .agg(count("*").alias("n_rows"))
    )
    raw_rut = col(rut_col).cast("string")
    return with_rut(counts, rut_col).select(
        raw_rut.alias("raw_rut"),
        "rut",
        stated_check_digit(raw_rut).alias("dv"),
        "n_rows",
    )


def verify_check_digits(
    df: DataFrame, rut_col: str, check_digit_col: str | None = None
) -> DataFrame:
    """Compare stated and expected check digits of a string RUT column, grouped by body and stated digit.

    A non-blank value in ``check_digit_col`` takes precedence over the digit embedded in the RUT.
    """
    stated_digit = stated_check_digit(rut_col)
    if check_digit_col:
        stated_digit = coalesce(
            nullif(upper(trim(check_digit_col)), lit("")), stated_digit
        )
    counts = (
        filter_valid_ruts(df, rut_col)
        .groupBy("rut", stated_digit.alias("dv"))
        .agg(count("*").alias("n_rows"))
    )
    return counts.withColumn("expected_dv", expected_check_digit("rut")).select(
        "rut",
        "dv",
        "expected_dv",
        (col("dv") == col("expected_dv")).alias("dv_valid"),
        "n_rows",
    )
