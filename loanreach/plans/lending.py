"""Reports on loans and borrowers, regardless of campaign attribution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanreach.functions.dates import shift_period, within_period
from loanreach.operators import lending, sketches
from loanreach.operators.members import select_members, deduplicate_people
from loanreach.sources.inputs import Inputs


def member_profile(
    spark: SparkSession, data_dir: str, *, period: int = 202403
) -> DataFrame:
    """Return one row per member in a period with segment, contact history, loan history and do-not-contact status."""
    tables = map(
        Inputs(spark, data_dir).read, ("members", "contacts", "loans", "blacklist")
    )
    return lending.profile_members(*tables, period)


def employer_exposure(
    spark: SparkSession, data_dir: str, *, period: int = 202403
) -> DataFrame:
    """Compute member and loan exposure for each employer that has churned or is at risk of churning."""
    inputs = Inputs(spark, data_dir)
    members = select_members(inputs.read("members"), period)
    return lending.exposure_by_employer(
        inputs.read("employers_leaving"), members, inputs.read("loans")
    )


def preapproval_deciles(
    spark: SparkSession, data_dir: str, *, period: int = 202401
) -> DataFrame:
    """Compute next month's loan take-up for a period's pre-approved members, by exact credit limit decile."""
    inputs = Inputs(spark, data_dir)
    next_month_loans = inputs.read("loans").where(
        within_period("placed_at", shift_period(period, 1))
    )
    people = deduplicate_people(select_members(inputs.read("members"), period))
    return lending.take_up_by_decile(people, next_month_loans).drop("periodo")


def disbursement_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2023, 10, 1),
    last_day: date = date(2024, 4, 30),
) -> DataFrame:
    """Compute the backlog of loans placed but not yet disbursed, per office and day."""
    return lending.compute_daily_backlog(
        Inputs(spark, data_dir).read("loans"), first_day, last_day
    )


def executive_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one canonical record per executive from the names, RUTs and offices recorded on their loans."""
    return lending.list_executives(Inputs(spark, data_dir).read("loans"))


def approx_loan_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of loan size for each office."""
    return sketches.estimate_loan_size_quantiles(Inputs(spark, data_dir).read("loans"))
