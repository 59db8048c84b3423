"""Features shared across models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log, max_by, struct, when, zeroifnull

from loanreach.functions.dates import is_valid_period
from loanreach.functions.values import is_preapproved, is_set
from loanreach.operators.members import deduplicate_people

MEMBER_FEATURES = ("segment", "preapproved", "has_limit", "log_limit")

# Credit limits are divided by this amount in pesos to keep their logarithm near zero.
TYPICAL_LIMIT = 1_000_000

# Priors for smoothing each person's open and click rates, with their pseudo-counts in contacts.
USUAL_OPEN_RATE, OPEN_PRIOR_CONTACTS = 1 / 3, 3
USUAL_CLICK_RATE = 1 / 10
CLICK_PRIOR_CONTACTS = 10


def monthly_member_features(members: DataFrame, end_period: int) -> DataFrame:
    """Return ``periodo``, ``rut`` and the member features per person and period, through ``end_period``."""
    deduplicated = deduplicate_people(
        members.where(is_valid_period("periodo") & (col("periodo") <= end_period))
    )
    # Some offices record a pre-approval as a flag value of 1 rather than a credit limit.
    has_limit = is_set(col("preaprobado") > 1)
    return deduplicated.select(
        "periodo",
        "rut",
        "segment",
        is_preapproved().cast("double").alias("preapproved"),
        has_limit.cast("double").alias("has_limit"),
        when(has_limit, log(col("preaprobado") / TYPICAL_LIMIT))
        .otherwise(0.0)
        .alias("log_limit"),
    )


def latest_member_features(members: DataFrame, end_period: int) -> DataFrame:
    """Return ``rut`` and each person's latest member features as of ``end_period``."""
    latest = max_by(struct(*MEMBER_FEATURES), "periodo").alias("latest")
    return (
        monthly_member_features(members, end_period)
        .groupBy("rut")
        .agg(latest)
        .select("rut", "latest.*")
    )


def smoothed_mean(
    total: Column, count: Column, prior: Column | float, prior_count: float
) -> Column:
    """Return the mean smoothed towards ``prior`` with ``prior_count`` pseudo-observations."""
    return (zeroifnull(total) + prior * prior_count) / (zeroifnull(count) + prior_count)


def open_rate(opens: Column, contacts: Column) -> Column:
    return smoothed_mean(opens, contacts, USUAL_OPEN_RATE, OPEN_PRIOR_CONTACTS)


def click_rate(clicks: Column, contacts: Column) -> Column:
    return smoothed_mean(clicks, contacts, USUAL_CLICK_RATE, CLICK_PRIOR_CONTACTS)


def log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
