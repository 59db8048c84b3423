"""Randomized holdout analysis: conversion lift of treated members over control, with confidence intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    explode,
    hypot,
    lit,
    lower,
    sqrt,
    when,
)

from loanreach.functions.dates import is_valid_period, to_period
from loanreach.functions.values import code, is_set, safe_divide
from loanreach.operators.attribution import attributable_loans
from loanreach.operators.ruts import filter_valid_ruts

ARMS = ("control", "treated")

# Standard normal quantile for a two-sided 95% confidence interval.
Z = 1.96


def get_participants(holdouts: DataFrame) -> DataFrame:
    """Return ``(periodo, rut, segment, arm)`` with each person's lowest segment, excluding people in both arms."""
    assignments = filter_valid_ruts(
        holdouts.where(is_valid_period("periodo")), "rut"
    ).withColumn("arm", code("arm"))
    by_person = assignments.where(
        col("arm").isin([arm.upper() for arm in ARMS])
    ).groupBy("periodo", "rut")
    unique_arm = when(F.min("arm") == F.max("arm"), lower(F.min("arm")))
    return by_person.agg(
        F.min(code("segment")).alias("segment"), unique_arm.alias("arm")
    ).dropna(subset="arm")


def compare_arms(participants: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute each arm's conversion rate and the difference between arms, per period and segment.

    A conversion is a loan in that month or the next. The confidence interval uses Newcombe's method, based on
    the Wilson bounds of both rates, which remains valid when an arm is small or has no conversions.
    The difference is null if either arm is empty.
    """
    conversion_periods = array(
        to_period("placed_at"), to_period(add_months(col("placed_at").cast("date"), -1))
    )
    borrowers = (
        attributable_loans(loans)
        .select(explode(conversion_periods).alias("periodo"), "rut")
        .distinct()
    )
    outcomes = participants.join(
        borrowers.withColumn("converted", lit(True)), ["periodo", "rut"], "left"
    )
    counts = []
    for arm in ARMS:
        counts.append(count_if(col("arm") == arm).alias(f"n_{arm}"))
        counts.append(
            count_if((col("arm") == arm) & is_set("converted")).alias(
                f"{arm}_converted"
            )
        )
    rates = {f"{arm}_rate": safe_divide(f"{arm}_converted", f"n_{arm}") for arm in ARMS}

    (control_low_margin, control_high_margin), (
        treated_low_margin,
        treated_high_margin,
    ) = map(_wilson_margins, ARMS)
    difference = col("treated_rate") - col("control_rate")
    interval = {
        "difference": difference,
        "ci_low": difference - hypot(treated_low_margin, control_high_margin),
        "ci_high": difference + hypot(treated_high_margin, control_low_margin),
    }
    return (
        outcomes.groupBy("periodo", "segment")
        .agg(*counts)
        .withColumns(rates)
        .withColumns(interval)
    )


def _wilson_margins(arm: str) -> tuple[Column, Column]:
    """Return the distances from an arm's conversion rate to its lower and upper Wilson score bounds."""
    rate = col(f"{arm}_rate")
    z2_over_n = safe_divide(lit(Z**2), f"n_{arm}")
    centre = (rate + z2_over_n / 2) / (1 + z2_over_n)
    half_width = sqrt(z2_over_n * rate * (1 - rate) + z2_over_n * z2_over_n / 4) / (
        1 + z2_over_n
    )
    return rate - (centre - half_width), centre + half_width - rate
