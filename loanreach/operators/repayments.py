"""Project repayments of placed loans using annuity amortization: equal monthly payments, applied to interest first."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expm1,
    isnull,
    lit,
    log1p,
    sequence,
    trunc,
    when,
)

from loanreach.functions.dates import to_period
from loanreach.functions.values import is_set

MAX_TERM_MONTHS = 360

LOAN_TERMS = ("disbursed_at", "gross_amount", "rate", "term_months")


def unschedulable_reason() -> Column:
    """Return the reason a loan's payment schedule can't be computed, or null if it can."""
    return (
        when(isnull("disbursed_at"), "not_disbursed")
        .when(~is_set(col("gross_amount") > 0), "no_amount")
        .when(~is_set(col("rate") >= 0), "no_rate")
        .when(
            ~is_set(col("term_months").between(1, MAX_TERM_MONTHS)), "implausible_term"
        )
    )


def project_payments(placements: DataFrame) -> DataFrame:
    """Project the payment count, opening balance, payment amount and interest per campaign and month.

    The first payment is due the month after disbursement. Schedules scale linearly with principal, so loans
    with identical terms are aggregated before being exploded into monthly payments.
    """
    by_terms = placements.where(unschedulable_reason().isNull()).groupBy(
        col("eco_cmp_id").alias("cmp_id"),
        trunc(col("disbursed_at").cast("date"), "month").alias("paid_out"),
        "term_months",
        "rate",
    )
    loan_pools = by_terms.agg(
        count("*").alias("n_loans"),
        F.sum("gross_amount").cast("double").alias("principal"),
    )
    term = col("term_months")
    payment_number = col("number")
    rate = col("rate").cast("double") / 100

    def annuity_factor(n_payments: Column) -> Column:
        return when(rate > 0, -expm1(-n_payments * log1p(rate)) / rate).otherwise(
            n_payments
        )

    payment = col("principal") / annuity_factor(term)
    balance = payment * annuity_factor(term - payment_number + 1)
    schedule = loan_pools.withColumn("number", explode(sequence(lit(1), term)))
    return schedule.groupBy(
        "cmp_id", to_period(add_months("paid_out", payment_number)).alias("due_period")
    ).agg(
        F.sum("n_loans").alias("n_payments"),
        F.sum(balance).alias("opening_balance"),
        F.sum(payment).alias("payment_amount"),
        F.sum(balance * rate).alias("interest"),
    )
