"""Predict the loan amount a borrower is likely to take."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    zeroifnull,
)

from loanreach.functions.dates import before_period, shift_period
from loanreach.models.features import (
    MEMBER_FEATURES,
    latest_member_features,
    smoothed_mean,
)
from loanreach.models.fitting import DECIMALS, fit_regression, with_prediction
from loanreach.operators.ruts import with_rut
from loanreach.operators.skew import join_lookup
from loanreach.sources.inputs import Inputs
from loanreach.sources.scratch import materialize
from loanreach.sources.store import Outputs

# Shrink each borrower's offset towards zero with this many zero-residual pseudo-observations.
PRIOR_LOANS = 2

# Clip log-scale residuals to this magnitude to limit the effect of outliers on a borrower's offset.
MAX_SURPRISE = 1.5


def loan_amount_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: int = 202402
) -> DataFrame:
    """Predict the net amount of each loan placed after ``period``, given only its borrower.

    A regression predicts the baseline log amount from the segment and credit limit.
    ``borrower_offsets`` adds each borrower's smoothed mean residual on past loans.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    placed_loans = inputs.read("loans").where(
        isnotnull("placed_at") & (col("net_amount") > 0)
    )
    loans = with_rut(placed_loans, "rut").select(
        "loan_id",
        "rut",
        "net_amount",
        log("net_amount").alias("size"),
        before_period("placed_at", shift_period(period, 1)).alias("is_training"),
    )
    loans = materialize(
        join_lookup(
            loans, latest_member_features(inputs.read("members"), period), "rut"
        )
    )
    path = outputs.new_version("loan_amount")
    model = fit_regression(loans.where("is_training"), "size", MEMBER_FEATURES, path)
    scored = with_prediction(loans, model, "usual")

    residual = greatest(
        least(col("size") - col("usual"), lit(MAX_SURPRISE)), lit(-MAX_SURPRISE)
    )
    offset = F.round(
        smoothed_mean(F.sum(residual), count("*"), 0.0, PRIOR_LOANS), DECIMALS
    ).alias("offset")
    offsets = outputs.table("borrower_offsets")
    offsets.replace(
        scored.where(col("is_training") & isnotnull("rut")).groupBy("rut").agg(offset)
    )

    predicted_amount = exp(col("usual") + zeroifnull("offset")).alias(
        "predicted_amount"
    )
    holdout_loans = join_lookup(
        scored.where(~col("is_training")), offsets.read(), "rut"
    )
    return holdout_loans.select("loan_id", "net_amount", predicted_amount)
