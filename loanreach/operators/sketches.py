"""Approximate aggregates using bounded-size sketches, where exact results would shuffle every person or loan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    zeroifnull,
)

from loanreach.functions.dates import explode_day_offsets, to_period
from loanreach.functions.values import code
from loanreach.operators.contacts import received_contacts
from loanreach.operators.feed import get_person_events
from loanreach.operators.frames import union_by_name

# HyperLogLog sketches with 2^14 buckets take at most 16 KB and have a standard error below 1%.
HLL_BUCKET_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch of this size has a maximum count error of 3.5 / 2048, or 0.17%, of the total rows.
MAX_TRACKED_PEOPLE = 2048
HEAVY_HITTER_THRESHOLD = 0.01


def _estimate_merged_reach() -> Column:
    return hll_sketch_estimate(hll_union_agg("people")).alias("reach")


def sketch_monthly_reach(activity: DataFrame) -> DataFrame:
    """Return the sent row count and a mergeable HLL sketch of ``people`` per roster and action month."""
    sent = get_person_events(activity).where(
        col("sent") & col("action_date").isNotNull()
    )
    return sent.groupBy("ges_nomina", to_period("action_date").alias("periodo")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("rut", HLL_BUCKET_BITS).alias("people"),
    )


def roll_up_reach(sketches: DataFrame) -> DataFrame:
    """Estimate reach per roster and month, per roster, per month and overall; rolled-up keys are null."""
    aggregates = zeroifnull(F.sum("n_rows")).alias("n_rows"), _estimate_merged_reach()
    grouping_sets = [["ges_nomina", "periodo"], ["ges_nomina"], ["periodo"], []]
    return union_by_name(
        sketches.groupBy(keys).agg(*aggregates) for keys in grouping_sets
    )


def estimate_rolling_reach(contacts: DataFrame, lookback_days: int) -> DataFrame:
    """Compute trailing-window contact counts and estimated reach per channel and day by merging daily sketches."""
    day = col("gst_fecha").cast("date").alias("day")
    daily_sketches = (
        received_contacts(contacts)
        .groupBy("channel", day)
        .agg(
            count("*").alias("n_contacts"),
            hll_sketch_agg("rut", HLL_BUCKET_BITS).alias("people"),
        )
    )
    windows = daily_sketches.withColumn("age", explode_day_offsets(lookback_days))
    return windows.groupBy("channel", date_add("day", "age").alias("report_date")).agg(
        F.sum("n_contacts").alias("n_contacts"), _estimate_merged_reach()
    )


def estimate_loan_size_quantiles(loans: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of net amount per office; each is one of its actual loan amounts."""
    estimates = percentile_approx(
        "net_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    by_office = loans.where(col("net_amount").isNotNull()).groupBy(
        code("office").alias("office")
    )
    office_stats = by_office.agg(
        count("*").alias("n_loans"), estimates.alias("estimates")
    )
    quantiles = [
        col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return office_stats.select("office", "n_loans", *quantiles)


def find_frequent_ruts(activity: DataFrame) -> DataFrame:
    """Find RUTs with over 1% of a roster's rows. The sketch never undercounts, so there are no false negatives."""
    top_k = call_function(
        "approx_top_k",
        col("rut"),
        lit(int(2 / HEAVY_HITTER_THRESHOLD)),
        lit(MAX_TRACKED_PEOPLE),
    )
    by_roster = get_person_events(activity).groupBy("ges_nomina")
    roster_stats = by_roster.agg(count("*").alias("roster_rows"), top_k.alias("top"))
    candidates = roster_stats.select("*", inline("top").alias("rut", "estimated_rows"))
    heavy_hitters = candidates.where(
        col("estimated_rows") > col("roster_rows") * HEAVY_HITTER_THRESHOLD
    )
    return heavy_hitters.select("ges_nomina", "rut", "roster_rows", "estimated_rows")
