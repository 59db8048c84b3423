"""Loan take-up models: next-month loan propensity and contact uplift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    dayofmonth,
    isnotnull,
    lead,
    lit,
    log1p,
    when,
    zeroifnull,
)

from loanreach.functions.dates import (
    before_period,
    next_period,
    to_period,
    shift_period,
    within_period,
)
from loanreach.functions.values import is_set
from loanreach.models.features import (
    MEMBER_FEATURES,
    click_rate,
    log_odds,
    monthly_member_features,
    open_rate,
)
from loanreach.models.fitting import fit_classifier, with_probability
from loanreach.operators.attribution import attributable_loans
from loanreach.operators.contacts import received_contacts
from loanreach.operators.frames import union_by_name
from loanreach.operators.skew import collect_bounded
from loanreach.sources.inputs import Inputs
from loanreach.sources.scratch import materialize
from loanreach.sources.store import Outputs

_RESPONSES = ("received", "opened", "clicked")
_HABITS = (
    "appetite",
    "borrowed_lately",
    "openness",
    "curiosity",
    *[f"recently_{r}" for r in _RESPONSES],
)
FEATURES = (*MEMBER_FEATURES, *_HABITS)

# Length of the treatment window at the start of each month. Loans count as outcomes only after this window,
# so a contact is never credited with a loan that preceded it.
CONTACT_DAYS = 7


def _monthly_activity(
    contacts: DataFrame, loans: DataFrame, **conditions: Column
) -> DataFrame:
    """Aggregate loan counts, response counts and recency-weighted responses per period and person.

    ``conditions`` are extra predicates to count, on an event's ``day`` of the month, ``cmp_id`` or ``loan_id``.
    """
    events = [
        received_contacts(contacts).select(
            "rut", col("gst_fecha").alias("time"), "cmp_id", *_RESPONSES
        ),
        attributable_loans(loans).select(
            "rut", col("placed_at").alias("time"), "loan_id"
        ),
    ]
    dated_events = union_by_name(events).withColumns(
        {"periodo": to_period("time"), "day": dayofmonth("time")}
    )
    # Later contacts get a higher weight because more of their effect carries over into the next month.
    recency_weight = col("day") / 31
    return dated_events.groupBy("periodo", "rut").agg(
        count("loan_id").alias("loans"),
        *[count_if(name).alias(name) for name in _RESPONSES],
        *[
            log1p(F.sum(when(col(name), recency_weight))).alias(f"recently_{name}")
            for name in _RESPONSES
        ],
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )


def build_monthly_examples(inputs: Inputs, through: int, **labels: Column) -> DataFrame:
    """Build one row per member and period up to ``through``, with ``FEATURES`` as of the end of the period.

    Each of the ``labels`` is a predicate on contacts and loans, and becomes a boolean column that is true if
    any event in the following month matches. Labels for the last period are unobserved and set to false.
    """
    cutoff_period = shift_period(through, 1)
    activity = _monthly_activity(
        inputs.read("contacts").where(before_period("gst_fecha", cutoff_period)),
        inputs.read("loans").where(before_period("placed_at", cutoff_period)),
        **labels,
    )
    members = monthly_member_features(inputs.read("members"), through).withColumn(
        "is_member", lit(True)
    )
    person_months = members.join(activity, ["periodo", "rut"], "full")

    # Each window partition has at most one row per month, regardless of contact and loan volume.
    person_window = Window.partitionBy("rut").orderBy("periodo")

    def running_total(count_col: str) -> Column:
        return zeroifnull(F.sum(count_col).over(person_window))

    def occurs_next_month(count_col: str) -> Column:
        is_consecutive = lead("periodo").over(person_window) == next_period("periodo")
        return is_set(is_consecutive & (lead(count_col).over(person_window) > 0))

    with_features = person_months.withColumns(
        {
            "loans_so_far": running_total("loans"),
            "borrowed_lately": is_set("loans").cast("double"),
            "openness": log_odds(
                open_rate(running_total("opened"), running_total("received"))
            ),
            "curiosity": log_odds(
                click_rate(running_total("clicked"), running_total("received"))
            ),
            **{name: occurs_next_month(name) for name in labels},
        }
    )
    base_features = [name for name in FEATURES if name != "appetite"]
    examples = materialize(
        with_features.where("is_member").select(
            "periodo", "rut", "loans_so_far", *base_features, *labels
        )
    )

    # Cumulative loan counts grow with the length of the history, so normalise them by the monthly average.
    # Collecting is safe because there is only one row per month.
    averages = examples.groupBy("periodo").agg(avg("loans_so_far")).collect()
    avg_by_period = create_map(
        lit(0), lit(0.0), *[lit(value) for row in averages for value in row]
    )
    return examples.withColumn(
        "appetite", log1p("loans_so_far") - log1p(avg_by_period[col("periodo")])
    )


def loan_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: int = 202402,
) -> DataFrame:
    """Return the predicted next-month loan probability and actual outcome for each member in ``period``."""
    inputs = Inputs(spark, data_dir)
    model_path = Outputs(spark, output_dir).new_version("loan_propensity")
    examples = build_monthly_examples(inputs, period, borrows_next=isnotnull("loan_id"))
    model = fit_classifier(
        examples.where(col("periodo") < period), "borrows_next", FEATURES, model_path
    )
    scored = with_probability(examples.where(col("periodo") == period), model, "score")

    next_month_loans = attributable_loans(
        inputs.read("loans").where(within_period("placed_at", shift_period(period, 1)))
    )
    borrowers = (
        next_month_loans.select("rut").distinct().withColumn("took_loan", lit(True))
    )
    return scored.select("rut", "score").join(borrowers, "rut", "left").fillna(False)


def contact_uplift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: int = 202403,
    min_uplift: float = 0.05,
) -> DataFrame:
    """Estimate each member's uplift in loan probability from a contact in the first week of next month.

    A member is worth contacting if the uplift is at least ``min_uplift``; set that to the cost per contact
    divided by the margin per loan. Treated and control members share the same outcome window, the rest of the
    month. Members reached only by deleted campaigns are excluded from both groups, as their offer is unknown.

    A single model with a treatment interaction term per feature is fitted to both groups, and each member
    is scored as both treated and untreated. Past campaigns were targeted, so the estimate is causal only
    to the extent that the features explain that targeting; validate it with ``holdout_readout``.
    """
    inputs = Inputs(spark, data_dir)
    model_path = Outputs(spark, output_dir).new_version("contact_uplift")
    campaign_ids = [
        row.cmp_id
        for row in collect_bounded(
            inputs.read("campaigns").select("cmp_id"), "campaigns"
        )
    ]
    in_treatment_window = col("day") <= CONTACT_DAYS
    examples = build_monthly_examples(
        inputs,
        period,
        reached=in_treatment_window & isnotnull("cmp_id"),
        offered=in_treatment_window & col("cmp_id").isin(campaign_ids),
        borrows_later=~in_treatment_window & isnotnull("loan_id"),
    )

    def with_treatment(df: DataFrame, contacted: Column) -> DataFrame:
        interactions = {
            f"contacted_{name}": when(contacted, col(name)) for name in FEATURES
        }
        return df.withColumns({"contacted": contacted.cast("double"), **interactions})

    training = examples.where(
        (col("periodo") < period) & (col("reached") == col("offered"))
    )
    features = [*FEATURES, "contacted", *[f"contacted_{name}" for name in FEATURES]]
    model = fit_classifier(
        with_treatment(training, col("offered")), "borrows_later", features, model_path
    )

    scored = examples.where(col("periodo") == period)
    for name, contacted in (("p_contacted", True), ("p_left_alone", False)):
        scored = with_probability(with_treatment(scored, lit(contacted)), model, name)
    uplift = col("p_contacted") - col("p_left_alone")
    return scored.select("rut", "segment", "p_contacted", "p_left_alone").withColumns(
        {"uplift": uplift, "worth_contacting": uplift >= min_uplift}
    )
