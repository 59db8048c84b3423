"""Loan attribution jobs and performance reports by campaign, channel, segment and executive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanreach.functions.dates import timestamp_ntz_literal
from loanreach.operators import (
    attribution,
    effectiveness,
    experiments,
    journeys,
    repayments,
    touches,
)
from loanreach.operators.attribution import ATTRIBUTION_DAYS
from loanreach.plans.engagement import update_contact_state
from loanreach.plans.targeting import read_cascade
from loanreach.sources.declared import PLACEMENTS
from loanreach.sources.inputs import Inputs
from loanreach.sources.scratch import leaves_no_scratch, materialize
from loanreach.sources.store import Outputs


def _read_loans(inputs: Inputs, *columns: str) -> DataFrame:
    inputs.check("loans", "contacts")
    return inputs.read("loans").select(
        "loan_id", "rut", "placed_at", "net_amount", *columns
    )


def _build_placements(inputs: Inputs, *loan_columns: str) -> DataFrame:
    return attribution.find_placements(
        _read_loans(inputs, *loan_columns), inputs.read("contacts")
    )


def store_placements(
    outputs: Outputs, loans: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Build and overwrite the declared ``placements`` table, then read it back."""
    placements_table = outputs.table(PLACEMENTS.name)
    placements_table.replace(
        attribution.to_declared_schema(attribution.find_placements(loans, contacts))
    )
    return placements_table.read()


@leaves_no_scratch
def measurement_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``contacts`` from the activity feed, write ``placements``, and report each campaign's effectiveness."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    loans, *sources = inputs.read_all("loans", "contacts", "activity", "campaigns")
    contacts = update_contact_state(outputs, *sources)
    placements = store_placements(outputs, loans, contacts)
    return effectiveness.conversion_by_campaign(
        contacts, attribution.from_declared_schema(placements)
    )


def placement_attribute(
    spark: SparkSession, data_dir: str, *, days: int = ATTRIBUTION_DAYS
) -> DataFrame:
    """Attribute each loan to its borrower's last received contact in the lookback window; drop unmatched loans."""
    inputs = Inputs(spark, data_dir)
    attributed_loans = attribution.credit_loans(
        _read_loans(inputs), inputs.read("contacts"), days
    )
    return attributed_loans.where(col("contact").isNotNull()).select(
        "loan_id",
        "placed_at",
        "net_amount",
        col("contact.cmp_id").alias("gst_cmp_id"),
        "contact.gst_nom_rut",
        "contact.gst_canal",
        "gst_fecha",
    )


@leaves_no_scratch
def placement_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the declared ``placements`` table, which holds each contact's earliest attributed loan."""
    inputs = Inputs(spark, data_dir)
    return store_placements(
        Outputs(spark, output_dir), inputs.read("loans"), inputs.read("contacts")
    )


@leaves_no_scratch
def placement_restate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = datetime(2024, 2, 1),
) -> DataFrame:
    """Merge late-arriving loans into the stored placements and report the changes.

    A loan is late if its ``loaded_at`` is null or at or after ``cutoff``. The first run initializes
    ``placed_loans`` from the loans loaded before ``cutoff``.
    """
    inputs = Inputs(spark, data_dir)
    placements_table = Outputs(spark, output_dir).table("placed_loans")
    loans = inputs.read("loans")
    contacts = inputs.read("contacts")
    is_before_cutoff = col("loaded_at") < timestamp_ntz_literal(cutoff)
    if not placements_table.exists():
        placements_table.replace(
            attribution.find_placements(loans.where(is_before_cutoff), contacts)
        )
    previous_placements = placements_table.read()
    late_loans = loans.where(~is_before_cutoff | col("loaded_at").isNull())
    placements_table.replace(
        attribution.merge_late_loans(previous_placements, late_loans, contacts)
    )
    return attribution.compare_placements(previous_placements, placements_table.read())


def campaign_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion and placed amounts per campaign and channel, using the stored contacts as is."""
    inputs = Inputs(spark, data_dir)
    return effectiveness.conversion_by_campaign(
        inputs.read("contacts"), _build_placements(inputs, "gross_amount")
    )


def segment_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion per segment and channel, using each person's segment in the month of the contact."""
    inputs = Inputs(spark, data_dir)
    contacts = inputs.read("contacts")
    members = inputs.read("members")
    return effectiveness.conversion_by_segment(
        contacts, _build_placements(inputs), members
    )


def concept_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up placements by campaign concept and sub-concept, with subtotals and a grand total."""
    inputs = Inputs(spark, data_dir)
    return effectiveness.roll_up_concepts(
        _build_placements(inputs, "gross_amount"), inputs.read("campaigns")
    )


def placement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize placement volume, charges, term, rate and time to disbursement by office, month and campaign."""
    loan_columns = ("gross_amount", "term_months", "rate", "disbursed_at", "office")
    return effectiveness.summarize_placements(
        _build_placements(Inputs(spark, data_dir), *loan_columns)
    )


def executive_ranking(spark: SparkSession, data_dir: str, *, top: int = 3) -> DataFrame:
    """Return each office's top executives, ranked by the net amount placed through campaigns."""
    return effectiveness.rank_executives(
        _build_placements(Inputs(spark, data_dir), "executive_rut", "office"), top
    )


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare loan conversion between contacted and uncontacted eligible members for each campaign."""
    inputs = Inputs(spark, data_dir)
    eligible_members = read_cascade(inputs).eligible(inputs.read("members"))
    return effectiveness.measure_lift(
        eligible_members, *inputs.read_all("campaigns", "contacts", "loans")
    )


def holdout_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare treatment and control conversion rates per period and segment, with a 95% confidence interval."""
    holdouts, loans = Inputs(spark, data_dir).read_all("holdouts", "loans")
    return experiments.compare_arms(experiments.get_participants(holdouts), loans)


def campaign_income(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project monthly repayments, interest and outstanding balance for each campaign's placements.

    Placements whose terms cannot produce a repayment schedule are written to ``placements_not_scheduled``
    with the reason.
    """
    placements = materialize(
        _build_placements(Inputs(spark, data_dir), *repayments.LOAN_TERMS)
    )
    unscheduled = placements.withColumn(
        "reason", repayments.unschedulable_reason()
    ).dropna(subset="reason")
    Outputs(spark, output_dir).table("placements_not_scheduled").replace(unscheduled)
    return repayments.project_payments(placements)


def attribution_window_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: tuple[int, ...] = (1, 7, 14, 30, 60, 90),
) -> DataFrame:
    """Compare the loans attributed to each channel across attribution window lengths."""
    inputs = Inputs(spark, data_dir)
    return effectiveness.compare_attribution_windows(
        _read_loans(inputs), inputs.read("contacts"), windows
    )


def multi_touch_attribution(
    spark: SparkSession, data_dir: str, *, days: int = ATTRIBUTION_DAYS
) -> DataFrame:
    """Compute first-touch, last-touch and linear loan attribution per campaign and channel."""
    inputs = Inputs(spark, data_dir)
    return touches.compute_multi_touch_attribution(
        _read_loans(inputs), inputs.read("contacts"), days
    )


def channel_paths(
    spark: SparkSession, data_dir: str, *, days: int = ATTRIBUTION_DAYS
) -> DataFrame:
    """Aggregate loans by conversion path, the sequence of contact channels preceding each loan."""
    inputs = Inputs(spark, data_dir)
    return touches.count_channel_paths(
        _read_loans(inputs), inputs.read("contacts"), days
    )


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's removal effect (share of loans lost without it) from observed contact sequences."""
    inputs = Inputs(spark, data_dir)
    return journeys.compute_removal_effects(
        journeys.count_transitions(inputs.read("contacts"), _read_loans(inputs))
    )
